"""Transform stage: convert the merged table into an all-numeric feature table."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger import feeds
from stormledger.concurrency import run_concurrently
from stormledger.feeds import KEY, ROW_ID, TARGET
from stormledger.functions.dates import extract_date_parts, elapsed_days
from stormledger.functions.text import normalize_label
from stormledger.operators.casting import flags_to_int, infer_types, parse_timestamps
from stormledger.operators.columns import (
    drop_by_substring,
    drop_columns,
    existing_columns,
    select_existing,
)
from stormledger.operators.encoding import CategoryCodes, normalize_categories
from stormledger.operators.joins import join_as_of
from stormledger.operators.missing import (
    column_medians,
    fill_numeric_nulls,
    fill_unknown,
    impute_median,
)
from stormledger.operators.pruning import CONSTANT, KEPT, classify_columns_for_pruning
from stormledger.plans import cleaning
from stormledger.sources import files
from stormledger.sources.scratch import create_local_table
from stormledger.sources.tables import (
    find_table,
    read_table,
    save_table,
    write_csv,
    write_parquet,
)
from stormledger.sources.workspace import Workspace

logger = logging.getLogger(__name__)

DATE_FEATURES = (
    "declaration_month",
    "declaration_quarter",
    "declaration_year",
    "declaration_dayofweek",
    "incident_duration_days",
    "days_to_declaration",
)

# Identifier and administrative columns that do not describe the disaster itself.
IDENTIFIERS = (KEY, "region", "fyDeclared", "numDesignatedAreas")

INDICATORS = ("population", "medianIncome", "povertyRate")

_MEDIANS_SCHEMA = "column_name string, median double"


@dataclass(frozen=True)
class FeatureTable:
    """Prepared features, with categorical cardinalities and the dropped constant columns."""

    table: DataFrame
    category_counts: dict[str, int]
    constant_columns: list[str]


@dataclass(frozen=True)
class FeatureEncoder:
    """Category codes and medians fitted on past disasters to transform new ones consistently."""

    codes: CategoryCodes
    medians: dict[str, float | None]

    @classmethod
    def fit(cls, merged: DataFrame) -> "FeatureEncoder":
        """Fit the category codes and compute the medians of the date features."""
        features_df = add_date_features(merged)
        codes, medians = run_concurrently(
            merged.sparkSession,
            lambda: CategoryCodes.fit(features_df, feeds.CATEGORICAL_COLUMNS),
            lambda: column_medians(features_df, DATE_FEATURES),
        )
        return cls(codes, medians)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoder":
        """Load a saved encoder from `path`."""
        codes = CategoryCodes.load(
            spark, files.join(path, "codes"), feeds.CATEGORICAL_COLUMNS
        )
        medians = spark.read.schema(_MEDIANS_SCHEMA).parquet(
            files.join(path, "medians")
        )
        return cls(codes, dict(medians.collect()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite the `codes` and `medians` tables under `path`."""
        self.codes.save(files.join(path, "codes"))
        medians = create_local_table(spark, self.medians.items(), _MEDIANS_SCHEMA).frame
        write_parquet(medians.coalesce(1), files.join(path, "medians"))

    def transform(self, merged: DataFrame) -> DataFrame:
        """Add and impute the date features, then encode categories. Unseen levels become null."""
        return self.codes.apply(
            fill_numeric_nulls(add_date_features(merged), self.medians)
        )


def add_date_features(df: DataFrame) -> DataFrame:
    """Add the `DATE_FEATURES` whose source columns exist, parsing string dates if needed."""
    declared_col = "declarationDate"
    begin_col = "incidentBeginDate"
    end_col = "incidentEndDate"
    features = (
        extract_date_parts(declared_col, "declaration")
        if declared_col in df.columns
        else {}
    )
    for name, to_col in (
        ("incident_duration_days", end_col),
        ("days_to_declaration", declared_col),
    ):
        if begin_col in df.columns and to_col in df.columns:
            features[name] = elapsed_days(begin_col, to_col)
    return parse_timestamps(df, (declared_col, begin_col, end_col)).withColumns(
        features
    )


def drop_date_columns(df: DataFrame) -> DataFrame:
    """Drop columns whose name contains "Date" or "date", regardless of data type."""
    return drop_by_substring(df, ("Date", "date"))


def extract_date_features(df: DataFrame) -> DataFrame:
    """Replace date columns with date parts, incident duration and days to declaration."""
    return drop_date_columns(add_date_features(df))


def encode_categoricals(df: DataFrame) -> DataFrame:
    """Encode categorical columns as integer codes and program flags as 0 or 1."""
    return _fit_codes(df).apply(flags_to_int(df, feeds.FLAG_COLUMNS))


def handle_missing(df: DataFrame) -> DataFrame:
    """Impute missing numbers with the exact column median and missing strings with UNKNOWN."""
    return fill_unknown(impute_median(df))


def drop_id_columns(df: DataFrame) -> DataFrame:
    """Drop the `IDENTIFIERS` columns, matching names case-insensitively."""
    return drop_columns(df, IDENTIFIERS, ignore_case=True)


def drop_low_value_columns(
    df: DataFrame, keep: Iterable[str] = ()
) -> tuple[DataFrame, dict[str, str]]:
    """Drop constant and identifier columns, except those in `keep`.

    Returns the pruned DataFrame and the pruning decision for each column.
    """
    decisions = classify_columns_for_pruning(df, IDENTIFIERS)
    retained_cols = {
        *keep,
        *(name for name, decision in decisions.items() if decision == KEPT),
    }
    return drop_columns(df, decisions.keys() - retained_cols), decisions


def prepare_features(merged: DataFrame, keep: Sequence[str] = ()) -> FeatureTable:
    """Derive, prune, impute and encode features. Columns in `keep` are never pruned.

    Neither encoding nor imputation changes whether a column is constant, so pruning runs first to
    avoid computing medians or codes for columns that would be dropped.
    """
    derived = flags_to_int(extract_date_features(merged), feeds.FLAG_COLUMNS)
    derived = normalize_categories(
        derived, existing_columns(derived, feeds.CATEGORICAL_COLUMNS)
    )
    pruned, decisions = drop_low_value_columns(derived, keep)
    constant_cols = [
        name for name, decision in decisions.items() if decision == CONSTANT
    ]
    logger.info("Constant columns pruned: %s", constant_cols)
    codes, imputed = run_concurrently(
        merged.sparkSession, lambda: _fit_codes(pruned), lambda: handle_missing(pruned)
    )
    return FeatureTable(codes.apply(imputed), codes.sizes, constant_cols)


def load_merged(
    spark: SparkSession, workspace: Workspace, name: str = cleaning.MERGED_TABLE_NAME
) -> DataFrame:
    """Load a table saved by the cleaning stage, inferring column types if it is stored as CSV."""
    path = find_table(spark, workspace.processed, name, cleaning.STAGE)
    df = read_table(spark, path)
    return (
        infer_types(parse_timestamps(df, feeds.DATE_COLUMNS))
        if path.endswith(".csv")
        else df
    )


def run_transform(
    spark: SparkSession, workspace: Workspace, name: str = cleaning.MERGED_TABLE_NAME
) -> FeatureTable:
    """Build features from table `name` and save them as Parquet with the key and CSV without it."""
    prepared = prepare_features(load_merged(spark, workspace, name), keep=[KEY])
    keyed_features = save_table(prepared.table, workspace.keyed_features)
    write_csv(drop_columns(keyed_features, [KEY]), workspace.features)
    logger.info("Saved the feature table to %s", workspace.features)
    return FeatureTable(
        keyed_features, prepared.category_counts, prepared.constant_columns
    )


def encode_new_disasters(
    merged: DataFrame, workspace: Workspace, cutoff: date
) -> DataFrame:
    """Fit and save an encoder on disasters declared before `cutoff`, then apply it to the rest."""
    spark = merged.sparkSession
    is_historical = (F.col("declarationDate").cast("date") < F.lit(cutoff)).eqNullSafe(
        True
    )
    path = workspace.model("feature_encoder")
    FeatureEncoder.fit(merged.where(is_historical)).save(spark, path)
    encoded = FeatureEncoder.load(spark, path).transform(merged.where(~is_historical))
    return encoded.select(KEY, *feeds.CATEGORICAL_COLUMNS, *DATE_FEATURES)


def join_state_indicators(merged: DataFrame, indicators: DataFrame) -> DataFrame:
    """Join the latest state indicators before the declaration year and add the cost per resident.

    Same-year indicators are excluded to avoid data leakage: they are unknown at forecast time.
    """
    state_indicators = indicators.withColumn("_state", normalize_label("state"))
    state_indicators = select_existing(
        state_indicators, ("_state", "dataYear", *INDICATORS, ROW_ID)
    )
    disasters = merged.withColumns(
        {"_state": normalize_label("state"), "_year": F.year("declarationDate")}
    )
    return (
        join_as_of(disasters, state_indicators, ["_state"], "_year", "dataYear", ROW_ID)
        .drop("_state", "_year")
        .withColumn(
            "cost_per_resident",
            F.expr(f"if(population > 0, {TARGET} / population, NULL)"),
        )
    )


def _fit_codes(df: DataFrame) -> CategoryCodes:
    codes = CategoryCodes.fit(df, existing_columns(df, feeds.CATEGORICAL_COLUMNS))
    logger.info("Levels per category: %s", codes.sizes)
    return codes
