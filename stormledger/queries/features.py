"""Queries that prepare model features."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stormledger import feeds
from stormledger.feeds import CATEGORICAL_COLUMNS, FLAG_COLUMNS, KEY
from stormledger.operators import encoding, profiling, rows
from stormledger.operators.columns import conform_to_schema
from stormledger.plans import features
from stormledger.plans.features import DATE_FEATURES, INDICATORS
from stormledger.plans.forecasting import PROGRAM_FLAGS
from stormledger.queries import inputs
from stormledger.sources.scratch import create_local_table, materialize
from stormledger.sources.tables import read_named

# Full schema of the feature table. Columns dropped as constant are restored as all-null columns.
FEATURE_TYPES = {
    KEY: "bigint",
    **dict.fromkeys((*CATEGORICAL_COLUMNS, *PROGRAM_FLAGS), "int"),
    **dict.fromkeys(
        (*feeds.SUMMARY_TOTAL_COLUMNS, *feeds.PROJECT_AMOUNT_COLUMNS), "double"
    ),
    "numProjects": "bigint",
    **dict.fromkeys(DATE_FEATURES, "double"),
}

_INCIDENT_DATES = ("declarationDate", "incidentBeginDate", "incidentEndDate")


def extract_date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive date parts, incident duration and declaration delay for each disaster."""
    merged = inputs.build_merged_view(spark, data_dir)
    return features.extract_date_features(merged).select(KEY, *DATE_FEATURES)


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the categorical columns and convert the program flags to 0 or 1."""
    categoricals = inputs.materialize_merged(
        spark, data_dir, KEY, *CATEGORICAL_COLUMNS, *FLAG_COLUMNS
    )
    return features.encode_categoricals(categoricals)


def handle_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls with the median in numeric columns and UNKNOWN in string columns."""
    column_types = {
        KEY: "bigint",
        **dict.fromkeys(CATEGORICAL_COLUMNS, "string"),
        **dict.fromkeys(("fyDeclared", "region", *DATE_FEATURES), "double"),
    }
    nullable_features = conform_to_schema(
        features.add_date_features(inputs.build_merged_view(spark, data_dir)),
        column_types,
    )
    return features.handle_missing(materialize(nullable_features))


def drop_low_value_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each merged column is kept or dropped as a constant or identifier."""
    _, decisions = features.drop_low_value_columns(
        inputs.build_merged_view(spark, data_dir)
    )
    return create_local_table(
        spark, decisions.items(), "column_name string, decision string"
    ).frame


def run_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning and transform stages and return the saved features with their key."""
    result = features.run_transform(
        spark, inputs.create_cleaned_workspace(spark, data_dir)
    )
    return conform_to_schema(result.table, FEATURE_TYPES)


def low_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prepared features with low variance, which are candidates for removal."""
    prepared = features.prepare_features(inputs.materialize_merged(spark, data_dir))
    return profiling.low_variance(prepared.table)


def transform_new_disasters(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 1, 1)
) -> DataFrame:
    """Transform disasters on or after `cutoff` with encodings and medians fit on earlier data."""
    merged = inputs.materialize_merged(
        spark, data_dir, KEY, *CATEGORICAL_COLUMNS, *_INCIDENT_DATES
    )
    return features.encode_new_disasters(
        merged, inputs.create_temp_workspace(spark), cutoff
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the three categorical columns into a single array per disaster."""
    categoricals = inputs.materialize_merged(spark, data_dir, KEY, *CATEGORICAL_COLUMNS)
    return encoding.one_hot_encode(categoricals, CATEGORICAL_COLUMNS)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split disasters 80/20 by key hash so that assignments stay stable as the data grows."""
    return rows.train_test_split(
        inputs.build_merged_view(spark, data_dir).select(KEY), KEY
    )


def attach_state_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each disaster to its state's latest prior indicators and add cost per resident."""
    indicators = read_named(spark, data_dir, "state_indicators")
    enriched = features.join_state_indicators(
        inputs.build_merged_view(spark, data_dir), indicators
    )
    return enriched.select(KEY, "dataYear", *INDICATORS, "cost_per_resident")
