"""Queries that run individual pipeline steps in isolation to inspect their effect on the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from stormledger import feeds
from stormledger.feeds import (
    DECLARATIONS,
    DISASTER_SUMMARIES,
    KEY,
    PUBLIC_ASSISTANCE,
    ROW_ID,
)
from stormledger.functions import dates, numeric
from stormledger.operators import (
    casting,
    columns,
    encoding,
    joins,
    missing,
    pruning,
    rows,
)
from stormledger.plans import cleaning, exploration, features
from stormledger.plans.ingestion import load_feed
from stormledger.queries import inputs
from stormledger.queries.cleaning import (
    clean_declarations,
    clean_disaster_summaries,
    clean_public_assistance,
    coerce_money,
    merge_datasets,
    parse_timestamps,
)
from stormledger.sources.tables import read_csv, write_csv, write_parquet


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the project feed to CSV, including free-text columns, and read it back."""
    projects = load_feed(spark, data_dir, PUBLIC_ASSISTANCE)
    path = write_csv(projects, inputs.create_temp_workspace(spark).path("projects.csv"))
    return read_csv(spark, path, projects.schema)


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the project feed to Parquet with numeric amounts and read it back."""
    projects = cleaning.cast_projects(load_feed(spark, data_dir, PUBLIC_ASSISTANCE))
    path = write_parquet(
        projects, inputs.create_temp_workspace(spark).processed_table("projects")
    )
    return spark.read.parquet(path)


def drop_meta_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the publisher's metadata columns from the declarations."""
    return cleaning.drop_meta_columns(load_feed(spark, data_dir, DECLARATIONS))


def select_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the summary columns whose names contain a monetary keyword."""
    summaries = load_feed(spark, data_dir, DISASTER_SUMMARIES)
    return columns.select_by_keyword(summaries, feeds.SUMMARY_MONEY_KEYWORDS)


def exclude_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the summary columns that duplicate declaration columns, matching by prefix."""
    summaries = load_feed(spark, data_dir, DISASTER_SUMMARIES)
    return columns.exclude_by_prefix(summaries, KEY, cleaning.REDUNDANT_COLUMN_PREFIXES)


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns of the merged table."""
    return columns.select_by_type(
        inputs.build_merged_view(spark, data_dir), NumericType
    )


def select_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the disaster key and the trend features that exist in the project totals."""
    totals = clean_public_assistance(spark, data_dir)
    return columns.select_existing(totals, (KEY, *exploration.TREND_FEATURES))


def drop_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop date columns, identified by name, from the merged table."""
    return features.drop_date_columns(inputs.build_merged_view(spark, data_dir))


def drop_id_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop identifier columns from the merged table."""
    return features.drop_id_columns(inputs.build_merged_view(spark, data_dir))


def drop_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop constant columns from the merged table."""
    return pruning.drop_constant_columns(inputs.materialize_merged(spark, data_dir))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the project total columns to the abbreviations used in charts."""
    totals = clean_public_assistance(spark, data_dir)
    return columns.rename_columns(totals, exploration.ABBREVIATIONS)


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop project rows with a null disaster number or worksheet number."""
    return rows.drop_null_rows(
        load_feed(spark, data_dir, PUBLIC_ASSISTANCE), [KEY, "pwNumber"]
    )


def filter_flag_true(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to disasters for which public assistance was declared."""
    return rows.filter_flag_true(
        clean_declarations(spark, data_dir), cleaning.PA_DECLARED
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw summaries by disaster, keeping the first row unchanged."""
    return rows.keep_first(
        load_feed(spark, data_dir, DISASTER_SUMMARIES), [KEY], [ROW_ID]
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month, quarter, year and day of week from each declaration date."""
    date_parts = dates.extract_date_parts("declarationDate", "declaration")
    return (
        parse_timestamps(spark, data_dir)
        .withColumns(date_parts)
        .select(ROW_ID, *date_parts)
    )


def elapsed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the whole days from declaration to closeout for each declaration row."""
    days = dates.elapsed_days("declarationDate", "disasterCloseoutDate")
    return parse_timestamps(spark, data_dir).select(
        ROW_ID, days.alias("days_to_closeout")
    )


def normalize_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize case and trim whitespace in the categorical declaration columns."""
    categories = load_feed(spark, data_dir, DECLARATIONS).select(
        ROW_ID, *feeds.CATEGORICAL_COLUMNS
    )
    return encoding.normalize_categories(categories, feeds.CATEGORICAL_COLUMNS)


def flags_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the program flags of each declaration row to 0 or 1."""
    flags = load_feed(spark, data_dir, DECLARATIONS).select(ROW_ID, *feeds.FLAG_COLUMNS)
    return casting.flags_to_int(flags, feeds.FLAG_COLUMNS)


def log1p_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply log1p to the project amounts after clipping negative values to 0."""
    amounts = coerce_money(spark, data_dir)
    amount_columns = cleaning.get_project_money_columns(amounts)
    return amounts.withColumns(
        {name: numeric.log1p_clipped(name) for name in amount_columns}
    )


def left_join_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the declared disasters with the summaries only."""
    summaries = clean_disaster_summaries(spark, data_dir)
    return cleaning.join_disaster_summaries(
        clean_declarations(spark, data_dir), summaries
    )


def left_join_suffixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join disasters with project totals and full summaries, suffixing shared date columns."""
    totals = clean_public_assistance(spark, data_dir)
    disasters_with_totals = cleaning.join_project_totals(
        clean_declarations(spark, data_dir), totals
    )
    summaries = clean_disaster_summaries(spark, data_dir)
    return joins.left_join_suffixed(
        disasters_with_totals, summaries, KEY, suffixes=("", "_summary")
    )


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each declared disaster's costs with missing values filled with 0."""
    costs = columns.select_existing(
        merge_datasets(spark, data_dir), (KEY, *cleaning.ZERO_FILL_COLUMNS)
    )
    return missing.fill_zero(costs, cleaning.ZERO_FILL_COLUMNS)


def fill_from_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's dates, filling a missing end date with the begin date."""
    begin_column = "incidentBeginDate"
    end_column = "incidentEndDate"
    incidents = clean_declarations(spark, data_dir).select(
        KEY, begin_column, end_column
    )
    return missing.fill_from_column(incidents, end_column, begin_column)


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing string values in the declared disasters with UNKNOWN."""
    return missing.fill_unknown(clean_declarations(spark, data_dir))


def post_merge_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all declared disasters after merging and filling missing values, before validation."""
    return cleaning.post_merge_clean(merge_datasets(spark, data_dir))


def validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw declarations, keeping each disaster's first row if it has public assistance."""
    declarations = cleaning.drop_meta_columns(load_feed(spark, data_dir, DECLARATIONS))
    return cleaning.validate(
        casting.parse_booleans(declarations, [cleaning.PA_DECLARED])
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the project applicant and county, whose cardinality grows with the feed."""
    categorical_columns = ["applicantId", "county"]
    categories = load_feed(spark, data_dir, PUBLIC_ASSISTANCE).select(
        ROW_ID, *categorical_columns
    )
    return encoding.label_encode(categories, categorical_columns)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing fiscal years and regions in the declarations with the exact median."""
    declarations = load_feed(spark, data_dir, DECLARATIONS)
    column_types = {ROW_ID: "bigint", "fyDeclared": "double", "region": "double"}
    return missing.impute_median(columns.conform_to_schema(declarations, column_types))
