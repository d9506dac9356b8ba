"""Queries for the cleaning stage."""

from pyspark.sql import DataFrame, SparkSession

from stormledger import feeds
from stormledger.feeds import (
    DECLARATIONS,
    DISASTER_SUMMARIES,
    PUBLIC_ASSISTANCE,
    ROW_ID,
)
from stormledger.operators import casting
from stormledger.operators.columns import select_existing
from stormledger.plans import cleaning
from stormledger.plans.ingestion import load_feed, load_feeds
from stormledger.queries import inputs


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the declarations' date strings as UTC timestamps; unparseable values become null."""
    dates = select_existing(
        load_feed(spark, data_dir, DECLARATIONS), (ROW_ID, *feeds.DATE_COLUMNS)
    )
    return casting.parse_timestamps(dates, feeds.DATE_COLUMNS)


def parse_booleans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the declarations' program flags as nullable booleans."""
    flags = select_existing(
        load_feed(spark, data_dir, DECLARATIONS), (ROW_ID, *feeds.RAW_FLAG_COLUMNS)
    )
    return casting.parse_booleans(flags, feeds.RAW_FLAG_COLUMNS)


def coerce_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the project feed's monetary columns by name and cast them to numbers."""
    projects = cleaning.cast_projects(load_feed(spark, data_dir, PUBLIC_ASSISTANCE))
    return select_existing(
        projects, (ROW_ID, *cleaning.get_project_money_columns(projects))
    )


def clean_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the per-area declarations to one row per disaster."""
    return cleaning.clean_declarations(load_feed(spark, data_dir, DECLARATIONS))


def clean_public_assistance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum project amounts and count funded projects per disaster."""
    return cleaning.clean_public_assistance(
        load_feed(spark, data_dir, PUBLIC_ASSISTANCE)
    )


def clean_disaster_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each disaster's first financial summary and cast its dates and amounts."""
    return cleaning.clean_disaster_summaries(
        load_feed(spark, data_dir, DISASTER_SUMMARIES)
    )


def merge_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join declared disasters with summaries and project totals, without filling nulls."""
    raw_feeds = load_feeds(spark, data_dir)
    return cleaning.merge_datasets(
        cleaning.clean_declarations(raw_feeds[DECLARATIONS]),
        cleaning.clean_public_assistance(raw_feeds[PUBLIC_ASSISTANCE]),
        cleaning.clean_disaster_summaries(raw_feeds[DISASTER_SUMMARIES]),
    )


def run_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning stage and return the saved table of disasters with public assistance."""
    return cleaning.run_cleaning(
        spark, inputs.create_temp_workspace(spark), data_dir
    ).table


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows after each load, clean, merge and validation step of the cleaning stage."""
    return cleaning.stage_row_counts(load_feeds(spark, data_dir))
