"""Queries that apply project updates to stored tables."""

from pyspark.sql import DataFrame, SparkSession

from stormledger.feeds import KEY, PROJECT_AMOUNT_COLUMNS, PUBLIC_ASSISTANCE
from stormledger.plans import updates
from stormledger.plans.ingestion import load_feed, load_feeds
from stormledger.queries import inputs
from stormledger.sources.tables import read_named


def upsert_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the project table, upsert the updates, and return each project's latest record."""
    workspace = inputs.create_temp_workspace(spark)
    updates.initialize_project_table(
        load_feed(spark, data_dir, PUBLIC_ASSISTANCE), workspace
    )
    table = updates.upsert_projects(
        read_named(spark, data_dir, "project_updates"), workspace
    )
    return table.read().select(
        "id",
        KEY,
        "pwNumber",
        "projectStatus",
        *PROJECT_AMOUNT_COLUMNS,
        "lastRefresh",
        "outcome"
    )


def refresh_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the merged table, upsert projects, and re-aggregate only affected disasters."""
    workspace = inputs.create_temp_workspace(spark)
    updates.initialize_disaster_table(load_feeds(spark, data_dir), workspace)
    updates.upsert_projects(read_named(spark, data_dir, "project_updates"), workspace)
    table = updates.refresh_merged(spark, workspace)
    return table.read().select(KEY, *PROJECT_AMOUNT_COLUMNS, "numProjects", "touched")
