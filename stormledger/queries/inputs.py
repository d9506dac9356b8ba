"""Shared query inputs, built from a directory of `<table>.parquet` files or directories."""

from pyspark.sql import DataFrame, SparkSession

from stormledger.operators.columns import select_existing
from stormledger.plans import cleaning
from stormledger.plans.ingestion import load_feeds
from stormledger.sources.scratch import materialize, new_scratch_path
from stormledger.sources.workspace import Workspace


def build_merged_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged table as a lazy view for single-pass queries."""
    return cleaning.build_merged_disasters(load_feeds(spark, data_dir))


def materialize_merged(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize `columns` of the merged table (all by default) for multi-pass queries."""
    view = build_merged_view(spark, data_dir)
    return materialize(select_existing(view, columns or view.columns))


def create_temp_workspace(spark: SparkSession) -> Workspace:
    """Create an empty workspace in the scratch directory, which is deleted on application exit."""
    return Workspace(new_scratch_path(spark))


def create_cleaned_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a temporary workspace and run the cleaning stage in it."""
    workspace = create_temp_workspace(spark)
    cleaning.run_cleaning(spark, workspace, data_dir)
    return workspace
