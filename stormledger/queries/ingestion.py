"""Queries that ingest and compare the downloaded CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stormledger.feeds import (
    DECLARATIONS,
    FEED_COLUMNS,
    PUBLIC_ASSISTANCE,
    STREAM_SCHEMAS,
)
from stormledger.operators.columns import conform_to_schema
from stormledger.plans import editions, end_to_end, ingestion
from stormledger.queries import inputs
from stormledger.queries.features import FEATURE_TYPES
from stormledger.sources import files
from stormledger.sources.downloads import Downloads
from stormledger.sources.tables import read_csv


def run_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all sources into the raw zone and report the status of each download."""
    downloads = Downloads.read(spark, data_dir)
    workspace = inputs.create_temp_workspace(spark)
    return ingestion.run_ingestion(downloads, workspace, strict=False).drop("reason")


def ingest_one_source(
    spark: SparkSession, data_dir: str, source: str = PUBLIC_ASSISTANCE
) -> DataFrame:
    """Ingest one source and return its standard columns as strings."""
    raw_df = _ingest_and_load(spark, data_dir, source)
    return conform_to_schema(raw_df, dict.fromkeys(FEED_COLUMNS[source], "string"))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the declarations and read them with an explicit schema, skipping inference."""
    schema = STREAM_SCHEMAS[DECLARATIONS]
    raw_df = ingestion.with_row_order(
        _ingest_and_load(spark, data_dir, DECLARATIONS, schema)
    )
    return conform_to_schema(
        raw_df, {field.name: field.dataType.simpleString() for field in schema}
    )


def load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all sources, infer column types without sampling, and report the schemas."""
    workspace = inputs.create_temp_workspace(spark)
    ingestion.run_ingestion(Downloads.read(spark, data_dir), workspace, strict=False)
    return ingestion.load_raw(spark, workspace.raw).schemas


def run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on the downloads and return the saved feature table with its key."""
    result = end_to_end.run_end_to_end(
        Downloads.read(spark, data_dir), inputs.create_temp_workspace(spark)
    )
    return conform_to_schema(result.features, FEATURE_TYPES)


def clean_drifting_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum amounts per disaster in each snapshot of the project feed, tolerating schema drift."""
    return editions.sum_projects_by_snapshot(Downloads.read(spark, data_dir))


def download_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records added, removed or changed between each source's last two snapshots."""
    return editions.diff_snapshot_records(Downloads.read(spark, data_dir))


def header_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns added, removed or moved between each source's last two snapshots."""
    return editions.diff_snapshot_headers(Downloads.read(spark, data_dir))


def _ingest_and_load(
    spark: SparkSession, data_dir: str, source: str, schema: StructType | None = None
) -> DataFrame:
    """Ingest a source and return its raw table, or an empty DataFrame if no download is valid."""
    workspace = inputs.create_temp_workspace(spark)
    ingestion.ingest_source(
        Downloads.read(spark, data_dir), source, workspace, strict=False
    )
    path = workspace.raw_table(source)
    return (
        read_csv(spark, path, schema)
        if files.exists(spark, path)
        else spark.range(0).drop("id")
    )
