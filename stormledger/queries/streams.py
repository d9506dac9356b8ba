"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from stormledger.feeds import (
    DECLARATIONS,
    DISASTER_SUMMARIES,
    PUBLIC_ASSISTANCE,
    SOURCES,
)
from stormledger.queries.cleaning import clean_declarations
from stormledger.sources.scratch import new_scratch_path
from stormledger.sources.tables import read_named
from stormledger.streaming import cleaning, ingestion, model_updates, totals
from stormledger.streaming.runner import read_stream


def stream_ingest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest streaming CSV records, quarantine malformed ones, and count both per download."""
    records = read_stream(spark, data_dir, "download_records")
    download_log = read_named(spark, data_dir, "downloads")
    return ingestion.stream_ingest_records(
        records, download_log, new_scratch_path(spark)
    ).result()


def stream_collapse_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one current row per disaster from declarations that may arrive out of order."""
    declarations = read_stream(spark, data_dir, DECLARATIONS)
    return cleaning.stream_collapse_declarations(
        declarations, new_scratch_path(spark)
    ).result()


def stream_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the merged table from streams of all three feeds."""
    streams = [read_stream(spark, data_dir, source) for source in SOURCES]
    return cleaning.stream_cleaning(*streams, new_scratch_path(spark)).result()


def stream_revised_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-disaster totals over the latest revision of each updated project."""
    updates = read_stream(spark, data_dir, "project_updates")
    return totals.stream_revised_totals(updates, new_scratch_path(spark)).result()


def stream_daily_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily project update volume and late arrivals, deduplicating redelivered updates."""
    updates = read_stream(spark, data_dir, "project_updates")
    return totals.stream_daily_updates(updates, new_scratch_path(spark)).result()


def stream_yearly_obligations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals of project obligations by declaration year and incident type."""
    projects = read_stream(spark, data_dir, PUBLIC_ASSISTANCE)
    disasters = clean_declarations(spark, data_dir)
    return totals.stream_yearly_obligations(
        projects, disasters, new_scratch_path(spark)
    ).result()


def stream_model_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a cost model as financial summaries arrive, and return its latest weights."""
    summaries = read_stream(spark, data_dir, DISASTER_SUMMARIES)
    disasters = clean_declarations(spark, data_dir)
    return model_updates.stream_model_updates(
        summaries, disasters, new_scratch_path(spark)
    ).result()
