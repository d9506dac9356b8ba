"""Data quality queries for the raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from stormledger.feeds import DECLARATIONS, PUBLIC_ASSISTANCE
from stormledger.plans import quality
from stormledger.plans.ingestion import load_feed, load_feeds
from stormledger.queries import inputs


def validation_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows rejected by cleaning and return each with its rejection reason."""
    return quality.quarantine_rejects(
        load_feeds(spark, data_dir), inputs.create_temp_workspace(spark)
    )


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each raw column that cleaning coerces to null or zero."""
    return quality.raw_quality_report(load_feeds(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every raw column."""
    return quality.approx_distinct_counts(load_feeds(spark, data_dir))


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report disaster key overlap across feeds and the obligations with no matching declaration."""
    return quality.compute_key_coverage(load_feeds(spark, data_dir))


def declaration_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find disasters whose per-area declaration rows have conflicting attribute values."""
    return quality.find_declaration_conflicts(load_feed(spark, data_dir, DECLARATIONS))


def repeated_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate project rows inflate each disaster's totals."""
    return quality.summarize_duplicate_projects(
        load_feed(spark, data_dir, PUBLIC_ASSISTANCE)
    )


def reconcile_obligations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each disaster's reported cost against the sum of its project obligations."""
    return quality.reconcile_obligations(inputs.build_merged_view(spark, data_dir))
