"""Queries on individual funded projects."""

from pyspark.sql import DataFrame, SparkSession

from stormledger.feeds import PUBLIC_ASSISTANCE
from stormledger.plans import development, projects
from stormledger.plans.cleaning import build_merged_disasters
from stormledger.plans.ingestion import load_feed, load_feeds


def project_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature table by joining each funded project to its disaster's attributes."""
    raw_feeds = load_feeds(spark, data_dir)
    return projects.build_project_features(
        raw_feeds[PUBLIC_ASSISTANCE], build_merged_disasters(raw_feeds)
    )


def category_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly cost trend by work category."""
    raw_feeds = load_feeds(spark, data_dir)
    return projects.category_cost_trend(
        raw_feeds[PUBLIC_ASSISTANCE], build_merged_disasters(raw_feeds)
    )


def obligation_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cumulative obligations by incident type and years since declaration."""
    raw_feeds = load_feeds(spark, data_dir)
    return development.obligation_pace(
        raw_feeds[PUBLIC_ASSISTANCE], build_merged_disasters(raw_feeds)
    )


def final_cost_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each disaster's final obligated amount from the cost growth of older disasters."""
    raw_feeds = load_feeds(spark, data_dir)
    return development.estimate_final_costs(
        raw_feeds[PUBLIC_ASSISTANCE], build_merged_disasters(raw_feeds)
    )


def project_cost_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distribution of project costs per disaster, with exact quartiles."""
    return projects.profile_project_costs(_load_projects(spark, data_dir))


def project_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find project cost outliers within each incident type and work category."""
    return projects.find_project_cost_outliers(_load_projects(spark, data_dir))


def top_projects_per_disaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each disaster's five largest projects and their share of its total cost."""
    return projects.top_projects_per_disaster(_load_projects(spark, data_dir))


def approx_project_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and tail quantiles for each project amount column."""
    return projects.approx_project_quantiles(_load_projects(spark, data_dir))


def approx_impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute unparseable project costs with the approximate median for their work category."""
    return projects.approx_impute_median(_load_projects(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent disasters, applicants, counties and titles in the project feed."""
    return projects.approx_frequent_values(_load_projects(spark, data_dir))


def approx_project_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smoothed density of log project cost for each work category."""
    return projects.project_density(_load_projects(spark, data_dir))


def _load_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_feed(spark, data_dir, PUBLIC_ASSISTANCE)
