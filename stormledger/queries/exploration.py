"""Queries that profile the merged table and relate its columns to recovery cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from stormledger.feeds import DATE_COLUMNS, KEY, TARGET
from stormledger.operators import correlation, profiling
from stormledger.operators.columns import select_by_type
from stormledger.plans import exploration
from stormledger.plans.features import load_merged
from stormledger.queries import inputs
from stormledger.sources.scratch import materialize


def run_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning stage, save all exploratory reports, and list their sizes."""
    return exploration.run_exploration(
        spark, inputs.create_cleaned_workspace(spark, data_dir)
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and schema of the saved merged table."""
    return profiling.table_shape(
        load_merged(spark, inputs.create_cleaned_workspace(spark, data_dir))
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five disasters by declaration date."""
    return exploration.preview_rows(inputs.build_merged_view(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column and rank the columns that contain them."""
    return profiling.null_counts(inputs.build_merged_view(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, stddev, min, max and exact quartiles of each numeric column."""
    return profiling.describe_numeric(_materialize_numeric_columns(spark, data_dir))


def describe_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and mode of each string and boolean column."""
    return profiling.describe_categories(inputs.build_merged_view(spark, data_dir))


def describe_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, range, mean and exact quartiles of each date column."""
    return profiling.describe_dates(
        inputs.materialize_merged(spark, data_dir, *DATE_COLUMNS)
    )


def describe_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return type-specific summary statistics for all columns in one table."""
    return profiling.describe_all(inputs.materialize_merged(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 most frequent values of each categorical column."""
    return exploration.top_values(inputs.build_merged_view(spark, data_dir))


def target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for recovery cost, including null and zero counts."""
    return exploration.target_profile(
        inputs.materialize_merged(spark, data_dir, TARGET)
    )


def yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the disasters declared in each year."""
    return exploration.yearly_counts(inputs.build_merged_view(spark, data_dir))


def target_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of recovery cost with 60 equal-width bins."""
    return exploration.target_histogram(
        inputs.materialize_merged(spark, data_dir, TARGET)
    )


def log_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log-scale histograms of recovery cost and the amount and count columns."""
    amounts = inputs.materialize_merged(
        spark, data_dir, *exploration.AMOUNT_AND_COUNT_COLUMNS
    )
    return exploration.log_histograms(amounts)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot quartiles, whiskers and outlier counts for recovery cost."""
    return exploration.box_stats(inputs.materialize_merged(spark, data_dir, TARGET))


def cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the disasters whose recovery cost lies outside the 1.5 * IQR fences."""
    return exploration.cost_outliers(
        inputs.materialize_merged(spark, data_dir, KEY, TARGET)
    )


def high_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the numeric columns that are skewed enough to need a log transform."""
    return profiling.high_skew(inputs.build_merged_view(spark, data_dir))


def top_group_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 20 values of each categorical column by median recovery cost."""
    costs = inputs.materialize_merged(
        spark, data_dir, *exploration.GROUPING_COLUMNS, TARGET
    )
    return exploration.top_group_medians(costs)


def approx_group_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median recovery cost for each category value and year."""
    return exploration.approx_group_medians(inputs.build_merged_view(spark, data_dir))


def loglog_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-log trend line of recovery cost on each of six features."""
    return exploration.loglog_trend(inputs.build_merged_view(spark, data_dir))


def robust_loglog_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the six log-log trends with Huber loss to downweight zero and extreme costs."""
    return exploration.robust_loglog_trend(inputs.build_merged_view(spark, data_dir))


def scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the six log-log scatter plots into 2D histograms."""
    return exploration.build_scatter_grid(inputs.build_merged_view(spark, data_dir))


def yearly_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and total recovery cost and the disaster count per year."""
    costs = inputs.materialize_merged(spark, data_dir, "declarationDate", TARGET)
    return exploration.yearly_cost_trend(costs)


def log_corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the log-transformed numeric columns."""
    return correlation.log_corr_matrix(inputs.build_merged_view(spark, data_dir))


def top_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 15 columns most strongly correlated with log recovery cost."""
    return exploration.top_target_correlations(
        inputs.build_merged_view(spark, data_dir)
    )


def pivot_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare median recovery cost per incident type with and without hazard mitigation."""
    costs = inputs.materialize_merged(
        spark, data_dir, "incidentType", "hmProgramDeclared", TARGET
    )
    return exploration.pivot_median(costs)


def pair_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log cost and its four most correlated features where all five are non-null."""
    return exploration.pair_table(_materialize_numeric_columns(spark, data_dir))


def pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise 2D histograms of log cost and its four most correlated features."""
    return exploration.build_pair_grid(_materialize_numeric_columns(spark, data_dir))


def kde_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates for log cost and its four most correlated features."""
    return exploration.kde_grid(_materialize_numeric_columns(spark, data_dir))


def feature_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns with high skewness, nulls, low variance or strong correlation with cost."""
    return exploration.feature_signals(inputs.materialize_merged(spark, data_dir))


def _materialize_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        select_by_type(inputs.build_merged_view(spark, data_dir), NumericType)
    )
