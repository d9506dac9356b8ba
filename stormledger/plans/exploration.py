"""Exploratory analysis of the distribution and drivers of recovery cost in the merged table.

Each analysis returns the data for one summary or chart. Several scan their input more than once,
so pass the saved table rather than a view over the raw feeds.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger import feeds
from stormledger.feeds import KEY, TARGET
from stormledger.functions.numeric import log1p_clipped
from stormledger.operators import correlation, density, distributions, profiling, trends
from stormledger.operators.columns import (
    existing_columns,
    rename_columns,
    select_existing,
)
from stormledger.operators.quantiles import (
    QuantileMethod,
    approx_quantiles,
    exact_quantiles,
)
from stormledger.operators.reshape import melt, union_all
from stormledger.operators.rows import drop_null_rows, top_rows
from stormledger.plans.features import load_merged
from stormledger.plans.reports import write_reports
from stormledger.sources.scratch import materialize
from stormledger.sources.workspace import Workspace

GROUPING_COLUMNS = ("incidentType", "declarationType", "state", "region")
AMOUNT_AND_COUNT_COLUMNS = (
    *(name for name in feeds.SUMMARY_TOTAL_COLUMNS if "Amount" in name),
    *feeds.PROJECT_AMOUNT_COLUMNS,
    "numProjects",
    "numDesignatedAreas",
)
TREND_FEATURES = (
    "numDesignatedAreas",
    "numProjects",
    "totalObligatedAmountHmgp",
    "totalAmountIhpApproved",
    "federalShareObligated",
    "totalObligated",
)

# Substring replacements that shorten column names for chart axis labels.
ABBREVIATIONS = {"total": "", "Amount": "Amt"}

TARGET_BINS = 60
FEATURE_BINS = 50


def preview_rows(merged: DataFrame, k: int = 5) -> DataFrame:
    """Return the first `k` disasters by declaration date."""
    return profiling.preview_rows(merged, [F.asc_nulls_last("declarationDate"), KEY], k)


def top_values(merged: DataFrame, k: int = 20) -> DataFrame:
    """Return the `k` most frequent values of each categorical column."""
    return profiling.get_top_values(
        merged, existing_columns(merged, GROUPING_COLUMNS), k
    )


def target_profile(
    merged: DataFrame, method: QuantileMethod = exact_quantiles
) -> DataFrame:
    """Summarize recovery cost, including the number of disasters with no cost."""
    return profiling.profile_column(merged, TARGET, method)


def yearly_counts(merged: DataFrame) -> DataFrame:
    """Count the disasters declared in each calendar year."""
    return (
        _with_declaration_year(merged)
        .groupBy("declaration_year")
        .agg(F.count("*").alias("n_disasters"))
    )


def target_histogram(merged: DataFrame) -> DataFrame:
    """Compute the histogram of untransformed recovery cost."""
    return distributions.histograms(merged, [(TARGET, TARGET_BINS)]).drop(
        "column_name", "n_bins"
    )


def log_histograms(merged: DataFrame) -> DataFrame:
    """Compute log-scale histograms of recovery cost and each amount and count column."""
    bins = [
        (name, FEATURE_BINS)
        for name in existing_columns(merged, AMOUNT_AND_COUNT_COLUMNS)
    ]
    return distributions.histograms(
        merged, [(TARGET, TARGET_BINS), *bins], log1p_clipped
    )


def box_stats(merged: DataFrame, method: QuantileMethod = exact_quantiles) -> DataFrame:
    """Compute box plot statistics for recovery cost."""
    return distributions.box_stats(merged, TARGET, method)


def cost_outliers(merged: DataFrame) -> DataFrame:
    """Return the disasters whose recovery cost lies outside the box plot's fences."""
    return distributions.find_outliers(merged.select(KEY, TARGET), TARGET)


def top_group_medians(
    merged: DataFrame, k: int = 20, method: QuantileMethod = exact_quantiles
) -> DataFrame:
    """Return the top `k` values of each categorical column by median recovery cost."""
    top_groups = profiling.get_top_groups_by_median(
        merged, existing_columns(merged, GROUPING_COLUMNS), TARGET, k, method
    )
    return top_groups.withColumnRenamed("median", "median_cost")


def approx_group_medians(merged: DataFrame) -> DataFrame:
    """Compute the approximate median cost for each category value and each declaration year."""
    with_year = merged.withColumn("declaration_year", F.year("declarationDate"))
    group_cols = existing_columns(with_year, (*GROUPING_COLUMNS, "declaration_year"))
    medians = profiling.compute_group_medians(
        with_year, group_cols, TARGET, approx_quantiles
    )
    return medians.withColumnRenamed("median", "median_cost")


def loglog_trend(merged: DataFrame) -> DataFrame:
    """Fit a least-squares log-log trend of recovery cost on each of the `TREND_FEATURES`."""
    return trends.loglog_trend(merged, existing_columns(merged, TREND_FEATURES), TARGET)


def robust_loglog_trend(merged: DataFrame) -> DataFrame:
    """Fit the `loglog_trend` lines with a method robust to zero-filled and extreme costs."""
    return trends.fit_robust_loglog_trend(
        merged, existing_columns(merged, TREND_FEATURES), TARGET
    )


def build_scatter_grid(merged: DataFrame) -> DataFrame:
    """Compute 2D bin counts of recovery cost against each of the `TREND_FEATURES`."""
    return trends.compute_scatter_grid(
        merged, existing_columns(merged, TREND_FEATURES), TARGET
    )


def yearly_cost_trend(
    merged: DataFrame, method: QuantileMethod = exact_quantiles
) -> DataFrame:
    """Compute the median cost, total cost and disaster count per declaration year."""
    agg_exprs = [
        F.sum(TARGET).alias("total_cost"),
        F.count(TARGET).alias("n_disasters"),
    ]
    return method(
        _with_declaration_year(merged),
        ["declaration_year"],
        TARGET,
        {"median_cost": 0.5},
        agg_exprs,
    )


def top_target_correlations(merged: DataFrame, k: int = 15) -> DataFrame:
    """Return the `k` columns most strongly correlated with log recovery cost."""
    return correlation.top_target_correlations(merged, TARGET, k)


def pivot_median(
    merged: DataFrame, k: int = 15, method: QuantileMethod = exact_quantiles
) -> DataFrame:
    """Pivot median cost by incident type and hazard mitigation flag.

    Returns the top `k` incident types by median cost with hazard mitigation declared.
    """
    medians = profiling.pivot_median(
        merged, "incidentType", "hmProgramDeclared", TARGET, method
    )
    medians = medians.toDF("incidentType", "hm_not_declared", "hm_declared")
    return top_rows(medians, [F.desc_nulls_last("hm_declared"), "incidentType"], k)


def select_pair_plot_columns(
    merged: DataFrame, ranking: DataFrame | None = None, k: int = 4
) -> DataFrame:
    """Select cost and its `k` most correlated features, log-transformed, with abbreviated names.

    Rows with a null in any of these columns are dropped. The first column is named `_key`, since
    the disaster number itself can be one of the features. Pass a precomputed
    `top_target_correlations` result as `ranking` to reuse it.
    """
    top_features = (
        _get_top_correlated_features(merged, ranking, k).orderBy("position").collect()
    )
    columns = [*(row.column_name for row in top_features), TARGET]
    non_null_df = drop_null_rows(merged, columns).withColumn("_key", F.col(KEY))
    log_scaled = non_null_df.withColumns(
        {name: log1p_clipped(name) for name in columns}
    )
    return rename_columns(
        select_existing(log_scaled, ["_key", *columns]), ABBREVIATIONS
    )


def pair_table(merged: DataFrame, ranking: DataFrame | None = None) -> DataFrame:
    """Unpivot `select_pair_plot_columns` so that the schema does not depend on the data."""
    wide = select_pair_plot_columns(merged, ranking)
    return melt(wide, wide.columns[1:], keep=["_key"]).toDF(
        KEY, "column_name", "log_value"
    )


def build_pair_grid(merged: DataFrame, ranking: DataFrame | None = None) -> DataFrame:
    """Compute 2D bin counts for each pair of columns from `select_pair_plot_columns`."""
    return trends.compute_pair_grid(
        select_pair_plot_columns(merged, ranking).drop("_key")
    )


def kde_grid(merged: DataFrame, ranking: DataFrame | None = None) -> DataFrame:
    """Compute a kernel density estimate for each `column_name` in `pair_table`."""
    return density.kernel_density(
        pair_table(merged, ranking), ["column_name"], "log_value"
    )


def feature_signals(merged: DataFrame, ranking: DataFrame | None = None) -> DataFrame:
    """Flag the features with high skew, nulls, low variance or the strongest cost correlation."""
    high_skew_sql = f"'high_skew', if(abs(skew) > {profiling.HIGH_SKEW}, skew, NULL)"
    low_variance_sql = f"'low_variance', if(std < {profiling.LOW_STD}, std, NULL)"
    distribution_signals = profiling.compute_std_and_skew(merged).selectExpr(
        "column_name",
        f"stack(2, {high_skew_sql}, {low_variance_sql}) AS (signal, score)",
    )
    null_counts = profiling.null_counts(merged).where("n_null > 0")
    signals = [
        null_counts.selectExpr(
            "'missing' AS signal", "column_name", "double(n_null) AS score"
        ),
        distribution_signals.where("score IS NOT NULL"),
        _get_top_correlated_features(merged, ranking, 10).selectExpr(
            "'target_correlation' AS signal", "column_name", "abs_r AS score"
        ),
    ]
    return union_all(signals)


def run_exploration(spark: SparkSession, workspace: Workspace) -> DataFrame:
    """Overwrite one report per analysis of the saved merged table and return their sizes."""
    merged = load_merged(spark, workspace)
    ranking = materialize(top_target_correlations(merged))
    analyses: dict[str, Callable[[DataFrame], DataFrame]] = {
        "kde_grid": partial(kde_grid, ranking=ranking),
        "pair_table": partial(pair_table, ranking=ranking),
        "feature_signals": partial(feature_signals, ranking=ranking),
        "top_target_correlations": lambda _: ranking,
        "log_corr_matrix": correlation.log_corr_matrix,
        "describe_numeric": profiling.describe_numeric,
        "describe_dates": profiling.describe_dates,
        "describe_categories": profiling.describe_categories,
        "table_shape": profiling.table_shape,
        "null_counts": profiling.null_counts,
        "preview_rows": preview_rows,
        "top_values": top_values,
        "target_profile": target_profile,
        "target_histogram": target_histogram,
        "log_histograms": log_histograms,
        "box_stats": box_stats,
        "cost_outliers": cost_outliers,
        "top_group_medians": top_group_medians,
        "pivot_median": pivot_median,
        "loglog_trend": loglog_trend,
        "yearly_counts": yearly_counts,
        "yearly_cost_trend": yearly_cost_trend,
    }
    reports = {name: partial(analysis, merged) for name, analysis in analyses.items()}
    return write_reports(spark, reports, workspace, "exploration_index")


def _with_declaration_year(merged: DataFrame) -> DataFrame:
    dated_df = merged.where("declarationDate IS NOT NULL")
    return dated_df.withColumn("declaration_year", F.year("declarationDate"))


def _get_top_correlated_features(
    merged: DataFrame, ranking: DataFrame | None, k: int
) -> DataFrame:
    if ranking is None:
        return top_target_correlations(merged, k)
    return ranking.where(f"position <= {k:d}")
