"""Measure distribution drift between baseline and recent rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions.text import normalize_category
from stormledger.operators.joins import join_lookup
from stormledger.operators.quantiles import column_quantiles
from stormledger.operators.reshape import melt, union_all
from stormledger.sources.scratch import create_local_table

OCTILES = {f"octile_{k}": k / 8 for k in range(1, 8)}

# Added to every bin count so that the PSI stays finite when a bin is empty in one period.
_SMOOTHING = 0.5


def population_stability(
    df: DataFrame,
    is_recent: Column,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Compute each column's population stability index `psi` between recent and baseline rows.

    A PSI below 0.1 is commonly considered stable, and above 0.25 indicates drift. Categorical
    columns are binned by normalised value and numeric columns by the baseline octiles, with a
    separate bin for nulls. `psi` is null if either period has no rows. Rows where `is_recent` is
    false form the baseline, and rows where it is null are excluded.
    """
    flagged_df = df.withColumn("_recent", is_recent).where("_recent IS NOT NULL")
    categories_df = melt(
        flagged_df, categorical_cols, normalize_category, keep=["_recent"]
    )
    bin_counts = [
        _count_bins_by_period(categories_df, "value"),
        _count_bins_by_period(_assign_octile_bins(flagged_df, numeric_cols), "bin"),
    ]

    baseline_count = F.col("n_earlier") + _SMOOTHING
    recent_count = F.col("n_recent") + _SMOOTHING

    def mean_log_ratio(weight: Column) -> Column:
        return F.sum(weight * F.log(recent_count / baseline_count)) / F.sum(weight)

    # The standard PSI sum over bin proportions, rearranged to avoid joining totals onto each bin.
    psi = mean_log_ratio(recent_count) - mean_log_ratio(baseline_count)
    has_both_periods = (F.sum("n_earlier") > 0) & (F.sum("n_recent") > 0)
    return (
        union_all(bin_counts)
        .groupBy("column_name")
        .agg(F.count("*").alias("n_bins"), F.when(has_both_periods, psi).alias("psi"))
    )


def _assign_octile_bins(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Unpivot the columns and set `bin` to the number of baseline octiles below each value."""
    octiles = column_quantiles(df.where("NOT _recent"), names, OCTILES)
    bin_edges = create_local_table(
        df.sparkSession,
        [(name, *quantiles.values()) for name, quantiles in octiles.items()],
        ", ".join(["column_name string", *(f"{edge} double" for edge in OCTILES)]),
    )
    bin_index = sum(F.expr(f"if(value > {edge}, 1, 0)") for edge in OCTILES)
    values_df = join_lookup(
        melt(df, names, keep=["_recent"]), bin_edges, ["column_name"]
    )
    return values_df.withColumn("bin", F.when(F.isnotnull("value"), bin_index))


def _count_bins_by_period(binned_df: DataFrame, bin_col: str) -> DataFrame:
    period_counts = [
        F.expr("count_if(NOT _recent) AS n_earlier"),
        F.expr("count_if(_recent) AS n_recent"),
    ]
    return binned_df.groupBy("column_name", bin_col).agg(*period_counts).drop(bin_col)
