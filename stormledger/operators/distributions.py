"""Compute histograms, box plot statistics and outliers."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.operators.joins import join_lookup
from stormledger.operators.quantiles import (
    QUARTILES,
    QuantileMethod,
    column_quantiles,
    exact_quantiles,
)
from stormledger.operators.reshape import as_number, melt
from stormledger.sources.scratch import create_local_table, stage

# Tukey's fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5
_LOWER_FENCE = f"(_q1 - {IQR_MULTIPLIER}D * (_q3 - _q1))"
_UPPER_FENCE = f"(_q3 + {IQR_MULTIPLIER}D * (_q3 - _q1))"


def histograms(
    df: DataFrame,
    bin_specs: Sequence[tuple[str, int]],
    transform: Callable[[str], Column] = as_number,
) -> DataFrame:
    """Compute equal-width histograms for all (column, number of bins) pairs in two scans.

    Returns one row per bin, including empty bins. Each bin includes its lower edge, and the last
    also includes its upper edge. A constant column's bins span its value plus or minus 0.5.
    `transform` maps a column name to the expression to bin.
    """
    names = list(dict.fromkeys(name for name, _ in bin_specs))
    values_df = melt(df, names, transform).where("value IS NOT NULL")
    min_max_rows = (
        values_df.groupBy("column_name").agg(F.min("value"), F.max("value")).collect()
    )
    ranges = {
        name: (low, high) if low < high else (low - 0.5, high + 0.5)
        for name, low, high in min_max_rows
    }
    bin_params = create_local_table(
        df.sparkSession,
        [
            (name, n_bins, *ranges[name])
            for name, n_bins in dict.fromkeys(bin_specs)
            if name in ranges
        ],
        "column_name string, n_bins int, low double, high double",
    )
    bin_index_sql = (
        "least(int(try_divide(value - low, high - low) * n_bins), n_bins - 1)"
    )
    binned_df = join_lookup(values_df, bin_params, ["column_name"], "inner").selectExpr(
        *bin_params.frame.columns, f"{bin_index_sql} AS bin", "1L AS n"
    )
    all_bins_df = bin_params.frame.selectExpr(
        "*", "explode(sequence(0, n_bins - 1)) AS bin", "0L AS n"
    )
    return (
        binned_df.unionByName(all_bins_df)
        .groupBy(*bin_params.frame.columns, "bin")
        .agg(F.sum("n").alias("n"))
        .selectExpr(
            "column_name",
            "n_bins",
            "bin",
            "low + (high - low) / n_bins * bin AS lower_edge",
            "if(bin + 1 = n_bins, high, low + (high - low) / n_bins * (bin + 1)) AS upper_edge",
            "n",
        )
    )


def box_stats(
    df: DataFrame, name: str, method: QuantileMethod = exact_quantiles
) -> DataFrame:
    """Return one row with the quartiles, whiskers (min/max within fences) and outlier counts."""
    quartiles = column_quantiles(df, [name], QUARTILES, method)[name]
    inlier_sql = f"if(value BETWEEN {_LOWER_FENCE} AND {_UPPER_FENCE}, value, NULL)"
    return _with_quartiles(df.select(as_number(name).alias("value")), quartiles).agg(
        F.expr("count(value) AS n"),
        *(
            F.lit(value).cast("double").alias(label)
            for label, value in quartiles.items()
        ),
        F.expr(f"min({inlier_sql}) AS lower_whisker"),
        F.expr(f"max({inlier_sql}) AS upper_whisker"),
        F.expr(f"count_if(value < {_LOWER_FENCE}) AS n_low"),
        F.expr(f"count_if(value > {_UPPER_FENCE}) AS n_high"),
    )


def find_outliers(
    df: DataFrame,
    name: str,
    group_cols: Sequence[str] = (),
    tolerance: float = 0.0,
    method: QuantileMethod = exact_quantiles,
) -> DataFrame:
    """Return rows more than `tolerance` outside their group's fences, adding `side` and `fence`."""
    if group_cols:
        quartiles = stage(
            method(
                df, group_cols, name, {"_q1": QUARTILES["q1"], "_q3": QUARTILES["q3"]}
            )
        )
        with_quartiles_df = join_lookup(df, quartiles, group_cols, match_nulls=True)
    else:
        with_quartiles_df = _with_quartiles(
            df, column_quantiles(df, [name], QUARTILES, method)[name]
        )
    is_low = as_number(name) < F.expr(_LOWER_FENCE) - tolerance
    is_high = as_number(name) > F.expr(_UPPER_FENCE) + tolerance
    return (
        with_quartiles_df.where(is_low | is_high)
        .withColumn("side", F.when(is_low, "low").otherwise("high"))
        .withColumn(
            "fence", F.expr(f"if(side = 'low', {_LOWER_FENCE}, {_UPPER_FENCE})")
        )
        .drop("_q1", "_q3")
    )


def _with_quartiles(df: DataFrame, quartiles: dict[str, float | None]) -> DataFrame:
    return df.withColumns(
        {f"_{q}": F.lit(quartiles[q]).cast("double") for q in ("q1", "q3")}
    )
