"""Exact, linearly interpolated quantiles for groups of any size.

Spark's `percentile` holds all distinct values of a group in one task's memory. This module only
sorts a group in a single task once its row count is known to be small. Large groups are never
shuffled. Their values are counted in histogram buckets, and the buckets that contain a target rank
are split repeatedly until they are small. That usually takes two scans, and never more than six.

Both strategies produce ranked values with these intermediate columns:

    _value   the numeric value
    _weight  the number of ranks the value occupies; 0 for null
    _below   the number of preceding ranks in the group
    _n       the total number of ranks in the group
"""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from stormledger.functions.names import column
from stormledger.operators.joins import join_lookup
from stormledger.operators.reshape import as_number, melt
from stormledger.settings import MAX_GROUP_ROWS
from stormledger.sources.scratch import Measured, materialize, stage

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# `exact_quantiles` or `approx_quantiles`. Operators never switch between them automatically.
QuantileMethod = Callable[..., DataFrame]

# Initial bucketing needs no data statistics: each bucket has a relative width of 0.25%, which suits
# heavy-tailed distributions. The logarithm of any positive double lies between -745 and 710.
_LOG_BUCKET = "if(_value = 0, 0, signum(_value) * floor((ln(abs(_value)) + 750) * 400))"

# Each subsequent split resolves 12 more of a double's 52 mantissa bits.
_LINEAR_BUCKET = "floor((_value - _low) / (_high - _low) * 4096)"


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    aggregates: Sequence[Column] = (),
    weight: str | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Return one row per group: the `by` columns, the named quantiles of `value`, and `aggregates`.

    Quantile p is at position p * (n - 1) of the n sorted non-null values, or null if there are
    none. Null is a valid group key. `weight` names a column of positive integer frequency weights.
    `df` is scanned more than once, so it should be cheap to read. If an upper bound on the group
    size is known, pass it as `max_rows` to save a scan.
    """
    return _compute_quantiles(df, by, value, quantiles, aggregates, weight, max_rows)


def approx_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    aggregates: Sequence[Column] = (),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Approximate `exact_quantiles` to within `rank_error` * n ranks, using fewer scans.

    Buckets that span at most that many ranks are not split further.
    """
    return _compute_quantiles(
        df, by, value, quantiles, aggregates, rank_error=rank_error
    )


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    method: QuantileMethod = exact_quantiles,
) -> dict[str, dict[str, float | None]]:
    """Compute the named quantiles of each column and collect them into a dict keyed by column."""
    result = {name: dict.fromkeys(quantiles) for name in columns}
    if columns:
        for row in method(
            melt(df, columns), ["column_name"], "value", quantiles
        ).collect():
            result[row.column_name] = {label: row[label] for label in quantiles}
    return result


def _compute_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    aggregates: Sequence[Column],
    weight: str | None = None,
    max_rows: int | None = None,
    rank_error: float = 0.0,
) -> DataFrame:
    _validate_quantile_args(by, quantiles)
    row_limit = MAX_GROUP_ROWS.get(df.sparkSession)
    keys = [column(name) for name in by]
    weighted_df = df.withColumn("_value", as_number(value)).withColumn(
        "_weight",
        F.when(F.isnull("_value"), 0).otherwise(column(weight) if weight else 1),
    )
    quantile_exprs = [_interpolate(p).alias(name) for name, p in quantiles.items()]

    def compute_by_sorting(small_df: DataFrame) -> DataFrame:
        return (
            _with_ranks(small_df, by, "_value")
            .groupBy(*keys)
            .agg(*quantile_exprs, *aggregates)
        )

    if max_rows is not None and max_rows <= row_limit:
        return compute_by_sorting(weighted_df)

    group_stats = Observation()
    large_groups = stage(
        df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"), *aggregates)
        .observe(group_stats, F.min("_rows").alias("smallest"))
        .where(F.col("_rows") > row_limit)
        .drop("_rows")
    )
    if large_groups.n_rows == 0:
        return compute_by_sorting(weighted_df)

    def compute_by_histogram(large_df: DataFrame) -> DataFrame:
        ranked = _find_values_at_ranks(
            large_df, by, quantiles.values(), row_limit, rank_error
        )
        return join_lookup(
            ranked.groupBy(*keys).agg(*quantile_exprs),
            large_groups,
            by,
            match_nulls=True,
        )

    if group_stats.get["smallest"] > row_limit:
        return compute_by_histogram(weighted_df)
    large_df = join_lookup(
        weighted_df, large_groups.select(*by), by, "semi", match_nulls=True
    )
    small_df = join_lookup(
        weighted_df, large_groups.select(*by), by, "anti", match_nulls=True
    )
    large_values = materialize(large_df.select(*keys, "_value", "_weight"))
    return compute_by_sorting(small_df).unionByName(compute_by_histogram(large_values))


def _validate_quantile_args(by: Sequence[str], quantiles: Mapping[str, float]) -> None:
    if not by:
        raise ValueError(
            "Name a column to group by, or use column_quantiles for whole columns."
        )
    for name, p in quantiles.items():
        if not 0 <= p <= 1:
            raise ValueError(f"Quantile '{name}' must lie between 0 and 1, not at {p}.")


def _quantile_position(p: float) -> Column:
    return (F.col("_n") - 1) * float(p)


def _contains_rank(rank: Column) -> Column:
    return rank.between(F.col("_below"), F.expr("_below + _weight - 1"))


def _interpolate(p: float) -> Column:
    """Build an aggregate expression that interpolates quantile `p` from a group's ranked values."""
    position = _quantile_position(p)
    value = F.col("_value")
    lower = F.max(F.when(_contains_rank(F.floor(position)), value))
    upper = F.max(F.when(_contains_rank(F.ceil(position)), value))
    fraction = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def _with_ranks(df: DataFrame, by: Sequence[str], order_by: str) -> DataFrame:
    """Add `_below` and `_n`. Each group is sorted in a single task, so all groups must be small."""
    total_weight = _cumulative_weight(by, order_by, Window.unboundedFollowing)
    return df.withColumns(
        {"_below": _preceding_weight(by, order_by), "_n": total_weight}
    )


def _preceding_weight(by: Sequence[str], order_by: str) -> Column:
    return _cumulative_weight(by, order_by, Window.currentRow) - F.col("_weight")


def _cumulative_weight(by: Sequence[str], order_by: str, frame_end: int) -> Column:
    window = Window.partitionBy(*map(column, by)).orderBy(order_by)
    return F.sum("_weight").over(
        window.rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _find_values_at_ranks(
    df: DataFrame,
    by: Sequence[str],
    probabilities: Iterable[float],
    row_limit: int,
    rank_error: float,
) -> DataFrame:
    """Refine buckets iteratively to find and rank only the values needed for the quantiles."""
    ranks = [
        round_fn(_quantile_position(p))
        for p in probabilities
        for round_fn in (F.floor, F.ceil)
    ]
    # An all-null group has no ranks but must still produce a row.
    is_needed = reduce(operator.or_, map(_contains_rank, ranks), F.col("_n") == 0)
    is_resolved = F.expr("_low <=> _high") | (
        F.col("_weight") <= F.col("_n") * rank_error
    )

    coarse = _count_buckets(df, by, F.expr(_LOG_BUCKET))
    buckets = stage(_with_ranks(coarse, by, "_low").where(is_needed))
    while not buckets.frame.where(~is_resolved).isEmpty():
        refined = _split_buckets(df, buckets.where(~is_resolved), by, row_limit)
        buckets = stage(
            refined.where(is_needed).unionByName(buckets.frame.where(is_resolved))
        )
    return buckets.frame.withColumnRenamed("_low", "_value")


def _count_buckets(df: DataFrame, by: Sequence[str], bucket: Column) -> DataFrame:
    """Compute the value range (`_low`, `_high`), `_rows` and `_weight` per group and bucket."""
    return (
        df.groupBy(*map(column, by), bucket.alias("_bucket"))
        .agg(
            F.min("_value").alias("_low"),
            F.max("_value").alias("_high"),
            F.count("*").alias("_rows"),
            F.sum("_weight").alias("_weight"),
        )
        .drop("_bucket")
    )


def _split_buckets(
    df: DataFrame, buckets: Measured, by: Sequence[str], row_limit: int
) -> DataFrame:
    """Split ranked buckets above `row_limit` into sub-buckets, and the rest into distinct values."""
    ranges = buckets.select(*by, "_low", "_high", "_rows", "_below", "_n")
    in_bucket = F.col("_value").between(F.col("_low"), F.col("_high"))
    matched_df = join_lookup(df, ranges, by, "inner", in_bucket, match_nulls=True)

    bucket_expr = F.when(F.col("_rows") > row_limit, F.expr(_LINEAR_BUCKET)).otherwise(
        F.col("_value")
    )
    parent_keys = [*by, "_below", "_n"]
    sub_buckets = _count_buckets(matched_df, parent_keys, bucket_expr)
    return sub_buckets.withColumn(
        "_below", F.col("_below") + _preceding_weight(parent_keys, "_low")
    )
