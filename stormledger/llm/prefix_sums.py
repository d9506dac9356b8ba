"""Distributed prefix sums over arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormledger.operators.joins import join_lookup
from stormledger.sources.scratch import materialize, stage


def with_prefix_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of `value` within each group.

    Rows are range-partitioned, so a large group spans many tasks. Each partition computes a local
    running sum, offset by the group's total from preceding partitions. `df` is read twice.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    with_values = materialize(partitioned.withColumn("_value", value))
    partition_keys = [*group_by, "_range"]
    totals = with_values.groupBy(*partition_keys).agg(F.sum("_value").alias("_value"))
    offsets = stage(
        totals.select(
            *partition_keys,
            _exclusive_running_sum(group_by, ["_range"]).alias("_start")
        )
    )
    return (
        join_lookup(with_values, offsets, partition_keys, match_nulls=True)
        .withColumn(
            output_col,
            F.col("_start") + _exclusive_running_sum(partition_keys, order_by),
        )
        .drop("_range", "_value", "_start")
    )


def _exclusive_running_sum(
    partition_by: Sequence[str], order_by: Sequence[str | Column]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum("_value").over(window), F.lit(0))
