"""Single-scan estimates for high-cardinality columns that are too expensive to shuffle.

Each task builds a fixed-size sketch. Sketches are merged in two levels, so no single task has to
read a sketch from every upstream task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions.names import quoted, sql_text
from stormledger.operators.reshape import add_placeholder_rows

_MERGE_SHARDS = 256

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14

# A frequent-items sketch tracking m values has a count error below this factor times n / m.
_FREQUENCY_ERROR = 4


def approx_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count `n` and approximate distinct count."""
    # Hash the values first, because the sketch supports few types and ignores empty strings.
    hashes = df.selectExpr(
        *(
            f"if({name} IS NULL, NULL, xxhash64({name})) AS {name}"
            for name in map(quoted, columns)
        )
    )
    sketches = _sketch_columns(
        hashes, columns, lambda h: f"hll_sketch_agg({h}, {_HLL_PRECISION})"
    )
    return (
        add_placeholder_rows(sketches, columns)
        .groupBy("column_name")
        .agg(
            F.expr("coalesce(sum(n), 0) AS n"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS estimate"),
        )
        .selectExpr("column_name", "n", "least(estimate, n) AS n_distinct")
    )


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Return each column's frequent values as strings, with `n_estimate` and the exact `n_total`.

    `support` is a fraction of the column's non-null values. Values at or above it are always
    reported, and those below half of it never are. The count error is under `support` * total / 4.
    """
    max_error = support / 4
    max_tracked = round(_FREQUENCY_ERROR / max_error)
    # At most 2 / support values can qualify. Add one for null, which the sketch also counts.
    max_reported = round(2 / support) + 1
    sketches = _sketch_columns(
        df,
        columns,
        lambda value: f"approx_top_k_accumulate(string({value}), {max_tracked})",
    )
    return (
        sketches.groupBy("column_name")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            F.expr("sum(n) AS n_total"),
        )
        .selectExpr(
            "column_name",
            f"inline(approx_top_k_estimate(sketch, {max_reported})) AS (category, n_estimate)",
            "n_total",
        )
        .where(
            f"category IS NOT NULL AND n_estimate >= {support - max_error!r}D * n_total"
        )
    )


def _sketch_columns(
    df: DataFrame, columns: Sequence[str], sketch_fn: Callable[[str], str]
) -> DataFrame:
    """Return `column_name`, `n` and `sketch` for each column and shard of input partitions."""
    aggregates = [
        F.expr(
            f"named_struct('n', count({value}), 'sketch', {sketch_fn(value)}) AS _{index}"
        )
        for index, value in enumerate(map(quoted, columns))
    ]
    stack_args = ", ".join(
        f"{sql_text(name)}, _{i}.n, _{i}.sketch" for i, name in enumerate(columns)
    )
    return (
        df.groupBy(F.expr(f"spark_partition_id() % {_MERGE_SHARDS} AS shard"))
        .agg(*aggregates)
        .selectExpr(f"stack({len(columns)}, {stack_args}) AS (column_name, n, sketch)")
    )
