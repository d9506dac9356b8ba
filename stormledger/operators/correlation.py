"""Pearson correlations on log-transformed values, so that a few large amounts cannot dominate.

Nulls are handled by pairwise deletion. MLlib's `Correlation` requires complete rows, and Spark's
`corr` fails on a constant column, so neither is used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions.aggregates import varies
from stormledger.functions.names import sql_list
from stormledger.functions.numeric import log1p_clipped
from stormledger.operators.columns import numeric_columns
from stormledger.operators.reshape import melt, add_placeholder_rows
from stormledger.operators.rows import top_rows


def log_corr_matrix(df: DataFrame) -> DataFrame:
    """Compute the count `n` and correlation `r` for each pair of numeric columns in a single scan.

    In each pair, `column_a` is the column that comes later in the schema.
    """
    names = numeric_columns(df)
    log_df = df.select(
        F.array(*map(log1p_clipped, names)).cast("array<double>").alias("logs")
    )
    # An all-null row makes every pair appear, even for empty input, without affecting the counts.
    placeholder_df = df.sparkSession.range(0, 1, 1, 1).selectExpr(
        f"array_repeat(double(NULL), {len(names)}) AS logs"
    )
    pairs_df = (
        log_df.unionByName(placeholder_df)
        .selectExpr("logs", "posexplode(logs) AS (a, x)")
        .selectExpr("a", "x", "posexplode(slice(logs, 1, a)) AS (b, y)")
    )
    names_sql = f"cast(array({sql_list(names)}) AS array<string>)"
    return _correlate(pairs_df, "a", "b").selectExpr(
        f"{names_sql}[a] AS column_a", f"{names_sql}[b] AS column_b", "n", "r"
    )


def top_target_correlations(df: DataFrame, target: str, k: int) -> DataFrame:
    """Return the `k` numeric columns with the highest absolute correlation with `target`."""
    names = [name for name in numeric_columns(df) if name != target]
    pairs_df = melt(
        df.withColumn("_y", log1p_clipped(target)), names, log1p_clipped, keep=["_y"]
    )
    pairs_df = add_placeholder_rows(pairs_df, names).withColumnsRenamed(
        {"value": "x", "_y": "y"}
    )
    abs_corr_df = _correlate(pairs_df, "column_name").selectExpr(
        "column_name", "abs(r) AS abs_r"
    )
    return top_rows(abs_corr_df, [F.desc_nulls_last("abs_r"), "column_name"], k)


def _correlate(pairs_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each group's count `n` of complete (x, y) pairs and correlation `r`, if defined."""
    masked_df = pairs_df.selectExpr(
        *group_cols, "if(y IS NULL, NULL, x) AS x", "if(x IS NULL, NULL, y) AS y"
    )
    r = F.expr("try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))")
    return masked_df.groupBy(*group_cols).agg(
        F.count("x").alias("n"), F.when(varies("x") & varies("y"), r).alias("r")
    )
