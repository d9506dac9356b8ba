"""Column-level data profiling. Ties are always broken by name, in code-point order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, TimestampNTZType

from stormledger.functions.aggregates import sample_skewness, sample_std
from stormledger.functions.dates import epoch_seconds
from stormledger.functions.names import column, quoted, sql_text
from stormledger.operators.columns import columns_of_type, numeric_columns
from stormledger.operators.quantiles import (
    MEDIAN,
    QUARTILES,
    QuantileMethod,
    exact_quantiles,
)
from stormledger.operators.reshape import as_text, melt, union_all, add_placeholder_rows
from stormledger.operators.rows import drop_null_rows, top_rows, top_rows_per_group

# Skewness above HIGH_SKEW calls for a log transform; a std below LOW_STD counts as low variance.
HIGH_SKEW = 1.0
LOW_STD = 1.0

_NUMERIC_SUMMARY = ("n", "mean", "std", "min_value", "q1", "median", "q3", "max_value")


def table_shape(df: DataFrame) -> DataFrame:
    """Return one row per column with its name, position, type and the total row count."""
    stack_args = ", ".join(
        f"{sql_text(name)}, {position}, {sql_text(data_type)}"
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return df.agg(F.count("*").alias("n_rows")).selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (column_name, position, data_type)",
        "n_rows",
    )


def preview_rows(
    df: DataFrame, order_by: Sequence[Column | str], k: int = 5
) -> DataFrame:
    """Return the first `k` rows by `order_by`, since a DataFrame has no inherent row order."""
    return top_rows(df, order_by, k).selectExpr("position", *map(quoted, df.columns))


def null_counts(df: DataFrame) -> DataFrame:
    """Return `n_null` per column, plus a `report_rank` (most nulls first) for those with nulls."""
    counts_df = df.agg(
        *(F.expr(f"count(*) - count({c}) AS {c}") for c in map(quoted, df.columns))
    )
    rank = F.row_number().over(Window.orderBy(F.desc("n_null"), "column_name"))
    return (
        melt(counts_df, df.columns, column)
        .withColumnRenamed("value", "n_null")
        .withColumn("report_rank", F.when(F.col("n_null") > 0, rank))
    )


def describe_numeric(
    df: DataFrame, method: QuantileMethod = exact_quantiles
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and quartiles per numeric column."""
    names = numeric_columns(df)
    values_df = add_placeholder_rows(melt(df, names), names)
    return describe_groups(values_df, ["column_name"], "value", method)


def describe_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    name: str,
    method: QuantileMethod = exact_quantiles,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute one column's `describe_numeric` statistics per group, listing `aggregates` first."""
    value = column(name)
    summary_aggs = [
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        sample_std(name).alias("std"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]
    stats_df = method(df, group_cols, name, QUARTILES, [*summary_aggs, *aggregates])
    leading_cols = [
        quoted(name) for name in stats_df.columns if name not in _NUMERIC_SUMMARY
    ]
    return stats_df.selectExpr(*leading_cols, *_NUMERIC_SUMMARY)


def profile_column(
    df: DataFrame, name: str, method: QuantileMethod = exact_quantiles
) -> DataFrame:
    """Return one row with a numeric column's row, null and zero counts and summary statistics."""
    values_df = add_placeholder_rows(
        melt(df, [name]).withColumn("is_row", F.lit(True)), [name]
    )
    count_aggs = [
        F.expr("count(is_row) AS n_rows"),
        F.expr("count(is_row) - count(value) AS n_null"),
        F.expr("count_if(value = 0) AS n_zero"),
    ]
    return describe_groups(
        values_df, ["column_name"], "value", method, count_aggs
    ).drop("column_name")


def describe_categories(df: DataFrame) -> DataFrame:
    """Compute the count, exact distinct count and mode of each string and boolean column."""
    names = columns_of_type(df, StringType, BooleanType)
    return (
        add_placeholder_rows(value_counts(df, names), names)
        .groupBy("column_name")
        .agg(
            F.expr("coalesce(sum(n), 0) AS n"),
            F.expr("count(category) AS n_distinct"),
            F.expr(
                "min_by(category, if(n IS NULL, NULL, struct(-n, category))) AS top_value"
            ),
            F.expr("max(n) AS top_count"),
        )
    )


def describe_dates(
    df: DataFrame, method: QuantileMethod = exact_quantiles
) -> DataFrame:
    """Compute each timestamp column's count and range, plus mean and quartiles in epoch seconds."""
    names = columns_of_type(df, TimestampNTZType)
    timestamps_df = melt(df, names, lambda name: column(name).cast("timestamp_ntz"))
    values_df = add_placeholder_rows(timestamps_df, names).withColumn(
        "seconds", epoch_seconds("value")
    )
    summary_aggs = {
        "n": F.count("value"),
        "earliest": F.min("value"),
        "latest": F.max("value"),
        "mean_epoch": F.avg("seconds"),
    }
    quartiles = {f"{label}_epoch": p for label, p in QUARTILES.items()}
    aggregates = [aggregate.alias(label) for label, aggregate in summary_aggs.items()]
    stats_df = method(values_df, ["column_name"], "seconds", quartiles, aggregates)
    return stats_df.select("column_name", *summary_aggs, *quartiles)


def describe_all(df: DataFrame, method: QuantileMethod = exact_quantiles) -> DataFrame:
    """Union the numeric, categorical and timestamp summaries. Inapplicable statistics are null."""
    summaries = [
        describe_numeric(df, method),
        describe_categories(df),
        describe_dates(df, method),
    ]
    return union_all(summaries)


def value_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the count `n` of each non-null value per column, with values cast to strings."""
    categories_df = melt_categories(df, names)
    return categories_df.groupBy("column_name", "category").agg(F.count("*").alias("n"))


def get_top_values(df: DataFrame, names: Sequence[str], k: int) -> DataFrame:
    """Return the `k` most frequent values of each column."""
    top_df = top_rows_per_group(
        value_counts(df, names), ["column_name"], [F.desc("n"), "category"], k
    )
    return top_df.select("column_name", "position", "category", "n")


def compute_group_medians(
    df: DataFrame,
    names: Sequence[str],
    target: str,
    method: QuantileMethod = exact_quantiles,
) -> DataFrame:
    """Compute the row count `n` and the `median` of `target` for every category of each column."""
    group_cols = ["column_name", "category"]
    categories_df = melt_categories(df, names, keep=[target])
    return method(
        categories_df, group_cols, target, MEDIAN, [F.count("*").alias("n")]
    ).select(*group_cols, "n", "median")


def get_top_groups_by_median(
    df: DataFrame,
    names: Sequence[str],
    target: str,
    k: int,
    method: QuantileMethod = exact_quantiles,
) -> DataFrame:
    """Return the `k` categories with the highest median `target` for each column."""
    medians_df = compute_group_medians(df, names, target, method)
    top_df = top_rows_per_group(
        medians_df, ["column_name"], [F.desc("median"), "category"], k
    )
    return top_df.select("column_name", "position", "category", "median")


def pivot_median(
    df: DataFrame,
    name: str,
    flag: str,
    target: str,
    method: QuantileMethod = exact_quantiles,
) -> DataFrame:
    """Compute the median `target` per category, pivoted on `flag` into `when_false`/`when_true`."""
    medians_df = method(drop_null_rows(df, [name, flag]), [name, flag], target, MEDIAN)
    return medians_df.groupBy(column(name)).agg(
        F.max(F.when(~column(flag), F.col("median"))).alias("when_false"),
        F.max(F.when(column(flag), F.col("median"))).alias("when_true"),
    )


def compute_std_and_skew(df: DataFrame) -> DataFrame:
    """Compute the sample standard deviation `std` and adjusted sample `skew` per numeric column."""
    return (
        melt(df, numeric_columns(df))
        .groupBy("column_name")
        .agg(sample_std("value").alias("std"), sample_skewness("value").alias("skew"))
    )


def high_skew(df: DataFrame, threshold: float = HIGH_SKEW) -> DataFrame:
    """Find numeric columns with absolute skewness above `threshold`, ranked by signed skewness."""
    position = F.row_number().over(Window.orderBy(F.desc("skew"), "column_name"))
    skewed_df = compute_std_and_skew(df).where(F.abs("skew") > threshold)
    return skewed_df.select("column_name", "skew", position.alias("position"))


def low_variance(df: DataFrame, threshold: float = LOW_STD) -> DataFrame:
    """Find numeric columns with a standard deviation below `threshold`."""
    return (
        compute_std_and_skew(df)
        .where(F.col("std") < threshold)
        .select("column_name", "std")
    )


def melt_categories(
    df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the named columns into a string `category` column, dropping null values."""
    melted_df = melt(df, names, as_text, keep)
    return melted_df.where("value IS NOT NULL").withColumnRenamed("value", "category")
