"""Helpers for unpivoting to long format, so one aggregation can cover any number of columns."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions.names import quoted, sql_list, sql_text


def as_number(name: str) -> Column:
    """Cast the column to double, converting NaN to null."""
    return F.expr(f"nanvl(double({quoted(name)}), NULL)")


def as_text(name: str) -> Column:
    """Cast the column to string: numbers become decimal digits, booleans 'true' or 'false'."""
    return F.expr(f"string({quoted(name)})")


def melt(
    df: DataFrame,
    columns: Sequence[str],
    value_fn: Callable[[str], Column] = as_number,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Unpivot `columns` into `column_name` and `value`, retaining the `keep` columns.

    `value_fn` builds each column's value expression. All expressions must have the same type.
    """
    id_columns = [quoted(name) for name in keep]
    if not columns:
        return melt(
            df.limit(0).withColumn("_none", F.lit(None)), ["_none"], value_fn, keep
        )
    aliases = {f"_melted_{index}": name for index, name in enumerate(columns)}
    stack_args = ", ".join(
        f"{sql_text(name)}, {alias}" for alias, name in aliases.items()
    )
    return df.withColumns(
        {alias: value_fn(name) for alias, name in aliases.items()}
    ).selectExpr(
        *id_columns, f"stack({len(aliases)}, {stack_args}) AS (column_name, value)"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def add_placeholder_rows(long_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an all-null row per `column_name`, so that even an empty table reports every column."""
    placeholders = long_df.sparkSession.range(0, 1, 1, 1).selectExpr(
        f"explode(cast(array({sql_list(columns)}) AS array<string>)) AS column_name"
    )
    return long_df.unionByName(placeholders, allowMissingColumns=True)


def column_position(columns: Sequence[str]) -> Column:
    """Return the 1-based position of `column_name` in `columns`."""
    array_sql = f"cast(array({sql_list(columns)}) AS array<string>)"
    return F.expr(f"int(array_position({array_sql}, column_name))")
