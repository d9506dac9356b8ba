"""Fill and impute missing values."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stormledger.functions.names import column, quoted
from stormledger.operators.columns import (
    columns_of_type,
    numeric_columns,
    existing_columns,
)
from stormledger.operators.joins import join_lookup
from stormledger.operators.quantiles import (
    MEDIAN,
    QuantileMethod,
    column_quantiles,
    exact_quantiles,
)
from stormledger.operators.reshape import as_number
from stormledger.sources.scratch import stage

UNKNOWN = "UNKNOWN"


def fill_zero(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Fill nulls with 0 in the named numeric columns, skipping any that are missing."""
    return df.withColumns(
        {
            name: F.expr(f"coalesce({quoted(name)}, 0)")
            for name in existing_columns(df, names)
        }
    )


def fill_from_column(df: DataFrame, name: str, fallback: str) -> DataFrame:
    """Fill a column's nulls from the `fallback` column, if both columns exist."""
    if name not in df.columns or fallback not in df.columns:
        return df
    return df.withColumn(name, F.coalesce(column(name), column(fallback)))


def fill_unknown(df: DataFrame) -> DataFrame:
    """Fill nulls with UNKNOWN in every string column."""
    return df.fillna(
        UNKNOWN, [quoted(name) for name in columns_of_type(df, StringType)]
    )


def column_medians(
    df: DataFrame, names: Sequence[str], method: QuantileMethod = exact_quantiles
) -> dict[str, float | None]:
    """Return each column's median, or None for a column with no values."""
    quantiles_by_column = column_quantiles(df, names, MEDIAN, method)
    return {
        name: quantiles["median"] for name, quantiles in quantiles_by_column.items()
    }


def fill_numeric_nulls(
    df: DataFrame, fill_values: Mapping[str, float | None]
) -> DataFrame:
    """Fill nulls with the given values. Columns become doubles, since medians can be fractional."""
    return df.withColumns(
        {
            name: F.coalesce(as_number(name), F.lit(value))
            for name, value in fill_values.items()
        }
    )


def impute_median(df: DataFrame, method: QuantileMethod = exact_quantiles) -> DataFrame:
    """Fill each numeric column's nulls with its median. Columns without nulls keep their type."""
    names = numeric_columns(df)
    if not names:
        return df
    null_flags = df.agg(
        *(F.bool_or(F.isnull(as_number(name))) for name in names)
    ).first()
    cols_with_nulls = [
        name for name, has_nulls in zip(names, null_flags, strict=True) if has_nulls
    ]
    return fill_numeric_nulls(df, column_medians(df, cols_with_nulls, method))


def impute_group_median(
    df: DataFrame,
    group_cols: Sequence[str],
    name: str,
    method: QuantileMethod = exact_quantiles,
) -> DataFrame:
    """Fill a column's nulls with the group median and flag those rows as `imputed`."""
    # Staging also persists approximate medians, so a retried task imputes the same value.
    medians = stage(method(df, group_cols, name, {"_median": 0.5}))
    return (
        join_lookup(df, medians, group_cols, match_nulls=True)
        .withColumns(
            {
                "imputed": column(name).isNull(),
                name: F.coalesce(column(name), "_median"),
            }
        )
        .drop("_median")
    )
