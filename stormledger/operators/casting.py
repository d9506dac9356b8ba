"""Cast raw columns to their target types.

Missing columns are skipped, and columns that already have a compatible type are not round-tripped
through strings, so each function works on raw, type-inferred and cleaned DataFrames.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from stormledger.functions.names import column, quoted
from stormledger.functions.numeric import finite_or_null
from stormledger.functions.parsing import (
    FALSE_VALUES,
    TRUE_VALUES,
    infer_narrowest_type,
    parse_flag,
    parse_integer,
    parse_money,
    parse_number,
    parse_timestamp,
)
from stormledger.operators.columns import columns_of_type, existing_columns
from stormledger.operators.reshape import (
    as_text,
    melt,
    column_position,
    add_placeholder_rows,
)

ColumnParser = Callable[[str], Column]

_PARSERS = {"bigint": parse_integer, "double": parse_number, "boolean": parse_flag}


def parse_timestamps(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Convert columns to TIMESTAMP_NTZ in UTC. Unparseable values become null."""
    return _convert_columns(
        df,
        names,
        parse_timestamp,
        {TimestampNTZType: column, TimestampType: _to_utc_timestamp_ntz},
    )


def parse_booleans(
    df: DataFrame,
    names: Iterable[str],
    true_values: Sequence[str] = TRUE_VALUES,
    false_values: Sequence[str] = FALSE_VALUES,
) -> DataFrame:
    """Convert columns to booleans, ignoring case. Unrecognised values become null."""
    return _convert_columns(
        df,
        names,
        lambda name: parse_flag(name, true_values, false_values),
        {BooleanType: column},
    )


def coerce_money(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Convert monetary columns to doubles. Missing or unparseable values become 0."""
    return _convert_columns(
        df,
        names,
        parse_money,
        {NumericType: lambda name: F.zeroifnull(finite_or_null(name))},
    )


def parse_integers(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Convert columns to 64-bit integers. Non-integer values become null."""
    parsers_by_type = {
        IntegralType: lambda name: column(name).cast("bigint"),
        NumericType: _integer_or_null,
    }
    return _convert_columns(df, names, parse_integer, parsers_by_type)


def flags_to_int(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Convert flag columns to integers: 1 for true, 0 for false or unknown."""
    names = existing_columns(df, names)
    return parse_booleans(df, names).withColumns(
        {name: F.expr(f"if({quoted(name)}, 1, 0)") for name in names}
    )


def profile_types(df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each string column, in a single pass.

    Returns one row per column with `column_name`, `position`, `data_type`, `n_rows` and `n_null`.
    A column with no values is treated as missing numeric data and inferred as double.
    """
    names = columns_of_type(df, StringType)
    type_counts_df = (
        melt(df, names, column)
        .groupBy("column_name", infer_narrowest_type("value").alias("kind"))
        .agg(F.count("*").alias("n"))
    )
    data_type_sql = """
        CASE WHEN min(kind) = max(kind) THEN min(kind)
             WHEN count_if(kind IN ('boolean', 'string')) = 0 THEN 'double'
             ELSE 'string'
        END"""
    return (
        add_placeholder_rows(type_counts_df, names)
        .groupBy("column_name")
        .agg(
            column_position(df.columns).alias("position"),
            F.expr(f"{data_type_sql} AS data_type"),
            F.expr("coalesce(sum(n), 0) AS n_rows"),
            F.expr("coalesce(sum(n) FILTER (WHERE kind IS NULL), 0) AS n_null"),
        )
    )


def apply_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse string columns into the types inferred by `profile_types`."""
    return df.withColumns(
        {
            name: _PARSERS[data_type](name)
            for name, data_type in types.items()
            if data_type in _PARSERS
        }
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the type inferred from all its values. Dates remain strings."""
    return apply_types(
        df, {row.column_name: row.data_type for row in profile_types(df).collect()}
    )


def _convert_columns(
    df: DataFrame,
    names: Iterable[str],
    string_parser: ColumnParser,
    parsers_by_type: Mapping[type[DataType], ColumnParser],
) -> DataFrame:
    """Convert each column with the first parser matching its type, or else parse it as a string."""
    column_parsers = {}
    for name in existing_columns(df, names):
        data_type = df.schema[name].dataType
        matching_parsers = [
            parser
            for source_type, parser in parsers_by_type.items()
            if isinstance(data_type, source_type)
        ]
        if not matching_parsers and not isinstance(data_type, StringType):
            df = df.withColumn(name, as_text(name))
        column_parsers[name] = (
            matching_parsers[0] if matching_parsers else string_parser
        )
    conversions = {
        name: parser(name)
        for name, parser in column_parsers.items()
        if parser is not column
    }
    return df.withColumns(conversions) if conversions else df


def _to_utc_timestamp_ntz(name: str) -> Column:
    return F.expr(
        f"timestampadd(MICROSECOND, unix_micros({quoted(name)}), TIMESTAMP_NTZ '1970-01-01')"
    )


def _integer_or_null(name: str) -> Column:
    quoted_name = quoted(name)
    return F.expr(f"if({quoted_name} % 1 = 0, try_cast({quoted_name} AS bigint), NULL)")
