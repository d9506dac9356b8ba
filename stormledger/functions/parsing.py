"""Parse dates, booleans and numbers from strings. Invalid input returns null instead of raising.

Spark's built-in casts are too lenient: they accept `2019` as a date, `yes` as a boolean and `12d`
as a number. Each function validates the string format before casting.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from stormledger.functions.names import column, quoted, sql_list, sql_text

TRUE_VALUES = ("True",)
FALSE_VALUES = ("False",)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6}+)?+"
_UTC_TIMESTAMP_PATTERN = sql_text(rf"\A *+{_DATE_PATTERN}(?:{_TIME_PATTERN}Z?+)?+ *+\z")
_OFFSET_TIMESTAMP_PATTERN = sql_text(
    rf"\A *+{_DATE_PATTERN}{_TIME_PATTERN}[+-](?:[01]\d|2[0-3]):[0-5]\d *+\z"
)
_NUMBER_PATTERN = sql_text(
    r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
)
_INTEGER_PATTERN = sql_text(r"\A *+[+-]?+\d++ *+\z")


def parse_timestamp(name: str) -> Column:
    """Parse an ISO 8601 date or datetime as UTC `timestamp_ntz`, ignoring the session time zone."""
    text = quoted(name)
    offset = f"substr(rtrim({text}), -6)"
    return F.expr(f"""
        CASE WHEN {text} RLIKE {_UTC_TIMESTAMP_PATTERN}
             THEN try_cast(replace({text}, 'Z') AS timestamp_ntz)
             WHEN {text} RLIKE {_OFFSET_TIMESTAMP_PATTERN}
             THEN try_cast(replace({text}, {offset}) AS timestamp_ntz)
                  - cast({offset} AS INTERVAL HOUR TO MINUTE)
        END""")


def parse_flag(
    name: str,
    true_words: Sequence[str] = TRUE_VALUES,
    false_words: Sequence[str] = FALSE_VALUES,
) -> Column:
    """Parse a boolean from the given words, ignoring ASCII case. Whitespace is not trimmed."""
    text = quoted(name)

    def build_pattern(words: Sequence[str]) -> str:
        return sql_text(rf"(?i)\A(?:{'|'.join(map(re.escape, words))})\z")

    return F.expr(f"""
        CASE WHEN {text} IN ({sql_list(true_words)}) THEN true
             WHEN {text} IN ({sql_list(false_words)}) THEN false
             WHEN {text} RLIKE {build_pattern(true_words)} THEN true
             WHEN {text} RLIKE {build_pattern(false_words)} THEN false
        END""")


def parse_number(name: str) -> Column:
    """Parse a number in decimal or scientific notation as a finite double."""
    return F.expr(_parse_number_sql(name))


def parse_money(name: str) -> Column:
    """Like `parse_number`, but missing or invalid amounts default to 0."""
    return F.expr(f"coalesce({_parse_number_sql(name)}, 0D)")


def parse_integer(name: str) -> Column:
    """Parse an optionally signed string of digits as a 64-bit integer; null on overflow."""
    text = quoted(name)
    return F.expr(
        f"CASE WHEN {text} RLIKE {_INTEGER_PATTERN} THEN try_cast({text} AS bigint) END"
    )


def parse_as(name: str, data_type: DataType) -> Column:
    """Convert a string column to `data_type` using the parser for that type."""
    match data_type:
        case BooleanType():
            value = parse_flag(name)
        case IntegralType():
            value = parse_integer(name)
        case DecimalType():
            value = F.when(parse_number(name).isNotNull(), column(name))
        case FractionalType():
            value = parse_number(name)
        case TimestampNTZType() | DateType():
            value = parse_timestamp(name)
        case TimestampType():
            value = F.concat(parse_timestamp(name).cast("string"), F.lit("Z"))
        case _:
            value = column(name)
    return value.try_cast(data_type)


def infer_narrowest_type(name: str) -> Column:
    """Return the first matching type of 'bigint', 'double', 'boolean', 'string'; null for null."""
    numeric_type = F.when(parse_integer(name).isNotNull(), "bigint").when(
        parse_number(name).isNotNull(), "double"
    )
    # Most strings are not numeric, so a single regex check up front avoids a failing cast.
    return (
        F.when(
            F.expr(f"{quoted(name)} RLIKE {_NUMBER_PATTERN}"),
            numeric_type.otherwise("string"),
        )
        .when(parse_flag(name).isNotNull(), "boolean")
        .when(column(name).isNotNull(), "string")
    )


def _parse_number_sql(name: str) -> str:
    text = quoted(name)
    # The cast is already strict for strings that start with 1-9 and end with a digit. Together with
    # "0", this covers nearly all amounts and skips the regex, which costs more than the cast.
    is_fast_path = (
        f"{text} >= '1' AND {text} < ':' AND contains('0123456789', substr({text}, -1))"
    )
    is_valid = f"{text} = '0' OR {is_fast_path} OR {text} RLIKE {_NUMBER_PATTERN}"
    number = f"if({is_valid}, try_cast({text} AS double), NULL)"
    # Modulo infinity leaves finite values unchanged and turns overflowed values into NaN.
    return f"nanvl({number} % double('inf'), NULL)"
