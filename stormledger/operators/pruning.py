"""Identify constant and identifier columns to exclude from modelling."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stormledger.functions.aggregates import varies
from stormledger.functions.names import column
from stormledger.operators.columns import drop_columns, columns_of_type

CONSTANT = "constant"
IDENTIFIER = "identifier"
KEPT = "kept"


def find_constant_columns(df: DataFrame) -> list[str]:
    """Return the columns with at most one distinct non-null value (all columns if `df` is empty).

    Comparing each column's min and max takes one scan, whereas counting distinct values would
    shuffle every column. Strings are compared by hash, which is several times faster, and different
    hashes guarantee different values. Only string columns with a constant hash are rescanned, to
    rule out collisions.
    """
    string_cols = columns_of_type(df, StringType)
    hashes = {
        name: F.when(column(name).isNotNull(), F.xxhash64(column(name)))
        for name in string_cols
    }
    candidates = _find_columns_with_equal_min_max(df.withColumns(hashes), df.columns)
    confirmed = _find_columns_with_equal_min_max(
        df, [name for name in candidates if name in string_cols]
    )
    return [name for name in candidates if name not in string_cols or name in confirmed]


def drop_constant_columns(df: DataFrame) -> DataFrame:
    """Drop the columns returned by `find_constant_columns`."""
    return drop_columns(df, find_constant_columns(df))


def classify_columns_for_pruning(
    df: DataFrame, id_cols: Iterable[str]
) -> dict[str, str]:
    """Classify each column as constant, identifier (case-insensitive) or kept, in that order."""
    constant_cols = set(find_constant_columns(df))
    lowercase_id_cols = {name.lower() for name in id_cols}
    return {
        name: (
            CONSTANT
            if name in constant_cols
            else IDENTIFIER if name.lower() in lowercase_id_cols else KEPT
        )
        for name in df.columns
    }


def _find_columns_with_equal_min_max(df: DataFrame, names: Sequence[str]) -> list[str]:
    if not names:
        return []
    varying_flags = df.agg(*map(varies, names)).first()
    return [
        name
        for name, is_varying in zip(names, varying_flags, strict=True)
        if not is_varying
    ]
