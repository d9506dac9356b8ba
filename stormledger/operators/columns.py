"""Select, drop and rename columns. These helpers only inspect the schema and trigger no Spark job.

Names are matched case-sensitively here because Spark's `drop("id")` would also drop `ID`. Missing
columns never raise an error, since the source schemas change between releases.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, NumericType

from stormledger.functions.names import quoted


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the `names` that exist in the DataFrame, in the order given."""
    existing = set(df.columns)
    return [name for name in names if name in existing]


def columns_with_keyword(df: DataFrame, keywords: Iterable[str]) -> list[str]:
    """Return the columns whose lowercased name contains any of the keywords."""
    keywords = tuple(keywords)
    return [
        name
        for name in df.columns
        if any(keyword in name.lower() for keyword in keywords)
    ]


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of columns matching any of the given types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of numeric columns. Booleans and dates are not considered numeric."""
    return columns_of_type(df, NumericType)


def select_existing(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns in the order given, skipping any that are missing."""
    names = existing_columns(df, names)
    return df if names == df.columns else df.selectExpr(*map(quoted, names))


def select_by_keyword(df: DataFrame, keywords: Iterable[str]) -> DataFrame:
    """Select the columns whose lowercased name contains any of the keywords."""
    return select_existing(df, columns_with_keyword(df, keywords))


def select_by_type(df: DataFrame, *types: type[DataType]) -> DataFrame:
    """Select the columns matching any of the given types."""
    return select_existing(df, columns_of_type(df, *types))


def drop_columns(
    df: DataFrame, names: Iterable[str], ignore_case: bool = False
) -> DataFrame:
    """Drop the named columns, skipping any that are missing."""
    normalize = str.lower if ignore_case else str
    excluded_names = set(map(normalize, names))
    keep_cols = [name for name in df.columns if normalize(name) not in excluded_names]
    drop_cols = [name for name in df.columns if name not in keep_cols]
    if drop_cols and {name.lower() for name in drop_cols}.isdisjoint(
        name.lower() for name in keep_cols
    ):
        return df.drop(*drop_cols)
    return select_existing(df, keep_cols)


def drop_by_substring(df: DataFrame, substrings: Iterable[str]) -> DataFrame:
    """Drop the columns whose name contains any of the substrings, regardless of type."""
    return drop_columns(
        df,
        (name for substring in substrings for name in df.columns if substring in name),
    )


def exclude_by_prefix(df: DataFrame, key: str, prefixes: Iterable[str]) -> DataFrame:
    """Drop the columns, other than `key`, whose name starts with any of the prefixes."""
    matches = {
        name for prefix in prefixes for name in df.columns if name.startswith(prefix)
    }
    return drop_columns(df, matches - {key})


def replace_in_name(name: str, replacements: Mapping[str, str]) -> str:
    """Apply the substring replacements, in order, to `name`."""
    for old, new in replacements.items():
        name = name.replace(old, new)
    return name


def rename_columns(df: DataFrame, replacements: Mapping[str, str]) -> DataFrame:
    """Apply the substring replacements, in order, to every column name."""
    return df.toDF(*(replace_in_name(name, replacements) for name in df.columns))


def conform_to_schema(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Select the given columns and cast them to their SQL types, adding missing ones as null."""
    return df.selectExpr(
        *(
            f"cast({quoted(name) if name in df.columns else 'NULL'} AS {data_type}) AS {quoted(name)}"
            for name, data_type in types.items()
        )
    )
