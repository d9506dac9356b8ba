"""Helpers for escaping SQL identifiers and literals, as CSV headers can contain any character."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name. Unlike `F.col`, dots do not select nested fields."""
    return F.expr(quoted(name))


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Append underscores to `name` until it is not in `existing_names`, ignoring case."""
    lowercase_names = {existing.lower() for existing in existing_names}
    while name.lower() in lowercase_names:
        name += "_"
    return name


def sql_text(text: str) -> str:
    """Quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_list(values: Iterable[str]) -> str:
    """Return comma-separated SQL string literals for use in `IN (...)` and `array(...)`."""
    return ", ".join(map(sql_text, values))
