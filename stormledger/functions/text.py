"""Normalization of categorical string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormledger.functions.names import quoted, sql_text

MISSING_LEVEL = "NAN"

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_ALREADY_TRIMMED_PATTERN = sql_text(r"(?s)\A[!-~].*+(?<=[!-~])")


def normalize_label(name: str) -> Column:
    """Trim surrounding whitespace and convert to uppercase, preserving nulls."""
    text = f"string({quoted(name)})"
    # Trimming by a character set is slow, so skip it when both ends are visible ASCII.
    is_trimmed = f"{text} RLIKE {_ALREADY_TRIMMED_PATTERN}"
    return F.expr(
        f"upper(if({is_trimmed}, {text}, btrim({text}, {sql_text(WHITESPACE)})))"
    )


def normalize_category(name: str) -> Column:
    """Like `normalize_label`, but map nulls to the `MISSING_LEVEL` category."""
    return F.coalesce(normalize_label(name), F.lit(MISSING_LEVEL))
