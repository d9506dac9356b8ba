"""Aggregate expressions. All use partial aggregation, so hot keys add no extra cost."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormledger.functions.names import quoted


def first_non_null(name: str, order_by: str) -> Column:
    """Return the first non-null value in ascending `order_by` order."""
    value = quoted(name)
    return F.expr(f"min_by({value}, if({value} IS NULL, NULL, {quoted(order_by)}))")


def varies(name: str) -> Column:
    """Return whether any non-null values differ, avoiding the rounding error of a variance test."""
    value = quoted(name)
    return F.expr(f"coalesce(min({value}) < max({value}), false)")


def sample_std(name: str) -> Column:
    """Return the sample standard deviation (ddof=1): null if n < 2, exactly 0 if constant."""
    value = quoted(name)
    return F.expr(f"""
        CASE WHEN min({value}) < max({value}) THEN stddev_samp({value})
             WHEN count({value}) > 1 THEN 0D
        END""")


def sample_skewness(name: str) -> Column:
    """Return the bias-corrected sample skewness: null if n < 3, exactly 0 if constant."""
    value = quoted(name)
    n = f"double(count({value}))"
    return F.expr(f"""
        CASE WHEN {n} < 3 THEN NULL
             WHEN min({value}) = max({value}) THEN 0D
             ELSE skewness({value}) * sqrt({n} * ({n} - 1)) / ({n} - 2)
        END""")
