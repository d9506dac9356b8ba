"""Numeric transforms and hashes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormledger.functions.names import quoted

HASH_RANGE = 2**32


def log1p_clipped(name: str) -> Column:
    """Return ln(1 + max(x, 0)), preserving nulls (which `greatest` would skip)."""
    number = quoted(name)
    return F.expr(f"log1p(if({number} < 0, 0, {number}))")


def expm1_clipped(name: str) -> Column:
    """Return max(exp(x) - 1, 0), the inverse transform of `log1p_clipped`, preserving nulls."""
    number = quoted(name)
    return F.expr(f"expm1(if({number} < 0, 0, {number}))")


def finite_or_null(name: str) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = f"double({quoted(name)})"
    return F.expr(f"if(abs({number}) < double('inf'), {number}, NULL)")


def stable_hash(name: str, seed: int) -> Column:
    """Return an engine-independent hash in [0, `HASH_RANGE`) from the MD5 of `<seed>:<value>`."""
    digest = f"md5('{seed:d}:' || string({quoted(name)}))"
    return F.expr(f"bigint(conv(substr({digest}, 1, 8), 16, 10))")
