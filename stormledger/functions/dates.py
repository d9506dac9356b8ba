"""Date arithmetic on UTC `timestamp_ntz` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormledger.functions.names import column, quoted


def extract_date_parts(name: str, prefix: str) -> dict[str, Column]:
    """Return month, quarter, year and day of week (Monday is 0), keyed by `<prefix>_<part>`."""
    timestamp = column(name)
    return {
        f"{prefix}_month": F.month(timestamp),
        f"{prefix}_quarter": F.quarter(timestamp),
        f"{prefix}_year": F.year(timestamp),
        f"{prefix}_dayofweek": F.weekday(timestamp),
    }


def elapsed_days(start: str, end: str) -> Column:
    """Count full 24-hour periods from `start` to `end`: 0 if negative, null if either is null."""
    start, end = quoted(start), quoted(end)
    return F.expr(f"bigint(if({end} < {start}, 0, extract(DAY FROM {end} - {start})))")


def epoch_seconds(name: str) -> Column:
    """Return seconds since the Unix epoch, including the fractional part."""
    interval = f"{quoted(name)} - TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    return F.expr(f"double(cast({interval} AS decimal(18, 6)))")
