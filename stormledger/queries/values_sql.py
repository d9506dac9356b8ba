"""DuckDB SQL expression builders for parsing and transforming raw values."""

from collections.abc import Callable, Iterable

from stormledger.functions.csv_text import MISSING_TOKENS

_HOUR_MINUTE = r"([01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP = rf"\d{{4}}-\d\d-\d\d([T ]{_HOUR_MINUTE}:[0-5]\d(\.\d{{1,6}})?(Z|[+-]{_HOUR_MINUTE})?)?"
_NUMBER = r"[[:space:]]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[[:space:]]*"
_SPACE = r"[\pZ\t-\r\x85]"


def format_each(names: Iterable[str], template: str, separator: str = ", ") -> str:
    """Substitute each name for `{c}` in the template and join the results with `separator`."""
    return separator.join(template.replace("{c}", name) for name in names)


def union_all(names: Iterable[str], template: str) -> str:
    """Render the SELECT template for each name and combine the results with UNION ALL."""
    return format_each(names, template, "\nUNION ALL ")


def parse_columns(column_names: Iterable[str], parser: Callable[[str], str]) -> str:
    return ", ".join(f"{parser(name)} AS {name}" for name in column_names)


def timestamp(text: str) -> str:
    trimmed = f"trim({text}, ' ')"
    offset = rf"regexp_extract({trimmed}, '[+-]\d\d:\d\d$')"
    offset_minutes = (
        f"TRY_CAST({offset}[2:3] AS INT) * 60 + TRY_CAST({offset}[5:6] AS INT)"
    )
    return rf"""
        CASE WHEN regexp_full_match({trimmed}, '{_TIMESTAMP}') AND {trimmed} NOT LIKE '0000%'
             THEN TRY_CAST(regexp_replace({trimmed}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                  - to_minutes(coalesce({offset_minutes}, 0) * if({offset} LIKE '-%', -1, 1))
        END"""


def flag(text: str) -> str:
    return f"CASE lower({text}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def number(text: str) -> str:
    value = f"TRY_CAST(regexp_extract({text}, '^{_NUMBER}$', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def money(text: str) -> str:
    return f"coalesce({number(text)}, 0)"


def parse_integer(text: str) -> str:
    return rf"if(regexp_full_match({text}, ' *[+-]?\d+ *'), TRY_CAST({text} AS BIGINT), NULL)"


def label(text: str) -> str:
    return f"upper(regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g'))"


def category(text: str) -> str:
    return f"coalesce({label(text)}, 'NAN')"


def unless_missing(text: str) -> str:
    tokens = format_each(MISSING_TOKENS, "'{c}'")
    return f"CASE WHEN {text} NOT IN ({tokens}) THEN {text} END"


def log_scale(value: str) -> str:
    return f"ln(1 + if({value} < 0, 0, {value}::DOUBLE))"


def days_between(start: str, end: str) -> str:
    return (
        f"if({end} < {start}, 0, (epoch_us({end}) - epoch_us({start})) // 86400000000)"
    )


def label_encode(value: str) -> str:
    """Return SQL for the value's zero-based index among its column's sorted distinct values."""
    return f"(dense_rank() OVER (ORDER BY {value}) - 1)::INT"
