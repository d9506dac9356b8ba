"""DuckDB reference SQL for the data quality queries."""

from collections.abc import Callable, Iterable

from stormledger.feeds import (
    DATE_COLUMNS,
    FEED_COLUMNS,
    PROJECT_AMOUNT_COLUMNS,
    PUBLIC_ASSISTANCE,
    RAW_FLAG_COLUMNS,
    SOURCES,
    SUMMARY_TOTAL_COLUMNS,
)
from stormledger.plans.cleaning import ATTRIBUTES
from stormledger.queries.cleaning_sql import (
    DECLARED_DISASTERS,
    TYPED_DECLARATIONS,
    WITH_MERGED,
)
from stormledger.queries.values_sql import (
    format_each,
    flag,
    label,
    money,
    number,
    union_all,
    timestamp,
)

_ALL_ROWS = union_all(
    SOURCES, "SELECT '{c}' AS source, row_id, disasterNumber FROM {c}"
)


def _parse_failures_sql(
    source: str, kind: str, column_names: Iterable[str], parser: Callable[[str], str]
) -> str:
    return union_all(
        column_names,
        f"""
        SELECT '{source}' AS source, '{{c}}' AS column_name, '{kind}' AS kind,
               coalesce(sum(n), 0)::BIGINT AS n_rows,
               coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS n_null,
               coalesce(sum(n) FILTER (bad), 0)::BIGINT AS n_unreadable,
               first(v ORDER BY n DESC, v) FILTER (bad) AS top_unreadable
        FROM (SELECT *, v IS NOT NULL AND ({parser("v")}) IS NULL AS bad
              FROM (SELECT {{c}} AS v, count(*) AS n FROM {source} GROUP BY v))""",
    )


REJECTED_ROWS = f"""
SELECT source, row_id, r.disasterNumber,
       CASE WHEN r.disasterNumber IS NULL THEN 'null_key'
            WHEN d.disasterNumber IS NULL THEN 'undeclared'
            WHEN NOT paProgramDeclared THEN 'pa_false'
            WHEN paProgramDeclared IS NULL THEN 'pa_unknown'
            WHEN source = 'disaster_summaries'
                 AND row_id > min(row_id) OVER (PARTITION BY source, r.disasterNumber)
            THEN 'repeated_summary'
       END AS reason
FROM ({_ALL_ROWS}) r LEFT JOIN ({DECLARED_DISASTERS}) d ON r.disasterNumber = d.disasterNumber
QUALIFY reason IS NOT NULL"""

PARSE_FAILURES = "\nUNION ALL ".join(
    [
        _parse_failures_sql("declarations", "date", DATE_COLUMNS, timestamp),
        _parse_failures_sql("declarations", "flag", RAW_FLAG_COLUMNS, flag),
        _parse_failures_sql(
            "public_assistance", "date", ["declarationDate"], timestamp
        ),
        _parse_failures_sql(
            "public_assistance", "money", PROJECT_AMOUNT_COLUMNS, number
        ),
        _parse_failures_sql("disaster_summaries", "date", DATE_COLUMNS, timestamp),
        _parse_failures_sql(
            "disaster_summaries", "money", SUMMARY_TOTAL_COLUMNS, number
        ),
    ]
)

KEY_COVERAGE = f"""
WITH mentions AS (
    SELECT disasterNumber, bool_or(source = 'declarations') AS in_declarations,
           bool_or(source = 'disaster_summaries') AS in_summaries,
           bool_or(source = 'public_assistance') AS in_projects
    FROM ({_ALL_ROWS}) WHERE disasterNumber IS NOT NULL GROUP BY disasterNumber)
SELECT in_declarations, in_summaries, in_projects, count(DISTINCT disasterNumber) AS n_disasters,
       count(row_id) AS n_project_rows, sum({money("totalObligated")}) AS totalObligated
FROM mentions LEFT JOIN public_assistance USING (disasterNumber) GROUP BY ALL"""

_ATTRIBUTE_SELECT = f"""
    SELECT disasterNumber, declarationDate, row_id, '{{c}}' AS column_name,
           if(typeof({{c}}) = 'VARCHAR', {label("{c}::VARCHAR")}, {{c}}::VARCHAR) AS v
    FROM typed WHERE disasterNumber IS NOT NULL AND {{c}} IS NOT NULL"""

CONFLICTING_ATTRIBUTES = f"""
WITH typed AS MATERIALIZED ({TYPED_DECLARATIONS})
SELECT disasterNumber, column_name, count(DISTINCT v) AS n_values, kept_value,
       count(*) FILTER (v <> kept_value) AS n_overruled
FROM (SELECT *, first_value(v) OVER (PARTITION BY disasterNumber, column_name
                                     ORDER BY declarationDate NULLS LAST, row_id) AS kept_value
      FROM ({union_all(ATTRIBUTES, _ATTRIBUTE_SELECT)}))
GROUP BY disasterNumber, column_name, kept_value HAVING count(DISTINCT v) > 1"""

_EXACT_DUPLICATE_CONDITION = format_each(
    FEED_COLUMNS[PUBLIC_ASSISTANCE], "e.{c} IS NOT DISTINCT FROM o.{c}", " AND "
)

DUPLICATE_PROJECT_ROWS = f"""
WITH originals AS (
    FROM public_assistance
    QUALIFY row_number() OVER (PARTITION BY disasterNumber, pwNumber ORDER BY row_id) = 1)
SELECT disasterNumber, count(*) AS n_extra, count(*) FILTER ({_EXACT_DUPLICATE_CONDITION}) AS n_identical,
       sum({money("e.totalObligated")}) AS extra_obligated
FROM public_assistance e JOIN originals o USING (disasterNumber, pwNumber)
WHERE e.row_id > o.row_id GROUP BY disasterNumber"""

RECONCILED_COSTS = f"""{WITH_MERGED}
SELECT disasterNumber, totalObligatedAmountPa AS reported, totalObligated AS from_projects,
       CASE WHEN abs(reported) < 0.005 AND abs(from_projects) < 0.005 THEN 'no_cost'
            WHEN abs(from_projects) < 0.005 THEN 'summary_only'
            WHEN abs(reported) < 0.005 THEN 'projects_only'
            WHEN abs(reported - from_projects) <= 0.05 * greatest(abs(reported), abs(from_projects))
            THEN 'agrees'
            ELSE 'differs'
       END AS status
FROM merged"""
