"""DuckDB reference SQL for the update queries."""

from stormledger.feeds import PROJECT_AMOUNT_COLUMNS
from stormledger.queries.cleaning_sql import DECLARED_DISASTERS
from stormledger.queries.values_sql import format_each, money, parse_columns, timestamp

_RECORD_COLUMNS = f"""
    id, disasterNumber, pwNumber, projectStatus, {parse_columns(PROJECT_AMOUNT_COLUMNS, money)},
    {timestamp("lastRefresh")} AS lastRefresh"""

_LATEST_RECORD_FILTER = """
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY lastRefresh DESC NULLS LAST, is_update DESC, sequence DESC) = 1"""

_VERSIONS = f"""
SELECT {_RECORD_COLUMNS}, false AS is_update, row_id AS sequence FROM public_assistance WHERE id IS NOT NULL
UNION ALL SELECT {_RECORD_COLUMNS}, true, update_id FROM project_updates WHERE id IS NOT NULL"""

CURRENT_UPDATES = f"SELECT * FROM ({_VERSIONS}) WHERE is_update {_LATEST_RECORD_FILTER}"

CURRENT_PROJECTS = f"""
SELECT * EXCLUDE (is_update, sequence),
       CASE WHEN NOT is_update THEN 'kept'
            WHEN bool_and(is_update) OVER (PARTITION BY id) THEN 'inserted'
            ELSE 'updated'
       END AS outcome
FROM ({_VERSIONS}) {_LATEST_RECORD_FILTER}"""

REFRESHED_TOTALS = f"""
WITH projects AS MATERIALIZED ({CURRENT_PROJECTS}),
touched AS (
    SELECT disasterNumber FROM projects WHERE outcome <> 'kept'
    UNION
    SELECT disasterNumber FROM (FROM ({_VERSIONS}) WHERE NOT is_update {_LATEST_RECORD_FILTER})
    WHERE id IN (SELECT id FROM projects WHERE outcome = 'updated'))
SELECT disasterNumber, {format_each(PROJECT_AMOUNT_COLUMNS, "coalesce(sum({c}), 0) AS {c}")},
       count(pwNumber) AS numProjects,
       coalesce(disasterNumber IN (FROM touched), false) AS touched
FROM ({DECLARED_DISASTERS}) LEFT JOIN projects USING (disasterNumber)
WHERE paProgramDeclared GROUP BY disasterNumber"""
