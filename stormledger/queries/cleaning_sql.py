"""DuckDB SQL reference implementations of the cleaning queries."""

from stormledger.feeds import (
    DATE_COLUMNS,
    FLAG_COLUMNS,
    PROJECT_AMOUNT_COLUMNS,
    RAW_FLAG_COLUMNS,
    SUMMARY_TOTAL_COLUMNS,
)
from stormledger.queries.values_sql import (
    format_each,
    flag,
    money,
    parse_columns,
    timestamp,
)

_FIRST_NON_NULL = "first({c} ORDER BY declarationDate NULLS LAST, row_id) FILTER ({c} IS NOT NULL) AS {c}"

PARSED_DATES = (
    f"SELECT row_id, {parse_columns(DATE_COLUMNS, timestamp)} FROM declarations"
)

PARSED_FLAGS = (
    f"SELECT row_id, {parse_columns(RAW_FLAG_COLUMNS, flag)} FROM declarations"
)

PARSED_AMOUNTS = f"SELECT row_id, {parse_columns(PROJECT_AMOUNT_COLUMNS, money)} FROM public_assistance"

TYPED_DECLARATIONS = f"""
SELECT * REPLACE ({parse_columns(DATE_COLUMNS, timestamp)}, {parse_columns(RAW_FLAG_COLUMNS, flag)}) FROM declarations"""

DECLARED_DISASTERS = f"""
SELECT disasterNumber,
       {format_each(["state", "declarationType"], _FIRST_NON_NULL)},
       min(declarationDate) AS declarationDate,
       {format_each(["fyDeclared", "incidentType"], _FIRST_NON_NULL)},
       min(incidentBeginDate) AS incidentBeginDate,
       max(incidentEndDate) AS incidentEndDate,
       {format_each(["region", *FLAG_COLUMNS], _FIRST_NON_NULL)},
       count(designatedArea) AS numDesignatedAreas
FROM ({TYPED_DECLARATIONS})
WHERE disasterNumber IS NOT NULL
GROUP BY disasterNumber"""

PROJECT_TOTALS = f"""
SELECT disasterNumber,
       {parse_columns(PROJECT_AMOUNT_COLUMNS, lambda name: f"sum({money(name)})")},
       count(pwNumber) AS numProjects
FROM public_assistance
WHERE disasterNumber IS NOT NULL
GROUP BY disasterNumber"""

DEDUPLICATED_SUMMARIES = f"""
SELECT disasterNumber, stateName, {parse_columns(DATE_COLUMNS, timestamp)}, {parse_columns(SUMMARY_TOTAL_COLUMNS, money)},
       paLoadDate, iaLoadDate
FROM disaster_summaries
QUALIFY row_number() OVER (PARTITION BY disasterNumber ORDER BY row_id) = 1"""

DISASTERS_WITH_SUMMARIES = f"""
SELECT d.*, s.disasterCloseoutDate, {format_each(SUMMARY_TOTAL_COLUMNS, "s.{c}")}, s.paLoadDate, s.iaLoadDate
FROM ({DECLARED_DISASTERS}) d LEFT JOIN ({DEDUPLICATED_SUMMARIES}) s USING (disasterNumber)"""

JOINED_FEEDS = f"""
SELECT * FROM ({DISASTERS_WITH_SUMMARIES}) LEFT JOIN ({PROJECT_TOTALS}) USING (disasterNumber)"""

FILLED_FEEDS = f"""
SELECT * EXCLUDE (paLoadDate, iaLoadDate) REPLACE (
    coalesce(incidentEndDate, incidentBeginDate) AS incidentEndDate,
    {format_each([*SUMMARY_TOTAL_COLUMNS, *PROJECT_AMOUNT_COLUMNS, "numProjects"], "coalesce({c}, 0) AS {c}")})
FROM ({JOINED_FEEDS})"""

MERGED = f"SELECT * FROM ({FILLED_FEEDS}) WHERE paProgramDeclared"

WITH_MERGED = f"WITH merged AS MATERIALIZED ({MERGED})"

ROWS_PER_STEP = f"""
SELECT * FROM (VALUES
    ('load_declarations', 1, (SELECT count(*) FROM declarations)),
    ('load_public_assistance', 2, (SELECT count(*) FROM public_assistance)),
    ('load_disaster_summaries', 3, (SELECT count(*) FROM disaster_summaries)),
    ('clean_declarations', 4, (SELECT count(*) FROM ({DECLARED_DISASTERS}))),
    ('clean_public_assistance', 5, (SELECT count(*) FROM ({PROJECT_TOTALS}))),
    ('clean_disaster_summaries', 6, (SELECT count(*) FROM ({DEDUPLICATED_SUMMARIES}))),
    ('merge_summaries', 7, (SELECT count(*) FROM ({DISASTERS_WITH_SUMMARIES}))),
    ('merge_public_assistance', 8, (SELECT count(*) FROM ({JOINED_FEEDS}))),
    ('validate', 9, (SELECT count(*) FROM ({MERGED})))
) steps(stage, position, n_rows)"""
