"""DuckDB reference SQL for the individual pipeline steps."""

from stormledger import feeds
from stormledger.plans.cleaning import ZERO_FILL_COLUMNS
from stormledger.queries.cleaning_sql import (
    DECLARED_DISASTERS,
    FILLED_FEEDS,
    DEDUPLICATED_SUMMARIES,
    MERGED,
    PARSED_AMOUNTS,
    PARSED_DATES,
    PARSED_FLAGS,
    PROJECT_TOTALS,
)
from stormledger.queries.exploration_sql import NUMERIC_COLUMNS
from stormledger.queries.values_sql import (
    category,
    label_encode,
    days_between,
    format_each,
    flag,
    log_scale,
    money,
    parse_columns,
    unless_missing,
)

_PROJECT_TEXT = [
    name
    for name in feeds.FEED_COLUMNS[feeds.PUBLIC_ASSISTANCE]
    if not name.endswith("Number")
]

PROJECTS_FROM_CSV = f"""
SELECT * REPLACE ({parse_columns(_PROJECT_TEXT, unless_missing)}) FROM public_assistance"""

PROJECTS_WITH_AMOUNTS = f"""
SELECT * REPLACE ({parse_columns(feeds.PROJECT_AMOUNT_COLUMNS, money)}) FROM public_assistance"""

DECLARATIONS_WITHOUT_METADATA = """
SELECT * EXCLUDE (declarationRequestNumber, lastIAFilingDate, lastRefresh, hash, id)
FROM declarations"""

SUMMARY_AMOUNTS = (
    f"SELECT {format_each(feeds.SUMMARY_TOTAL_COLUMNS, '{c}')} FROM disaster_summaries"
)

SUMMARIES_WITHOUT_REDUNDANT_COLUMNS = """
SELECT * EXCLUDE (stateName, declarationDate, incidentBeginDate, incidentEndDate)
FROM disaster_summaries"""

MERGED_NUMERIC_COLUMNS = f"SELECT {format_each(NUMERIC_COLUMNS, '{c}')} FROM ({MERGED})"

PROJECT_TREND_FEATURES = f"""
SELECT disasterNumber, numProjects, federalShareObligated, totalObligated FROM ({PROJECT_TOTALS})"""

MERGED_WITHOUT_DATES = (
    f"SELECT * EXCLUDE ({format_each(feeds.DATE_COLUMNS, '{c}')}) FROM ({MERGED})"
)

MERGED_WITHOUT_IDENTIFIERS = f"""
SELECT * EXCLUDE (disasterNumber, region, fyDeclared, numDesignatedAreas) FROM ({MERGED})"""

ABBREVIATED_TOTALS = f"""
SELECT disasterNumber, projectAmount AS projectAmt, federalShareObligated,
       totalObligated AS Obligated, mitigationAmount AS mitigationAmt, numProjects
FROM ({PROJECT_TOTALS})"""

PROJECTS_WITH_NON_NULL_KEYS = """
SELECT * FROM public_assistance WHERE disasterNumber IS NOT NULL AND pwNumber IS NOT NULL"""

PA_DECLARED_DISASTERS = f"SELECT * FROM ({DECLARED_DISASTERS}) WHERE paProgramDeclared"

DEDUPLICATED_RAW_SUMMARIES = """
SELECT * FROM disaster_summaries
QUALIFY row_number() OVER (PARTITION BY disasterNumber ORDER BY row_id) = 1"""

CALENDAR_PARTS = f"""
SELECT row_id, month(declarationDate)::INT AS declaration_month,
       quarter(declarationDate)::INT AS declaration_quarter,
       year(declarationDate)::INT AS declaration_year,
       (isodow(declarationDate) - 1)::INT AS declaration_dayofweek
FROM ({PARSED_DATES})"""

DAYS_TO_CLOSEOUT = f"""
SELECT row_id, {days_between("declarationDate", "disasterCloseoutDate")} AS days_to_closeout
FROM ({PARSED_DATES})"""

NORMALISED_CATEGORIES = f"SELECT row_id, {parse_columns(feeds.CATEGORICAL_COLUMNS, category)} FROM declarations"

INTEGER_FLAGS = f"""
SELECT row_id, {format_each(feeds.FLAG_COLUMNS, "coalesce({c}::INT, 0) AS {c}")} FROM ({PARSED_FLAGS})"""

LOG_AMOUNTS = f"SELECT row_id, {parse_columns(feeds.PROJECT_AMOUNT_COLUMNS, log_scale)} FROM ({PARSED_AMOUNTS})"

_SHARED_DATE_COLUMNS = ("declarationDate", "incidentBeginDate", "incidentEndDate")

DISASTERS_WITH_PROJECTS = f"""
SELECT * FROM ({DECLARED_DISASTERS}) LEFT JOIN ({PROJECT_TOTALS}) USING (disasterNumber)
LEFT JOIN (SELECT * RENAME ({format_each(_SHARED_DATE_COLUMNS, "{c} AS {c}_summary")}) FROM ({DEDUPLICATED_SUMMARIES}))
    USING (disasterNumber)"""

ZERO_FILLED_COSTS = f"SELECT disasterNumber, {format_each(ZERO_FILL_COLUMNS, '{c}')} FROM ({FILLED_FEEDS})"

INCIDENT_PERIODS = f"""
SELECT disasterNumber, incidentBeginDate, incidentEndDate FROM ({FILLED_FEEDS})"""

DISASTERS_WITH_UNKNOWN = f"""
SELECT * REPLACE ({format_each(feeds.CATEGORICAL_COLUMNS, "coalesce({c}, 'UNKNOWN') AS {c}")})
FROM ({DECLARED_DISASTERS})"""

VALID_EARLIEST_DECLARATIONS = f"""
SELECT *
FROM (SELECT * REPLACE ({flag("paProgramDeclared")} AS paProgramDeclared)
      FROM ({DECLARATIONS_WITHOUT_METADATA}) WHERE disasterNumber IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY disasterNumber ORDER BY row_id) = 1)
WHERE paProgramDeclared"""

ENCODED_PROJECTS = f"""
SELECT row_id, {parse_columns(["applicantId", "county"], lambda name: label_encode(category(name)))}
FROM public_assistance"""

_MEDIAN_IMPUTE_TEMPLATE = "coalesce({c}::DOUBLE, median({c}::DOUBLE) OVER ()) AS {c}"

IMPUTED_DECLARATIONS = f"""
SELECT row_id, {format_each(["fyDeclared", "region"], _MEDIAN_IMPUTE_TEMPLATE)} FROM declarations"""
