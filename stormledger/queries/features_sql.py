"""DuckDB reference SQL for the feature queries."""

from stormledger.feeds import (
    CATEGORICAL_COLUMNS,
    FLAG_COLUMNS,
    PROJECT_AMOUNT_COLUMNS,
    SUMMARY_TOTAL_COLUMNS,
)
from stormledger.plans.features import DATE_FEATURES
from stormledger.plans.forecasting import PROGRAM_FLAGS
from stormledger.queries.cleaning_sql import WITH_MERGED
from stormledger.queries.values_sql import (
    category,
    label_encode,
    days_between,
    format_each,
    label,
    parse_columns,
    union_all,
)

_AMOUNTS = (*SUMMARY_TOTAL_COLUMNS, *PROJECT_AMOUNT_COLUMNS, "numProjects")
_FEATURES = (*CATEGORICAL_COLUMNS, *PROGRAM_FLAGS, *_AMOUNTS, *DATE_FEATURES)
_CODES = parse_columns(CATEGORICAL_COLUMNS, lambda name: label_encode(category(name)))
_ZERO_OR_ONE = "coalesce({c}::INT, 0) AS {c}"
_IMPUTED = "coalesce({c}::DOUBLE, (SELECT median({c}::DOUBLE) FROM dated)) AS {c}"

SPLIT_HASH = "('0x' || left(md5('42:' || disasterNumber), 8))::BIGINT"

WITH_DATE_FEATURES = f"""{WITH_MERGED},
dated AS MATERIALIZED (
    SELECT *,
           month(declarationDate)::INT AS declaration_month,
           quarter(declarationDate)::INT AS declaration_quarter,
           year(declarationDate)::INT AS declaration_year,
           (isodow(declarationDate) - 1)::INT AS declaration_dayofweek,
           {days_between("incidentBeginDate", "incidentEndDate")} AS incident_duration_days,
           {days_between("incidentBeginDate", "declarationDate")} AS days_to_declaration
    FROM merged)"""

DISASTER_DATE_FEATURES = f"""{WITH_DATE_FEATURES}
SELECT disasterNumber, {format_each(DATE_FEATURES, "{c}")} FROM dated"""

ENCODED_CATEGORIES = f"""{WITH_MERGED}
SELECT disasterNumber, {_CODES}, {format_each(FLAG_COLUMNS, _ZERO_OR_ONE)} FROM merged"""

IMPUTED_DISASTERS = f"""{WITH_DATE_FEATURES}
SELECT disasterNumber,
       {format_each(CATEGORICAL_COLUMNS, "coalesce({c}, 'UNKNOWN') AS {c}")},
       {format_each(["fyDeclared", "region", *DATE_FEATURES], _IMPUTED)}
FROM dated"""

PRUNING_DECISIONS = f"""{WITH_MERGED},
distinct_counts AS (SELECT count(DISTINCT COLUMNS(*)) FROM merged)
SELECT column_name,
       CASE WHEN n <= 1 THEN 'constant'
            WHEN column_name IN ('disasterNumber', 'region', 'fyDeclared', 'numDesignatedAreas')
            THEN 'identifier'
            ELSE 'kept'
       END AS decision
FROM (UNPIVOT distinct_counts ON COLUMNS(*) INTO NAME column_name VALUE n)"""

FEATURE_TABLE = f"""{WITH_DATE_FEATURES},
prepared AS MATERIALIZED (
    SELECT disasterNumber, {_CODES}, {format_each(PROGRAM_FLAGS, _ZERO_OR_ONE)}, {format_each(_AMOUNTS, "{c}")},
           {format_each(DATE_FEATURES, _IMPUTED)}
    FROM dated)
SELECT disasterNumber,
       {format_each(_FEATURES, "if((SELECT count(DISTINCT {c}) FROM prepared) > 1, {c}, NULL) AS {c}")}
FROM prepared"""

LOW_VARIANCE_FEATURES = f"""
WITH features AS MATERIALIZED ({FEATURE_TABLE})
SELECT *
FROM ({union_all(_FEATURES, "SELECT '{c}' AS column_name, stddev_samp({c}) AS std FROM features")})
WHERE std < 1"""

_HISTORICAL_CATEGORY_CODE = f"""(
    SELECT any_value(code) FROM (SELECT {{c}} AS level, {label_encode("{c}")} AS code FROM history)
    WHERE level = fresh.{{c}}) AS {{c}}"""

NEW_DISASTER_FEATURES = f"""{WITH_DATE_FEATURES},
normalised AS (SELECT * REPLACE ({parse_columns(CATEGORICAL_COLUMNS, category)}) FROM dated),
history AS MATERIALIZED (SELECT * FROM normalised WHERE declarationDate < '2023-01-01')
SELECT disasterNumber, {format_each(CATEGORICAL_COLUMNS, _HISTORICAL_CATEGORY_CODE)},
       {format_each(DATE_FEATURES, _IMPUTED.replace("dated", "history"))}
FROM normalised fresh
WHERE declarationDate >= '2023-01-01' OR declarationDate IS NULL"""

_LEVELS = "(SELECT list(DISTINCT {c} ORDER BY {c}) FROM normalised) AS levels_{c}"
_ONE_HOT_VECTOR = "list_transform(levels_{c}, lambda level: (level = {c})::INT)"

ONE_HOT_CATEGORIES = f"""{WITH_MERGED},
normalised AS (SELECT disasterNumber, {parse_columns(CATEGORICAL_COLUMNS, category)} FROM merged),
listed AS (SELECT *, {format_each(CATEGORICAL_COLUMNS, _LEVELS)} FROM normalised)
SELECT disasterNumber, {format_each(CATEGORICAL_COLUMNS, _ONE_HOT_VECTOR, " || ")} AS indicators FROM listed"""

DISASTER_SPLITS = f"""{WITH_MERGED}
SELECT disasterNumber, if({SPLIT_HASH} < 0.8 * 4294967296, 'train', 'test') AS split FROM merged"""

DISASTERS_WITH_STATE_INDICATORS = f"""{WITH_MERGED}
SELECT disasterNumber, dataYear, population, medianIncome, povertyRate,
       if(population > 0, totalObligatedAmountPa / population, NULL) AS cost_per_resident
FROM merged m
LEFT JOIN state_indicators i
       ON {label("m.state")} = {label("i.state")} AND dataYear < year(declarationDate)
QUALIFY row_number() OVER (PARTITION BY disasterNumber ORDER BY dataYear DESC, row_id DESC) = 1"""
