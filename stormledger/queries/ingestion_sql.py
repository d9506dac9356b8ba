"""DuckDB reference SQL for the ingestion queries."""

from stormledger.feeds import (
    DECLARATIONS,
    FEED_COLUMNS,
    PUBLIC_ASSISTANCE,
    SOURCES,
    INTEGER_COLUMNS,
)
from stormledger.queries.features_sql import FEATURE_TABLE
from stormledger.queries.values_sql import (
    format_each,
    flag,
    parse_integer,
    money,
    number,
    parse_columns,
    unless_missing,
)

_QUOTED = '"((?:[^"]|"")*)"'
_FIELD = f',({_QUOTED}(?:[^,"][^,]*)?|[^,"][^,]*|)'


def _split_fields_sql(record: str) -> str:
    raw_fields = f"regexp_extract_all(',' || {record}, '{_FIELD}', 1)"
    unquoted = f"""replace(regexp_extract(f, '^{_QUOTED}', 1), '""', '"')"""
    return f"list_transform({raw_fields}, lambda f: {unquoted} || regexp_replace(f, '^{_QUOTED}', ''))"


def _field_sql(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


def _landed_table_sql(source: str) -> str:
    def parse_field(name: str) -> str:
        return (
            parse_integer(_field_sql(name))
            if name in INTEGER_COLUMNS
            else _field_sql(name)
        )

    columns = parse_columns(FEED_COLUMNS[source], parse_field)
    latest_snapshot_filter = f"source = '{source}' AND age = 1"
    return f"SELECT record_id AS row_id, {columns} FROM landed WHERE {latest_snapshot_filter}"


_WITH_DOWNLOADS = f"""
WITH records AS MATERIALIZED (
    SELECT download_id, record_id,
           regexp_full_match(',' || csv_text, '(?:{_FIELD})*') AS closed,
           list_transform({_split_fields_sql("csv_text")}, lambda v: {unless_missing("v")}) AS fields
    FROM download_records WHERE csv_text <> ''),
headed AS (SELECT *, {_split_fields_sql("ltrim(header, chr(65279))")} AS names FROM downloads),
checked AS MATERIALIZED (
    SELECT download_id, source, names,
           http_status < 400 AND coalesce(header, '') <> '' AND source IN ({format_each(SOURCES, "'{c}'")})
           AND NOT EXISTS (SELECT 1 FROM records r WHERE r.download_id = d.download_id
                           AND (NOT closed OR len(fields) > len(names))) AS sound
    FROM headed d),
editions AS (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY download_id DESC) AS age,
           count(*) OVER (PARTITION BY source) AS n_editions
    FROM checked WHERE sound),
landed AS MATERIALIZED (SELECT * FROM editions JOIN records USING (download_id))"""

DOWNLOAD_OUTCOMES = f"""{_WITH_DOWNLOADS}
SELECT download_id, source, if(sound, 'landed', 'failed') AS status,
       if(sound, (SELECT count(*) FROM records r WHERE r.download_id = d.download_id), NULL)
       AS n_rows,
       if(sound, len(names)::INT, NULL) AS n_columns
FROM checked d"""

LANDED_PROJECTS = f"""{_WITH_DOWNLOADS}
SELECT {parse_columns(FEED_COLUMNS[PUBLIC_ASSISTANCE], _field_sql)}
FROM landed WHERE source = '{PUBLIC_ASSISTANCE}' AND age = 1"""

LANDED_DECLARATIONS = f"{_WITH_DOWNLOADS} {_landed_table_sql(DECLARATIONS)}"

_HEADER_COLUMNS = """
    SELECT *, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS position
    FROM editions"""

INFERRED_SCHEMAS = f"""{_WITH_DOWNLOADS},
cells AS (
    SELECT source, column_name, position, record_id, fields[position] AS v
    FROM ({_HEADER_COLUMNS}) LEFT JOIN records USING (download_id) WHERE age = 1)
SELECT source, column_name, position,
       CASE count(v) WHEN 0 THEN 'double'
                     WHEN count({parse_integer("v")}) THEN 'bigint'
                     WHEN count({number("v")}) THEN 'double'
                     WHEN count({flag("v")}) THEN 'boolean'
                     ELSE 'string'
       END AS data_type,
       count(record_id) AS n_rows, count(record_id) - count(v) AS n_null
FROM cells GROUP BY source, column_name, position"""

FEATURES_FROM_DOWNLOADS = f"""{_WITH_DOWNLOADS},
{", ".join(f"{source} AS MATERIALIZED ({_landed_table_sql(source)})" for source in SOURCES)}
SELECT * FROM ({FEATURE_TABLE})"""

TOTALS_PER_SNAPSHOT = f"""{_WITH_DOWNLOADS}
SELECT download_id, {parse_integer(_field_sql("disasterNumber"))} AS disasterNumber, column_name,
       sum({money("fields[position]")}) AS amount
FROM ({_HEADER_COLUMNS}) JOIN records USING (download_id)
WHERE source = '{PUBLIC_ASSISTANCE}' AND disasterNumber IS NOT NULL
  AND regexp_matches(lower(column_name), 'amount|obligated|cost')
GROUP BY ALL"""

CHANGED_RECORDS = f"""{_WITH_DOWNLOADS},
marks AS (
    SELECT source, age, {_field_sql("id")} AS id, {_field_sql("hash")} AS mark
    FROM landed WHERE n_editions > 1 AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY download_id, id ORDER BY record_id) = 1)
SELECT source, id,
       CASE WHEN o.age IS NULL THEN 'added' WHEN n.age IS NULL THEN 'removed' ELSE 'changed' END
       AS change,
       o.mark AS old_hash, n.mark AS new_hash
FROM (FROM marks WHERE age = 2) o FULL JOIN (FROM marks WHERE age = 1) n USING (source, id)
WHERE o.age IS NULL OR n.age IS NULL OR o.mark IS DISTINCT FROM n.mark"""

CHANGED_COLUMNS = f"""{_WITH_DOWNLOADS},
places AS (
    SELECT source, column_name,
           min(position) FILTER (age = 2) AS old_position,
           min(position) FILTER (age = 1) AS new_position
    FROM ({_HEADER_COLUMNS}) WHERE n_editions > 1 GROUP BY source, column_name)
SELECT *, CASE WHEN old_position IS NULL THEN 'added'
               WHEN new_position IS NULL THEN 'removed'
               ELSE 'moved'
          END AS change
FROM places WHERE old_position IS DISTINCT FROM new_position"""

INGESTED_RECORD_COUNTS = f"""{_WITH_DOWNLOADS},
judged AS (
    SELECT download_id, {_field_sql("disasterNumber")} IS NULL AS keyless,
           CASE WHEN csv_text = '' THEN 'skipped'
                WHEN http_status < 400 AND header <> '' AND closed AND len(fields) <= len(names)
                THEN 'landed'
                ELSE 'quarantined'
           END AS outcome
    FROM download_records
    LEFT JOIN records USING (download_id, record_id)
    LEFT JOIN headed USING (download_id))
SELECT download_id,
       {format_each(["landed", "quarantined", "skipped"], "count(*) FILTER (outcome = '{c}') AS n_{c}")},
       count(*) FILTER (outcome = 'landed' AND keyless) AS n_without_key
FROM judged GROUP BY download_id"""
