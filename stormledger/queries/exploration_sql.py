"""DuckDB reference SQL for the exploration queries."""

from stormledger.feeds import (
    CATEGORICAL_COLUMNS,
    DATE_COLUMNS,
    FLAG_COLUMNS,
    PROJECT_AMOUNT_COLUMNS,
    SUMMARY_TOTAL_COLUMNS,
    TARGET,
)
from stormledger.plans.exploration import (
    GROUPING_COLUMNS,
    AMOUNT_AND_COUNT_COLUMNS,
    TREND_FEATURES,
)
from stormledger.queries.cleaning_sql import MERGED, WITH_MERGED
from stormledger.queries.values_sql import format_each, log_scale, union_all

NUMERIC_COLUMNS = (
    "disasterNumber",
    "fyDeclared",
    "region",
    "numDesignatedAreas",
    *SUMMARY_TOTAL_COLUMNS,
    *PROJECT_AMOUNT_COLUMNS,
    "numProjects",
)

NUMERIC_STATISTICS = """
    count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
    quantile_cont(v, 0.25) AS q1, median(v) AS median, quantile_cont(v, 0.75) AS q3,
    max(v) AS max_value"""


def _unpivot_sql(columns: tuple[str, ...], sql_type: str) -> str:
    """Build SQL to unpivot `columns` into `v` with key and cost (one null row each if empty)."""
    return union_all(
        columns,
        f"""SELECT '{{c}}' AS column_name, {{c}}::{sql_type} AS v, disasterNumber, {TARGET} AS cost
            FROM (SELECT 1) LEFT JOIN merged ON true""",
    )


def _histogram_sql(source_query: str) -> str:
    """Build histogram SQL over a query that returns `column_name`, `n_bins` and `x`."""
    return f"""
    WITH measured AS ({source_query}),
    axes AS (
        SELECT column_name, n_bins,
               min(x) - if(min(x) = max(x), 0.5, 0) AS low,
               (max(x) - min(x) + if(min(x) = max(x), 1, 0)) / n_bins AS width
        FROM measured WHERE x IS NOT NULL GROUP BY column_name, n_bins),
    counts AS (
        SELECT column_name, n_bins, least(floor((x - low) / width), n_bins - 1) AS bin,
               count(x) AS n
        FROM measured JOIN axes USING (column_name, n_bins) GROUP BY ALL)
    SELECT column_name, n_bins, bin::INT AS bin, low + bin * width AS lower_edge,
           low + (bin + 1) * width AS upper_edge, coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range(n_bins)) AS bin FROM axes)
    LEFT JOIN counts USING (column_name, n_bins, bin)"""


_PEARSON = "if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL)"

_WITH_UNPIVOTED = f"""{WITH_MERGED},
numbers AS (
    SELECT *, {log_scale("v")} AS x, if(v IS NULL, NULL, {log_scale("cost")}) AS y
    FROM ({_unpivot_sql(NUMERIC_COLUMNS, "DOUBLE")})),
points AS (
    SELECT column_name AS feature, x, y FROM numbers
    WHERE column_name IN ({format_each(TREND_FEATURES, "'{c}'")}) AND x IS NOT NULL),
groupings AS (SELECT *, v AS category FROM ({_unpivot_sql(GROUPING_COLUMNS, "VARCHAR")}) WHERE v IS NOT NULL),
ranking AS (
    SELECT *, row_number() OVER (ORDER BY abs_r DESC NULLS LAST, column_name)::INT AS position
    FROM (SELECT column_name, abs({_PEARSON}) AS abs_r
          FROM numbers WHERE column_name <> '{TARGET}' GROUP BY column_name)),
fences AS (
    SELECT quantile_cont({TARGET}, 0.25) AS q1, median({TARGET}) AS median,
           quantile_cont({TARGET}, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM merged)"""

TABLE_SHAPE = f"""
SELECT column_name, row_number() OVER ()::INT AS position,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(column_type)
       END AS data_type,
       (SELECT count(*) FROM ({MERGED})) AS n_rows
FROM (DESCRIBE {MERGED})"""

EARLIEST_DISASTERS = f"""{WITH_MERGED}
SELECT row_number() OVER (ORDER BY declarationDate NULLS LAST, disasterNumber)::INT AS position, *
FROM merged QUALIFY position <= 5"""

NULL_COUNTS = f"""{WITH_MERGED},
counts AS (SELECT count(*) - count(COLUMNS(*)) FROM merged)
SELECT *, if(n_null > 0, row_number() OVER (ORDER BY n_null DESC, column_name), NULL)::INT
          AS report_rank
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE n_null)"""

NUMERIC_SUMMARY = f"""{_WITH_UNPIVOTED}
SELECT column_name, {NUMERIC_STATISTICS} FROM numbers GROUP BY column_name"""

CATEGORY_SUMMARY = f"""{WITH_MERGED}
SELECT column_name, sum(k)::BIGINT AS n, count(v) AS n_distinct,
       first(v ORDER BY k DESC, v) AS top_value, nullif(max(k), 0) AS top_count
FROM (SELECT column_name, v, count(v) AS k FROM ({_unpivot_sql((*CATEGORICAL_COLUMNS, *FLAG_COLUMNS), "VARCHAR")})
      GROUP BY column_name, v)
GROUP BY column_name"""

DATE_SUMMARY = f"""{WITH_MERGED}
SELECT column_name, count(v) AS n, min(v) AS earliest, max(v) AS latest,
       avg(epoch(v)) AS mean_epoch, quantile_cont(epoch(v), 0.25) AS q1_epoch,
       median(epoch(v)) AS median_epoch, quantile_cont(epoch(v), 0.75) AS q3_epoch
FROM ({_unpivot_sql(DATE_COLUMNS, "TIMESTAMP")}) GROUP BY column_name"""

FULL_SUMMARY = f"""
FROM ({NUMERIC_SUMMARY})
UNION ALL BY NAME FROM ({CATEGORY_SUMMARY})
UNION ALL BY NAME FROM ({DATE_SUMMARY})"""

FREQUENT_VALUES = f"""{_WITH_UNPIVOTED}
SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category)::INT
       AS position,
       category, count(*) AS n
FROM groupings GROUP BY column_name, category QUALIFY position <= 20"""

COST_PROFILE = f"""{WITH_MERGED}
SELECT count(*) AS n_rows, count(*) - count(v) AS n_null, count(*) FILTER (v = 0) AS n_zero,
       {NUMERIC_STATISTICS}
FROM (SELECT {TARGET} AS v FROM merged)"""

YEARLY_COSTS = f"""{WITH_MERGED}
SELECT year(declarationDate)::INT AS declaration_year, median({TARGET}) AS median_cost,
       sum({TARGET}) AS total_cost, count(*) AS n_disasters
FROM merged WHERE declarationDate IS NOT NULL GROUP BY declaration_year"""

YEARLY_COUNTS = f"SELECT declaration_year, n_disasters FROM ({YEARLY_COSTS})"

COST_HISTOGRAM = f"""{WITH_MERGED}
SELECT * EXCLUDE (column_name, n_bins)
FROM ({_histogram_sql(f"SELECT 'cost' AS column_name, 60 AS n_bins, {TARGET} AS x FROM merged")})"""

_LOG_VALUES = f"""
    SELECT column_name, 50 AS n_bins, x FROM numbers
    WHERE column_name IN ({format_each(AMOUNT_AND_COUNT_COLUMNS, "'{c}'")})
    UNION ALL SELECT column_name, 60, x FROM numbers WHERE column_name = '{TARGET}'"""

LOG_HISTOGRAMS = f"{_WITH_UNPIVOTED} SELECT * FROM ({_histogram_sql(_LOG_VALUES)})"

BOX_PLOT = f"""{_WITH_UNPIVOTED}
SELECT count(v) AS n, q1, median, q3,
       min(v) FILTER (v >= low) AS lower_whisker, max(v) FILTER (v <= high) AS upper_whisker,
       count(*) FILTER (v < low) AS n_low, count(*) FILTER (v > high) AS n_high
FROM fences LEFT JOIN (SELECT {TARGET} AS v FROM merged) ON true GROUP BY q1, median, q3"""

COST_OUTLIERS = f"""{_WITH_UNPIVOTED}
SELECT disasterNumber, {TARGET}, if({TARGET} < low, 'low', 'high') AS side,
       if({TARGET} < low, low, high) AS fence
FROM merged JOIN fences ON {TARGET} NOT BETWEEN low AND high"""

SKEWED_COLUMNS = f"""{_WITH_UNPIVOTED}
SELECT *, row_number() OVER (ORDER BY skew DESC, column_name)::INT AS position
FROM (SELECT column_name, skewness(centred) AS skew
      FROM (SELECT column_name, v - avg(v) OVER (PARTITION BY column_name) AS centred FROM numbers)
      GROUP BY column_name HAVING min(centred) < max(centred) AND count(centred) > 2)
WHERE abs(skew) > 1"""

COSTLIEST_GROUPS = f"""{_WITH_UNPIVOTED}
SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY median(cost) DESC, category)::INT
       AS position,
       category, median(cost) AS median_cost
FROM groupings GROUP BY column_name, category QUALIFY position <= 20"""

TREND_LINES = f"""{_WITH_UNPIVOTED}
SELECT feature, count(*) AS n,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept
FROM points GROUP BY feature HAVING count(*) > 2"""

SCATTER_CELLS = f"""{_WITH_UNPIVOTED}
SELECT feature, floor(x * 4)::INT AS x_cell, floor(y * 4)::INT AS y_cell, count(*) AS n
FROM points GROUP BY ALL"""

_COLUMN_ORDER = "[" + format_each(NUMERIC_COLUMNS, "'{c}'") + "]"

CORRELATION_MATRIX = f"""{_WITH_UNPIVOTED}
SELECT column_a, column_b, count(x) AS n, {_PEARSON} AS r
FROM (SELECT a.column_name AS column_a, b.column_name AS column_b,
             if(b.x IS NULL, NULL, a.x) AS x, if(a.x IS NULL, NULL, b.x) AS y
      FROM numbers a JOIN numbers b ON a.disasterNumber IS NOT DISTINCT FROM b.disasterNumber)
GROUP BY column_a, column_b
HAVING list_position({_COLUMN_ORDER}, column_a) > list_position({_COLUMN_ORDER}, column_b)"""

COST_CORRELATIONS = f"{_WITH_UNPIVOTED} SELECT * FROM ranking WHERE position <= 15"

MITIGATION_MEDIANS = f"""{WITH_MERGED}
SELECT *, row_number() OVER (ORDER BY hm_declared DESC NULLS LAST, incidentType)::INT AS position
FROM (SELECT incidentType,
             median({TARGET}) FILTER (NOT hmProgramDeclared) AS hm_not_declared,
             median({TARGET}) FILTER (hmProgramDeclared) AS hm_declared
      FROM merged WHERE incidentType IS NOT NULL AND hmProgramDeclared IS NOT NULL
      GROUP BY incidentType)
QUALIFY position <= 15"""

PAIR_VALUES = f"""{_WITH_UNPIVOTED}
SELECT disasterNumber, replace(replace(column_name, 'total', ''), 'Amount', 'Amt') AS column_name,
       x AS log_value
FROM numbers
WHERE column_name = '{TARGET}'
   OR column_name IN (SELECT column_name FROM ranking WHERE position <= 4)
QUALIFY count(x) OVER (PARTITION BY disasterNumber) = 5"""

PAIR_CELLS = f"""
WITH pairs AS MATERIALIZED (
    SELECT disasterNumber, p.column_name, floor(log_value * 4)::INT AS cell,
           coalesce(position, 5) AS position
    FROM ({PAIR_VALUES}) p LEFT JOIN ({COST_CORRELATIONS}) r
      ON p.column_name = replace(replace(r.column_name, 'total', ''), 'Amount', 'Amt'))
SELECT x.column_name AS x_column, y.column_name AS y_column, x.cell AS x_cell, y.cell AS y_cell,
       count(*) AS n
FROM pairs x JOIN pairs y USING (disasterNumber) WHERE x.position < y.position GROUP BY ALL"""

PAIR_DENSITIES = f"""
WITH pairs AS MATERIALIZED ({PAIR_VALUES}),
curves AS (
    SELECT column_name, stddev_samp(log_value) * pow(count(*), -0.2) AS h,
           min(log_value) - 3 * h AS low, max(log_value) + 3 * h AS high
    FROM pairs GROUP BY column_name HAVING min(log_value) < max(log_value)),
grid AS (
    SELECT column_name, h, point::INT AS point, low + (high - low) * point / 199 AS x
    FROM (SELECT *, unnest(range(200)) AS point FROM curves))
SELECT column_name, point, x,
       avg(exp(-pow((x - log_value) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM grid JOIN pairs USING (column_name) GROUP BY column_name, point, x"""

FEATURE_SIGNALS = f"""{_WITH_UNPIVOTED}
SELECT 'high_skew' AS signal, column_name, skew AS score FROM ({SKEWED_COLUMNS})
UNION ALL SELECT 'missing', column_name, n_null FROM ({NULL_COUNTS}) WHERE n_null > 0
UNION ALL SELECT 'low_variance', column_name, stddev_samp(v) FROM numbers
          GROUP BY column_name HAVING stddev_samp(v) < 1
UNION ALL SELECT 'target_correlation', column_name, abs_r FROM ranking WHERE position <= 10"""
