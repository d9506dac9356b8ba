"""DuckDB reference SQL for the forecasting queries that do not fit a model."""

from stormledger.feeds import CATEGORICAL_COLUMNS, TARGET
from stormledger.plans.evaluation import DRIFT_NUMERIC_COLUMNS
from stormledger.plans.forecasting import PROGRAM_FLAGS
from stormledger.queries.features_sql import WITH_DATE_FEATURES
from stormledger.queries.values_sql import category, log_scale, union_all

_CATEGORY_SELECT = (
    f"SELECT '{{c}}' AS column_name, {category('{c}')} AS bin, recent FROM sides"
)
_FLAG_SELECT = "SELECT '{c}', coalesce({c}, false)::VARCHAR, recent FROM sides"
_NUMERIC_SELECT = "SELECT '{c}' AS column_name, {c}::DOUBLE AS v, recent FROM sides"

STABILITY_INDEXES = f"""{WITH_DATE_FEATURES},
sides AS MATERIALIZED (
    SELECT *, {log_scale(TARGET)} AS label,
           dense_rank() OVER (ORDER BY declaration_year DESC) <= 3 AS recent
    FROM dated WHERE declarationDate IS NOT NULL),
numbers AS MATERIALIZED ({union_all(DRIFT_NUMERIC_COLUMNS, _NUMERIC_SELECT)}),
cuts AS (
    SELECT column_name, quantile_cont(v, [0.125, 0.25, 0.375, 0.5, 0.625, 0.75, 0.875]) AS edges
    FROM numbers WHERE NOT recent GROUP BY column_name),
binned AS (
    {union_all(CATEGORICAL_COLUMNS, _CATEGORY_SELECT)}
    UNION ALL {union_all(PROGRAM_FLAGS, _FLAG_SELECT)}
    UNION ALL
    SELECT column_name, if(v IS NULL, NULL, len(list_filter(edges, lambda e: v > e))), recent
    FROM numbers LEFT JOIN cuts USING (column_name)),
shares AS (
    SELECT *, (a + 0.5) / sum(a + 0.5) OVER own AS p, (b + 0.5) / sum(b + 0.5) OVER own AS q
    FROM (SELECT column_name, count(*) FILTER (NOT recent) AS a, count(*) FILTER (recent) AS b
          FROM binned GROUP BY column_name, bin)
    WINDOW own AS (PARTITION BY column_name))
SELECT column_name, count(*) AS n_bins,
       if(sum(a) > 0 AND sum(b) > 0, sum((q - p) * ln(q / p)), NULL) AS psi
FROM shares GROUP BY column_name"""
