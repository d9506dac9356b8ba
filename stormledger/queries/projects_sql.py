"""DuckDB reference SQL for the project queries."""

from stormledger.feeds import PROJECT_AMOUNT_COLUMNS
from stormledger.queries.cleaning_sql import WITH_MERGED
from stormledger.queries.exploration_sql import NUMERIC_STATISTICS
from stormledger.queries.features_sql import WITH_DATE_FEATURES
from stormledger.queries.values_sql import (
    category,
    days_between,
    log_scale,
    money,
    parse_columns,
    timestamp,
)

TYPED_PROJECTS = f"""
SELECT row_id, disasterNumber, pwNumber, {category("incidentType")} AS incidentType,
       {category("damageCategoryCode")} AS category, {parse_columns(PROJECT_AMOUNT_COLUMNS, money)},
       {timestamp("lastObligationDate")} AS lastObligationDate
FROM public_assistance"""

PROJECT_FEATURES = f"""{WITH_DATE_FEATURES}
SELECT row_id, disasterNumber, category, {category("d.state")} AS state,
       {category("d.incidentType")} AS incidentType, declaration_year, incident_duration_days,
       {days_between("declarationDate", "lastObligationDate")} AS days_to_obligation,
       {log_scale("p.projectAmount")} AS log_amount,
       if(d.projectAmount < 0.005, NULL, p.projectAmount / d.projectAmount) AS share_of_disaster
FROM ({TYPED_PROJECTS}) p JOIN dated d USING (disasterNumber)"""

YEARLY_CATEGORY_COSTS = f"""{WITH_MERGED}
SELECT year(declarationDate)::INT AS declaration_year, category, count(*) AS n_rows,
       count(DISTINCT disasterNumber) AS n_disasters, sum(p.totalObligated) AS total_cost,
       median(p.totalObligated) AS median_cost
FROM ({TYPED_PROJECTS}) p JOIN merged USING (disasterNumber)
WHERE declarationDate IS NOT NULL GROUP BY declaration_year, category"""

OBLIGATIONS_BY_AGE = f"""{WITH_MERGED}
SELECT *, sum(obligated) OVER (PARTITION BY incidentType ORDER BY years_since)
          / sum(obligated) OVER (PARTITION BY incidentType) AS cumulative_share
FROM (SELECT {category("d.incidentType")} AS incidentType,
             {days_between("declarationDate", "lastObligationDate")} // 365 AS years_since,
             count(*) AS n_rows, sum(p.totalObligated) AS obligated
      FROM ({TYPED_PROJECTS}) p JOIN merged d USING (disasterNumber)
      WHERE p.totalObligated > 0 AND years_since IS NOT NULL GROUP BY 1, 2)"""

CHAIN_LADDER_ESTIMATES = f"""{WITH_MERGED},
dated AS MATERIALIZED (
    SELECT disasterNumber, declarationDate, p.totalObligated AS amount,
           last_day(greatest(lastObligationDate, declarationDate)) AS month_end
    FROM ({TYPED_PROJECTS}) p JOIN merged USING (disasterNumber)
    WHERE amount > 0 AND declarationDate IS NOT NULL AND lastObligationDate IS NOT NULL),
busy AS MATERIALIZED (
    SELECT month_end, datediff('month', month_end, lead(month_end) OVER (ORDER BY month_end)) AS gap
    FROM (SELECT month_end FROM dated GROUP BY month_end
          QUALIFY 3 * count(*) > median(count(*)) OVER ())),
aged AS MATERIALIZED (
    SELECT *, floor(datediff('month', declarationDate, valuation_date) / 12) AS age_now,
           age_now - floor(datediff('month', month_end, valuation_date) / 12) AS age_then
    FROM dated, (SELECT min(month_end) AS valuation_date FROM busy
                 WHERE coalesce(gap > 12, true)
                   AND month_end >= (SELECT quantile_disc(month_end, 0.5) FROM busy))),
paid AS MATERIALIZED (FROM aged WHERE month_end <= valuation_date),
steps AS MATERIALIZED (
    SELECT age, sum(amount) / sum(amount) FILTER (age_then < age) AS growth
    FROM (SELECT DISTINCT age_then AS age FROM paid) JOIN paid ON age BETWEEN age_then AND age_now
    GROUP BY age)
SELECT disasterNumber, declaration_year, obligated_to_date, development_factor,
       obligated_to_date * development_factor AS expected_total, obligated_later, valuation_date
FROM (SELECT disasterNumber, year(declarationDate)::INT AS declaration_year, valuation_date,
             sum(if(month_end <= valuation_date, amount, 0)) AS obligated_to_date,
             sum(if(month_end > valuation_date, amount, 0)) AS obligated_later,
             if(EXISTS (FROM paid WHERE a.age_now BETWEEN paid.age_then AND paid.age_now),
                coalesce((SELECT product(growth) FROM steps WHERE age > a.age_now), 1),
                NULL) AS development_factor
      FROM aged a GROUP BY disasterNumber, declarationDate, valuation_date, age_now)"""

PROJECT_SIZE_PROFILES = f"""
SELECT disasterNumber, {NUMERIC_STATISTICS}
FROM (SELECT disasterNumber, projectAmount AS v FROM ({TYPED_PROJECTS}))
WHERE disasterNumber IS NOT NULL GROUP BY disasterNumber"""

PROJECT_COST_OUTLIERS = f"""
WITH projects AS MATERIALIZED ({TYPED_PROJECTS}),
fences AS (
    SELECT incidentType, category, quantile_cont(projectAmount, 0.25) AS q1,
           quantile_cont(projectAmount, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM projects GROUP BY incidentType, category)
SELECT row_id, incidentType, category, projectAmount,
       if(projectAmount < low, 'low', 'high') AS side, if(projectAmount < low, low, high) AS fence
FROM projects JOIN fences USING (incidentType, category)
WHERE projectAmount < low - 1e-6 OR projectAmount > high + 1e-6"""

LARGEST_PROJECTS = f"""
SELECT disasterNumber, row_number() OVER ranked::INT AS position, row_id, pwNumber, totalObligated,
       sum(totalObligated) OVER ranked / sum(totalObligated) OVER (PARTITION BY disasterNumber)
       AS cumulative_share
FROM ({TYPED_PROJECTS})
WHERE disasterNumber IS NOT NULL AND totalObligated > 0
WINDOW ranked AS (PARTITION BY disasterNumber ORDER BY totalObligated DESC, row_id)
QUALIFY position <= 5"""
