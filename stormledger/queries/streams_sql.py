"""DuckDB reference SQL for the streaming aggregates after all input has been processed."""

from stormledger.feeds import PROJECT_AMOUNT_COLUMNS
from stormledger.queries.cleaning_sql import DECLARED_DISASTERS
from stormledger.queries.projects_sql import TYPED_PROJECTS
from stormledger.queries.updates_sql import CURRENT_UPDATES
from stormledger.queries.values_sql import category, format_each, money, timestamp

REVISED_TOTALS = f"""
SELECT disasterNumber, {format_each(PROJECT_AMOUNT_COLUMNS, "sum({c}) AS {c}")}, count(pwNumber) AS numProjects
FROM ({CURRENT_UPDATES}) WHERE disasterNumber IS NOT NULL GROUP BY disasterNumber"""

DAILY_UPDATES = f"""
SELECT changed_at::DATE AS refresh_day, count(*) AS n_updates,
       count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS n_late,
       sum({money("totalObligated")}) AS totalObligated
FROM (SELECT DISTINCT ON (update_id) *, {timestamp("lastRefresh")} AS changed_at
      FROM project_updates)
WHERE changed_at IS NOT NULL GROUP BY refresh_day"""

YEARLY_OBLIGATIONS = f"""
SELECT year(declarationDate)::INT AS declaration_year, {category("d.incidentType")} AS incidentType,
       count(pwNumber) AS numProjects, sum(projectAmount) AS projectAmount,
       sum(totalObligated) AS totalObligated
FROM ({TYPED_PROJECTS}) JOIN ({DECLARED_DISASTERS}) d USING (disasterNumber)
WHERE paProgramDeclared AND declarationDate IS NOT NULL GROUP BY 1, 2"""
