"""Cost development analysis: obligations keep accruing for years after a disaster is declared.

Only positive obligations with both an obligation date and a declaration date are included.
"""

import calendar
import statistics
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormledger.feeds import KEY
from stormledger.functions.dates import elapsed_days
from stormledger.operators.casting import parse_timestamps
from stormledger.operators.encoding import normalize_categories
from stormledger.operators.joins import join_lookup
from stormledger.plans.cleaning import cast_projects
from stormledger.sources.scratch import materialize, stage

_MAX_INACTIVE_MONTHS = 12


def obligation_pace(projects: DataFrame, merged: DataFrame) -> DataFrame:
    """Aggregate obligations by incident type and years since declaration.

    A year is 365 days. `cumulative_share` is the running fraction of the incident type's total.
    """
    normalized = normalize_categories(merged, ["incidentType"])
    disasters = stage(normalized.select(KEY, "incidentType", "declarationDate"))
    type_window = Window.partitionBy("incidentType")
    running_total = F.sum("obligated").over(type_window.orderBy("years_since"))
    return (
        join_lookup(_select_obligations(projects), disasters, [KEY], "inner")
        .withColumn("days", elapsed_days("declarationDate", "lastObligationDate"))
        .groupBy(
            "incidentType",
            F.expr("if(totalObligated > 0, days div 365, NULL) years_since"),
        )
        .agg(F.count("*").alias("n_rows"), F.expr("sum(totalObligated) AS obligated"))
        .where("years_since IS NOT NULL")
        .withColumn(
            "cumulative_share", running_total / F.sum("obligated").over(type_window)
        )
    )


def estimate_final_costs(
    projects: DataFrame, merged: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Estimate each funded disaster's final cost from its obligations up to `valuation_date`.

    Uses the chain-ladder method of loss reserving: a disaster's obligations are expected to grow
    as those of older disasters did from the same age. Ages are measured in whole years back from
    the valuation date, so a partial calendar year is never compared with a full one.

    The valuation date is the latest month end on or before `as_of`. It defaults to the end of the
    last month with a normal obligation count, so an outlier date cannot shift it. Obligations
    after that date do not affect the estimates and are reported as `obligated_later`.
    """
    monthly = materialize(_aggregate_monthly_obligations(projects, merged))
    if as_of is None:
        valuation_month = _find_last_active_month(monthly)
    else:
        is_month_end = as_of.day == calendar.monthrange(as_of.year, as_of.month)[1]
        valuation_month = as_of.year * 12 + as_of.month - (1 if is_month_end else 2)
    with_age = monthly.selectExpr(
        "*",
        f"int(floor(({valuation_month} - declaration_month) / 12)) AS age",
        f"int(floor(({valuation_month} - month) / 12)) AS years_ago",
    )
    totals = with_age.groupBy(KEY, "declaration_year", "age").agg(
        F.expr("sum(if(years_ago >= 0, obligated, 0)) AS obligated_to_date"),
        F.expr("sum(if(years_ago < 0, obligated, 0)) AS obligated_later"),
    )
    factors = stage(_compute_development_factors(with_age.where("years_ago >= 0")))
    return join_lookup(totals, factors, ["age"]).selectExpr(
        KEY,
        "declaration_year",
        "obligated_to_date",
        "development_factor",
        "obligated_to_date * development_factor AS expected_total",
        "obligated_later",
        f"last_day(make_date({valuation_month // 12}, {valuation_month % 12 + 1}, 1)) AS valuation_date",
    )


def _select_obligations(projects: DataFrame) -> DataFrame:
    typed = parse_timestamps(cast_projects(projects), ["lastObligationDate"])
    return typed.select(KEY, "totalObligated", "lastObligationDate")


def _aggregate_monthly_obligations(projects: DataFrame, merged: DataFrame) -> DataFrame:
    """Sum obligations by disaster and `month`.

    Obligations dated before the declaration are assigned to the declaration month. Aggregating
    before the join leaves at most one row per disaster and month, which avoids join key skew.
    """

    def month_index_sql(col_name: str) -> str:
        return f"year({col_name}) * 12 + month({col_name}) - 1"

    declarations = merged.where("declarationDate IS NOT NULL").selectExpr(
        KEY,
        "year(declarationDate) AS declaration_year",
        f"{month_index_sql('declarationDate')} AS declaration_month",
    )
    month = F.expr(
        f"if(totalObligated > 0, {month_index_sql('lastObligationDate')}, NULL) AS month"
    )
    return (
        _select_obligations(projects)
        .groupBy(KEY, month)
        .agg(F.sum("totalObligated").alias("obligated"), F.count("*").alias("n_rows"))
        .where("month IS NOT NULL")
        .join(declarations, KEY)
        .withColumn("month", F.greatest("month", "declaration_month"))
    )


def _find_last_active_month(monthly: DataFrame) -> int:
    """Return the last active month, ignoring trailing activity after a long gap.

    A month is active if its obligation count exceeds a third of the median. Only one row per
    calendar month is collected to the driver.
    """
    counts = dict(sorted(monthly.groupBy("month").agg(F.sum("n_rows")).collect()))
    if not counts:
        return 12
    median_count = statistics.median(counts.values())
    active_months = [
        month for month, count in counts.items() if 3 * count > median_count
    ]
    last_active, *later_months = active_months[(len(active_months) - 1) // 2 :]
    for month in later_months:
        if month - last_active > _MAX_INACTIVE_MONTHS:
            break
        last_active = month
    return last_active


def _compute_development_factors(observed: DataFrame) -> DataFrame:
    """Compute the cumulative (age-to-ultimate) development factor for each `age` in years.

    After the first aggregation, the row count is bounded by the range of years, regardless of the
    number of disasters.
    """
    triangle = observed.groupBy(
        F.col("age").alias("age_now"), F.expr("age - years_ago AS age_then")
    ).agg(F.sum("obligated").alias("obligated"))
    # Each age-to-age factor uses only the disasters that have reached the later age.
    growth = F.expr(
        "sum(obligated) / sum(obligated) FILTER (WHERE age_then < age) AS growth"
    )
    later_ages_window = Window.orderBy(F.desc("age")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cumulative_factor = F.coalesce(
        F.product("growth").over(later_ages_window), F.lit(1.0)
    )
    return (
        triangle.withColumn("age", F.explode(F.sequence("age_then", "age_now")))
        .groupBy("age")
        .agg(growth)
        .select("age", cumulative_factor.alias("development_factor"))
    )
