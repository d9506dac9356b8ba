"""Project-level analyses of the public assistance feed, which is by far the largest.

The data can be heavily skewed by disaster, incident type or damage category. These analyses avoid
shuffling an entire skewed group into one partition; see `join_lookup` and `exact_quantiles`.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormledger.feeds import KEY, ROW_ID
from stormledger.functions.dates import elapsed_days
from stormledger.functions.numeric import log1p_clipped
from stormledger.functions.parsing import parse_number
from stormledger.functions.text import normalize_category
from stormledger.operators import density, distributions, profiling, sketches
from stormledger.operators.casting import parse_timestamps
from stormledger.operators.encoding import normalize_categories
from stormledger.operators.joins import N_ROWS, join_lookup
from stormledger.operators.missing import impute_group_median
from stormledger.operators.quantiles import approx_quantiles, exact_quantiles
from stormledger.operators.reshape import as_text, melt
from stormledger.operators.rows import top_rows_per_group
from stormledger.plans.cleaning import HAS_KEY, get_project_money_columns, cast_projects
from stormledger.plans.development import estimate_final_costs, obligation_pace
from stormledger.plans.features import add_date_features, load_merged
from stormledger.plans.quality import NEGLIGIBLE_AMOUNT
from stormledger.plans.reports import write_reports
from stormledger.sources.scratch import materialize, stage
from stormledger.sources.workspace import Workspace

PERCENTILES = (1, 25, 50, 75, 95, 99)
HIGH_CARDINALITY_COLUMNS = (KEY, "applicantId", "county", "applicationTitle")

# Tolerance in dollars: amounts within this distance of an outlier fence differ only by rounding.
_FENCE_TOLERANCE = 1e-6


def build_project_features(projects: DataFrame, merged: DataFrame) -> DataFrame:
    """Build cost, timing and disaster features for each project whose disaster is in `merged`."""
    disaster_columns = (
        "state",
        "incidentType",
        "declaration_year",
        "incident_duration_days",
    )
    disasters = stage(
        normalize_categories(
            add_date_features(merged), ["state", "incidentType"]
        ).selectExpr(
            KEY,
            *disaster_columns,
            "declarationDate",
            "projectAmount AS disaster_amount",
            "numProjects",
        )
    )
    typed_df = parse_timestamps(
        _categorize_projects(projects), ["lastObligationDate"]
    ).select(ROW_ID, KEY, "category", "projectAmount", "lastObligationDate")
    share_expr = f"if(disaster_amount < {NEGLIGIBLE_AMOUNT}D, NULL, projectAmount / disaster_amount)"
    key_sizes = disasters.frame.select(KEY, F.col("numProjects").alias(N_ROWS))
    return join_lookup(typed_df, disasters, [KEY], "inner", key_sizes=key_sizes).select(
        ROW_ID,
        KEY,
        "category",
        *disaster_columns,
        elapsed_days("declarationDate", "lastObligationDate").alias(
            "days_to_obligation"
        ),
        log1p_clipped("projectAmount").alias("log_amount"),
        F.expr(f"{share_expr} AS share_of_disaster"),
    )


def profile_project_costs(projects: DataFrame) -> DataFrame:
    """Compute summary statistics of project costs per disaster, with exact quartiles."""
    amounts = materialize(
        cast_projects(projects.where(HAS_KEY)).select(KEY, "projectAmount")
    )
    return profiling.describe_groups(amounts, [KEY], "projectAmount")


def find_project_cost_outliers(projects: DataFrame) -> DataFrame:
    """Find project cost outliers within each incident type and damage category."""
    group_keys = ["incidentType", "category"]
    normalized_df = normalize_categories(
        _categorize_projects(projects), ["incidentType"]
    )
    amounts = materialize(normalized_df.select(ROW_ID, *group_keys, "projectAmount"))
    return distributions.find_outliers(
        amounts, "projectAmount", group_keys, _FENCE_TOLERANCE
    )


def top_projects_per_disaster(projects: DataFrame, k: int = 5) -> DataFrame:
    """Return each disaster's `k` largest obligations with their cumulative share of its total."""
    funded_df = (
        cast_projects(projects.where(HAS_KEY))
        .select(KEY, ROW_ID, "pwNumber", "totalObligated")
        .where("totalObligated > 0")
    )
    totals = funded_df.groupBy(KEY).agg(F.sum("totalObligated").alias("disaster_total"))
    running_total = F.sum("totalObligated").over(
        Window.partitionBy(KEY).orderBy("position")
    )
    return (
        top_rows_per_group(funded_df, [KEY], [F.desc("totalObligated"), ROW_ID], k)
        .join(totals, KEY)
        .withColumn("cumulative_share", running_total / F.col("disaster_total"))
        .select(
            KEY, "position", ROW_ID, "pwNumber", "totalObligated", "cumulative_share"
        )
    )


def category_cost_trend(projects: DataFrame, merged: DataFrame) -> DataFrame:
    """Aggregate project obligations by damage category and disaster declaration year."""
    group_keys = ["declaration_year", "category"]
    dated_disasters = merged.where("declarationDate IS NOT NULL")
    year_lookup = stage(
        dated_disasters.selectExpr(KEY, "year(declarationDate) AS declaration_year")
    )
    obligations = _categorize_projects(projects).select(
        KEY, "category", "totalObligated"
    )
    amounts = materialize(join_lookup(obligations, year_lookup, [KEY], "inner"))
    totals = amounts.groupBy(*group_keys).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(KEY).alias("n_disasters"),
        F.sum("totalObligated").alias("total_cost"),
    )
    return totals.join(
        exact_quantiles(amounts, group_keys, "totalObligated", {"median_cost": 0.5}),
        group_keys,
    )


def approx_project_quantiles(projects: DataFrame) -> DataFrame:
    """Compute approximate `PERCENTILES` for each monetary column."""
    amounts = melt(cast_projects(projects), get_project_money_columns(projects))
    probabilities = {f"p{percentile}": percentile / 100 for percentile in PERCENTILES}
    stack_args = ", ".join(
        f"{percentile}, n, p{percentile}" for percentile in PERCENTILES
    )
    return approx_quantiles(
        amounts, ["column_name"], "value", probabilities, [F.count("*").alias("n")]
    ).selectExpr(
        "column_name",
        f"stack({len(PERCENTILES)}, {stack_args}) AS (percent, n, estimate)",
    )


def approx_impute_median(projects: DataFrame) -> DataFrame:
    """Impute missing or unparseable project costs with the damage category's approximate median."""
    amounts = (
        projects.withColumn("projectAmount", as_text("projectAmount"))
        .withColumn("projectAmount", parse_number("projectAmount"))
        .withColumn("category", normalize_category("damageCategoryCode"))
    )
    imputed_df = impute_group_median(
        amounts, ["category"], "projectAmount", approx_quantiles
    )
    return imputed_df.select(ROW_ID, "category", "imputed", "projectAmount")


def approx_frequent_values(projects: DataFrame) -> DataFrame:
    """Estimate which disasters, applicants, counties and titles occur in at least 1% of rows."""
    return sketches.approx_frequent_values(projects, HIGH_CARDINALITY_COLUMNS)


def project_density(projects: DataFrame) -> DataFrame:
    """Compute a kernel density estimate of log project cost for each damage category."""
    log_amounts = _categorize_projects(projects).withColumn(
        "log_amount", log1p_clipped("projectAmount")
    )
    return density.kernel_density(log_amounts, ["category"], "log_amount")


def run_project_reports(
    projects: DataFrame, workspace: Workspace, as_of: date | None = None
) -> DataFrame:
    """Overwrite the report for each project analysis and return their row and column counts.

    Disaster attributes come from the saved merged table. `as_of` is the date of the cost estimates.
    """
    spark = projects.sparkSession
    merged = load_merged(spark, workspace)
    report_builders = {
        "project_features": lambda: build_project_features(projects, merged),
        "category_cost_trend": lambda: category_cost_trend(projects, merged),
        "obligation_pace": lambda: obligation_pace(projects, merged),
        "final_cost_estimates": lambda: estimate_final_costs(projects, merged, as_of),
        "project_cost_profile": lambda: profile_project_costs(projects),
        "project_cost_outliers": lambda: find_project_cost_outliers(projects),
        "top_projects_per_disaster": lambda: top_projects_per_disaster(projects),
        "approx_project_quantiles": lambda: approx_project_quantiles(projects),
        "approx_impute_median": lambda: approx_impute_median(projects),
        "approx_frequent_values": lambda: approx_frequent_values(projects),
        "approx_project_density": lambda: project_density(projects),
    }
    return write_reports(spark, report_builders, workspace, "project_index")


def _categorize_projects(projects: DataFrame) -> DataFrame:
    """Cast project amounts to numbers and add the normalized damage category as `category`."""
    return cast_projects(projects).withColumn(
        "category", normalize_category("damageCategoryCode")
    )
