"""Cost prediction intervals and budgets for disasters with no recorded cost yet.

Predicted costs are the exponential of a linear model, so one extreme feature value could blow up a
total. The model therefore log-transforms durations, and clips durations and the year to the
training range. A disaster outside that range is flagged as `out_of_range` and scored using the
clipped values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.feeds import KEY
from stormledger.functions.numeric import expm1_clipped
from stormledger.functions.text import normalize_category
from stormledger.models.linear import LABEL, PREDICTED
from stormledger.models.training import fit
from stormledger.operators.quantiles import column_quantiles
from stormledger.plans.features import load_merged
from stormledger.plans.forecasting import (
    COST_DESIGN,
    HAS_COST,
    IS_TRAIN_SPLIT,
    IS_PENDING,
    build_cost_examples,
)
from stormledger.plans.reports import write_reports
from stormledger.sources.workspace import Workspace

_DURATION_COLUMNS = ("incident_duration_days", "days_to_declaration")
_CLIPPED_COLUMNS = (*_DURATION_COLUMNS, "declaration_year")

# Exclude outliers from the clipping range, so a bad date in the labeled data cannot widen it.
_CLIP_QUANTILES = {"low": 0.005, "high": 0.995}
_RESIDUAL_EXPR = f"{LABEL} - {PREDICTED}"


def forecast_cost_ranges(merged: DataFrame, coverage: float = 0.8) -> DataFrame:
    """Return a cost estimate and prediction interval, in dollars, for each pending disaster.

    The model is fit on labeled rows in the training split. The interval spans the central
    `coverage` fraction of the residuals on labeled test rows, so it is distribution-free.
    """
    examples = _build_clipped_examples(merged)
    labeled = examples.where(HAS_COST)
    model = fit(labeled.where(IS_TRAIN_SPLIT), COST_DESIGN)
    residuals = model.score(labeled.where(f"NOT {IS_TRAIN_SPLIT}")).selectExpr(
        f"{_RESIDUAL_EXPR} AS error"
    )
    quantiles = {"low_cost": (1 - coverage) / 2, "high_cost": (1 + coverage) / 2}
    offsets = {
        "predicted_cost": 0.0,
        **column_quantiles(residuals, ["error"], quantiles)["error"],
    }
    log_costs = {
        name: F.col(PREDICTED) + F.lit(offset) for name, offset in offsets.items()
    }
    return (
        model.score(examples.where(IS_PENDING))
        .withColumns(log_costs)
        .select(
            KEY,
            *(expm1_clipped(name).alias(name) for name in log_costs),
            "out_of_range",
        )
    )


def pending_cost_budget(merged: DataFrame) -> DataFrame:
    """Estimate each state's budget, in dollars, for disasters with no recorded cost yet.

    Back-transformed log-scale predictions estimate typical costs. Their sum, `typical_cost`, greatly
    underestimates actual spending, because a few disasters cost many times their forecast.
    `expected_cost` corrects this bias using the model's residuals (Duan's smearing estimate, 1983).
    """
    examples = _build_clipped_examples(merged)
    labeled = examples.where(HAS_COST)
    model = fit(labeled, COST_DESIGN)
    (correction,) = (
        model.score(labeled).selectExpr(f"ln(avg(exp({_RESIDUAL_EXPR})))").first()
    )
    return (
        model.score(examples.where(IS_PENDING))
        .withColumn("corrected", F.col(PREDICTED) + F.lit(correction))
        .groupBy(normalize_category("state").alias("state"))
        .agg(
            F.count("*").alias("n_pending"),
            F.sum(expm1_clipped(PREDICTED)).alias("typical_cost"),
            F.sum(expm1_clipped("corrected")).alias("expected_cost"),
            F.count_if("out_of_range").alias("n_out_of_range"),
        )
    )


def run_budgeting(spark: SparkSession, workspace: Workspace) -> DataFrame:
    """Overwrite the cost range and budget reports for pending disasters, and return their sizes."""
    merged = load_merged(spark, workspace)
    reports = {
        "forecast_cost_ranges": lambda: forecast_cost_ranges(merged),
        "pending_cost_budget": lambda: pending_cost_budget(merged),
    }
    return write_reports(spark, reports, workspace, "budget_index")


def _build_clipped_examples(merged: DataFrame) -> DataFrame:
    examples = build_cost_examples(merged)
    bounds = column_quantiles(
        examples.where(HAS_COST), _CLIPPED_COLUMNS, _CLIP_QUANTILES
    )

    def clip(name: str) -> Column:
        value, low, high = F.col(name), *map(F.lit, bounds[name].values())
        return F.when(value < low, low).when(value > high, high).otherwise(value)

    was_clipped = F.array(*(clip(name) != F.col(name) for name in _CLIPPED_COLUMNS))
    return (
        examples.withColumn(
            "out_of_range", F.array_contains(was_clipped, True).eqNullSafe(True)
        )
        .withColumns({name: clip(name) for name in _CLIPPED_COLUMNS})
        .withColumns(
            {name: F.signum(name) * F.log1p(F.abs(name)) for name in _DURATION_COLUMNS}
        )
    )
