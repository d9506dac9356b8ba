"""Forecast recovery cost by training and applying linear models of log cost.

All predictors are known when a disaster is declared or its incident ends. Obligations and project
counts are components or results of the cost, so models must exclude them to avoid target leakage.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger import feeds
from stormledger.feeds import KEY, ROW_ID, TARGET
from stormledger.functions.names import quoted, sql_list, sql_text
from stormledger.functions.numeric import expm1_clipped, log1p_clipped
from stormledger.models.linear import LABEL, PREDICTED, Design, LinearModel, read_terms
from stormledger.models.metrics import regression_metrics
from stormledger.models.training import fit
from stormledger.operators.casting import flags_to_int
from stormledger.operators.missing import fill_numeric_nulls
from stormledger.operators.rows import train_test_split
from stormledger.plans.features import (
    DATE_FEATURES,
    add_date_features,
    join_state_indicators,
    load_merged,
)
from stormledger.plans.reports import save_metrics
from stormledger.sources.scratch import materialize
from stormledger.sources.tables import save_table
from stormledger.sources.workspace import Workspace

PROGRAM_FLAGS = ("iaProgramDeclared", "hmProgramDeclared", "tribalRequest")

COST_DESIGN = Design(feeds.CATEGORICAL_COLUMNS, (*PROGRAM_FLAGS, *DATE_FEATURES))
INDICATOR_DESIGN = Design(
    ("declarationType", "incidentType"),
    (*COST_DESIGN.numbers, "log_population", "log_median_income", "povertyRate"),
)
PROJECT_DESIGN = Design(
    ("category", "state", "incidentType"),
    ("declaration_year", "incident_duration_days"),
)

# The names under which the models are saved in a workspace.
COST_MODEL = "cost"
INDICATOR_MODEL = "indicator_cost"
PROJECT_MODEL = "project_cost"
PENDING_MODEL = "pending_cost"

# Each what-if scenario overrides selected predictors with SQL expressions.
SCENARIOS = {
    "baseline": {},
    "longer_incident": {"incident_duration_days": "incident_duration_days * 2"},
    "faster_declaration": {"days_to_declaration": "days_to_declaration / 2"},
    "mitigation_declared": {"hmProgramDeclared": "1"},
}

IS_TRAIN_SPLIT = "split = 'train'"
HAS_COST = f"{TARGET} > 0"
IS_PENDING = f"{TARGET} = 0"


@dataclass(frozen=True)
class Evaluation:
    """Scored examples with `label` and `predicted`, and saved metrics per split, fold or year."""

    predictions: DataFrame
    metrics: DataFrame


def build_cost_examples(
    merged: DataFrame, design: Design = COST_DESIGN, keep: Sequence[str] = ()
) -> DataFrame:
    """Materialize the predictors, cost, `label`, `split` and `keep` columns for each disaster."""
    return materialize(_build_example_rows(merged, design, keep))


def train(
    examples: DataFrame, design: Design, workspace: Workspace, name: str
) -> LinearModel:
    """Fit a model on the training split only and save it under `name`."""
    model = fit(examples.where(IS_TRAIN_SPLIT), design)
    model.save(examples.sparkSession, workspace.model(name))
    return model


def train_and_evaluate(
    examples: DataFrame, design: Design, workspace: Workspace, name: str
) -> Evaluation:
    """Train and save a model, then score both splits and save their regression metrics."""
    model = train(examples, design, workspace, name)
    predictions = model.score(examples)
    metrics = regression_metrics(predictions, ["split"], model.label_mean)
    return Evaluation(
        predictions, save_metrics(metrics, workspace, f"{name}_model_metrics")
    )


def train_cost_model(spark: SparkSession, workspace: Workspace) -> Evaluation:
    """Train, evaluate and save the cost model using the saved merged table."""
    examples = _build_example_rows(load_merged(spark, workspace), COST_DESIGN)
    return train_and_evaluate(examples, COST_DESIGN, workspace, COST_MODEL)


def train_indicator_model(
    merged: DataFrame, indicators: DataFrame, workspace: Workspace
) -> Evaluation:
    """Train and evaluate a cost model that replaces `state` with its socio-economic indicators."""
    enriched = join_state_indicators(merged, indicators).withColumns(
        {
            "log_population": log1p_clipped("population"),
            "log_median_income": log1p_clipped("medianIncome"),
        }
    )
    examples = build_cost_examples(enriched, INDICATOR_DESIGN)
    return train_and_evaluate(examples, INDICATOR_DESIGN, workspace, INDICATOR_MODEL)


def train_project_model(
    project_features: DataFrame, workspace: Workspace
) -> Evaluation:
    """Train and evaluate a project-level log cost model, splitting train and test by disaster."""
    labeled_df = project_features.selectExpr(
        ROW_ID, KEY, *PROJECT_DESIGN.predictors, f"log_amount AS {LABEL}"
    )
    examples = materialize(train_test_split(labeled_df, KEY))
    return train_and_evaluate(examples, PROJECT_DESIGN, workspace, PROJECT_MODEL)


def load_model_coefficients(
    spark: SparkSession, workspace: Workspace, name: str = COST_MODEL
) -> DataFrame:
    """Load a saved model's coefficients with readable term names and training row counts."""
    terms = read_terms(spark, workspace.model(name))
    return terms.where("n_train > 0").select("term", "n_train", "coefficient")


def forecast_pending_costs(merged: DataFrame, workspace: Workspace) -> DataFrame:
    """Overwrite the forecast table with an estimate for each disaster that has no cost yet."""
    spark = merged.sparkSession
    examples = build_cost_examples(merged)
    model = fit(examples.where(HAS_COST), COST_DESIGN)
    path = model.save(spark, workspace.model(PENDING_MODEL))
    pending = LinearModel.load(spark, path).score(examples.where(IS_PENDING))
    forecasts = pending.select(
        KEY, PREDICTED, expm1_clipped(PREDICTED).alias("predicted_cost")
    )
    return save_table(forecasts, workspace.forecasts)


def cost_scenarios(
    examples: DataFrame,
    model: LinearModel,
    scenarios: Mapping[str, Mapping[str, str]] = SCENARIOS,
) -> DataFrame:
    """Forecast each disaster's cost under each scenario, with its change from the baseline.

    Scenario overrides are applied after imputation. Each row carries its baseline prediction, so
    the comparison needs no shuffle.
    """
    scenario_df = model.score(
        fill_numeric_nulls(examples, model.medians), "baseline"
    ).selectExpr("*", f"explode(array({sql_list(scenarios)})) AS scenario")
    override_exprs = {}
    for name in {name for overrides in scenarios.values() for name in overrides}:
        when_clauses = " ".join(
            f"WHEN {sql_text(scenario)} THEN {overrides[name]}"
            for scenario, overrides in scenarios.items()
            if name in overrides
        )
        override_exprs[name] = F.expr(
            f"CASE scenario {when_clauses} ELSE {quoted(name)} END"
        )
    cost = expm1_clipped(PREDICTED)
    baseline_cost = expm1_clipped("baseline")
    return model.score(scenario_df.withColumns(override_exprs)).select(
        KEY,
        "scenario",
        PREDICTED,
        cost.alias("predicted_cost"),
        F.when(cost == baseline_cost, 0.0)
        .otherwise(cost - baseline_cost)
        .alias("cost_change"),
    )


def run_scenarios(spark: SparkSession, workspace: Workspace) -> DataFrame:
    """Overwrite the scenario forecast report using the saved merged table and cost model."""
    model = LinearModel.load(spark, workspace.model(COST_MODEL))
    forecasts = cost_scenarios(
        build_cost_examples(load_merged(spark, workspace)), model
    )
    return save_table(forecasts, workspace.report("cost_scenarios"))


def _build_example_rows(
    merged: DataFrame, design: Design, keep: Sequence[str] = ()
) -> DataFrame:
    df = flags_to_int(add_date_features(merged), PROGRAM_FLAGS)
    df = df.select(
        KEY, *keep, *design.predictors, TARGET, log1p_clipped(TARGET).alias(LABEL)
    )
    return train_test_split(df, KEY)
