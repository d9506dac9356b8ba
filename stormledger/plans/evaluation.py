"""Evaluate the cost model on held-out disasters and monitor drift that may require retraining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.feeds import CATEGORICAL_COLUMNS, KEY
from stormledger.functions.text import normalize_category
from stormledger.models.linear import LABEL, PREDICTED, score_by_model
from stormledger.models.metrics import regression_metrics
from stormledger.models.training import (
    TrainingSets,
    fit_per_training_set,
    forward_selection,
)
from stormledger.operators.drift import population_stability
from stormledger.operators.joins import join_lookup
from stormledger.operators.reshape import melt
from stormledger.operators.rows import assign_folds
from stormledger.plans.features import DATE_FEATURES, load_merged
from stormledger.plans.forecasting import (
    COST_DESIGN,
    IS_TRAIN_SPLIT,
    PROGRAM_FLAGS,
    Evaluation,
    build_cost_examples,
)
from stormledger.plans.reports import save_metrics, write_reports
from stormledger.sources.scratch import create_local_table
from stormledger.sources.workspace import Workspace

_YEAR = "declaration_year"

# Exclude the year, since it differs between historical and recent disasters by definition.
DRIFT_CATEGORIES = (*CATEGORICAL_COLUMNS, *PROGRAM_FLAGS)
DRIFT_NUMERIC_COLUMNS = (*(name for name in DATE_FEATURES if name != _YEAR), LABEL)


def cross_validate(
    merged: DataFrame, workspace: Workspace, n_folds: int = 5
) -> Evaluation:
    """Run k-fold cross-validation, scoring each fold with a cost model trained on the others."""
    examples = build_cost_examples(assign_folds(merged, KEY, n_folds), keep=["fold"])
    folds = set(range(n_folds))
    training_sets = {fold: folds - {fold} for fold in folds}
    return _evaluate_held_out(
        examples, "fold", training_sets, workspace, "cross_validation"
    )


def backtest_by_year(
    merged: DataFrame, workspace: Workspace, min_history: int = 5
) -> Evaluation:
    """Run an expanding-window backtest on each year with at least `min_history` prior years."""
    examples = build_cost_examples(merged.where("declarationDate IS NOT NULL"))
    years = _collect_years(examples)
    training_sets = {years[i]: years[:i] for i in range(min_history, len(years))}
    return _evaluate_held_out(examples, _YEAR, training_sets, workspace, "backtest")


def errors_by_segment(predictions: DataFrame) -> DataFrame:
    """Compute log-scale errors per category level. A positive `bias` means underprediction."""
    errors = predictions.withColumn("error", F.col(LABEL) - F.col(PREDICTED))
    return (
        melt(errors, CATEGORICAL_COLUMNS, normalize_category, keep=["error"])
        .groupBy("column_name", F.expr("value AS category"))
        .agg(
            F.count("*").alias("n"),
            F.expr("avg(error) AS bias"),
            F.expr("avg(abs(error)) AS mae"),
        )
    )


def select_features(merged: DataFrame, steps: int = 6) -> DataFrame:
    """Rank the cost model's predictors by forward selection on the training split."""
    selections = forward_selection(
        build_cost_examples(merged).where(IS_TRAIN_SPLIT), COST_DESIGN, steps
    )
    return create_local_table(
        merged.sparkSession,
        [(step, *selection) for step, selection in enumerate(selections, start=1)],
        "step int, predictor string, train_mse double",
    ).frame


def compute_feature_drift(merged: DataFrame, recent_years: int = 3) -> DataFrame:
    """Compute the population stability index (PSI) of each predictor and the label.

    Compares the last `recent_years` years that have disasters with all earlier years.
    """
    examples = build_cost_examples(merged.where("declarationDate IS NOT NULL"))
    is_recent = F.col(_YEAR).isin(_collect_years(examples)[-recent_years:])
    return population_stability(
        examples, is_recent, DRIFT_CATEGORIES, DRIFT_NUMERIC_COLUMNS
    )


def run_evaluation(spark: SparkSession, workspace: Workspace) -> DataFrame:
    """Overwrite the cost model evaluation reports and return their sizes."""
    merged = load_merged(spark, workspace)
    cv_predictions = cross_validate(merged, workspace).predictions
    reports = {
        "errors_by_segment": lambda: errors_by_segment(cv_predictions),
        "feature_selection": lambda: select_features(merged),
        "feature_drift": lambda: compute_feature_drift(merged),
    }
    return write_reports(spark, reports, workspace, "evaluation_index")


def _collect_years(examples: DataFrame) -> list[int]:
    """Collect the distinct declaration years, sorted. Four-digit years bound the result size."""
    return sorted(row[_YEAR] for row in examples.select(_YEAR).distinct().collect())


def _evaluate_held_out(
    examples: DataFrame,
    fold_col: str,
    training_sets: TrainingSets,
    workspace: Workspace,
    name: str,
) -> Evaluation:
    """Score each held-out fold in `training_sets` with a model fitted on its training set."""
    models = fit_per_training_set(examples, COST_DESIGN, fold_col, training_sets)
    train_sizes = create_local_table(
        examples.sparkSession,
        [(fold, model.n_train) for fold, model in models.items()],
        f"{fold_col} int, n_train bigint",
    )
    predictions = score_by_model(
        join_lookup(examples, train_sizes, [fold_col], "inner"), models, fold_col
    )
    metrics = regression_metrics(predictions, [fold_col]).drop("baseline_mse")
    return Evaluation(predictions, save_metrics(metrics, workspace, f"{name}_metrics"))
