"""Queries that train, evaluate and apply the cost models."""

from pyspark.sql import DataFrame, SparkSession

from stormledger.feeds import KEY, ROW_ID
from stormledger.models.linear import LABEL, PREDICTED, LinearModel
from stormledger.plans import budgeting, evaluation, forecasting
from stormledger.plans.forecasting import COST_DESIGN, COST_MODEL
from stormledger.queries import inputs
from stormledger.queries.projects import project_features
from stormledger.sources.tables import read_named


def train_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the log recovery cost model, and return its prediction per disaster."""
    result = forecasting.train_cost_model(
        spark, inputs.create_cleaned_workspace(spark, data_dir)
    )
    return result.predictions.select(KEY, "split", LABEL, PREDICTED)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report train and test metrics for the cost model and a mean-prediction baseline."""
    examples = _load_cost_examples(spark, data_dir)
    workspace = inputs.create_temp_workspace(spark)
    return forecasting.train_and_evaluate(
        examples, COST_DESIGN, workspace, COST_MODEL
    ).metrics


def cost_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the saved cost model's coefficients with readable feature names."""
    workspace = inputs.create_temp_workspace(spark)
    forecasting.train(
        _load_cost_examples(spark, data_dir), COST_DESIGN, workspace, COST_MODEL
    )
    return forecasting.load_model_coefficients(spark, workspace)


def cost_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score what-if scenarios with the saved cost model and compare them with the baseline."""
    examples = _load_cost_examples(spark, data_dir)
    workspace = inputs.create_temp_workspace(spark)
    forecasting.train(examples, COST_DESIGN, workspace, COST_MODEL)
    model = LinearModel.load(spark, workspace.model(COST_MODEL))
    return forecasting.cost_scenarios(examples, model)


def cross_validate_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each disaster's out-of-fold prediction from five-fold cross-validation."""
    return _get_cross_validation_predictions(spark, data_dir).select(
        KEY, "fold", LABEL, PREDICTED
    )


def errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cross-validation errors by state and disaster type."""
    return evaluation.errors_by_segment(
        _get_cross_validation_predictions(spark, data_dir)
    )


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each year's disasters with a model trained only on earlier years."""
    merged = inputs.build_merged_view(spark, data_dir)
    result = evaluation.backtest_by_year(merged, inputs.create_temp_workspace(spark))
    return result.predictions.select(
        KEY, "declaration_year", "n_train", LABEL, PREDICTED
    )


def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run forward selection, adding the feature that most improves the model at each step."""
    return evaluation.select_features(inputs.build_merged_view(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature and target drift (PSI) between the last three years and earlier years."""
    return evaluation.compute_feature_drift(inputs.build_merged_view(spark, data_dir))


def forecast_pending_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast recovery cost in dollars for each disaster with no recorded cost."""
    merged = inputs.build_merged_view(spark, data_dir)
    return forecasting.forecast_pending_costs(
        merged, inputs.create_temp_workspace(spark)
    )


def forecast_cost_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an 80% prediction interval in dollars for each disaster with no recorded cost."""
    return budgeting.forecast_cost_ranges(inputs.build_merged_view(spark, data_dir))


def pending_cost_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected dollar total per state for disasters with no recorded cost."""
    return budgeting.pending_cost_budget(inputs.build_merged_view(spark, data_dir))


def indicator_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast recovery cost using socio-economic indicators in place of the state feature."""
    result = forecasting.train_indicator_model(
        inputs.build_merged_view(spark, data_dir),
        read_named(spark, data_dir, "state_indicators"),
        inputs.create_temp_workspace(spark),
    )
    return result.predictions.select(KEY, "split", LABEL, PREDICTED)


def project_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a project-level log cost model and return its prediction per project."""
    examples = project_features(spark, data_dir)
    result = forecasting.train_project_model(
        examples, inputs.create_temp_workspace(spark)
    )
    return result.predictions.select(ROW_ID, "split", LABEL, PREDICTED)


def _load_cost_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.build_cost_examples(inputs.build_merged_view(spark, data_dir))


def _get_cross_validation_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = inputs.build_merged_view(spark, data_dir)
    return evaluation.cross_validate(
        merged, inputs.create_temp_workspace(spark)
    ).predictions
