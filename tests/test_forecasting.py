"""Test forecasting queries against brute-force least squares on the edge-case tables."""

import numpy as np
import pandas as pd
import pytest

from stormledger.feeds import KEY, TARGET
from stormledger.plans.evaluation import errors_by_segment
from stormledger.plans.forecasting import COST_DESIGN, INDICATOR_DESIGN, PROJECT_DESIGN
from stormledger.queries import forecasting
from stormledger.queries.features_sql import DISASTERS_WITH_STATE_INDICATORS
from stormledger.queries.projects_sql import PROJECT_FEATURES
from tests.least_squares import (
    COST_EXAMPLES,
    assert_least_squares,
    predict_least_squares,
    load_examples,
)


@pytest.fixture(scope="module")
def examples(odd_dir) -> pd.DataFrame:
    return load_examples(COST_EXAMPLES, odd_dir)


@pytest.fixture(scope="module")
def training(examples) -> pd.DataFrame:
    return examples[examples.in_training]


@pytest.fixture
def run(spark, odd_dir):
    return (
        lambda query, key=KEY: query(spark, odd_dir)
        .toPandas()
        .set_index(key)
        .sort_index()
    )


def test_cost_model_matches_least_squares(run, examples, training):
    actual = run(forecasting.train_cost_model)
    assert ((actual.split == "train") == examples.in_training).all()
    assert np.allclose(actual.label, examples.label)
    assert_least_squares(actual.predicted, examples, training, COST_DESIGN)


def test_regression_metrics_on_sample_data(spark, sample_dir):
    examples = load_examples(COST_EXAMPLES, sample_dir)
    training = examples[examples.in_training]
    held_out = examples[~examples.in_training]
    residuals = training.label - predict_least_squares(training, training, COST_DESIGN)
    mse = (residuals**2).mean()
    variance = training.label.var(ddof=0)
    test_metrics, train_metrics = sorted(
        forecasting.regression_metrics(spark, sample_dir).collect()
    )
    assert train_metrics[1:] == pytest.approx(
        (len(training), mse, residuals.abs().mean(), 1 - mse / variance, variance)
    )
    assert test_metrics.n == len(held_out)
    assert test_metrics.baseline_mse == pytest.approx(
        ((held_out.label - training.label.mean()) ** 2).mean()
    )


def test_reported_coefficients_reproduce_predictions(run, training):
    terms = run(forecasting.cost_model_coefficients, "term")
    weights = terms.coefficient
    predicted = terms.coefficient["intercept"]
    for name in COST_DESIGN.numbers:
        predicted = predicted + weights[name] * training[name].fillna(
            training[name].median()
        )
    for name in COST_DESIGN.categories:
        levels = f"{name}=" + training[name]
        assert (
            terms.n_train[levels.unique()].to_dict() == levels.value_counts().to_dict()
        )
        assert (weights[levels] == 0).any()
        predicted = predicted + levels.map(weights)
    assert_least_squares(predicted, training, training, COST_DESIGN)


def test_cross_validation_predicts_out_of_fold(run, examples):
    actual = run(forecasting.cross_validate_cost_model)
    for fold in range(5):
        held_out = examples[examples.fold == fold]
        train_rows = examples[examples.fold != fold]
        assert_least_squares(
            actual.predicted[actual.fold == fold], held_out, train_rows, COST_DESIGN
        )


def test_backtest_trains_only_on_earlier_years(run, examples):
    actual = run(forecasting.backtest_by_year)
    year = examples.declaration_year
    assert sorted(set(actual.declaration_year)) == sorted(set(year.dropna()))[5:]
    for test_year, rows in actual.groupby("declaration_year"):
        train_rows = examples[year < test_year]
        assert set(rows.n_train) == {len(train_rows)}
        assert_least_squares(
            rows.predicted, examples[year == test_year], train_rows, COST_DESIGN
        )


def test_forward_selection_adds_best_predictor_at_each_step(run, training):
    def compute_mse(*predictors: str) -> float:
        fitted = predict_least_squares(
            training, training, COST_DESIGN.only(*predictors)
        )
        return ((training.label - fitted) ** 2).mean()

    actual = run(forecasting.forward_feature_selection, "step")
    selected = []
    assert actual.index.tolist() == [1, 2, 3, 4, 5, 6]
    for step in actual.itertuples():
        candidates = sorted(set(COST_DESIGN.predictors) - set(selected))
        selected.append(min(candidates, key=lambda name: compute_mse(*selected, name)))
        assert (step.predictor, step.train_mse) == (
            selected[-1],
            pytest.approx(compute_mse(*selected)),
        )


def test_pending_costs_are_forecast_from_known_costs(run, examples):
    actual = run(forecasting.forecast_pending_costs)
    cost = examples[TARGET]
    assert_least_squares(
        actual.predicted, examples[cost == 0], examples[cost > 0], COST_DESIGN
    )
    assert np.allclose(actual.predicted_cost, np.expm1(actual.predicted).clip(lower=0))


def test_scenarios_change_one_imputed_predictor(run, examples, training):
    actual = run(forecasting.cost_scenarios, ["scenario", KEY])
    imputed = examples.fillna(training[list(COST_DESIGN.numbers)].median().to_dict())
    overrides = {
        "baseline": ("label", imputed.label),
        "longer_incident": (
            "incident_duration_days",
            imputed.incident_duration_days * 2,
        ),
        "faster_declaration": ("days_to_declaration", imputed.days_to_declaration / 2),
        "mitigation_declared": ("hmProgramDeclared", 1),
    }
    for scenario, (name, values) in overrides.items():
        rows = actual.loc[scenario]
        scenario_inputs = imputed.assign(**{name: values})
        assert_least_squares(rows.predicted, scenario_inputs, training, COST_DESIGN)
        assert np.allclose(
            rows.cost_change, rows.predicted_cost - actual.predicted_cost["baseline"]
        )
        assert (rows.cost_change[scenario_inputs[name] == imputed[name]] == 0).all()


def test_indicator_model_matches_least_squares(run, examples, odd_dir):
    rows = examples.join(load_examples(DISASTERS_WITH_STATE_INDICATORS, odd_dir))
    rows["log_population"] = np.log1p(rows.population.clip(lower=0))
    rows["log_median_income"] = np.log1p(rows.medianIncome.clip(lower=0))
    actual = run(forecasting.indicator_cost_model)
    assert_least_squares(
        actual.predicted, rows, rows[rows.in_training], INDICATOR_DESIGN
    )


def test_project_model_matches_least_squares(run, examples, odd_dir):
    rows = load_examples(PROJECT_FEATURES, odd_dir, "row_id").rename(
        columns={"log_amount": "label"}
    )
    in_training = rows[KEY].map(examples.in_training)
    actual = run(forecasting.project_cost_model, "row_id")
    assert ((actual.split == "train") == in_training).all()
    assert_least_squares(actual.predicted, rows, rows[in_training], PROJECT_DESIGN)


def test_errors_are_grouped_by_normalised_category(frame):
    predictions = frame(
        "state string, declarationType string, incidentType string, label double, predicted double",
        [("TX", "DR", None, 5.0, 2.0), (" tx", "EM", None, 1.0, 2.0)],
    )
    assert sorted(errors_by_segment(predictions).collect()) == [
        ("declarationType", "DR", 1, 3, 3),
        ("declarationType", "EM", 1, -1, 1),
        ("incidentType", "NAN", 2, 1, 2),
        ("state", "TX", 2, 1, 2),
    ]
