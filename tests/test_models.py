import numpy as np
import pandas as pd
import pytest

from stormledger.models.linear import Design, LinearModel
from stormledger.models.metrics import regression_metrics
from stormledger.models.normal_equations import ConvergenceError
from stormledger.models.training import fit, forward_selection
from stormledger.settings import MAX_MODEL_BYTES
from tests.least_squares import assert_least_squares

DESIGN = Design(
    ("kind", "twin", "single"), ("x", "double_x", "year", "gappy", "flat", "empty")
)


@pytest.fixture(scope="module")
def collinear() -> pd.DataFrame:
    """Return a dataset with collinear, constant, partially missing and all-missing features."""
    rng = np.random.default_rng(4)
    kind = rng.integers(0, 6, 120)
    x = rng.normal(size=120)
    pdf = pd.DataFrame(
        {"id": range(120), "x": x, "double_x": 2 * x, "flat": 0.1, "empty": np.nan}
    )
    pdf["kind"], pdf["twin"] = [f"K{k}" for k in kind], [f"T{k // 2}" for k in kind]
    pdf["single"], pdf["year"] = "ONLY", rng.integers(2020, 2023, 120)
    pdf["gappy"] = rng.choice([np.nan, np.inf, 1.0, 2.0, 7.0], 120)
    pdf["label"] = kind + 3 * x + 0.5 * (pdf.year - 2020) + rng.normal(size=120)
    return pdf


def test_fit_handles_collinear_features(spark, collinear):
    df = spark.createDataFrame(collinear).coalesce(2)
    model = fit(df.where("id < 90 AND kind != 'K5'"), DESIGN)
    predictions = model.score(df).toPandas().set_index("id").predicted
    assert_least_squares(
        predictions,
        collinear,
        collinear.query("id < 90 and kind != 'K5'"),
        DESIGN,
        1e-8,
    )
    assert model.medians["empty"] == 0 and model.slopes["flat"] == 0


def test_fit_is_exact_with_high_cardinality_feature(spark):
    df = spark.range(100_000).selectExpr(
        "string(id % 20000) AS applicant",
        "string(pmod(hash(id), 50)) AS state",
        "sin(id) AS x",
        "sqrt(id % 20000) - pmod(hash(id), 50) / 7 + 3 * sin(id) AS label",
    )
    model = fit(df, Design(("applicant", "state"), ("x",)))
    (max_error,) = model.score(df).selectExpr("max(abs(predicted - label))").first()
    assert max_error < 1e-6 and model.slopes["x"] == pytest.approx(3)


def test_fit_raises_when_solver_does_not_converge(spark, collinear, monkeypatch):
    monkeypatch.setattr("stormledger.models.normal_equations._TARGET_GRADIENT", 0.1)
    with pytest.raises(ConvergenceError):
        fit(spark.createDataFrame(collinear), DESIGN)


def test_fit_enforces_memory_limit_before_collecting_aggregates(
    spark, set_conf, collinear, monkeypatch
):
    set_conf(MAX_MODEL_BYTES.key, 1000)
    df = spark.createDataFrame(collinear)
    monkeypatch.delattr(type(df), "toArrow")
    with pytest.raises(ValueError, match=MAX_MODEL_BYTES.key):
        fit(df, DESIGN)


def test_underdetermined_model_fits_exactly_and_round_trips(spark, collinear, tmp_path):
    df = spark.createDataFrame(collinear[:4])
    model = fit(df, DESIGN)
    assert LinearModel.load(spark, model.save(spark, str(tmp_path / "model"))) == model
    assert all(
        row.predicted == pytest.approx(row.label) for row in model.score(df).collect()
    )
    assert model.train_mse == 0


def test_empty_training_set_yields_no_predictions_or_selected_features(
    spark, collinear, tmp_path
):
    df = spark.createDataFrame(collinear[:3])
    path = fit(df.limit(0), DESIGN).save(spark, str(tmp_path / "model"))
    scored_df = LinearModel.load(spark, path).score(df)
    assert regression_metrics(scored_df).first() == (3, None, None, None, None)
    assert forward_selection(df.limit(0), DESIGN, 3) == []


def test_forward_selection_breaks_ties_by_name(spark, collinear):
    steps = forward_selection(spark.createDataFrame(collinear), DESIGN, 6)
    assert [name for name, _ in steps] == [
        "double_x",
        "kind",
        "year",
        "gappy",
        "empty",
        "flat",
    ]


def test_regression_metrics_match_hand_computed_values(frame):
    rows = [
        ("a", 2.0, 13 / 6),
        ("a", 4.0, 22 / 6),
        ("a", 5.0, 31 / 6),
        ("b", 0.1, 1.1),
        ("b", 0.1, 1.1),
    ]
    metrics_df = regression_metrics(
        frame("g string, label double, predicted double", rows), ["g"], 4.0
    )
    assert sorted(metrics_df.collect()) == [
        ("a", 3, *map(pytest.approx, (1 / 18, 2 / 9, 27 / 28, 5 / 3))),
        ("b", 2, 1, 1, None, pytest.approx(3.9**2)),
    ]


def test_load_raises_when_model_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Train one first"):
        LinearModel.load(spark, str(tmp_path))
