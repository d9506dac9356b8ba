"""Test the statistical operators against NumPy, pandas and hand-computed values."""

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from stormledger.operators import correlation, distributions, drift, profiling, trends
from stormledger.operators.density import kernel_density


@pytest.fixture
def small(frame):
    return frame(
        "x double, same double", [(1.0, 0.1), (2.0, 0.1), (3.0, 0.1), (10.0, None)]
    )


@pytest.fixture
def gappy(frame):
    """Return Spark and pandas DataFrames of skewed, correlated columns with random nulls."""
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 1))
    pdf = pd.DataFrame(
        np.exp(2 * base + rng.normal(size=(300, 3))) - 0.2, columns=[*"abc"]
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.1)
    pdf["flat_where_a"] = np.where(pdf.a.isna(), rng.random(300), 0.3)
    rows = [
        tuple(None if np.isnan(x) else x for x in row)
        for row in pdf.to_numpy().tolist()
    ]
    return frame(", ".join(f"{name} double" for name in pdf), rows).repartition(5), pdf


def reference_kde(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    h = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min() - 3 * h, values.max() + 3 * h, 200)
    kernels = np.exp(-(((grid[:, None] - values) / h) ** 2) / 2) / (
        h * np.sqrt(2 * np.pi)
    )
    return grid, kernels.mean(axis=1)


def huber_loss(x: np.ndarray, y: np.ndarray, slope: float, intercept: float) -> float:
    abs_error = np.abs(y - intercept - slope * x)
    return np.where(abs_error <= 1, abs_error**2 / 2, abs_error - 0.5).mean()


def min_huber_loss(x: np.ndarray, y: np.ndarray) -> float:
    design = np.column_stack([x, np.ones_like(x)])
    coefficients = np.zeros(2)
    for _ in range(5000):
        sqrt_weights = 1 / np.sqrt(np.maximum(np.abs(y - design @ coefficients), 1))
        coefficients = np.linalg.lstsq(
            design * sqrt_weights[:, None], y * sqrt_weights
        )[0]
    return huber_loss(x, y, *coefficients)


def test_statistics_match_hand_computed_values(small):
    stats = {
        row.column_name: row[1:]
        for row in profiling.compute_std_and_skew(small).collect()
    }
    assert stats == {"x": pytest.approx((4.082483, 1.763633)), "same": (0, 0)}
    assert distributions.box_stats(small, "x").first() == (
        4,
        1.75,
        2.5,
        4.75,
        1,
        3,
        0,
        1,
    )
    assert distributions.find_outliers(small, "x").collect() == [
        (10, None, "high", 9.25)
    ]
    assert profiling.low_variance(small).collect() == [("same", 0)]
    assert [row.column_name for row in profiling.high_skew(small).collect()] == ["x"]


def test_value_on_iqr_fence_is_not_an_outlier(frame):
    df = frame("x double", [-2.0, 1.0, 2.0, 3.0, 6.0])
    assert distributions.find_outliers(df, "x").isEmpty()
    assert distributions.box_stats(df, "x").first()[4:] == (-2, 6, 0, 0)


def test_describe_numeric_matches_pandas(gappy):
    df, pdf = gappy
    for row in profiling.describe_numeric(df).collect():
        assert row[1:] == pytest.approx(pdf[row.column_name].describe().tolist())


def test_histograms_match_numpy(small):
    values = {"x": [1, 2, 3, 10], "same": [0.1] * 3}
    specs = [("x", 3), ("x", 7), ("same", 5)]
    bins = distributions.histograms(small, specs).orderBy("bin").collect()
    for name, n_bins in specs:
        counts, edges = np.histogram(values[name], n_bins)
        actual = [
            row for row in bins if (row.column_name, row.n_bins) == (name, n_bins)
        ]
        assert [row.n for row in actual] == counts.tolist()
        assert [
            actual[0].lower_edge,
            *(row.upper_edge for row in actual),
        ] == pytest.approx(edges)


def test_correlations_drop_nulls_pairwise(gappy):
    df, pdf = gappy
    expected = np.log1p(pdf.clip(lower=0)).corr()
    actual = {(a, b): r for a, b, _, r in correlation.log_corr_matrix(df).collect()}
    assert actual.pop(("flat_where_a", "a")) is None
    assert (
        actual == {pair: pytest.approx(expected.loc[pair]) for pair in actual}
        and len(actual) == 5
    )


def test_kernel_density_matches_reference_kde(frame):
    rng = np.random.default_rng(3)
    groups = {
        "spiked": np.concatenate([np.zeros(400), rng.normal(11, 2, 1600), [90.0]]),
        "two": np.array([1.0, 1.0 + 1e-3]),
    }
    rows = [(g, x) for g, values in groups.items() for x in values.tolist()]
    rows += [("flat", 0.1)] * 9 + [("single", 1.0), ("two", None)]
    curves = kernel_density(frame("g string, v double", rows), ["g"], "v").toPandas()
    assert set(curves.g) == set(groups)
    for name, values in groups.items():
        curve = curves[curves.g == name].sort_values("point")
        grid, density = reference_kde(values)
        assert curve.x.tolist() == pytest.approx(grid.tolist())
        assert curve.density.tolist() == pytest.approx(
            density.tolist(), rel=1e-9, abs=1e-20
        )


def test_trend_requires_three_points_and_non_constant_feature(frame):
    log_rows = [
        (1, 2, 5, 1),
        (2, 4, 5, 2),
        (3, 5, 5, None),
        (None, 9, 5, None),
        (7, None, 5, 3),
    ]
    rows = [
        tuple(None if v is None else float(np.expm1(v)) for v in row)
        for row in log_rows
    ]
    df = frame("x double, y double, flat double, rare double", rows)
    assert sorted(trends.loglog_trend(df, ["x", "flat", "rare"], "y").collect()) == [
        ("flat", 4, None, None),
        ("x", 3, pytest.approx(1.5), pytest.approx(2 / 3)),
    ]


@pytest.mark.parametrize("n", [4, 500])
def test_robust_trend_minimizes_huber_loss(frame, n):
    rng = np.random.default_rng(n)
    x = rng.uniform(0, 15, n)
    y = np.where(np.arange(n) % 5 < 2, 0, np.abs(3 + 0.8 * x + rng.normal(0, 2, n)))
    features = {"x": x, "zeroed": x * (np.arange(n) % 2), "flat": np.full(n, 0.7)}
    rows = np.expm1(np.column_stack([y, *features.values()])).tolist()
    df = frame("y double, x double, zeroed double, flat double", map(tuple, rows))
    fits = {
        row.feature: row
        for row in trends.fit_robust_loglog_trend(df, [*features], "y").collect()
    }
    assert fits["flat"].slope == 0
    for name, values in features.items():
        fit = fits[name]
        assert fit.mean_loss == pytest.approx(
            huber_loss(values, y, fit.slope, fit.intercept)
        )
        assert fit.mean_loss <= min_huber_loss(values, y) + 1e-9


def test_population_stability_matches_hand_computed_values(frame):
    baseline = [(False, "a", 1.0, None)] * 3 + [(False, " B", 2.0, None)]
    recent = [(True, "b", 1.0, None)] * 3 + [(True, "A", 9.0, 4.0)]
    df = frame(
        "late boolean, c string, x double, new double",
        [*baseline, *recent, (None,) * 4],
    )
    psi_df = drift.population_stability(df, df.late, ["c"], ["x", "new"])
    assert sorted(psi_df.collect()) == [
        ("c", 2, pytest.approx(2 * (0.7 - 0.3) * np.log(0.7 / 0.3))),
        ("new", 2, pytest.approx(0.2 * np.log(0.9 / 0.7) + 0.2 * np.log(0.3 / 0.1))),
        ("x", 2, 0),
    ]
    recent_df = df.where("late")
    assert drift.population_stability(recent_df, df.late, [], ["x"]).first() == (
        "x",
        1,
        None,
    )


def test_statistics_report_every_column_for_empty_input(frame):
    empty_df = frame("a double, b int, t string, d timestamp_ntz", [])
    summary = profiling.describe_all(empty_df).collect()
    assert {row.column_name: row.n for row in summary} == dict.fromkeys("abtd", 0)
    assert [row.n_rows for row in profiling.table_shape(empty_df).collect()] == [0] * 4
    assert profiling.profile_column(empty_df, "a").collect() == [
        (0, 0, 0, 0, *[None] * 7)
    ]
    assert distributions.box_stats(empty_df, "a").collect() == [(0, *[None] * 5, 0, 0)]
    assert correlation.log_corr_matrix(empty_df).collect() == [("b", "a", 0, None)]
    assert distributions.histograms(empty_df, [("a", 5)]).isEmpty()
    assert trends.fit_robust_loglog_trend(empty_df, ["b"], "a").isEmpty()


def test_describe_all_handles_string_only_and_numeric_only_schemas(frame):
    (text,) = profiling.describe_all(frame("t string", ["a"])).collect()
    (numeric,) = profiling.describe_all(frame("x int", [5])).collect()
    assert (text.column_name, text.n, numeric.column_name, numeric.q3) == (
        "t",
        1,
        "x",
        5,
    )


def test_robust_trend_iterates_until_convergence(frame, monkeypatch):
    stalled_iterations = iter(range(201))
    original_advance = trends._HuberSearch.advance
    original_huber_sums = trends._huber_sums
    cached_sums = []

    def fake_huber_sums(residuals):
        cached_sums[:] = cached_sums or original_huber_sums(residuals).collect()
        if next(stalled_iterations, None) is None:
            monkeypatch.setattr(trends._HuberSearch, "advance", original_advance)
            return original_huber_sums(residuals)
        return SimpleNamespace(collect=lambda: cached_sums)

    monkeypatch.setattr(trends._HuberSearch, "advance", lambda search, sums: None)
    monkeypatch.setattr(trends, "_huber_sums", fake_huber_sums)
    points = [(1.0, 2.0), (3.0, 5.0), (9.0, 1e9), (20.0, 30.0), (50.0, 90.0)]
    (fit,) = trends.fit_robust_loglog_trend(
        frame("x double, y double", points), ["x"], "y"
    ).collect()
    assert fit.mean_loss == pytest.approx(min_huber_loss(*np.log1p(points).T), rel=1e-9)
