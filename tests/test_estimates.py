"""Test that approximate queries match brute-force results within their documented error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from stormledger.feeds import PROJECT_AMOUNT_COLUMNS, SOURCES, TARGET
from stormledger.operators import sketches
from stormledger.plans.exploration import GROUPING_COLUMNS, TREND_FEATURES
from stormledger.plans.projects import HIGH_CARDINALITY_COLUMNS, PERCENTILES
from stormledger.queries import exploration, projects, quality
from stormledger.queries.cleaning_sql import MERGED
from stormledger.queries.projects_sql import TYPED_PROJECTS
from stormledger.queries.values_sql import category, number
from tests.comparison import fetch_sql_records
from tests.test_statistics import reference_kde, min_huber_loss


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_rank(estimate: float, values: list[float], p: float) -> None:
    sorted_values, n = sorted(values), len(values)
    low = math.floor((p - 0.001) * n)
    high = math.ceil((p + 0.001) * n) + 1
    assert (
        sorted_values[min(max(low, 1), n) - 1]
        <= estimate
        <= sorted_values[min(high, n) - 1]
    )


def test_approx_project_quantiles(spark, data_dir):
    rows = fetch_sql_records(TYPED_PROJECTS, data_dir)
    actual = projects.approx_project_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (c, p) for c in PROJECT_AMOUNT_COLUMNS for p in PERCENTILES
    )
    for name, percentile, n, estimate in actual:
        assert n == len(rows)
        assert_near_rank(estimate, [row[name] for row in rows], percentile / 100)


def test_approx_group_medians(spark, data_dir):
    groups = defaultdict(list)
    for row in fetch_sql_records(
        f"SELECT *, year(declarationDate) declaration_year FROM ({MERGED})", data_dir
    ):
        for name in (*GROUPING_COLUMNS, "declaration_year"):
            if row[name] is not None:
                groups[name, str(row[name])].append(row[TARGET])
    actual = exploration.approx_group_medians(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(v)) for key, v in groups.items()
    )
    for name, value, _, estimate in actual:
        assert_near_rank(estimate, groups[name, value], 0.5)


def test_approx_impute_median(spark, data_dir):
    sql = f"""SELECT row_id, {category("damageCategoryCode")} kind, {number("projectAmount")} amount
              FROM public_assistance"""
    rows = {row["row_id"]: row for row in fetch_sql_records(sql, data_dir)}
    actual = projects.approx_impute_median(spark, data_dir).collect()
    fill_values = defaultdict(set)
    assert sorted(row.row_id for row in actual) == sorted(rows)
    for row_id, damage_category, imputed, amount in actual:
        assert (damage_category, imputed) == (
            rows[row_id]["kind"],
            rows[row_id]["amount"] is None,
        )
        if imputed:
            fill_values[damage_category].add(amount)
        else:
            assert amount == rows[row_id]["amount"]
    for damage_category, (fill_value,) in fill_values.items():
        observed_amounts = [
            r["amount"]
            for r in rows.values()
            if r["kind"] == damage_category and r["amount"] is not None
        ]
        assert_near_rank(fill_value, observed_amounts, 0.5)


def test_approx_distinct_counts(spark, data_dir):
    tables = {
        source: fetch_sql_records(f"FROM {source}", data_dir) for source in SOURCES
    }
    actual = quality.approx_distinct_counts(spark, data_dir).collect()
    assert len(actual) == sum(len(rows[0]) - 1 for rows in tables.values())
    for source, name, n, estimate in actual:
        values = [row[name] for row in tables[source] if row[name] is not None]
        assert n == len(values) >= estimate and (estimate > 0) == (n > 0)
        assert estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_approx_frequent_values(spark, data_dir):
    rows = fetch_sql_records("FROM public_assistance", data_dir)
    actual = projects.approx_frequent_values(spark, data_dir).collect()
    for name in HIGH_CARDINALITY_COLUMNS:
        counts = Counter(str(row[name]) for row in rows if row[name] is not None)
        reported = {row.category: row for row in actual if row.column_name == name}
        total = counts.total()
        assert {
            value for value, n in counts.items() if n >= 0.01 * total
        } <= reported.keys()
        for value, row in reported.items():
            assert row.n_total == total and counts[value] >= 0.005 * total
            assert abs(row.n_estimate - counts[value]) <= 0.005 * total


def test_approx_frequent_values_with_mostly_nulls_and_cardinality_above_sketch_size(
    spark,
):
    value_expr = (
        "CASE WHEN id % 10 > 0 THEN NULL WHEN id % 1000 = 0 THEN -1 ELSE id END AS v"
    )
    df = spark.range(0, 1_000_000, 1, 5).selectExpr(value_expr)
    ((_, frequent_value, estimate, total),) = sketches.approx_frequent_values(
        df, ["v"]
    ).collect()
    assert (frequent_value, total) == ("-1", 100_000) and estimate == pytest.approx(
        1000, abs=250
    )


def test_approx_project_density(spark, data_dir):
    log_amounts = defaultdict(list)
    for row in fetch_sql_records(TYPED_PROJECTS, data_dir):
        log_amounts[row["category"]].append(math.log1p(max(row["projectAmount"], 0)))
    curves = (
        projects.approx_project_density(spark, data_dir).toPandas().sort_values("point")
    )
    assert set(curves.category) == set(log_amounts)
    for damage_category, values in log_amounts.items():
        grid, density = reference_kde(np.array(values))
        curve = curves[curves.category == damage_category]
        assert np.allclose(curve.x, grid) and np.allclose(
            curve.density, density, atol=1e-12
        )


def test_robust_trends_minimize_huber_loss(spark, data_dir):
    rows = fetch_sql_records(MERGED, data_dir)
    log_values = {
        c: np.log1p([max(row[c], 0) for row in rows]) for c in (*TREND_FEATURES, TARGET)
    }
    actual = exploration.robust_loglog_trend(spark, data_dir).collect()
    assert {row.feature: row.mean_loss for row in actual} == {
        name: pytest.approx(
            min_huber_loss(log_values[name], log_values[TARGET]), rel=1e-9
        )
        for name in TREND_FEATURES
    }
