"""Test the budget and forecast cost ranges against held-out costs."""

import os

import pytest
from pyspark.sql import functions as F

from stormledger.feeds import KEY, TARGET
from stormledger.plans.budgeting import forecast_cost_ranges, pending_cost_budget
from stormledger.queries import inputs


def load_known_costs(spark, data_dir: str):
    return inputs.materialize_merged(spark, data_dir).where(f"{TARGET} > 0")


def mask_target(merged, condition: str):
    return merged.withColumn(TARGET, F.expr(f"if({condition}, 0, {TARGET})"))


def total(df, column: str) -> float:
    return df.agg(F.sum(column)).first()[0]


@pytest.fixture(scope="module")
def merged(spark, sample_dir):
    return load_known_costs(spark, sample_dir)


@pytest.mark.parametrize(("scale", "factor"), [("sf0.01", 1.5), ("sf0.1", 1.2)])
def test_budget_approximates_held_out_total(spark, sample_dir, scale, factor):
    merged = load_known_costs(spark, os.path.join(os.path.dirname(sample_dir), scale))
    budget = total(
        pending_cost_budget(mask_target(merged, f"{KEY} % 2 = 0")), "expected_cost"
    )
    assert 1 / factor < budget / total(merged.where(f"{KEY} % 2 = 0"), TARGET) < factor


def test_cost_ranges_cover_held_out_costs(merged):
    ranges = (
        forecast_cost_ranges(mask_target(merged, f"{KEY} % 4 = 0"))
        .join(merged, KEY)
        .toPandas()
    )
    assert len(ranges) == merged.where(f"{KEY} % 4 = 0").count()
    assert ranges.predicted_cost.between(ranges.low_cost, ranges.high_cost).all()
    covered = ranges[TARGET].between(ranges.low_cost, ranges.high_cost)
    assert covered.mean() == pytest.approx(0.8, abs=0.1)


@pytest.mark.parametrize("day", ["2052-01-01", "9999-12-31"])
def test_outlier_end_date_is_flagged_and_has_little_effect_on_budget(merged, day):
    masked_df = mask_target(merged, f"{KEY} % 2 = 0").where(
        "incidentBeginDate IS NOT NULL"
    )
    min_keys = dict(masked_df.groupBy(F.col(TARGET) == 0).agg(F.min(KEY)).collect())
    end_date_expr = f"if({KEY} IN {tuple(min_keys.values())}, TIMESTAMP_NTZ '{day}', incidentEndDate)"
    corrupted_df = masked_df.withColumn("incidentEndDate", F.expr(end_date_expr))

    baseline = total(pending_cost_budget(masked_df), "expected_cost")
    assert total(pending_cost_budget(corrupted_df), "expected_cost") == pytest.approx(
        baseline, rel=0.1
    )
    row = forecast_cost_ranges(corrupted_df).where(F.col(KEY) == min_keys[True]).first()
    assert row.out_of_range and 0 < row.low_cost < row.high_cost < baseline
