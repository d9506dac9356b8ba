from datetime import date, datetime

import pytest

from stormledger.feeds import KEY, PUBLIC_ASSISTANCE
from stormledger.plans.development import estimate_final_costs
from stormledger.queries import inputs
from stormledger.sources.tables import read_named
from tests.comparison import assert_same_rows


@pytest.fixture
def estimates(frame):
    """Return a function that estimates final costs for three disasters in consecutive years.

    The age-to-age development factors are 1.4 (age 0 to 1) and 1.2 (age 1 to 2).
    """
    declarations = [
        (1, datetime(2020, 6, 1)),
        (2, datetime(2021, 6, 1)),
        (3, datetime(2022, 6, 1)),
    ]
    merged = frame(
        f"{KEY} bigint, declarationDate timestamp_ntz", [*declarations, (4, None)]
    )
    valid_rows = [
        *[(1, "60", "2020-07-01"), (1, "40", "2019-01-01")],
        *[(1, "50", "2021-01-01"), (1, "30", "2022-01-01")],
        *[(2, "200", "2021-07-01"), (2, "70", "2022-07-01")],
        (3, "10", "2022-07-01"),
    ]
    excluded_rows = [(1, "-5", "2030-01-01"), (2, "9", "never"), (4, "9", "2031-01-01")]
    excluded_rows += [(9, "9", "2032-01-01"), (None, "9", "2022-01-01")]
    schema = f"{KEY} bigint, totalObligated string, lastObligationDate string"

    def collect_estimates(as_of: date | None = None, *extra_rows: tuple) -> list:
        projects = frame(schema, [*valid_rows, *excluded_rows, *extra_rows])
        return estimate_final_costs(projects, merged, as_of).collect()

    return collect_estimates


def test_recent_disasters_use_historical_development_factors(estimates):
    expected = [(1, 2020, 180.0, 1.0, 180.0), (2, 2021, 270.0, 1.2, 324.0)]
    expected += [(3, 2022, 10.0, 1.4 * 1.2, 16.8)]
    assert_same_rows(estimates(), [(*row, 0.0, date(2022, 7, 31)) for row in expected])


def test_estimates_exclude_obligations_after_valuation_date(estimates):
    valuation_date = date(2021, 12, 31)
    expected = [(1, 2020, 150.0, 1.0, 150.0, 30.0), (2, 2021, 200.0, 1.5, 300.0, 70.0)]
    expected += [(3, 2022, 0.0, None, None, 10.0)]
    assert_same_rows(
        estimates(valuation_date), [(*row, valuation_date) for row in expected]
    )


def test_development_years_align_with_mid_year_valuation_date(estimates):
    # Development years end in January: disaster 1 has 150 in its first year and 30 in its second.
    actual = {row[KEY]: row for row in estimates(date(2022, 2, 10))}
    assert actual[2].valuation_date == date(2022, 1, 31)
    assert actual[2].development_factor == pytest.approx(180 / 150)


@pytest.mark.parametrize("day", ["2026-03-01", "2052-01-01", "9999-12-31"])
def test_future_dated_row_is_reported_without_changing_factors(spark, sample_dir, day):
    merged = inputs.materialize_merged(spark, sample_dir, KEY, "declarationDate")
    projects = read_named(spark, sample_dir, PUBLIC_ASSISTANCE)
    before = estimate_final_costs(projects, merged).collect()
    future_dated_df = spark.range(1).selectExpr(
        f"{before[0][KEY]}L AS {KEY}",
        "'1' AS totalObligated",
        f"'{day}' AS lastObligationDate",
    )
    after = estimate_final_costs(
        projects.unionByName(future_dated_df, allowMissingColumns=True), merged
    )
    updated_row = (
        *before[0][:-2],
        before[0].obligated_later + 1,
        before[0].valuation_date,
    )
    assert_same_rows(after.collect(), [updated_row, *before[1:]])
