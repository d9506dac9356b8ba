"""Check reports on small synthetic datasets against hand-computed values."""

from datetime import datetime
from math import expm1

import pytest

from stormledger.plans import development, editions, exploration, projects, quality
from stormledger.sources.downloads import Downloads
from tests.comparison import assert_same_rows

PROJECT_SCHEMA = """
    row_id bigint, disasterNumber bigint, pwNumber bigint, damageCategoryCode string,
    totalObligated string, lastObligationDate string"""
DECLARATION_SCHEMA = """
    row_id bigint, disasterNumber bigint, declarationDate string, state string,
    paProgramDeclared string, declarationType string, fyDeclared bigint, incidentType string,
    region bigint, iaProgramDeclared string, hmProgramDeclared string, tribalRequest string"""


def assert_rows(df, *expected) -> None:
    assert_same_rows(df.collect(), expected)


@pytest.fixture
def merged(frame):
    schema = """
        disasterNumber bigint, declarationDate timestamp_ntz, incidentType string,
        hmProgramDeclared boolean, totalObligatedAmountPa double, totalObligated double"""
    rows = [
        (1, datetime(2020, 12, 31, 23, 59), "Flood", True, 100.0, 95.0),
        (2, datetime(2020, 1, 1), "Flood", True, 300.0, 284.0),
        (3, datetime(2020, 1, 1), "Fire", False, 0.0, 0.004),
        (4, datetime(2021, 1, 1), "Fire", True, 200.0, 0.0),
        (5, None, "Snow", False, 0.0, 7.0),
        (6, datetime(2021, 6, 1), None, None, 50.0, 50.0),
    ]
    return frame(schema, rows)


@pytest.fixture
def funded(frame):
    rows = [
        (1, 2, 10, "A", "40", "2020-12-30"),
        (2, 2, 10, "A", "40", "2020-12-30"),
        (3, 2, 10, " a", "20", "2020-12-31"),
        (4, 2, 11, None, "-5", "2020-02-01"),
        (5, 1, 10, "A", "100", "never"),
        (6, 9, None, "B", "$12", None),
        (7, None, 10, "A", "1", "2020-02-01"),
    ]
    return frame(PROJECT_SCHEMA, rows)


@pytest.fixture
def raw(frame, funded):
    declaration_rows = [
        (1, 2, "2020-02-01", "TX", "True"),
        (2, 2, "2020-01-01", "la ", "TRUE"),
        (3, 2, "unknown", "tx", "1"),
        (4, 3, None, "OK", "0"),
    ]
    return {
        "declarations": frame(
            DECLARATION_SCHEMA, [(*row, *[None] * 7) for row in declaration_rows]
        ),
        "public_assistance": funded,
        "disaster_summaries": frame(
            "disasterNumber bigint, totalObligatedAmountPa string",
            [(2, "5"), (2, None), (9, "N/A")],
        ),
    }


@pytest.fixture
def logged(frame):
    """Return costs with log1p values of 1.1, 2.1 or 3.1 and a feature with twice that log1p."""
    rows = [
        (key, expm1(log), expm1(2 * log)) for key, log in [(1, 1.1), (2, 2.1), (3, 3.1)]
    ]
    schema = (
        "disasterNumber bigint, totalObligatedAmountPa double, totalObligated double"
    )
    return frame(schema, [*rows, (4, expm1(3.1), expm1(6.2)), (5, 1.0, None)])


def test_yearly_reports_exclude_null_declaration_dates(merged):
    assert_rows(exploration.yearly_counts(merged), (2020, 3), (2021, 2))
    trend_df = exploration.yearly_cost_trend(merged)
    assert_rows(trend_df, (2020, 100.0, 400.0, 3), (2021, 125.0, 250.0, 2))


def test_pivot_keeps_incident_types_with_null_cells(merged):
    expected = [
        ("Fire", 0.0, 200.0, 1),
        ("Flood", None, 200.0, 2),
        ("Snow", 0.0, None, 3),
    ]
    assert_rows(exploration.pivot_median(merged), *expected)


def test_top_k_breaks_ties_by_name_or_disaster_number(merged):
    assert_rows(exploration.top_values(merged, k=1), ("incidentType", 1, "Fire", 2))
    tied_df = merged.where("disasterNumber != 3")
    assert_rows(
        exploration.top_group_medians(tied_df, k=1), ("incidentType", 1, "Fire", 200.0)
    )
    preview = exploration.preview_rows(merged, k=6).orderBy("position").collect()
    assert [row.disasterNumber for row in preview] == [2, 3, 1, 4, 6, 5]


def test_pair_table_and_grids_use_log_scaled_complete_rows(frame, logged):
    ranking_df = frame("position int, column_name string", [(1, "totalObligated")])
    pairs_df = exploration.pair_table(logged, ranking_df).where(
        "disasterNumber IN (1, 5)"
    )
    assert_rows(pairs_df, (1, "Obligated", 2.2), (1, "ObligatedAmtPa", 1.1))
    cells = [(8, 4, 1), (16, 8, 1), (24, 12, 2)]
    expected_grid = [("Obligated", "ObligatedAmtPa", *cell) for cell in cells]
    assert_rows(exploration.build_pair_grid(logged, ranking_df), *expected_grid)
    assert_rows(
        exploration.build_scatter_grid(logged),
        *(("totalObligated", *cell) for cell in cells)
    )


def test_feature_signals(frame):
    df = frame("spike double, flat double", [(0.0, 1.0)] * 8 + [(9.0, None)])
    ranking_rows = [(1, "a", 0.9), (11, "b", 0.1)]
    ranking_df = frame("position int, column_name string, abs_r double", ranking_rows)
    assert_rows(
        exploration.feature_signals(df, ranking_df),
        ("high_skew", "spike", 3.0),
        ("low_variance", "flat", 0.0),
        ("missing", "flat", 1.0),
        ("target_correlation", "a", 0.9),
    )


def test_second_obligation_year_starts_after_365_days(funded, merged):
    pace_df = development.obligation_pace(funded, merged)
    assert_rows(pace_df, ("FLOOD", 0, 2, 80.0, 0.8), ("FLOOD", 1, 1, 20.0, 1.0))


def test_cost_trend_groups_by_damage_category(funded, merged):
    trend_df = projects.category_cost_trend(funded, merged)
    assert_rows(
        trend_df, (2020, "A", 4, 2, 200.0, 40.0), (2020, "NAN", 1, 1, -5.0, -5.0)
    )


def test_top_project_share_uses_only_positive_obligations(funded):
    top_df = projects.top_projects_per_disaster(funded, k=1)
    assert_rows(top_df, (1, 1, 5, 10, 100.0, 1.0), (2, 1, 1, 10, 40.0, 0.4))


def test_duplicate_project_counts_exclude_first_occurrence(funded):
    assert_rows(quality.summarize_duplicate_projects(funded), (2, 2, 1, 60.0))


def test_reconciliation_uses_five_percent_tolerance(merged):
    statuses = [
        row.status for row in sorted(quality.reconcile_obligations(merged).collect())
    ]
    assert statuses == [
        "agrees",
        "differs",
        "no_cost",
        "summary_only",
        "projects_only",
        "agrees",
    ]


def test_key_coverage(raw):
    assert_rows(
        quality.compute_key_coverage(raw),
        (True, True, True, 1, 4, 95.0),
        (True, False, False, 1, 0, 0.0),
        (False, False, True, 1, 1, 100.0),
        (False, True, True, 1, 1, 0.0),
    )


def test_conflicts_resolve_to_earliest_declaration_not_majority(raw):
    assert_rows(
        quality.find_declaration_conflicts(raw["declarations"]),
        (2, "state", 2, "LA", 2),
    )


def test_unparseable_values_are_counted_separately_from_nulls(raw):
    assert_rows(
        quality.raw_quality_report(raw).where("n_unreadable > 0"),
        ("declarations", "declarationDate", "date", 4, 1, 1, "unknown"),
        ("declarations", "paProgramDeclared", "flag", 4, 0, 2, "0"),
        ("public_assistance", "totalObligated", "money", 7, 0, 1, "$12"),
        ("disaster_summaries", "totalObligatedAmountPa", "money", 3, 1, 1, "N/A"),
    )


def test_diff_compares_latest_two_valid_snapshots(frame):
    headers = [
        (1, 200, "id"),
        (2, 200, "id,hash,old"),
        (3, 200, "id,new,hash"),
        (4, 500, None),
    ]
    log_df = frame(
        "download_id bigint, http_status int, header string, source string",
        [(*row, "declarations") for row in headers],
    )
    lines = {
        1: ["z"],
        2: ["a,1,x", "b,1,x", "c,1,x"],
        3: ["a,y,1", "b,y,2", "b,y,1", "d,y,NA"],
    }
    records_df = frame(
        "download_id bigint, record_id bigint, csv_text string",
        [
            (download_id, *row)
            for download_id in lines
            for row in enumerate(lines[download_id])
        ],
    )
    downloads = Downloads(log_df, records_df)
    assert_rows(
        editions.diff_snapshot_headers(downloads).drop("source"),
        ("hash", 2, 3, "moved"),
        ("old", 3, None, "removed"),
        ("new", None, 2, "added"),
    )
    assert_rows(
        editions.diff_snapshot_records(downloads).drop("source"),
        ("b", "changed", "1", "2"),
        ("c", "removed", "1", None),
        ("d", "added", None, None),
    )
