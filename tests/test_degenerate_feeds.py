"""Test that jobs return correct results when a feed is empty or has all-null columns."""

import pytest

from stormledger.feeds import (
    DECLARATIONS,
    DISASTER_SUMMARIES,
    KEY,
    PUBLIC_ASSISTANCE,
    SOURCES,
)
from stormledger.plans.cleaning import run_cleaning
from stormledger.queries import (
    cleaning_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
)
from tests.comparison import assert_matches_sql, fetch_sql_records
from tests.odd_tables import write_tables


@pytest.mark.parametrize(
    "empty", [[DECLARATIONS], [PUBLIC_ASSISTANCE, DISASTER_SUMMARIES]]
)
def test_cleaning_reports_row_counts_for_empty_feeds(
    spark, odd_tables, tmp_path, workspace, empty
):
    data_dir = write_tables(
        {s: [] if s in empty else odd_tables[s] for s in SOURCES}, tmp_path
    )
    cleaned = run_cleaning(spark, workspace, data_dir)
    assert_matches_sql(cleaned.table, cleaning_sql.MERGED, data_dir)
    steps = fetch_sql_records(cleaning_sql.ROWS_PER_STEP, data_dir)
    assert cleaned.row_counts == {step["stage"]: step["n_rows"] for step in steps}


def test_all_features_are_pruned_for_single_disaster(spark, tmp_path):
    tables = {source: [] for source in SOURCES}
    tables[DECLARATIONS] = [
        {"row_id": 1, KEY: 5, "paProgramDeclared": "True", "state": "TX"}
    ]
    data_dir = write_tables(tables, tmp_path)
    actual_df = features.run_transform(spark, data_dir)
    assert_matches_sql(actual_df, features_sql.FEATURE_TABLE, data_dir)


def test_source_without_valid_download_returns_no_rows(spark, odd_tables, tmp_path):
    failed_downloads = [
        row for row in odd_tables["downloads"] if row["download_id"] > 6
    ]
    data_dir = write_tables({**odd_tables, "downloads": failed_downloads}, tmp_path)
    actual_df = ingestion.ingest_one_source(spark, data_dir)
    assert_matches_sql(actual_df, ingestion_sql.LANDED_PROJECTS, data_dir)
