import pytest

from stormledger.feeds import KEY, PROJECT_AMOUNT_COLUMNS, PUBLIC_ASSISTANCE
from stormledger.plans import updates
from stormledger.plans.cleaning import build_merged_disasters
from stormledger.plans.ingestion import load_feeds
from stormledger.queries.updates_sql import CURRENT_PROJECTS, REFRESHED_TOTALS
from stormledger.sources.keyed_table import KeyedTable
from stormledger.sources.tables import read_named
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql

RECORD_SCHEMA = f"id string, {KEY} bigint, projectAmount string, lastRefresh string"


def test_upserts_handle_incremental_duplicate_and_out_of_order_batches(
    spark, odd_dir, odd_tables, workspace
):
    refreshed_cols = [*PROJECT_AMOUNT_COLUMNS, "numProjects", "touched"]
    before = updates.initialize_disaster_table(
        load_feeds(spark, odd_dir), workspace
    ).read()
    updates_df = read_named(spark, odd_dir, "project_updates")

    # Skip the refresh after the first batch to simulate a failure between upsert and refresh.
    updates.upsert_projects(updates_df.where("update_id >= 200"), workspace)
    updates.upsert_projects(updates_df.where("update_id < 80"), workspace)
    updates.refresh_merged(spark, workspace)
    projects = updates.upsert_projects(
        updates_df.where("update_id BETWEEN 50 AND 250"), workspace
    )
    after = updates.refresh_merged(spark, workspace).read()

    expected_schema, _ = run_sql(CURRENT_PROJECTS, odd_dir)
    assert_matches_sql(
        projects.read().select(*dict(expected_schema)), CURRENT_PROJECTS, odd_dir
    )
    assert_matches_sql(after.select(KEY, *refreshed_cols), REFRESHED_TOTALS, odd_dir)
    refreshed_cols.append("original_replaced")
    assert_same_rows(
        after.drop(*refreshed_cols).collect(), before.drop(*refreshed_cols).collect()
    )

    version = updates.upsert_projects(updates_df, workspace).version()
    assert projects.changes(version - 1, version).isEmpty()
    assert_same_rows(
        updates.refresh_merged(spark, workspace).read().collect(), after.collect()
    )

    quarantined_df = KeyedTable(
        spark, workspace.quarantine("updates_without_id"), ["update_id"]
    ).read()
    invalid_update_ids = {
        row["update_id"] for row in odd_tables["project_updates"] if row["id"] is None
    }
    assert (
        sorted(row.update_id for row in quarantined_df.collect())
        == sorted(invalid_update_ids)
        != []
    )


@pytest.fixture
def three_disasters(spark, frame, odd_dir, workspace) -> list[int]:
    """Initialize the tables and return three disaster keys; the first has the only project ($10)."""
    raw_feeds = load_feeds(spark, odd_dir)
    keys = sorted(
        row[KEY] for row in build_merged_disasters(raw_feeds).select(KEY).collect()
    )[:3]
    project_df = frame(
        f"row_id bigint, {RECORD_SCHEMA}", [(1, "p", keys[0], "10", "2020-01-01")]
    )
    updates.initialize_disaster_table(
        {**raw_feeds, PUBLIC_ASSISTANCE: project_df}, workspace
    )
    return keys


def test_reassigning_project_twice_resets_intermediate_disaster(
    spark, frame, workspace, three_disasters
):
    first_key, second_key, third_key = three_disasters
    for update_id, key in enumerate([second_key, third_key]):
        update_df = frame(
            f"update_id bigint, {RECORD_SCHEMA}",
            [(update_id, "p", key, "20", "2021-01-01")],
        )
        updates.upsert_projects(update_df, workspace)
        merged_df = updates.refresh_merged(spark, workspace).read()
        affected_df = merged_df.where("touched OR projectAmount > 0").select(
            KEY, "projectAmount", "touched"
        )
        assert sorted(affected_df.collect()) == [(first_key, 0, True), (key, 20, True)]


def test_new_amount_column_is_stored_and_aggregated(
    spark, frame, workspace, three_disasters
):
    record = (1, "q", three_disasters[0], "5", "2021-01-01", "2.5")
    update_df = frame(f"update_id bigint, {RECORD_SCHEMA}, adminCost string", [record])
    projects = updates.upsert_projects(update_df, workspace).read()
    assert sorted(projects.select("id", "adminCost").collect()) == [
        ("p", None),
        ("q", 2.5),
    ]
    affected_df = updates.refresh_merged(spark, workspace).read().where("touched")
    assert affected_df.select("projectAmount", "adminCost").collect() == [(15, 2.5)]
