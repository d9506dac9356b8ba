"""Test that results are unchanged when Spark retries tasks that fail mid-execution."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from stormledger.feeds import KEY, PUBLIC_ASSISTANCE
from stormledger.operators.encoding import label_encode
from stormledger.plans import cleaning, projects
from stormledger.plans.ingestion import load_feeds
from stormledger.queries import cleaning_sql, projects_sql, steps_sql
from stormledger.settings import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from stormledger.sources.keyed_table import KeyedTable
from stormledger.sources.scratch import measure, stage
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.fixture
def fragile_feeds(spark, odd_dir, tmp_path):
    """Yield raw feeds in which each task's first attempt fails after emitting its rows."""
    failure_marker = tmp_path / "a_task_failed"

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise OSError("planned loss of a task")

    def inject_failures(df: DataFrame) -> DataFrame:
        return df.repartition(3).mapInArrow(fail_first_attempt, df.schema)

    yield {
        source: inject_failures(df) for source, df in load_feeds(spark, odd_dir).items()
    }
    assert failure_marker.exists()


def test_staging_writes_and_counts_each_row_exactly_once(spark, fragile_feeds, odd_dir):
    expected = measure(load_feeds(spark, odd_dir)[PUBLIC_ASSISTANCE])
    staged = stage(fragile_feeds[PUBLIC_ASSISTANCE])
    assert (staged.n_rows, staged.n_bytes) == (expected.n_rows, expected.n_bytes)
    assert_same_rows(staged.frame.collect(), expected.frame.collect())


def test_merged_table_is_fully_committed_after_retries(
    spark, fragile_feeds, odd_dir, tmp_path
):
    table = KeyedTable(spark, str(tmp_path / "merged"), [KEY])
    table.commit(cleaning.build_merged_disasters(fragile_feeds))
    assert_matches_sql(table.read(), cleaning_sql.MERGED, odd_dir)


def test_multi_pass_quantiles_are_correct_after_retries(
    fragile_feeds, odd_dir, set_conf
):
    set_conf(MAX_GROUP_ROWS.key, 50)
    profiles_df = projects.profile_project_costs(fragile_feeds[PUBLIC_ASSISTANCE])
    assert_matches_sql(profiles_df, projects_sql.PROJECT_SIZE_PROFILES, odd_dir)


def test_range_partitioned_encoding_is_correct_after_retries(
    fragile_feeds, odd_dir, set_conf
):
    set_conf(MAX_GROUP_ROWS.key, 30)
    set_conf(MAX_BROADCAST_BYTES.key, 1000)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    columns = ["applicantId", "county"]
    encoded_df = label_encode(
        fragile_feeds[PUBLIC_ASSISTANCE].select("row_id", *columns), columns
    )
    assert_matches_sql(encoded_df, steps_sql.ENCODED_PROJECTS, odd_dir)
