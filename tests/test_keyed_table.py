import pytest
from pyspark.sql import functions as F

from stormledger.settings import MAX_BROADCAST_BYTES
from stormledger.sources.keyed_table import KeyedTable
from stormledger.sources.scratch import measure
from tests.work import measured_work


@pytest.mark.parametrize("n_more", [0, 100], ids=["base rewritten", "changes kept"])
def test_time_travel_returns_snapshot_for_each_version(spark, frame, tmp_path, n_more):
    commits = [
        {1: "a", 2: "b"},
        {2: None, 3: "c"},
        {},
        {1: "A", 2: "again", 9: None},
        {3: None},
    ]
    commits[0] |= dict.fromkeys(range(100, 100 + n_more), "still")
    table = KeyedTable(spark, str(tmp_path), ["k"])
    snapshots, state = [], {}
    for changes in commits:
        table.commit(frame("k int, v string", changes.items()), delete_if=F.isnull("v"))
        state = {k: v for k, v in {**state, **changes}.items() if v is not None}
        snapshots.append(state)

    reopened = KeyedTable(spark, str(tmp_path), ["k"])
    for version, expected in enumerate(snapshots):
        assert sorted(reopened.read(version).collect()) == sorted(expected.items())
    input_dirs = {
        "/".join(path.split("/")[-3:-1]) for path in reopened.read(3).inputFiles()
    }
    change_dirs = {f"changes/{version:010d}" for version in (0, 1, 3)}
    assert input_dirs == (change_dirs if n_more else {"merged/0000000003"})
    assert set(reopened.differences(1).collect()) == {(3, "c", 1), (2, "b", -1)}


def test_failed_commit_leaves_table_readable_and_can_be_retried(spark, frame, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"])
    table.commit(frame("k bigint, v bigint", [(1, 1)]))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.commit(
            spark.range(0, 4, 1, 4).selectExpr("id AS k", "6 div (3 - id) AS v")
        )
    (tmp_path / "changes" / "0000000001" / "_temporary").mkdir(
        parents=True, exist_ok=True
    )
    assert table.read().collect() == [(1, 1)]

    assert table.commit(frame("k bigint, v bigint", [(1, 2)])) == 1
    table.commit(frame("k bigint, v bigint", [(1, 3)]), version=1)
    assert table.read().collect() == [(1, 2)]


def test_read_raises_when_table_has_no_commits(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, str(tmp_path), ["k"]).read()


@pytest.fixture
def large(spark, tmp_path, set_conf) -> KeyedTable:
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf(MAX_BROADCAST_BYTES.key, 0)
    table = KeyedTable(spark, str(tmp_path / "a table"), ["k"])
    table.commit(spark.range(100_000).selectExpr("id AS k", "0L AS v"))
    return table


def test_reads_and_lookups_do_not_shuffle_base_table(spark, large):
    updates_df = spark.range(0, 100_000, 100).selectExpr("id AS k", "1L AS v")
    large.commit(updates_df)
    with measured_work(spark) as metrics:
        assert large.read().agg(F.count("*"), F.sum("v")).first() == (100_000, 1000)
        assert large.differences(1).agg(F.count("*"), F.sum("v")).first() == (
            2000,
            1000,
        )
    assert metrics.rows_shuffled < 5000
    assert spark.catalog.listTables() == []


def test_point_lookup_avoids_full_table_scan(spark, frame, large):
    with measured_work(spark) as metrics:
        assert large.rows_for(measure(frame("k bigint", [77]))).collect() == [(77, 0)]
    assert metrics.rows_read < 15_000


def test_small_and_empty_commits_do_not_rewrite_table(spark, frame, large):
    with measured_work(spark) as metrics:
        for key in range(20):
            large.commit(frame("k bigint, v bigint", [(key, 1)]))
        files_before = large.read().inputFiles()
        large.commit(frame("k bigint, v bigint", []))
    assert metrics.rows_written == 20 and sorted(large.read().inputFiles()) == sorted(
        files_before
    )
    assert large.read().agg(F.count("*"), F.sum("v")).first() == (100_000, 20)
