import pytest

from stormledger.operators import joins
from stormledger.settings import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from stormledger.sources.scratch import measure
from tests.comparison import assert_same_rows


def test_join_adds_suffixes_to_overlapping_columns(frame):
    left = frame("k int, cost int", [(1, 10), (2, 20)])
    right = frame("k int, cost int, stateName string", [(1, 11, "x"), (3, 33, "y")])
    joined_df = joins.left_join_suffixed(left, right, "k", ("", "_pa"))
    assert joined_df.columns == ["k", "cost", "cost_pa", "stateName"]
    assert sorted(joined_df.collect()) == [(1, 10, 11, "x"), (2, 20, None, None)]
    assert joins.left_join_pruned(left, right, "k", ["state"]).columns == [
        "k",
        "cost_x",
        "cost_y",
    ]


@pytest.mark.parametrize(
    ("how", "match_nulls", "group_rows"),
    [
        ("left", False, 10),
        ("inner", True, 10),
        ("semi", False, 10),
        ("anti", True, 1000),
    ],
)
def test_lookup_above_broadcast_threshold_matches_broadcast_join(
    frame, set_conf, how, match_nulls, group_rows
):
    keys = [7] * 100 + [None] * 40 + [99] * 30 + list(range(40))
    fact_df = frame("row int, k int", enumerate(keys))
    lookup = measure(
        frame("k int, name string", [(k, f"n{k}") for k in [None, *range(0, 30)]])
    )
    baseline = joins.join_lookup(
        fact_df, lookup, ["k"], how, match_nulls=match_nulls
    ).collect()

    matched_ids = {
        row_id
        for row_id, k in enumerate(keys)
        if (match_nulls if k is None else k < 30)
    }
    all_ids = set(range(len(keys)))
    expected_ids = {"left": all_ids, "anti": all_ids - matched_ids}.get(
        how, matched_ids
    )
    assert sorted(row.row for row in baseline) == sorted(expected_ids)

    set_conf(MAX_BROADCAST_BYTES.key, 200)
    set_conf(MAX_GROUP_ROWS.key, group_rows)
    joined_df = joins.join_lookup(fact_df, lookup, ["k"], how, match_nulls=match_nulls)
    assert_same_rows(joined_df.collect(), baseline)


def test_skewed_join_key_is_spread_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_conf("spark.sql.shuffle.partitions", 32)
    set_conf(MAX_BROADCAST_BYTES.key, 1000)
    set_conf(MAX_GROUP_ROWS.key, 100)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    fact_df = spark.range(0, 9000, 1, 6).selectExpr("if(id % 3 = 0, 7, id) AS k")
    lookup = measure(spark.range(9000).selectExpr("id AS k", "id * 2 AS doubled"))
    df = joins.join_lookup(fact_df, lookup, ["k"]).selectExpr(
        "k", "spark_partition_id() AS task"
    )
    assert len({row.task for row in df.collect() if row.k == 7}) >= 5


def test_as_of_join_uses_latest_prior_row_and_preserves_nulls(frame):
    history_df = frame(
        "k string, since int, revision int, figure int",
        [
            ("a", 2000, 1, 10),
            ("a", 2002, 1, 20),
            ("a", 2002, 2, None),
            ("a", None, 3, 1),
            (None, 1, 4, 1),
        ],
    )
    fact_df = frame(
        "k string, year int",
        [*(("a", year) for year in (2000, 2002, 2003, None)), (None, 2005)],
    )
    joined_df = joins.join_as_of(
        fact_df, history_df, ["k"], "year", "since", "revision"
    )
    assert {row.year: (row.since, row.figure) for row in joined_df.collect()} == {
        2000: (None, None),
        2002: (2000, 10),
        2003: (2002, None),
        None: (None, None),
        2005: (None, None),
    }
