import hashlib

import pytest
from pyspark.sql import functions as F

from stormledger.operators import columns, missing, pruning, rows


def test_column_matching_case_sensitivity(frame):
    df = frame("a int, b int, stateName int, lastUpdated int", []).toDF(
        "id", "Hash", "stateName", "lastUpdated"
    )
    assert columns.drop_columns(df, ["id", "hash", "absent"]).columns[0] == "Hash"
    assert (
        columns.drop_columns(df, ["HASH"], ignore_case=True).columns[1] == "stateName"
    )
    assert columns.drop_by_substring(df, ["Date", "date"]).columns == [
        "id",
        "Hash",
        "stateName",
    ]
    assert columns.exclude_by_prefix(df, "id", ["i", "state", "Last"]).columns == [
        "id",
        "Hash",
        "lastUpdated",
    ]
    assert columns.columns_with_keyword(df, ["name", "hash"]) == ["Hash", "stateName"]
    assert columns.select_existing(df, ["stateName", "hash", "id"]).columns == [
        "stateName",
        "id",
    ]


def test_numeric_columns_excludes_booleans_and_timestamps(frame):
    df = frame("a int, b boolean, c timestamp_ntz, d double, e string", [])
    assert columns.numeric_columns(df) == ["a", "d"]


@pytest.mark.parametrize("order", [["position"], ["position", "a"]])
def test_deduplication_keeps_entire_row_including_nulls(frame, order):
    df = frame(
        "a string, k int, position bigint, b double",
        [
            ("x", 1, 9, 1.0),
            (None, 1, 2, None),
            ("y", None, 5, 2.0),
            ("z", None, None, 3.0),
        ],
    ).repartition(3)
    first_df = rows.keep_first(df, ["k"], order)
    last_df = rows.keep_last(df, ["k"], order)
    assert set(first_df.collect()) == {(None, 1, 2, None), ("z", None, None, 3.0)}
    assert set(last_df.collect()) == {("x", 1, 9, 1.0), ("y", None, 5, 2.0)}


def test_deduplication_without_ordering_is_independent_of_partitioning(frame):
    df = frame("k int, a int, b int", [(i % 3, i * 7 % 5, -i) for i in range(60)])
    results = [
        sorted(rows.keep_first(df.repartition(n), ["k"]).collect()) for n in (1, 7)
    ]
    assert results[0] == results[1] == [(0, 0, -45), (1, 0, -55), (2, 0, -50)]


def test_flag_filter_is_noop_when_column_is_missing(frame):
    df = frame("f boolean", [True, False, None])
    assert rows.filter_flag_true(df, "f").count() == 1
    assert rows.filter_flag_true(df, "other").count() == 3


def test_splits_and_folds_depend_only_on_key_hash(spark):
    df = rows.assign_folds(rows.train_test_split(spark.range(-50, 200), "id"), "id", 5)
    for key, split, fold in df.collect():
        key_hash = int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16)
        assert (split, fold) == (
            "train" if key_hash < 0.8 * 2**32 else "test",
            key_hash % 5,
        )


def test_top_rows_per_group_breaks_ties_by_sort_order(frame):
    df = frame(
        "g int, n int, name string",
        [(1, 5, "b"), (1, 5, "a"), (1, 9, "c"), (2, 1, "d")],
    )
    top_df = rows.top_rows_per_group(df, ["g"], [F.desc("n"), "name"], 2)
    assert sorted(top_df.select("g", "position", "name").collect()) == [
        (1, 1, "c"),
        (1, 2, "a"),
        (2, 1, "d"),
    ]


def test_imputed_median_is_not_rounded_and_all_null_column_stays_null(frame):
    values = [1, 2, 3, 10, None]
    df = frame(
        "id int, x int, none double, t string",
        [(i, x, None, None) for i, x in enumerate(values)],
    )
    imputed_df = missing.fill_unknown(missing.impute_median(df))
    assert imputed_df.dtypes[:2] == [("id", "int"), ("x", "double")]
    assert imputed_df.where("id = 4").first() == (4, 2.5, None, "UNKNOWN")


def test_imputes_median_per_group(frame):
    df = frame(
        "g string, x double", [(None, 1.0), (None, 4.0), (None, None), ("b", None)]
    )
    imputed_df = missing.impute_group_median(df, ["g"], "x").where("imputed")
    assert set(imputed_df.select("g", "x").collect()) == {(None, 2.5), ("b", None)}


def test_columns_with_at_most_one_distinct_non_null_value_are_constant(frame):
    df = frame(
        "Key int, a string, b string, c int",
        [(1, "x", "x", None), (2, None, "X", None)],
    )
    assert pruning.classify_columns_for_pruning(df, ["KEY", "c"]) == {
        "Key": "identifier",
        "a": "constant",
        "b": "kept",
        "c": "constant",
    }
    assert pruning.drop_constant_columns(df).collect() == [(1, "x"), (2, "X")]
    assert pruning.find_constant_columns(df.limit(0)) == df.columns
