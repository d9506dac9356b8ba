"""Check the physical plan properties required to run at scale."""

import re

import pytest

from stormledger.feeds import PUBLIC_ASSISTANCE, TARGET
from stormledger.operators.encoding import label_encode
from stormledger.operators.quantiles import MEDIAN, exact_quantiles
from stormledger.plans.cleaning import build_merged_disasters
from stormledger.plans.ingestion import load_feeds
from stormledger.plans.projects import profile_project_costs, build_project_features
from stormledger.queries import (
    cleaning,
    exploration,
    features,
    inputs,
    projects,
    quality,
)
from stormledger.settings import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from tests.work import with_read_counter, measured_work


@pytest.fixture
def plan(set_conf, capsys):
    """Return a function that captures explain output with auto-broadcast and AQE disabled."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.enabled", False)
    set_conf("spark.sql.maxMetadataStringLength", 10_000)

    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def scanned_columns(plan_text: str) -> list[set[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def test_cleaning_shuffles_each_feed_once_after_partial_aggregation(
    spark, odd_dir, plan
):
    lines = plan(inputs.build_merged_view(spark, odd_dir)).splitlines()
    exchange_inputs = [
        lines[i + 1] for i, line in enumerate(lines) if "Exchange" in line
    ]
    assert len(exchange_inputs) == 3
    assert all("partial_" in line for line in exchange_inputs)


def test_merged_view_prunes_unused_feeds_and_columns(spark, odd_dir, plan):
    decl_columns = {"row_id", "disasterNumber", "declarationDate", "paProgramDeclared"}
    assert scanned_columns(plan(features.train_test_split(spark, odd_dir))) == [
        decl_columns
    ]
    costs_df = inputs.build_merged_view(spark, odd_dir).select(TARGET)
    assert scanned_columns(plan(costs_df)) == [
        decl_columns,
        {"row_id", "disasterNumber", TARGET},
    ]


def test_top_projects_applies_window_group_limit_before_shuffle(spark, odd_dir, plan):
    plan_text = plan(projects.top_projects_per_disaster(spark, odd_dir))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_text)


@pytest.mark.parametrize(
    "query",
    [
        cleaning.clean_declarations,
        cleaning.clean_disaster_summaries,
        cleaning.merge_datasets,
        exploration.log_corr_matrix,
        quality.raw_quality_report,
        projects.project_features,
        projects.approx_project_density,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_oversized_codegen_methods(
    spark, odd_dir, plan, query
):
    result_df = query(spark, odd_dir)
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan(result_df))
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan(result_df, "codegen"))
    assert max(map(int, method_sizes)) <= 8000


def test_exact_quantiles_avoids_sorting_large_groups(spark, set_conf):
    set_conf(MAX_GROUP_ROWS.key, 1000)
    set_conf("spark.sql.adaptive.enabled", False)
    df = spark.range(0, 300_001, 1, 4).selectExpr("id div 300000 AS g", "id AS x")
    with measured_work(spark) as metrics:
        medians = exact_quantiles(df, ["g"], "x", MEDIAN).collect()
    assert dict(medians) == {0: 149_999.5, 1: 300_000}
    assert metrics.rows_shuffled < 30_000


@pytest.mark.parametrize(("job", "n_scans"), [("features", 2), ("profile", 1)])
def test_project_feed_is_scanned_at_most_twice_above_size_thresholds(
    spark, sample_dir, set_conf, job, n_scans
):
    set_conf(MAX_GROUP_ROWS.key, 100)
    set_conf(MAX_BROADCAST_BYTES.key, 2000)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.shuffle.partitions", 32)
    raw = load_feeds(spark, sample_dir)
    df, rows_read = with_read_counter(raw[PUBLIC_ASSISTANCE])
    if job == "features":
        build_project_features(
            df, build_merged_disasters({**raw, PUBLIC_ASSISTANCE: df})
        ).collect()
    else:
        profile_project_costs(df).collect()
    assert rows_read.value == n_scans * raw[PUBLIC_ASSISTANCE].count()


def test_label_encoding_with_large_lookups_scans_input_once(spark, set_conf, plan):
    set_conf(MAX_GROUP_ROWS.key, 50)
    set_conf(MAX_BROADCAST_BYTES.key, 1000)
    columns = ["a", "b", "c"]
    df = spark.range(0, 300, 1, 2).selectExpr(
        "id",
        *(
            f"lpad(if(id % 3 = {i}, 0, id), 3, '0') AS {c}"
            for i, c in enumerate(columns)
        ),
    )
    encoded_df = label_encode(df, columns)
    assert (
        sum("id" in scan_columns for scan_columns in scanned_columns(plan(encoded_df)))
        == 1
    )
    assert encoded_df.where("id = 299").first() == (299, 200, 199, 0)
