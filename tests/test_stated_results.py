"""Compare each SQL-expressible query with its reference SQL on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stormledger.queries import cleaning_sql, features_sql, steps
from tests.comparison import assert_matches_sql, fetch_sql_records
from tests.stated_results import REFERENCE_QUERIES


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir):
    """Run the selected comparisons concurrently, since each uses only one core."""
    data_dirs = {"sample": sample_dir, "odd": odd_dir}

    def compare(query, data: str) -> None:
        assert_matches_sql(
            query(spark, data_dirs[data]), REFERENCE_QUERIES[query], data_dirs[data]
        )

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize("query", REFERENCE_QUERIES)
def test_query_matches_reference_sql(request, comparisons, query, data):
    comparisons[request.node.name].result()


def test_drop_constant_columns_matches_reference_sql(spark, odd_dir):
    decisions = fetch_sql_records(features_sql.PRUNING_DECISIONS, odd_dir)
    constant_columns = ", ".join(
        r["column_name"] for r in decisions if r["decision"] == "constant"
    )
    sql = f"SELECT * EXCLUDE ({constant_columns}) FROM ({cleaning_sql.MERGED})"
    assert_matches_sql(steps.drop_constant_columns(spark, odd_dir), sql, odd_dir)
