"""Run the queries on the sample tables through the CLI and compare with the reference SQL."""

import pytest

from stormledger.llm import queries_sql
from stormledger.llm.__main__ import main
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize(
    ("command", "sql"),
    [
        pytest.param("exact-duplicates", queries_sql.EXACT_DUPLICATES, id="exact"),
        pytest.param("near-duplicates", queries_sql.NEAR_DUPLICATES, id="near"),
        pytest.param("warc-round-trip", queries_sql.ARCHIVED_PAGES, id="warc"),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, tmp_path, command, sql):
    output_path = str(tmp_path / "result")
    main([command, "--data", sample_dir, "--output", output_path], spark)
    assert_matches_sql(spark.read.parquet(output_path), sql, sample_dir)
