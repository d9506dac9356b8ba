"""Check that query results are unchanged above all size thresholds, as on very large tables."""

import pytest

from stormledger.queries import (
    exploration,
    features,
    ingestion,
    projects,
    quality,
    updates,
)
from stormledger.settings import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from tests.comparison import assert_matches_sql
from tests.stated_results import REFERENCE_QUERIES


@pytest.mark.parametrize(
    "query",
    [
        ingestion.download_changes,
        features.attach_state_indicators,
        exploration.describe_dates,
        quality.repeated_projects,
        projects.project_features,
        projects.project_cost_outliers,
        updates.refresh_merged,
    ],
)
def test_query_matches_reference_sql_above_size_thresholds(
    spark, odd_dir, set_conf, query
):
    set_conf(MAX_GROUP_ROWS.key, 8)
    set_conf(MAX_BROADCAST_BYTES.key, 300)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_matches_sql(query(spark, odd_dir), REFERENCE_QUERIES[query], odd_dir)
