"""Helpers for writing report tables to a workspace."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from stormledger.concurrency import map_concurrently
from stormledger.sources.scratch import create_local_table
from stormledger.sources.tables import save_table, write_and_count
from stormledger.sources.workspace import Workspace

logger = logging.getLogger(__name__)


def write_reports(
    spark: SparkSession,
    report_builders: Mapping[str, Callable[[], DataFrame]],
    workspace: Workspace,
    index_name: str,
) -> DataFrame:
    """Overwrite reports concurrently, then save and return an index of row and column counts."""

    def write_report(name: str) -> tuple[str, int, int]:
        report = report_builders[name]()
        return (
            name,
            write_and_count(report, workspace.report(name)),
            len(report.columns),
        )

    index_rows = map_concurrently(spark, report_builders, write_report).values()
    logger.info("Saved %d reports under %s", len(index_rows), workspace.path("reports"))
    index_df = create_local_table(
        spark, index_rows, "report string, n_rows bigint, n_columns int"
    ).frame
    return save_table(index_df.coalesce(1), workspace.report(index_name))


def save_metrics(metrics: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    """Overwrite and log a small metrics report with one row per split, fold or year."""
    saved_df = save_table(metrics, workspace.report(name))
    if logger.isEnabledFor(logging.INFO):
        for row in sorted(saved_df.collect()):
            logger.info("%s: %s", name, row.asDict())
    return saved_df
