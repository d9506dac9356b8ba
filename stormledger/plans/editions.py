"""Compare downloaded snapshots of a feed to track record and schema changes over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormledger.feeds import KEY, PROJECT_MONEY_KEYWORDS, PUBLIC_ASSISTANCE
from stormledger.functions.csv_text import get_field
from stormledger.functions.parsing import parse_integer, parse_money
from stormledger.operators.rows import top_rows_per_group
from stormledger.plans.reports import write_reports
from stormledger.sources.downloads import LANDED, Downloads, field
from stormledger.sources.scratch import stage
from stormledger.sources.workspace import Workspace


def sum_projects_by_snapshot(downloads: Downloads) -> DataFrame:
    """Sum each valid project download's money columns by disaster, one `amount` row per column."""
    is_money = " OR ".join(
        f"contains(lower(columns[i]), '{k}')" for k in PROJECT_MONEY_KEYWORDS
    )
    snapshots = stage(
        downloads.of_source(PUBLIC_ASSISTANCE)
        .check()
        .where(f"status = '{LANDED}'")
        .selectExpr(
            "download_id",
            "columns",
            f"filter(sequence(0, n_columns - 1), i -> {is_money}) AS money_positions",
        )
    )
    return (
        downloads.parsed(snapshots)
        .withColumn(KEY, field(KEY))
        .withColumn(KEY, parse_integer(KEY))
        .selectExpr("*", f"explode(if({KEY} IS NULL, NULL, money_positions)) AS i")
        .withColumns(
            {"column_name": F.expr("columns[i]"), "amount": get_field("fields", "i")}
        )
        .groupBy("download_id", KEY, "column_name")
        .agg(F.sum(parse_money("amount")).alias("amount"))
    )


def diff_snapshot_records(downloads: Downloads) -> DataFrame:
    """Return records added, removed or changed between each source's latest two valid downloads.

    Both snapshots are compared in a single aggregation by record ID. This avoids a join and lets
    partial aggregation combine heavily duplicated IDs before the shuffle.
    """
    snapshots = stage(
        _get_latest_two_downloads(downloads).select(
            "download_id", "source", "is_new", "columns"
        )
    )
    agg_exprs = []
    for side, condition in (("old", "NOT is_new"), ("new", "is_new")):
        agg_exprs.append(F.expr(f"bool_or({condition}) AS in_{side}"))
        agg_exprs.append(
            F.expr(f"min_by(hash, if({condition}, record_id, NULL)) AS {side}_hash")
        )
    change_sql = """
        CASE WHEN NOT in_old THEN 'added'
             WHEN NOT in_new THEN 'removed'
             WHEN NOT old_hash <=> new_hash THEN 'changed'
        END"""
    return (
        downloads.parsed(snapshots)
        .withColumns({name: field(name) for name in ("id", "hash")})
        .groupBy("source", "id")
        .agg(*agg_exprs)
        .selectExpr(
            "source",
            "id",
            f"if(id IS NULL, NULL, {change_sql}) AS change",
            "old_hash",
            "new_hash",
        )
        .where("change IS NOT NULL")
    )


def diff_snapshot_headers(downloads: Downloads) -> DataFrame:
    """Return columns added, removed or moved between each source's latest two valid downloads."""
    change_sql = """
        CASE WHEN old_position IS NULL THEN 'added'
             WHEN new_position IS NULL THEN 'removed'
             WHEN old_position != new_position THEN 'moved'
        END"""
    return (
        _get_latest_two_downloads(downloads)
        .selectExpr("source", "is_new", "posexplode(columns) AS (i, column_name)")
        .groupBy("source", "column_name")
        .agg(
            F.expr("min(if(is_new, NULL, i + 1)) AS old_position"),
            F.expr("min(if(is_new, i + 1, NULL)) AS new_position"),
        )
        .withColumn("change", F.expr(change_sql))
        .where("change IS NOT NULL")
    )


def run_snapshot_reports(downloads: Downloads, workspace: Workspace) -> DataFrame:
    """Overwrite the snapshot comparison reports and return their sizes."""
    reports = {
        "download_changes": lambda: diff_snapshot_records(downloads),
        "header_changes": lambda: diff_snapshot_headers(downloads),
        "project_totals_by_edition": lambda: sum_projects_by_snapshot(downloads),
    }
    return write_reports(
        downloads.log.sparkSession, reports, workspace, "edition_index"
    )


def _get_latest_two_downloads(downloads: Downloads) -> DataFrame:
    """Return the latest two valid downloads per source, with the newer one flagged `is_new`.

    Sources with fewer than two valid downloads are excluded.
    """
    valid_downloads = downloads.check().where(f"status = '{LANDED}'")
    return (
        top_rows_per_group(valid_downloads, ["source"], [F.desc("download_id")], 2)
        .withColumn("n_editions", F.count("*").over(Window.partitionBy("source")))
        .where("n_editions = 2")
        .withColumn("is_new", F.expr("position = 1"))
    )
