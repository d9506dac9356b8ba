"""Incremental upserts of new and revised project records, writing only the changed rows.

The current version of a project is determined by the records themselves, not by arrival order.
Updates are therefore idempotent and can be applied in separate batches or out of order.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.concurrency import run_concurrently
from stormledger.feeds import KEY, PUBLIC_ASSISTANCE, ROW_ID
from stormledger.operators.casting import parse_timestamps
from stormledger.operators.columns import drop_columns
from stormledger.operators.joins import filter_by_keys
from stormledger.operators.missing import fill_zero
from stormledger.operators.rows import top_rows_per_group
from stormledger.plans.cleaning import (
    Feeds,
    build_merged_disasters,
    resolve_merged_project_column,
    aggregate_by_disaster,
    project_aggregates,
    cast_projects,
)
from stormledger.sources.keyed_table import KeyedTable
from stormledger.sources.scratch import stage
from stormledger.sources.tables import write_parquet
from stormledger.sources.workspace import Workspace

logger = logging.getLogger(__name__)

PROJECT_ID = "id"

# The project version that sorts highest on these columns takes precedence; nulls sort lowest.
PRECEDENCE_COLUMNS = ("lastRefresh", "is_update", "sequence")

_CHANGE_FLAGS = ("original_replaced", "touched")


def get_project_table(spark: SparkSession, workspace: Workspace) -> KeyedTable:
    """Return the table that stores the current version of each project.

    Each row contains the record, its `PRECEDENCE_COLUMNS` and an `outcome` of 'kept', 'updated' or
    'inserted'.
    """
    return KeyedTable(
        spark, workspace.path("current", "projects"), [PROJECT_ID], sort_by=[KEY]
    )


def get_disaster_table(spark: SparkSession, workspace: Workspace) -> KeyedTable:
    """Return the merged disaster table, whose version is the project table version it reflects.

    `original_replaced` is true if an update has replaced one of the disaster's original projects.
    `touched` is true if `original_replaced` is true or any current project came from an update.
    """
    return KeyedTable(spark, workspace.path("current", "merged"), [KEY])


def build_project_versions(
    records: DataFrame, sequence_column: str, is_update: bool
) -> DataFrame:
    """Drop records without a project ID, cast the rest and populate their `PRECEDENCE_COLUMNS`."""
    keyed_df = records.where(f"{PROJECT_ID} IS NOT NULL").withColumnRenamed(
        sequence_column, "sequence"
    )
    typed_df = parse_timestamps(cast_projects(keyed_df), ["lastRefresh"])
    return typed_df.withColumn("is_update", F.lit(is_update))


def initialize_project_table(projects: DataFrame, workspace: Workspace) -> KeyedTable:
    """Create the project table from a full snapshot of the feed if it does not exist yet."""
    table = get_project_table(projects.sparkSession, workspace)
    if table.version() is None:
        missing_id_df = projects.where(f"{PROJECT_ID} IS NULL")
        write_parquet(missing_id_df, workspace.quarantine("projects_without_id"))
        current_projects = _latest(
            build_project_versions(projects, ROW_ID, is_update=False)
        )
        table.commit(current_projects.withColumn("outcome", F.lit("kept")))
    return table


def upsert_projects(updates: DataFrame, workspace: Workspace) -> KeyedTable:
    """Upsert records that are new or supersede the stored version; quarantine those without an ID.

    New columns in the updates are added to the table schema.
    """
    spark = updates.sparkSession
    table = get_project_table(spark, workspace)
    missing_id_df = updates.where(f"{PROJECT_ID} IS NULL").dropDuplicates(["update_id"])
    quarantine_table = KeyedTable(
        spark, workspace.quarantine("updates_without_id"), ["update_id"]
    )
    latest_updates = _latest(
        build_project_versions(updates.drop("received_at"), "update_id", is_update=True)
    )
    staged_updates, _ = run_concurrently(
        spark,
        lambda: stage(latest_updates),
        lambda: quarantine_table.commit(missing_id_df),
    )

    precedence_expr = f"struct({', '.join(PRECEDENCE_COLUMNS)})"
    existing_df = table.rows_for(staged_updates).selectExpr(
        PROJECT_ID, f"{precedence_expr} _rank", "outcome _outcome"
    )
    upserts_df = (
        staged_updates.frame.join(existing_df, PROJECT_ID, "left")
        .where(f"_rank IS NULL OR {precedence_expr} > _rank")
        .withColumn(
            "outcome",
            F.expr("if(_outcome IN ('kept', 'updated'), 'updated', 'inserted')"),
        )
    )
    version = table.commit(upserts_df.drop("_rank", "_outcome"))
    logger.info("Committed version %d of the project table", version)
    return table


def initialize_disaster_table(raw_feeds: Feeds, workspace: Workspace) -> KeyedTable:
    """Create the disaster table from the current projects if it does not exist yet."""
    project_table = initialize_project_table(raw_feeds[PUBLIC_ASSISTANCE], workspace)
    disaster_table = get_disaster_table(project_table.spark, workspace)
    if disaster_table.version() is None:
        version = project_table.version()
        merged = build_merged_disasters(
            {**raw_feeds, PUBLIC_ASSISTANCE: project_table.read(version)}
        )
        disaster_table.commit(
            merged.withColumns(dict.fromkeys(_CHANGE_FLAGS, F.lit(False))), version
        )
    return disaster_table


def refresh_merged(spark: SparkSession, workspace: Workspace) -> KeyedTable:
    """Recompute totals and change flags for disasters whose projects have changed.

    Pending changes are read from the project table's change sets, so if a run stops between the
    two tables' commits, the next run completes the refresh.
    """
    project_table = get_project_table(spark, workspace)
    disaster_table = get_disaster_table(spark, workspace)
    applied_version = disaster_table.version()
    latest_version = project_table.version()
    if applied_version == latest_version:
        return disaster_table

    affected_disasters = stage(
        project_table.differences(latest_version, since=applied_version)
        .groupBy(KEY)
        .agg(F.expr("any(NOT is_update) AS _replaced"))
    )
    current_projects = cast_projects(
        filter_by_keys(project_table.read(latest_version), affected_disasters, [KEY])
    )
    existing_df = disaster_table.rows_for(affected_disasters)
    agg_exprs = {
        resolve_merged_project_column(name, existing_df.columns): agg_expr
        for name, agg_expr in project_aggregates(current_projects).items()
    }
    totals = aggregate_by_disaster(
        current_projects, {**agg_exprs, "_updated": F.bool_or("is_update")}
    )
    refreshed_df = (
        fill_zero(
            drop_columns(existing_df, agg_exprs).join(totals, KEY, "left"), agg_exprs
        )
        .join(affected_disasters.broadcast_if_small(), KEY)
        .withColumn("original_replaced", F.expr("original_replaced OR _replaced"))
        .withColumn("touched", F.expr("original_replaced OR _updated IS TRUE"))
    )
    disaster_table.commit(refreshed_df.drop("_replaced", "_updated"), latest_version)
    return disaster_table


def _latest(versions: DataFrame) -> DataFrame:
    sort_order = [F.desc_nulls_last(name) for name in PRECEDENCE_COLUMNS]
    return top_rows_per_group(versions, [PROJECT_ID], sort_order, 1).drop("position")
