"""Streaming jobs that maintain running totals of project amounts in persisted tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.feeds import KEY
from stormledger.functions.text import normalize_category
from stormledger.operators.casting import parse_timestamps
from stormledger.operators.joins import filter_by_keys
from stormledger.operators.rows import filter_flag_true, keep_last
from stormledger.plans import cleaning
from stormledger.plans.updates import (
    PRECEDENCE_COLUMNS,
    PROJECT_ID,
    build_project_versions,
)
from stormledger.sources import files
from stormledger.sources.keyed_table import KeyedTable
from stormledger.sources.scratch import stage
from stormledger.streaming.runner import (
    StreamJob,
    update_running_totals,
    commit_batch,
    build_static_lookup,
    start_stream,
)

# An update is late if it is received more than this long after its event time.
LATENESS_THRESHOLD = "INTERVAL 24 HOURS"


def stream_revised_totals(
    updates: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Maintain per-disaster totals, with each revision replacing its project's earlier amounts.

    When a disaster gains or loses a project, its totals are recomputed from its current projects.
    Subtracting the old amounts instead would accumulate rounding error.
    """
    spark = updates.sparkSession
    projects = KeyedTable(
        spark, files.join(folder, "projects"), [PROJECT_ID], sort_by=[KEY]
    )
    totals = KeyedTable(spark, files.join(folder, "totals"), [KEY])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_batch(projects, batch_df, batch_id)
        if projects.version(before=batch_id) is None:
            totals.commit(
                cleaning.clean_public_assistance(projects.read(batch_id)), batch_id
            )
            return
        changed_keys = (
            projects.differences(batch_id).select(KEY).where(cleaning.HAS_KEY)
        )
        staged_keys = stage(changed_keys.distinct())
        affected_projects = filter_by_keys(projects.read(batch_id), staged_keys, [KEY])
        new_totals = cleaning.clean_public_assistance(affected_projects)
        totals.commit(
            staged_keys.frame.join(new_totals, KEY, "left"),
            batch_id,
            F.isnull("numProjects"),
        )

    versions = build_project_versions(updates, "update_id", is_update=True).select(
        PROJECT_ID,
        *PRECEDENCE_COLUMNS,
        KEY,
        "pwNumber",
        *cleaning.get_project_money_columns(updates),
    )
    latest_versions = keep_last(versions, [PROJECT_ID], PRECEDENCE_COLUMNS)
    return StreamJob(
        start_stream(latest_versions, folder, process_batch, interval), totals.read
    )


def stream_daily_updates(
    updates: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Maintain daily update counts, late update counts and obligated totals.

    Each message is counted once under its event date, even if it is redelivered or arrives late.
    """
    totals = KeyedTable(
        updates.sparkSession, files.join(folder, "days"), ["refresh_day"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments = (
            batch_df.where("refresh_day IS NOT NULL")
            .groupBy("refresh_day")
            .agg(
                F.count("*").alias("n_updates"),
                F.expr("count_if(is_late) AS n_late"),
                F.expr("sum(totalObligated) AS totalObligated"),
            )
        )
        update_running_totals(totals, increments, batch_id)

    events = parse_timestamps(
        cleaning.cast_projects(updates), ["lastRefresh"]
    ).selectExpr(
        "update_id",
        "date(lastRefresh) AS refresh_day",
        f"received_at > lastRefresh + {LATENESS_THRESHOLD} AS is_late",
        "totalObligated",
    )
    return StreamJob(
        start_stream(_deduplicate_stream(events), folder, process_batch, interval),
        totals.read,
    )


def stream_yearly_obligations(
    projects: DataFrame, disasters: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Maintain running obligations per declaration year and incident type from a project stream.

    `disasters` is the static output of `clean_declarations`. Each batch is pre-aggregated by
    disaster to avoid hot keys in the join.
    """
    group_cols = ["declaration_year", "incidentType"]
    amount_cols = ["projectAmount", "totalObligated"]
    totals = KeyedTable(projects.sparkSession, files.join(folder, "totals"), group_cols)
    join_disasters = build_static_lookup(
        filter_flag_true(disasters, cleaning.PA_DECLARED)
        .where("declarationDate IS NOT NULL")
        .select(KEY, F.year("declarationDate"), normalize_category("incidentType"))
        .toDF(KEY, *group_cols)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = join_disasters(cleaning.clean_public_assistance(batch_df))
        sum_exprs = [F.sum(name).alias(name) for name in ("numProjects", *amount_cols)]
        update_running_totals(
            totals, enriched_df.groupBy(*group_cols).agg(*sum_exprs), batch_id
        )

    project_amounts = projects.select(KEY, "pwNumber", *amount_cols)
    return StreamJob(
        start_stream(project_amounts, folder, process_batch, interval), totals.read
    )


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Streaming `dropDuplicates` would shuffle all duplicates of a row to one task, whereas an
    aggregation combines them map-side. The batch timestamp is checkpointed, so it is stable on replay.
    """
    return (
        df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*df.columns)
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
        .where("is_new")
        .drop("is_new")
    )
