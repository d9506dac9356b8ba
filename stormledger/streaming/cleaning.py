"""Streaming version of the cleaning stage, built on the same aggregates as the batch job.

The aggregates are order-independent. Spark maintains them as state, one row per disaster, and
each micro-batch writes only the disasters that changed.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.feeds import KEY, ROW_ID
from stormledger.functions.names import quoted
from stormledger.operators.columns import exclude_by_prefix
from stormledger.operators.reshape import union_all
from stormledger.plans import cleaning
from stormledger.sources import files
from stormledger.sources.keyed_table import KeyedTable
from stormledger.streaming.runner import StreamJob, commit_batch, start_stream


def stream_collapse_declarations(
    declarations: DataFrame,
    folder: str,
    interval: str | None = None,
    flag_words: cleaning.FlagWords = cleaning.FlagWords(),
) -> StreamJob:
    """Upsert one row per disaster from area rows and amendments that may arrive out of order."""
    table = KeyedTable(
        declarations.sparkSession, files.join(folder, "disasters"), [KEY]
    )
    disasters_df = cleaning.clean_declarations(flag_words.translate(declarations))
    query = start_stream(disasters_df, folder, partial(commit_batch, table), interval)
    return StreamJob(query, table.read)


def stream_cleaning(
    declarations: DataFrame,
    projects: DataFrame,
    summaries: DataFrame,
    folder: str,
    interval: str | None = None,
    flag_words: cleaning.FlagWords = cleaning.FlagWords(),
) -> StreamJob:
    """Incrementally update the merged table from all three streaming feeds.

    The feeds are unioned and aggregated once, because stream-stream joins would keep every raw row
    in state. Projects and summaries are held in the aggregate state until their declaration arrives.
    """
    summaries_df = cleaning.cast_summaries(summaries.where(cleaning.HAS_KEY))
    summary_values_df = exclude_by_prefix(
        summaries_df, KEY, cleaning.REDUNDANT_COLUMN_PREFIXES
    ).drop(KEY, ROW_ID)
    summaries_df = summaries_df.selectExpr(
        KEY,
        f"{ROW_ID} AS summary_row",
        f"struct({', '.join(map(quoted, summary_values_df.columns))}) AS summary",
    )
    projects_df = cleaning.cast_projects(projects.where(cleaning.HAS_KEY)).select(
        KEY, "pwNumber", *cleaning.get_project_money_columns(projects)
    )
    keyed_declarations_df = flag_words.translate(declarations).where(cleaning.HAS_KEY)
    declarations_df = cleaning.cast_declarations(keyed_declarations_df)
    unioned_df = union_all([declarations_df, summaries_df, projects_df])
    aggregates = {
        **cleaning.declaration_aggregates(),
        "summary": F.min_by("summary", "summary_row"),
        **cleaning.project_aggregates(projects),
    }
    merged_df = cleaning.aggregate_by_disaster(unioned_df, aggregates).select(
        KEY,
        *("summary.*" if name == "summary" else quoted(name) for name in aggregates),
    )

    table = KeyedTable(
        declarations.sparkSession, files.join(folder, cleaning.MERGED_TABLE_NAME), [KEY]
    )
    upsert_batch = partial(
        commit_batch, table, delete_if=F.expr(f"{cleaning.PA_DECLARED} IS NOT TRUE")
    )
    query = start_stream(
        cleaning.post_merge_clean(merged_df), folder, upsert_batch, interval
    )
    return StreamJob(query, table.read)
