"""Cleaning stage: merge the three raw feeds into a table with one row per disaster.

Each feed is reduced to one row per disaster before any join, using map-side partial aggregation.
Even a skewed disaster with a third of all projects therefore shuffles only one row per task. The
joins reuse that partitioning, so the whole stage shuffles each feed once.
"""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stormledger import feeds
from stormledger.feeds import (
    DECLARATIONS,
    DISASTER_SUMMARIES,
    KEY,
    PUBLIC_ASSISTANCE,
    ROW_ID,
)
from stormledger.functions.aggregates import first_non_null
from stormledger.functions.names import quoted
from stormledger.functions.parsing import FALSE_VALUES, TRUE_VALUES, parse_flag
from stormledger.operators.casting import coerce_money, parse_booleans, parse_timestamps
from stormledger.operators.columns import (
    drop_columns,
    columns_with_keyword,
    existing_columns,
)
from stormledger.operators.joins import left_join_pruned, left_join_suffixed
from stormledger.operators.missing import fill_from_column, fill_zero
from stormledger.operators.reshape import as_text, union_all
from stormledger.operators.rows import filter_flag_true, keep_first
from stormledger.plans.ingestion import load_feeds
from stormledger.sources.tables import save_table
from stormledger.sources.workspace import Workspace

logger = logging.getLogger(__name__)

STAGE = "cleaning"
MERGED_TABLE_NAME = "merged"
PA_DECLARED = "paProgramDeclared"
HAS_KEY = f"{KEY} IS NOT NULL"

# Columns that take the earliest non-null value among a disaster's declaration rows.
ATTRIBUTES = (
    "state",
    "declarationType",
    "fyDeclared",
    "incidentType",
    "region",
    *feeds.FLAG_COLUMNS,
)

# Summary columns with these prefixes duplicate declaration columns and are excluded from the join.
REDUNDANT_COLUMN_PREFIXES = (
    "state",
    "declarationType",
    "declarationDate",
    "incidentType",
    "incidentBeginDate",
    "incidentEndDate",
    "region",
    "fyDeclared",
)

# After the merge, a null in these columns means that nothing was spent or funded.
ZERO_FILL_COLUMNS = (
    *feeds.SUMMARY_TOTAL_COLUMNS,
    *feeds.PROJECT_AMOUNT_COLUMNS,
    "numProjects",
)

STEPS = (
    *(f"load_{source}" for source in feeds.SOURCES),
    *(f"clean_{source}" for source in feeds.SOURCES),
    "merge_summaries",
    "merge_public_assistance",
    "validate",
)

Feeds = Mapping[str, DataFrame]
StepObserver = Callable[[str, DataFrame], DataFrame]


@dataclass(frozen=True)
class CleaningResult:
    """The saved merged table, its path, and the row count after each step in `STEPS`."""

    path: str
    table: DataFrame
    row_counts: dict[str, int]


@dataclass(frozen=True)
class FlagWords:
    """Additional strings that a feed uses for true and false, such as `1` and `0`."""

    true: Sequence[str] = ()
    false: Sequence[str] = ()

    def translate(self, declarations: DataFrame) -> DataFrame:
        """Normalize boolean aliases in the raw declarations to 'true' and 'false'."""
        if not (self.true or self.false):
            return declarations
        columns = existing_columns(declarations, feeds.FLAG_COLUMNS)
        literals = (*TRUE_VALUES, *self.true), (*FALSE_VALUES, *self.false)
        return declarations.withColumns(
            {name: as_text(name) for name in columns}
        ).withColumns(
            {
                name: F.coalesce(parse_flag(name, *literals).cast("string"), name)
                for name in columns
            }
        )

    def translate_feeds(self, raw_feeds: Feeds) -> dict[str, DataFrame]:
        """Return the raw feeds with boolean aliases normalized in the declarations feed."""
        return {**raw_feeds, DECLARATIONS: self.translate(raw_feeds[DECLARATIONS])}


def drop_meta_columns(df: DataFrame) -> DataFrame:
    """Drop the publisher's system columns."""
    return drop_columns(df, feeds.SYSTEM_COLUMNS)


def cast_declarations(declarations: DataFrame) -> DataFrame:
    """Cast date and flag columns, and add a `precedence` sort key for rows within a disaster.

    Rows sort by ascending declaration date, nulls last. Ties are broken by `row_id`, or by the
    attribute values if that column is missing, so the order never depends on the storage layout.
    """
    typed_df = parse_booleans(
        parse_timestamps(declarations, feeds.DATE_COLUMNS), feeds.FLAG_COLUMNS
    )
    tiebreakers = ", ".join(existing_columns(typed_df, [ROW_ID]) or ATTRIBUTES)
    precedence = F.expr(
        f"struct(declarationDate IS NULL AS undated, declarationDate, {tiebreakers})"
    )
    return typed_df.withColumn("precedence", precedence)


def declaration_aggregates() -> dict[str, Column]:
    """Return the per-disaster aggregate expressions for the output of `cast_declarations`."""

    def get_first_value(name: str) -> Column:
        return first_non_null(name, "precedence")

    return {
        "state": get_first_value("state"),
        "declarationType": get_first_value("declarationType"),
        "declarationDate": F.min("declarationDate"),
        "fyDeclared": get_first_value("fyDeclared"),
        "incidentType": get_first_value("incidentType"),
        "incidentBeginDate": F.min("incidentBeginDate"),
        "incidentEndDate": F.max("incidentEndDate"),
        "region": get_first_value("region"),
        **{flag: get_first_value(flag) for flag in feeds.FLAG_COLUMNS},
        "numDesignatedAreas": F.count("designatedArea"),
    }


def clean_declarations(declarations: DataFrame) -> DataFrame:
    """Aggregate declarations from one row per designated area to one row per disaster."""
    return aggregate_by_disaster(
        cast_declarations(declarations.where(HAS_KEY)), declaration_aggregates()
    )


def get_project_money_columns(projects: DataFrame) -> list[str]:
    """Return the monetary project columns, identified by keywords in their names."""
    return columns_with_keyword(projects, feeds.PROJECT_MONEY_KEYWORDS)


def cast_projects(projects: DataFrame) -> DataFrame:
    """Cast all monetary project columns to a numeric type."""
    return coerce_money(projects, get_project_money_columns(projects))


def project_aggregates(projects: DataFrame) -> dict[str, Column]:
    """Return the per-disaster aggregate expressions for the output of `cast_projects`.

    If the worksheet number column (`pwNumber`) is missing, every row counts as a project.
    """
    sums = {
        name: F.expr(f"sum({quoted(name)})")
        for name in get_project_money_columns(projects)
    }
    return {
        **sums,
        "numProjects": F.count("pwNumber" if "pwNumber" in projects.columns else KEY),
    }


def clean_public_assistance(projects: DataFrame) -> DataFrame:
    """Sum project amounts and count projects per disaster."""
    return aggregate_by_disaster(
        cast_projects(projects.where(HAS_KEY)), project_aggregates(projects)
    )


def cast_summaries(summaries: DataFrame) -> DataFrame:
    """Drop system columns from the summaries and cast their date and monetary columns."""
    parsed_df = parse_timestamps(drop_meta_columns(summaries), feeds.DATE_COLUMNS)
    return coerce_money(
        parsed_df, columns_with_keyword(parsed_df, feeds.SUMMARY_MONEY_KEYWORDS)
    )


def clean_disaster_summaries(summaries: DataFrame) -> DataFrame:
    """Deduplicate summaries, keeping the entire first row for each disaster."""
    deduped_df = keep_first(
        cast_summaries(summaries), [KEY], existing_columns(summaries, [ROW_ID])
    )
    return drop_columns(deduped_df, [ROW_ID])


def aggregate_by_disaster(df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    """Aggregate to one row per disaster, using the keys of `aggregates` as column names."""
    return df.groupBy(KEY).agg(*aggregates.values()).toDF(KEY, *aggregates)


def join_disaster_summaries(disasters: DataFrame, summaries: DataFrame) -> DataFrame:
    """Left join summaries to disasters, excluding columns that duplicate the declarations."""
    return left_join_pruned(disasters, summaries, KEY, REDUNDANT_COLUMN_PREFIXES)


def join_project_totals(disasters: DataFrame, project_totals: DataFrame) -> DataFrame:
    """Left join project totals to disasters, suffixing conflicting project columns with `_pa`."""
    return left_join_suffixed(disasters, project_totals, KEY, suffixes=("", "_pa"))


def resolve_merged_project_column(name: str, merged_columns: Collection[str]) -> str:
    """Return a project total's column name after `join_project_totals`, given `merged_columns`."""
    return (
        f"{name}_pa"
        if name in feeds.SUMMARY_TOTAL_COLUMNS or f"{name}_pa" in merged_columns
        else name
    )


def merge_datasets(
    declarations: DataFrame, project_totals: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Join the three cleaned feeds. Disasters with no cost data yet are kept, with null costs."""
    return join_project_totals(
        join_disaster_summaries(declarations, summaries), project_totals
    )


def post_merge_clean(merged: DataFrame) -> DataFrame:
    """Fill null costs with 0 and null incident end dates with the begin date; drop load dates."""
    filled = fill_zero(merged, ZERO_FILL_COLUMNS)
    filled = fill_from_column(filled, "incidentEndDate", "incidentBeginDate")
    return drop_columns(filled, feeds.LOAD_DATE_COLUMNS)


def validate(merged: DataFrame) -> DataFrame:
    """Drop null keys, deduplicate by key, then keep only disasters with public assistance."""
    deduped_df = keep_first(
        merged.where(HAS_KEY), [KEY], existing_columns(merged, [ROW_ID])
    )
    return filter_flag_true(deduped_df, PA_DECLARED)


def build_merged_disasters(
    raw_feeds: Feeds, observe_step: StepObserver = lambda step, df: df
) -> DataFrame:
    """Build the merged table as a lazy DataFrame for downstream queries.

    Keys are unique by construction, so only the flag filter from `validate` is needed. This lets
    Spark prune any feed or column that the downstream query does not use.
    """
    return observe_step(
        "validate",
        filter_flag_true(_clean_and_merge(raw_feeds, observe_step), PA_DECLARED),
    )


def run_cleaning(
    spark: SparkSession,
    workspace: Workspace,
    raw_folder: str | None = None,
    name: str = MERGED_TABLE_NAME,
    flag_words: FlagWords = FlagWords(),
) -> CleaningResult:
    """Clean, merge, validate and save the tables in `raw_folder` (default: the raw zone).

    Row counts are observed during the write, with no extra scan. Use them for monitoring only,
    since Spark stage retries can inflate them. `stage_row_counts` is always exact.
    """
    raw_feeds = flag_words.translate_feeds(
        load_feeds(spark, raw_folder or workspace.raw)
    )
    observations = {step: Observation() for step in STEPS}

    def observe_step(step: str, df: DataFrame) -> DataFrame:
        return df.observe(observations[step], F.count("*").alias("n_rows"))

    path = workspace.processed_table(name)
    table = save_table(build_merged_disasters(raw_feeds, observe_step), path)

    row_counts = {
        step: _get_observed_row_count(observation)
        for step, observation in observations.items()
    }
    if not all(row_counts.values()):
        row_counts = {
            row.stage: row.n_rows for row in stage_row_counts(raw_feeds).collect()
        }
    logger.info(
        "Saved the merged table to %s; rows after each step: %s", path, row_counts
    )
    return CleaningResult(path, table, row_counts)


def stage_row_counts(raw_feeds: Feeds) -> DataFrame:
    """Return the exact row count after each step in `STEPS`, with one column-pruned scan per feed."""
    declarations = cast_declarations(raw_feeds[DECLARATIONS])
    count_agg = {"n": F.count("*")}
    row_count_sql = "coalesce(sum(n), 0)"
    disaster_count_sql = f"count({KEY})"
    step_counts = [
        _count_rows_per_step(
            aggregate_by_disaster(
                declarations,
                {**count_agg, "declared": declaration_aggregates()[PA_DECLARED]},
            ),
            load_declarations=row_count_sql,
            clean_declarations=disaster_count_sql,
            merge_summaries=disaster_count_sql,
            merge_public_assistance=disaster_count_sql,
            validate=f"count_if(declared AND {HAS_KEY})",
        ),
        _count_rows_per_step(
            aggregate_by_disaster(raw_feeds[PUBLIC_ASSISTANCE], count_agg),
            load_public_assistance=row_count_sql,
            clean_public_assistance=disaster_count_sql,
        ),
        _count_rows_per_step(
            aggregate_by_disaster(raw_feeds[DISASTER_SUMMARIES], count_agg),
            load_disaster_summaries=row_count_sql,
            clean_disaster_summaries="count(*)",
        ),
    ]
    return union_all(step_counts)


def _clean_and_merge(raw_feeds: Feeds, observe_step: StepObserver) -> DataFrame:
    """Apply all steps before validation, passing each step's output through `observe_step`."""

    def clean_feed(
        source: str, clean_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return observe_step(
            f"clean_{source}",
            clean_fn(observe_step(f"load_{source}", raw_feeds[source])),
        )

    disasters = clean_feed(DECLARATIONS, clean_declarations)
    summaries = clean_feed(DISASTER_SUMMARIES, clean_disaster_summaries)
    project_totals = clean_feed(PUBLIC_ASSISTANCE, clean_public_assistance)
    disasters = observe_step(
        "merge_summaries", join_disaster_summaries(disasters, summaries)
    )
    disasters = observe_step(
        "merge_public_assistance", join_project_totals(disasters, project_totals)
    )
    return post_merge_clean(disasters)


def _get_observed_row_count(observation: Observation) -> int | None:
    """Return the observed row count, or None if Spark pruned its branch due to an empty input."""
    try:
        return observation.get.get("n_rows")
    except Py4JJavaError:
        return None


def _count_rows_per_step(key_counts: DataFrame, **count_exprs: str) -> DataFrame:
    """Return one row per step by evaluating its SQL aggregate over a feed's per-key counts `n`."""
    stack_args = ", ".join(
        f"'{step}', {STEPS.index(step) + 1}, {step}" for step in count_exprs
    )
    return key_counts.agg(
        *(F.expr(f"{expr} AS {step}") for step, expr in count_exprs.items())
    ).selectExpr(
        f"stack({len(count_exprs)}, {stack_args}) AS (stage, position, n_rows)"
    )
