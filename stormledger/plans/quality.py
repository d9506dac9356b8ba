"""Data quality checks for dropped rows, overridden or silently zeroed values, and feed mismatches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger import feeds
from stormledger.concurrency import map_concurrently
from stormledger.feeds import (
    DECLARATIONS,
    DISASTER_SUMMARIES,
    KEY,
    PUBLIC_ASSISTANCE,
    ROW_ID,
    TARGET,
)
from stormledger.functions.aggregates import varies
from stormledger.functions.names import quoted, sql_list
from stormledger.functions.parsing import parse_flag, parse_number, parse_timestamp
from stormledger.functions.text import normalize_label
from stormledger.operators import sketches
from stormledger.operators.casting import coerce_money
from stormledger.operators.columns import columns_with_keyword, existing_columns
from stormledger.operators.joins import join_lookup, filter_by_keys
from stormledger.operators.reshape import as_text, melt, union_all, add_placeholder_rows
from stormledger.operators.rows import drop_null_rows
from stormledger.plans.cleaning import (
    ATTRIBUTES,
    HAS_KEY,
    PA_DECLARED,
    Feeds,
    clean_declarations,
    build_merged_disasters,
    cast_declarations,
    cast_projects,
)
from stormledger.plans.reports import write_reports
from stormledger.sources.scratch import stage
from stormledger.sources.tables import save_table
from stormledger.sources.workspace import Workspace

# Amounts below half a cent are treated as missing.
NEGLIGIBLE_AMOUNT = 0.005

_PARSERS = {"date": parse_timestamp, "flag": parse_flag, "money": parse_number}
_MONEY_KEYWORDS = {
    PUBLIC_ASSISTANCE: feeds.PROJECT_MONEY_KEYWORDS,
    DISASTER_SUMMARIES: feeds.SUMMARY_MONEY_KEYWORDS,
}


def find_rejected_rows(raw_feeds: Feeds) -> dict[str, DataFrame]:
    """Return the full raw rows that cleaning rejects, keyed by source, with a `reason` column."""
    pa_status = F.expr(f"""
        CASE WHEN {PA_DECLARED} THEN 'accepted' WHEN NOT {PA_DECLARED} THEN 'pa_false'
             ELSE 'pa_unknown'
        END AS _verdict""")
    first_summaries = (
        raw_feeds[DISASTER_SUMMARIES].groupBy(KEY).agg(F.min(ROW_ID).alias("_first"))
    )
    status_df = clean_declarations(raw_feeds[DECLARATIONS]).select(KEY, pa_status)
    disasters = stage(status_df.join(first_summaries, KEY, "left"))

    def find_source_rejects(source: str) -> DataFrame:
        is_duplicate = f"{ROW_ID} > _first" if source == DISASTER_SUMMARIES else "false"
        reason = F.expr(f"""
            CASE WHEN {KEY} IS NULL THEN 'null_key'
                 WHEN _verdict IS NULL THEN 'undeclared'
                 WHEN _verdict != 'accepted' THEN _verdict
                 WHEN {is_duplicate} THEN 'repeated_summary'
            END""")
        flagged_df = join_lookup(raw_feeds[source], disasters, [KEY]).withColumn(
            "reason", reason
        )
        return flagged_df.where("reason IS NOT NULL").drop("_verdict", "_first")

    return {source: find_source_rejects(source) for source in feeds.SOURCES}


def quarantine_rejects(raw_feeds: Feeds, workspace: Workspace) -> DataFrame:
    """Overwrite each source's quarantine with its rejected rows; return their keys and reasons."""
    rejects_by_source = find_rejected_rows(raw_feeds)

    def quarantine_source(source: str) -> DataFrame:
        saved_df = save_table(rejects_by_source[source], workspace.quarantine(source))
        return _with_source_column(saved_df.select(ROW_ID, KEY, "reason"), source)

    reports = map_concurrently(
        raw_feeds[DECLARATIONS].sparkSession, rejects_by_source, quarantine_source
    )
    return union_all(reports.values())


def raw_quality_report(raw_feeds: Feeds) -> DataFrame:
    """Report nulls, parse failures and the most common invalid value for columns cleaning casts."""
    reports = {
        source: _profile_parse_failures(df, source) for source, df in raw_feeds.items()
    }
    return union_all(
        _with_source_column(report, source) for source, report in reports.items()
    )


def approx_distinct_counts(raw_feeds: Feeds) -> DataFrame:
    """Estimate each raw column's cardinality to distinguish constants, categories and IDs."""

    def estimate_cardinality(df: DataFrame) -> DataFrame:
        return sketches.approx_distinct_counts(
            df, [c for c in df.columns if c != ROW_ID]
        )

    return union_all(
        _with_source_column(estimate_cardinality(df), source)
        for source, df in raw_feeds.items()
    )


def compute_key_coverage(raw_feeds: Feeds) -> DataFrame:
    """Total the disasters, project rows and obligations by which feeds contain the disaster key."""
    projects = cast_projects(raw_feeds[PUBLIC_ASSISTANCE])
    presence_dfs = [
        raw_feeds[DECLARATIONS].selectExpr(KEY, "1 AS in_declarations"),
        raw_feeds[DISASTER_SUMMARIES].selectExpr(KEY, "1 AS in_summaries"),
        projects.selectExpr(
            KEY, "1 AS in_projects", "1 AS n_project_rows", "totalObligated"
        ),
    ]
    presence_flags = ("in_declarations", "in_summaries", "in_projects")
    sum_exprs = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("n_project_rows", "totalObligated")
    ]
    return (
        union_all(presence_dfs)
        .where(HAS_KEY)
        .groupBy(KEY)
        .agg(*((F.count(flag) > 0).alias(flag) for flag in presence_flags), *sum_exprs)
        .groupBy(*presence_flags)
        .agg(F.count("*").alias("n_disasters"), *sum_exprs)
    )


def find_declaration_conflicts(declarations: DataFrame) -> DataFrame:
    """Find conflicting attributes per disaster, with the retained value and overridden row count.

    Conflicts are rare, so a first pass identifies them and only their values are shuffled.
    """

    def normalize_for_comparison(name: str) -> Column:
        return (
            normalize_label(name)
            if name in feeds.CATEGORICAL_COLUMNS
            else as_text(name)
        )

    typed_df = cast_declarations(declarations.where(HAS_KEY))
    varying_name_exprs = [F.when(varies(name), name) for name in ATTRIBUTES]
    conflict_lookup = stage(
        typed_df.groupBy(KEY)
        .agg(F.array_compact(F.array(*varying_name_exprs)).alias("varying"))
        .where("array_size(varying) > 0")
    )
    candidates_df = join_lookup(typed_df, conflict_lookup, [KEY], "inner")
    return (
        melt(
            candidates_df,
            ATTRIBUTES,
            normalize_for_comparison,
            keep=[KEY, "precedence", "varying"],
        )
        .where("value IS NOT NULL AND array_contains(varying, column_name)")
        .groupBy(KEY, "column_name", "value")
        .agg(F.count("*").alias("n"), F.expr("min(precedence) AS precedence"))
        .groupBy(KEY, "column_name")
        .agg(
            F.count("*").alias("n_values"),
            F.expr("min_by(value, precedence) AS kept_value"),
            F.expr("sum(n) - min_by(n, precedence) AS n_overruled"),
        )
        .where("n_values > 1")
    )


def summarize_duplicate_projects(projects: DataFrame) -> DataFrame:
    """Count duplicate project rows per disaster and sum the extra obligations they add.

    Duplicates are rare, so a first pass finds them by key and only those rows are compared
    across all columns.
    """
    project_keys = [KEY, "pwNumber"]
    data_columns = [quoted(name) for name in projects.columns if name != ROW_ID]
    keyed_df = drop_null_rows(projects, project_keys)
    duplicate_keys = stage(
        keyed_df.groupBy(*project_keys).count().where("count > 1").select(*project_keys)
    )
    extra_obligated_expr = "sum(n * totalObligated) - min_by(totalObligated, first_row)"
    return (
        filter_by_keys(keyed_df, duplicate_keys, project_keys)
        .groupBy(*data_columns)
        .agg(F.count("*").alias("n"), F.expr(f"min({ROW_ID}) AS first_row"))
        .transform(coerce_money, ["totalObligated"])
        .groupBy(*project_keys)
        .agg(
            F.expr("sum(n) - 1 AS n_extra"),
            F.expr("min_by(n, first_row) - 1 AS n_identical"),
            F.expr(f"{extra_obligated_expr} AS extra_obligated"),
        )
        .groupBy(KEY)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_extra", "n_identical", "extra_obligated")
            )
        )
    )


def reconcile_obligations(merged: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Compare each disaster's reported cost with the sum of its projects' obligations."""
    reported = F.col("reported")
    from_projects = F.col("from_projects")
    is_unreported = F.abs(reported) < NEGLIGIBLE_AMOUNT
    is_unfunded = F.abs(from_projects) < NEGLIGIBLE_AMOUNT
    max_difference = tolerance * F.greatest(F.abs(reported), F.abs(from_projects))
    status = (
        F.when(is_unreported & is_unfunded, "no_cost")
        .when(is_unfunded, "summary_only")
        .when(is_unreported, "projects_only")
        .when(F.abs(reported - from_projects) <= max_difference, "agrees")
        .otherwise("differs")
    )
    amounts = merged.selectExpr(
        KEY, f"{TARGET} AS reported", "totalObligated AS from_projects"
    )
    return amounts.withColumn("status", status)


def run_audit(raw_feeds: Feeds, workspace: Workspace) -> DataFrame:
    """Quarantine rejected rows, overwrite each check's report, and return the report index."""
    report_builders = {
        "validation_rejects": lambda: quarantine_rejects(raw_feeds, workspace),
        "raw_quality_report": lambda: raw_quality_report(raw_feeds),
        "approx_distinct_counts": lambda: approx_distinct_counts(raw_feeds),
        "key_coverage": lambda: compute_key_coverage(raw_feeds),
        "declaration_conflicts": lambda: find_declaration_conflicts(
            raw_feeds[DECLARATIONS]
        ),
        "repeated_projects": lambda: summarize_duplicate_projects(
            raw_feeds[PUBLIC_ASSISTANCE]
        ),
        "reconcile_obligations": lambda: reconcile_obligations(
            build_merged_disasters(raw_feeds)
        ),
    }
    return write_reports(
        raw_feeds[DECLARATIONS].sparkSession, report_builders, workspace, "audit_index"
    )


def _profile_parse_failures(df: DataFrame, source: str) -> DataFrame:
    columns_by_kind = {
        "date": existing_columns(df, feeds.DATE_COLUMNS),
        "flag": existing_columns(df, feeds.RAW_FLAG_COLUMNS),
        "money": columns_with_keyword(df, _MONEY_KEYWORDS.get(source, ())),
    }
    columns_by_kind = {
        kind: columns for kind, columns in columns_by_kind.items() if columns
    }
    columns = [
        name for kind_columns in columns_by_kind.values() for name in kind_columns
    ]

    kind_expr = is_parseable = F.when(F.lit(False), None)
    for kind, kind_columns in columns_by_kind.items():
        matches_kind = F.expr(f"column_name IN ({sql_list(kind_columns)})")
        kind_expr = kind_expr.when(matches_kind, kind)
        is_parseable = is_parseable.when(
            matches_kind, _PARSERS[kind]("value").isNotNull()
        )

    # A column's parseable values share one group, so the shuffle consists mostly of invalid values.
    counts = (
        melt(df, columns, as_text)
        .groupBy(
            "column_name", F.when(~is_parseable, F.col("value")).alias("unreadable")
        )
        .agg(F.count("*").alias("n"), F.expr("count_if(value IS NULL) AS n_null"))
    )
    frequency_sort_key = "if(unreadable IS NULL, NULL, struct(-n, unreadable))"
    return (
        add_placeholder_rows(counts, columns)
        .groupBy("column_name")
        .agg(
            kind_expr.alias("kind"),
            F.expr("coalesce(sum(n), 0) AS n_rows"),
            F.expr("coalesce(sum(n_null), 0) AS n_null"),
            F.expr("sum(if(unreadable IS NULL, 0, n)) AS n_unreadable"),
            F.expr(f"min_by(unreadable, {frequency_sort_key}) AS top_unreadable"),
        )
    )


def _with_source_column(df: DataFrame, source: str) -> DataFrame:
    return df.select(F.lit(source).alias("source"), "*")
