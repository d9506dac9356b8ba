"""Joins on unique keys and skew-aware lookup joins."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from stormledger.functions.names import column, quoted, make_unique_name
from stormledger.operators.columns import exclude_by_prefix
from stormledger.operators.rows import drop_null_rows, keep_last
from stormledger.settings import get_shuffle_partitions
from stormledger.sources.scratch import Measured, materialize, measure, stage

N_ROWS = "n_rows"

# Keys with at most this many rows are never worth salting.
_MIN_HOT_KEY_ROWS = 32

# Maximum number of keys to push down as an IN filter instead of joining.
_MAX_PUSHDOWN_KEYS = 200


def left_join_suffixed(
    left: DataFrame,
    right: DataFrame,
    key: str,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Left join on `key`, appending `suffixes` to overlapping non-key column names."""
    overlapping_cols = (set(left.columns) & set(right.columns)) - {key}
    if overlapping_cols:
        left = left.withColumnsRenamed(
            {name: name + suffixes[0] for name in overlapping_cols}
        )
        right = right.withColumnsRenamed(
            {name: name + suffixes[1] for name in overlapping_cols}
        )
    return left.join(right, key, "left")


def left_join_pruned(
    left: DataFrame, right: DataFrame, key: str, prefixes: Iterable[str]
) -> DataFrame:
    """Left join on `key`, excluding right-side columns that start with any of the prefixes."""
    return left_join_suffixed(left, exclude_by_prefix(right, key, prefixes), key)


def join_lookup(
    facts_df: DataFrame,
    lookup: Measured,
    on: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    match_nulls: bool = False,
    key_sizes: DataFrame | None = None,
) -> DataFrame:
    """Join a lookup table of known size onto `facts_df`, whose join keys may be skewed.

    A lookup within the broadcast limit is broadcast to avoid shuffling the fact table. Larger
    lookups fall back to `join_salted`, which costs an extra scan of the fact table's keys unless
    `key_sizes` is provided.

    `how` is 'left', 'inner', 'semi' or 'anti'. `condition` is an additional join predicate.
    """
    if lookup.fits_broadcast():
        return _equi_join(
            facts_df, lookup.broadcast_if_small(), on, how, condition, match_nulls
        )
    if key_sizes is None:
        key_sizes = facts_df.groupBy(*map(quoted, on)).agg(F.count("*").alias(N_ROWS))
    return join_salted(
        facts_df, lookup.frame, on, key_sizes, how, condition, match_nulls
    )


def join_salted(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    key_sizes: DataFrame,
    how: str = "left",
    condition: Column | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Run a single shuffle join, salting hot keys to spread them over as many tasks as needed.

    `key_sizes` has one row per key (some or all of the `on` columns), with its fact row count as
    `n_rows`; rare keys can be omitted. A key is hot if it exceeds the average rows per partition,
    so there are fewer hot keys than partitions. Only lookup rows for hot keys are replicated. The
    salt is derived from each fact row's partition ID, so duplicate rows are also spread out and
    task retries assign the same salts.
    """
    key_cols = [name for name in on if name in key_sizes.columns]
    observation = Observation()
    observed_df = key_sizes.observe(
        observation, F.sum(N_ROWS).alias("total"), F.max(N_ROWS).alias("most")
    )
    frequent_keys_df = materialize(
        observed_df.where(f"{N_ROWS} > {_MIN_HOT_KEY_ROWS}").selectExpr(
            *map(quoted, key_cols), N_ROWS
        )
    )
    skew_threshold = max(
        (observation.get["total"] or 0)
        // get_shuffle_partitions(facts_df.sparkSession),
        _MIN_HOT_KEY_ROWS,
    )
    if (observation.get["most"] or 0) <= skew_threshold:
        return _equi_join(facts_df, lookup_df, on, how, condition, match_nulls)

    salt_col = make_unique_name("_salt", [*facts_df.columns, *lookup_df.columns])
    hot_keys_df = frequent_keys_df.where(f"{N_ROWS} > {skew_threshold}")
    salt_counts = measure(
        hot_keys_df.withColumn(
            salt_col, F.expr(f"ceil({N_ROWS} / {skew_threshold})")
        ).drop(N_ROWS)
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = _equi_join(
            df, salt_counts.broadcast_if_small(), key_cols, "left", match_nulls=True
        )
        return joined_df.withColumn(salt_col, F.expr(salt_sql))

    salted_facts_df = add_salt(
        facts_df, f"spark_partition_id() % coalesce({salt_col}, 1)"
    )
    salted_lookup_df = add_salt(
        lookup_df, f"explode(sequence(0L, coalesce({salt_col}, 1) - 1))"
    )
    return _equi_join(
        salted_facts_df, salted_lookup_df, [*on, salt_col], how, condition, match_nulls
    ).drop(salt_col)


def filter_by_keys(
    df: DataFrame, key_table: Measured, on: Sequence[str], is_unique: bool = False
) -> DataFrame:
    """Filter a large DataFrame to the rows whose key appears in `key_table`.

    A small set of single-column keys is pushed down as a filter, so the scan can skip buckets and
    pages. Set `is_unique` when the key is unique in `df` to skip hot key detection.
    """
    keys = key_table.select(*on)
    if len(on) == 1 and keys.n_rows <= _MAX_PUSHDOWN_KEYS:
        return df.where(column(on[0]).isin([key for (key,) in keys.frame.collect()]))
    if is_unique:
        return _equi_join(df, keys.broadcast_if_small(), on, "semi")
    return join_lookup(df, keys, on, "semi")


def join_as_of(
    facts_df: DataFrame,
    history_df: DataFrame,
    on: Sequence[str],
    time_col: str,
    valid_from_col: str,
    revision_col: str,
) -> DataFrame:
    """Join each fact row to the latest history row for its key with `valid_from_col` < `time_col`.

    Ties are broken by the highest `revision_col`. Null keys and timestamps never match. The history
    is first split into non-overlapping validity intervals, so no fact row is dropped or duplicated.
    """
    deduplicated_df = keep_last(
        drop_null_rows(history_df, [*on, valid_from_col]),
        [*on, valid_from_col],
        [revision_col],
    )
    valid_to = F.lead(column(valid_from_col)).over(
        Window.partitionBy(*on).orderBy(column(valid_from_col))
    )
    intervals = stage(deduplicated_df.drop(revision_col).withColumn("_until", valid_to))
    in_interval = F.expr(
        f"{quoted(valid_from_col)} < {quoted(time_col)} AND (_until IS NULL OR {quoted(time_col)} <= _until)"
    )
    return join_lookup(facts_df, intervals, on, condition=in_interval).drop("_until")


def _equi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    condition: Column | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Equi-join on the `on` columns, preserving the left side's columns and their order."""
    existing_names = [*left.columns, *right.columns]
    aliases = {
        name: make_unique_name(f"_lookup_key_{index}", existing_names)
        for index, name in enumerate(on)
    }
    equality_op = "<=>" if match_nulls else "="
    predicates = [
        F.expr(f"{quoted(name)} {equality_op} {alias}")
        for name, alias in aliases.items()
    ]
    if condition is not None:
        predicates.append(condition)
    joined_df = left.join(
        right.withColumnsRenamed(aliases), reduce(operator.and_, predicates), how
    )
    return joined_df.drop(*aliases.values())
