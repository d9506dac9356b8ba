"""Row selection: filtering, deduplication, top-k and deterministic splits."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from stormledger.functions.names import column, quoted
from stormledger.functions.numeric import HASH_RANGE, stable_hash
from stormledger.operators.columns import select_existing

SPLIT_SEED = 42


def drop_null_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows that have a null in any of `columns`."""
    return df.dropna(subset=[quoted(name) for name in columns])


def filter_flag_true(df: DataFrame, flag: str) -> DataFrame:
    """Keep rows where `flag` is true. Return `df` unchanged if the column is missing."""
    return df.where(column(flag)) if flag in df.columns else df


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the smallest `order_by` value (nulls first).

    Null is a valid key. Without `order_by`, rows are compared by value, so the result never depends
    on partitioning. An aggregation is used instead of a window so that each task keeps only one row
    per key, and the optimizer can infer that the keys are unique and eliminate unused joins.
    """
    return _deduplicate_by_key(df, keys, order_by, "min")


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate like `keep_first`, but keep the row with the largest `order_by` value."""
    return _deduplicate_by_key(df, keys, order_by, "max")


def top_rows(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top `k` rows sorted by `order_by`, with a 1-based `position` column."""
    top_k = df.orderBy(*order_by).limit(k)
    return top_k.withColumn("position", F.row_number().over(Window.orderBy(*order_by)))


def top_rows_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based `position` column.

    For `k` up to 1000, Spark also applies the rank filter before the shuffle, so each task emits
    at most `k` rows per group, even for heavily skewed keys.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).where(f"position <= {k:d}")


def train_test_split(
    df: DataFrame, key: str, train_fraction: float = 0.8, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add `split` ('train' or 'test') by hashing the key, so new data never reassigns a row."""
    is_train = stable_hash(key, seed) < train_fraction * HASH_RANGE
    return df.withColumn("split", F.when(is_train, "train").otherwise("test"))


def assign_folds(
    df: DataFrame, key: str, n_folds: int, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add a deterministic `fold`, from 0 to `n_folds` - 1, by hashing the key."""
    return df.withColumn("fold", (stable_hash(key, seed) % n_folds).cast("int"))


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_name: str
) -> DataFrame:
    value_columns = [quoted(name) for name in df.columns if name not in keys]
    if not value_columns:
        return df.distinct()
    grouped = df.groupBy(*map(quoted, keys))
    row_struct = f"struct({', '.join(value_columns)})"
    if len(order_by) == 1 and isinstance(df.schema[order_by[0]].dataType, IntegralType):
        # Aggregating each column separately enables column pruning and hash aggregation. Every
        # column uses the same comparisons, so the values come from one row even on a tie.
        sort_key = f"coalesce({quoted(order_by[0])}, {-(2**63)}L)"
        deduped_df = grouped.agg(
            *(
                F.expr(f"{agg_name}_by({name}, {sort_key}) AS {name}")
                for name in value_columns
            )
        )
    else:
        sort_key = f"struct({', '.join(map(quoted, order_by))})"
        agg_sql = (
            f"{agg_name}_by({row_struct}, {sort_key})"
            if order_by
            else f"{agg_name}({row_struct})"
        )
        deduped_df = grouped.agg(F.expr(f"{agg_sql} AS _row")).select(
            *map(quoted, keys), "_row.*"
        )
    return select_existing(deduped_df, df.columns)
