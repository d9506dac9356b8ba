"""Mix sources to target weights using weighted sampling without replacement.

A source whose target exceeds its size is first repeated for as many full epochs as fit. The
remainder is sampled following Efraimidis and Spirakis (2006): each document gets an exponential key
divided by its quality weight, and documents are selected in key order. Higher-quality documents are
therefore more likely to be selected. Keys are hash-based, so they are stable across runs and retries.
"""

import re
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions.names import make_unique_name
from stormledger.llm.documents import WORD_PATTERN, doc_id, text_or_empty
from stormledger.llm.prefix_sums import with_prefix_sum
from stormledger.operators.joins import N_ROWS, join_lookup
from stormledger.settings import get_shuffle_partitions
from stormledger.sources.scratch import materialize, stage

_MIN_QUALITY = 1e-12

# List characters explicitly: Java regex uses one lookup table for them, but tests ranges one by one.
_NON_LETTER_PATTERN = f"[{re.escape(string.digits + string.punctuation)}]+"


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    `weights` maps sources to weights; unlisted sources are excluded. A sequence of weights is
    instead assigned cyclically to the sources in code point order, with the null source last.
    The total target is `budget` times the corpus size. Each source is capped at `max_epochs` times
    its own size, and any excess is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(values) < 0 or self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "A recipe needs weights, nothing negative, and at least one epoch."
            )


def word_count() -> Column:
    """Return the word count, the default measure of document size."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))


def letter_share() -> Column:
    """Return a cheap quality weight: the fraction of bytes that aren't ASCII digits or punctuation."""
    stripped_text = F.regexp_replace(text_or_empty(), _NON_LETTER_PATTERN, "")
    return (F.octet_length(stripped_text) + 1) / (F.octet_length(text_or_empty()) + 1)


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    size: Column | None = None,
    quality: Column | None = None,
) -> DataFrame:
    """Compute how many times each row of `docs` appears in the mix. Requires a `source` column.

    `size` and `quality` are expressions over `docs`, such as token counts and classifier scores;
    the defaults are `word_count` and `letter_share`. Returns each row's `doc_id`, `source`, `size`,
    its source's `source_size` and `target`, the number of `copies`, `taken` (their total size) and
    `draw` (the hash used for its sampling key). Documents are never split, so a source misses its
    target by at most half a document.

    Null is treated as a separate source. A null or negative size becomes 0, and such a document is
    never selected. A document with null, NaN or non-positive quality sorts last. Duplicate rows
    are counted and selected individually; ties on the sampling key are broken by document id.
    """
    rows = materialize(_build_sampling_rows(docs, config, size, quality))
    sources = stage(_allocate_budget(_assign_source_weights(rows, config), config))
    order_by = ["key", "doc_id", "row"]
    with_totals = with_prefix_sum(rows, ["source"], order_by, F.col("size"), "before")

    epochs = "coalesce(floor(try_divide(target, source_size)), 0)"
    is_sampled = f"before + size / 2 <= target - {epochs} * source_size"
    return (
        join_lookup(
            with_totals, sources, ["source"], match_nulls=True, key_sizes=sources.frame
        )
        .withColumn(
            "copies", F.expr(f"int(if(size = 0, 0, {epochs} + int({is_sampled})))")
        )
        .withColumn("taken", F.expr("copies * size"))
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "copies",
            "taken",
            "draw",
        )
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    size: Column | None = None,
    quality: Column | None = None,
) -> DataFrame:
    """Sample and replicate the rows of `docs` according to `plan_mix`, preserving all columns.

    Rows with the same id, source and text are interchangeable: one is used for all their copies.
    """
    draw_col, copies_col = (
        make_unique_name(name, docs.columns) for name in ("draw", "copies")
    )
    join_keys = ["doc_id", draw_col]
    plan = stage(
        plan_mix(docs, config, size, quality)
        .groupBy("doc_id", F.col("draw").alias(draw_col))
        .agg(F.sum("copies").alias(copies_col), F.count("*").alias(N_ROWS))
    )
    hashed_docs = docs.withColumn(draw_col, _sampling_hash(config))

    def select_sampled(condition: str) -> DataFrame:
        selected = plan.where(f"{copies_col} > 0 AND {condition}").select(
            *join_keys, copies_col
        )
        return join_lookup(
            hashed_docs,
            selected,
            join_keys,
            "inner",
            match_nulls=True,
            key_sizes=plan.frame,
        )

    mix = _replicate_rows(select_sampled(f"{N_ROWS} = 1"), copies_col)
    if not plan.frame.where(f"{N_ROWS} > 1").isEmpty():
        mix = mix.unionByName(
            _replicate_rows_distributed(
                select_sampled(f"{N_ROWS} > 1").dropDuplicates(join_keys), copies_col
            )
        )
    return mix.drop(draw_col)


def _replicate_rows(df: DataFrame, copies_col: str) -> DataFrame:
    return df.withColumn(
        copies_col, F.expr(f"explode(sequence(1, {copies_col}))")
    ).drop(copies_col)


def _replicate_rows_distributed(
    df: DataFrame, copies_col: str, batch_size: int = 1024
) -> DataFrame:
    """Replicate rows like `_replicate_rows`, spreading unbounded copy counts across tasks."""
    starts = f"sequence(0L, {copies_col} - 1, {batch_size})"
    batch_copies = F.expr(
        f"explode(transform({starts}, done -> least({batch_size}, {copies_col} - done)))"
    )
    n_partitions = get_shuffle_partitions(df.sparkSession)
    return _replicate_rows(
        df.withColumn(copies_col, batch_copies).repartition(n_partitions), copies_col
    )


def _sampling_hash(config: MixConfig) -> Column:
    return F.xxhash64(F.lit(config.seed), doc_id(), "source", text_or_empty())


def _build_sampling_rows(
    docs: DataFrame, config: MixConfig, size: Column | None, quality: Column | None
) -> DataFrame:
    size = word_count() if size is None else size
    quality = (letter_share() if quality is None else quality).cast("double")
    doc_stats = docs.select(
        doc_id(),
        F.col("source").cast("string").alias("source"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.greatest(F.nanvl(quality, F.lit(0)), F.lit(_MIN_QUALITY)).alias("quality"),
        _sampling_hash(config).alias("draw"),
        # Duplicate rows are interchangeable. A unique id lets a sort spread them across partitions.
        F.monotonically_increasing_id().alias("row"),
    )
    uniform = (F.shiftrightunsigned("draw", 11) + 1) / 2.0**53
    return doc_stats.withColumn("key", -F.log(uniform) / F.col("quality")).drop(
        "quality"
    )


def _assign_source_weights(rows: DataFrame, config: MixConfig) -> DataFrame:
    sources = materialize(
        rows.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias(N_ROWS)
        )
    )
    if isinstance(config.weights, Mapping):
        weight_cases = [
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in config.weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    ranked = with_prefix_sum(
        sources, [], [F.asc_nulls_last("source")], F.lit(1), "rank"
    )
    weight_array = F.lit([float(weight) for weight in config.weights])
    return materialize(
        ranked.withColumn("weight", weight_array[F.col("rank") % len(config.weights)])
    )


def _allocate_budget(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Raise the allocation per unit weight until uncapped sources absorb the remaining budget."""
    cap = F.col("source_size") * float(config.max_epochs)
    share = 0.0
    while True:
        is_capped = F.col("weight") * share >= cap
        corpus_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_share = (
            (config.budget * corpus_size - capped_size) / uncapped_weight
            if uncapped_weight
            else share
        )
        if next_share <= share:
            target = F.least(F.col("weight") * share, cap)
            return sources.select(
                "source", "source_size", N_ROWS, target.alias("target")
            )
        share = next_share
