"""Token counting with a persistent cache, so the same tokenizer never encodes a text twice."""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.llm.documents import (
    doc_id,
    filter_documents,
    text_digest,
    text_or_empty,
)
from stormledger.llm.tasks import map_texts
from stormledger.llm.tokenization import Tokenizer
from stormledger.operators.joins import N_ROWS, join_salted
from stormledger.sources import files
from stormledger.sources.scratch import Measured, materialize, stage

_CACHE_SCHEMA = "digest binary, n_tokens long"


@dataclass(frozen=True)
class TokenCountCache:
    """A Parquet table of token counts keyed by content digest, partitioned by tokenizer version.

    The table is append-only. Each entry is valid on its own, so an interrupted run leaves a
    usable cache, and duplicate entries from concurrent runs are harmless.
    """

    spark: SparkSession
    path: str

    def entries(self, tokenizer: Tokenizer) -> DataFrame:
        """Return the `digest` and `n_tokens` of every cache entry for this tokenizer."""
        if not files.exists(self.spark, self._folder(tokenizer)):
            return self.spark.range(0).selectExpr(
                "binary(NULL) AS digest", "id AS n_tokens"
            )
        return self.spark.read.schema(_CACHE_SCHEMA).parquet(self._folder(tokenizer))

    def look_up(self, tokenizer: Tokenizer, requested: Measured) -> DataFrame:
        """Return one entry for each requested `digest` found in the cache.

        The requested digests are broadcast when small enough, so only cache hits are shuffled.
        """
        digests = requested.select("digest").broadcast_if_small()
        hits = self.entries(tokenizer).join(digests, "digest", "semi")
        return hits.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))

    def append(self, tokenizer: Tokenizer, entries: DataFrame) -> None:
        """Append rows of `digest` and `n_tokens` to this tokenizer's partition."""
        entries.write.parquet(self._folder(tokenizer), mode="append")

    def _folder(self, tokenizer: Tokenizer) -> str:
        return files.join(self.path, f"tokenizer={tokenizer.version}")


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache: TokenCountCache,
    normalise: Callable[[Column], Column] = F.make_valid_utf8,
) -> DataFrame:
    """Count the tokens in each text, encoding only the distinct texts missing from the cache.

    Returns one row per row of `docs`: `doc_id`, the `digest`, `n_bytes` and `n_tokens` of its
    normalised text, and `was_cached`. The cache is keyed by the normalised text, so runs that
    normalise differently can share it. The default normalisation only replaces invalid UTF-8.

    A null or empty text has zero bytes and tokens. Null and duplicate ids are passed through.
    """
    texts = docs.select(doc_id(), normalise(text_or_empty()).alias("text"))
    texts = texts.withColumn("text", text_or_empty())
    n_bytes = F.octet_length("text").cast("long")
    doc_digests = materialize(
        texts.select("doc_id", text_digest().alias("digest"), n_bytes.alias("n_bytes"))
    )
    unique_digests = stage(
        doc_digests.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias(N_ROWS)
        )
    )
    lookup_df = materialize(
        unique_digests.frame.join(
            cache.look_up(tokenizer, unique_digests), "digest", "left"
        )
    )
    is_miss = F.isnull("n_tokens")
    counts = lookup_df.where(~is_miss).selectExpr(
        "digest", "n_tokens", "true AS was_cached"
    )

    if not lookup_df.where(is_miss).isEmpty():
        is_first_miss = is_miss & F.expr("doc_id <=> first_id")
        flagged_df = join_salted(
            doc_digests, lookup_df, ["digest"], lookup_df
        ).withColumn("kept", is_first_miss)
        new_entries = materialize(
            _compute_cache_entries(filter_documents(texts, flagged_df), tokenizer)
        )
        cache.append(tokenizer, new_entries)
        counts = counts.unionByName(new_entries.withColumn("was_cached", F.lit(False)))

    return join_salted(doc_digests, counts, ["digest"], lookup_df)


def _compute_cache_entries(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Compute the `digest` and `n_tokens` of each text."""
    return map_texts(
        texts.select(text_digest().alias("digest"), "text"),
        lambda batch: [pc.list_value_length(tokenizer.encode(batch))],
        "n_tokens long",
    )
