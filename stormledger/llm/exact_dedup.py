"""Incremental exact deduplication of batches against immutable snapshots of earlier batches.

A snapshot stores distinct texts bucketed by a 64-bit hash (`key`), with one binary fuse filter per
bucket. A batch's distinct keys are probed against the filters, which are several thousand times
smaller than the texts. Only the positives are joined to the buckets, and duplicates within the
batch are grouped separately. Duplicates are always confirmed by comparing bytes, never by hash alone.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.llm.documents import doc_id, filter_documents, text_bytes, text_digest
from stormledger.llm.fuse_filter import FuseFilter
from stormledger.llm.tasks import ship_library
from stormledger.operators.joins import N_ROWS, join_lookup, join_salted
from stormledger.settings import get_shuffle_partitions
from stormledger.sources import files
from stormledger.sources.scratch import (
    Measured,
    leaving_only_its_result,
    materialize,
    new_scratch_path,
    stage,
)

KeyFunction = Callable[[Column], Column]

# Approximate maximum number of keys per task when building or probing a filter.
KEYS_PER_TASK = 250_000

_CONTENT_KEYS = ["key", "content"]
_BUCKETS_SCHEMA = "key long, content binary, doc_id long, bucket long"
_FILTERS_SCHEMA = (
    "bucket long, n_buckets long, seed long, segment_bits long, cells binary"
)


@dataclass(frozen=True)
class Snapshot:
    """An immutable directory of `buckets` and their `filters`."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        n_docs: int | None = None,
        key: KeyFunction = F.xxhash64,
    ) -> "Snapshot":
        """Write already deduplicated documents to a new `path`. Pass `n_docs` to skip a count."""
        spark = docs.sparkSession
        n_docs = docs.count() if n_docs is None else n_docs
        n_buckets = max(
            get_shuffle_partitions(spark), math.ceil(n_docs / KEYS_PER_TASK)
        )
        bucketed = (
            _add_content_keys(docs, key)
            .drop("digest")
            .withColumn("bucket", F.pmod("key", n_buckets))
        )
        bucketed.repartition("bucket").write.partitionBy("bucket").parquet(
            f"{path}/buckets"
        )

        def build_filter(keys: pa.Table) -> pa.Table:
            fuse = FuseFilter.build(keys["key"].to_numpy())
            metadata = {"bucket": keys["bucket"][0].as_py(), "n_buckets": n_buckets}
            return pa.Table.from_pylist(
                [metadata | vars(fuse) | {"cells": fuse.cells.tobytes()}]
            )

        ship_library(spark)
        snapshot = cls(spark, path)
        by_bucket = (
            snapshot._read("buckets", _BUCKETS_SCHEMA)
            .select("bucket", "key")
            .groupBy("bucket")
        )
        by_bucket.applyInArrow(build_filter, _FILTERS_SCHEMA).write.parquet(
            f"{path}/filters"
        )
        return snapshot

    def screen(self, keys: Measured) -> DataFrame:
        """Probe the filters with distinct keys and return `key` and `bucket` of possible matches."""
        filters = self._read("filters", _FILTERS_SCHEMA)
        (n_buckets,) = filters.select("n_buckets").first() or (1,)
        # Replicate each filter across several tasks when the batch is larger than the snapshot.
        n_replicas = math.ceil(keys.n_rows / n_buckets / KEYS_PER_TASK) or 1
        probe_keys = keys.frame.selectExpr(
            "key", f"pmod(key, {n_buckets * n_replicas}) AS lane"
        )
        replica_expr = (
            f"explode(sequence(bucket, {n_buckets * n_replicas - 1}L, {n_buckets}L))"
        )

        def probe(keys: pa.Table, filters: pa.Table) -> pa.Table:
            positives = np.empty(0, np.int64)
            for filter_row in filters.to_pylist():
                cells = np.frombuffer(filter_row["cells"], np.uint8)
                values = keys["key"].to_numpy()
                fuse = FuseFilter(filter_row["seed"], filter_row["segment_bits"], cells)
                positives = values[fuse.contains(values)]
            return pa.table({"key": positives, "bucket": positives % n_buckets})

        ship_library(self.spark)
        replicas = filters.withColumn("lane", F.expr(replica_expr)).groupBy("lane")
        return (
            probe_keys.groupBy("lane")
            .cogroup(replicas)
            .applyInArrow(probe, "key long, bucket long")
        )

    def candidates(self, keys: Measured) -> DataFrame:
        """Look up `key`, `content` and `doc_id` for `keys`, reading only buckets with filter hits."""
        positives = stage(self.screen(keys))
        bucket_ids = positives.frame.agg(F.collect_set("bucket")).first()[0]
        partition_filter = f"bucket IN ({', '.join(map(str, bucket_ids)) or 'NULL'})"
        stored = (
            self._read("buckets", _BUCKETS_SCHEMA)
            .where(partition_filter)
            .drop("bucket")
        )
        return stored.join(positives.select("key").broadcast_if_small(), "key", "semi")

    def _read(self, subdir: str, schema: str) -> DataFrame:
        directory = files.join(self.path, subdir)
        if not files.is_write_complete(self.spark, directory):
            raise FileNotFoundError(f"There is no complete snapshot at {self.path}.")
        return self.spark.read.schema(schema).parquet(directory)


def find_batch_duplicates(
    batch: DataFrame, snapshots: Sequence[Snapshot] = (), key: KeyFunction = F.xxhash64
) -> DataFrame:
    """Find rows of `batch` whose text duplicates a snapshot entry or another row in the batch.

    Returns `doc_id`, `digest` (SHA-256), `keep_id`, `in_snapshot` and `kept` for each row. A
    document already in a snapshot takes precedence; otherwise the duplicate with the largest id is
    kept. `key` must be the function used to write the snapshots.
    """
    texts = _add_content_keys(batch, key)
    rows = materialize(texts.drop("content"))
    key_counts = stage(rows.groupBy("key").agg(F.count("*").alias(N_ROWS)))
    empty = texts.select(*_CONTENT_KEYS, "doc_id").limit(0)
    snapshot_matches = [
        materialize(snapshot.candidates(key_counts)) for snapshot in snapshots
    ]
    stored = reduce(DataFrame.unionByName, snapshot_matches, empty)

    duplicate_keys = key_counts.frame.where(f"{N_ROWS} > 1")
    candidate_keys = stage(
        duplicate_keys.select("key").union(stored.select("key")).distinct()
    )
    unique = join_salted(rows, candidate_keys.frame, ["key"], duplicate_keys, "anti")
    candidates = materialize(
        join_lookup(texts, candidate_keys, ["key"], "semi", key_sizes=duplicate_keys)
    )

    batch_groups = candidates.groupBy(*_CONTENT_KEYS).agg(
        F.max("doc_id").alias("batch_id")
    )
    snapshot_groups = stored.groupBy(*_CONTENT_KEYS).agg(
        F.max("doc_id").alias("stored_id"), F.count("*").alias("n_stored")
    )
    canonical_ids = batch_groups.join(snapshot_groups, _CONTENT_KEYS, "left")
    resolved = join_salted(
        candidates, canonical_ids, _CONTENT_KEYS, duplicate_keys
    ).selectExpr(
        "doc_id",
        "digest",
        "if(n_stored IS NULL, batch_id, stored_id) AS keep_id",
        "n_stored IS NOT NULL AS in_snapshot",
    )
    results = resolved.union(unique.selectExpr("doc_id", "digest", "doc_id", "false"))
    return results.withColumn("kept", F.expr("NOT in_snapshot AND doc_id <=> keep_id"))


def find_exact_duplicates(
    docs: DataFrame, n_batches: int = 2, key: KeyFunction = F.xxhash64
) -> DataFrame:
    """Find duplicates in a corpus in batches of descending id, snapshotting each for later batches.

    Returns `doc_id`, `digest` (SHA-256), `keep_id` (the largest id with identical bytes), `kept`
    and `group_size` for each row. `n_batches` limits how much data is shuffled at once and does not
    affect the result.

    Null and empty texts are treated as equal. A null id is kept only if all ids in its group are
    null. Identical rows each count towards `group_size` and get the same result;
    `drop_exact_duplicates` keeps only one.
    """
    results = _find_duplicates_incrementally(docs, n_batches, key).drop("in_snapshot")
    sizes = materialize(results.groupBy("digest").agg(F.count("*").alias(N_ROWS)))
    return join_salted(results, sizes, ["digest"], sizes).withColumnRenamed(
        N_ROWS, "group_size"
    )


def drop_exact_duplicates(docs: DataFrame, n_batches: int = 2) -> DataFrame:
    """Deduplicate `docs` by text, keeping one row with the largest id in each group."""
    return filter_documents(
        docs, _find_duplicates_incrementally(docs, n_batches, F.xxhash64)
    )


@leaving_only_its_result
def _find_duplicates_incrementally(
    docs: DataFrame, n_batches: int, key: KeyFunction
) -> DataFrame:
    *earlier_batches, last_batch = _split_by_id_desc(docs, n_batches)
    snapshots, results = [], []
    for batch in earlier_batches:
        result = stage(find_batch_duplicates(batch, snapshots, key))
        deduplicated = filter_documents(batch, result.frame)
        path = new_scratch_path(docs.sparkSession)
        snapshots.append(Snapshot.write(deduplicated, path, result.n_rows, key))
        results.append(result.frame)
    return reduce(
        DataFrame.union, results, find_batch_duplicates(last_batch, snapshots, key)
    )


def _split_by_id_desc(docs: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split `docs` into roughly equal batches by descending id, with null ids last."""
    quantiles = [index / n_batches for index in range(1, n_batches)]
    boundaries = (
        quantiles
        and docs.agg(F.percentile_approx(doc_id(), quantiles, 1000)).first()[0]
    )
    batches, remaining = [], docs
    for boundary in sorted(set(boundaries or ()), reverse=True):
        batches.append(remaining.where(doc_id() > boundary))
        remaining = remaining.where((doc_id() <= boundary) | doc_id().isNull())
    return [*batches, remaining]


def _add_content_keys(docs: DataFrame, key: KeyFunction) -> DataFrame:
    return docs.select(
        key(text_bytes()).cast("long").alias("key"),
        text_bytes().alias("content"),
        doc_id(),
        text_digest().alias("digest"),
    )
