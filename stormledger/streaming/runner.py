"""Shared utilities for streaming jobs: sources, query startup, and exactly-once writes.

Each job stores its checkpoint and tables in one folder. Batch IDs are used as table versions, so a
micro-batch replayed after a restart detects its earlier commit and is not counted twice. No job
uses a watermark, because records must be counted no matter how late they arrive.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stormledger.feeds import KEY, STREAM_SCHEMAS
from stormledger.functions.names import quoted
from stormledger.operators.joins import filter_by_keys
from stormledger.settings import get_shuffle_partitions
from stormledger.sources import files
from stormledger.sources.bucketed import read_bucketed, write_bucketed
from stormledger.sources.keyed_table import KeyedTable
from stormledger.sources.scratch import new_scratch_path, scratch_scope, stage

# State grows with the number of keys, so default to RocksDB to keep it on disk and off the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Process a backlog in micro-batches of roughly this size, so a restart loses only one batch of work.
_MAX_BATCH_BYTES = 256 * 1024**3


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and a function that reads its committed output."""

    query: StreamingQuery
    current: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its committed output."""
        self.query.awaitTermination()
        return self.current()


def read_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet file or directory `<name>.parquet` in `folder` with its declared schema."""
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", _MAX_BATCH_BYTES)
    # The file source rejects a path to a single file, but accepts a glob matching only that file.
    return reader.parquet(files.join(folder, "{" + name + ".parquet}"))


def start_stream(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch of new or updated rows.

    The query resumes from the checkpoint in `folder`. With a trigger `interval` such as '1 minute'
    it runs indefinitely; otherwise it stops after processing all available data. Data staged by a
    batch is cleaned up when that batch ends.
    """

    def run_batch(rows: DataFrame, batch_id: int) -> None:
        with scratch_scope(rows.sparkSession):
            process_batch(rows, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", files.join(folder, "checkpoint"))
        .foreachBatch(run_batch)
        .trigger(**trigger)
    )
    with _apply_state_defaults(stream_df.sparkSession):
        return writer.start()


def commit_batch(
    table: KeyedTable, rows: DataFrame, batch_id: int, delete_if: Column | None = None
) -> None:
    """Commit a micro-batch's changed rows, using `batch_id` as the table version."""
    if table.has_version(batch_id):
        # Already committed, but the batch must still be evaluated to update the state store.
        rows.write.format("noop").mode("overwrite").save()
    table.commit(rows, batch_id, delete_if)


def update_running_totals(
    table: KeyedTable, increments: DataFrame, batch_id: int
) -> None:
    """Add a batch's sums (one row per key) to the running totals committed before that batch."""
    previous_version = table.version(before=batch_id)
    if previous_version is not None:
        value_cols = [
            quoted(name) for name in increments.columns if name not in table.key
        ]
        sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in value_cols]
        increments = (
            increments.withColumn("_changed", F.lit(True))
            .unionByName(table.read(previous_version), allowMissingColumns=True)
            .groupBy(*table.key)
            .agg(*sum_exprs, F.expr("any(_changed) AS _any"))
            .where("_any")
            .drop("_any")
        )
    commit_batch(table, increments, batch_id)


def build_static_lookup(disasters: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that inner-joins a micro-batch to the static `disasters` table.

    Batches should have few rows per disaster. The table is written once, bucketed by disaster, so
    no batch shuffles or broadcasts all of it, and small batches benefit from bucket pruning.
    """
    spark = disasters.sparkSession
    path = new_scratch_path(spark)
    n_buckets = get_shuffle_partitions(spark)
    write_bucketed(disasters, path, [KEY], n_buckets, sort_by=[KEY])
    table = read_bucketed(spark, path, disasters.schema, [KEY], n_buckets)

    def join_batch(batch_df: DataFrame) -> DataFrame:
        staged = stage(batch_df)
        return staged.frame.join(
            filter_by_keys(table, staged, [KEY], is_unique=True), KEY
        )

    return join_batch


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them at startup."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
