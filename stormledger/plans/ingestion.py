"""Ingestion stage: write the three sources to the raw zone and load them from it."""

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.concurrency import map_concurrently
from stormledger.feeds import ROW_ID, SOURCES, INTEGER_COLUMNS
from stormledger.operators.casting import apply_types, parse_integers, profile_types
from stormledger.operators.columns import drop_columns
from stormledger.operators.joins import join_lookup
from stormledger.operators.reshape import union_all
from stormledger.operators.rows import keep_last
from stormledger.settings import MAX_CSV_TASK_BYTES
from stormledger.sources import files
from stormledger.sources.csv_records import MalformedCsvError
from stormledger.sources.downloads import FAILED, LANDED, Downloads, read_csv_in_blocks
from stormledger.sources.scratch import create_local_table, materialize, scratch_scope
from stormledger.sources.tables import find_table, publish_csv, read_table
from stormledger.sources.workspace import Workspace

logger = logging.getLogger(__name__)

STAGE = "ingestion"

# Number of low bits in `monotonically_increasing_id` that hold the row's position in its partition.
_POSITION_BITS = 33


class IngestionError(RuntimeError):
    """Raised once for all failed sources, after every source has been attempted."""

    def __init__(self, sources: Iterable[str], report: DataFrame):
        self.sources = sorted(map(str, sources))
        self.report = report
        super().__init__(f"Could not ingest: {', '.join(self.sources)}")


@dataclass(frozen=True)
class TypedFeeds:
    """Raw tables cast to their inferred types, and a schema profile with one row per column."""

    tables: dict[str, DataFrame]
    schemas: DataFrame


def run_ingestion(
    downloads: Downloads, workspace: Workspace, strict: bool = True
) -> DataFrame:
    """Ingest each source's latest valid download and return a report covering all downloads.

    Downloads are validated before any write, so a failed download leaves the existing copy intact
    and does not block the others. With `strict`, failed downloads raise a single `IngestionError`;
    otherwise they are only logged. Write failures always raise.
    """
    validation_df = materialize(downloads.check())
    report = validation_df.drop("columns")
    outcomes = keep_last(validation_df, ["source", "status"], ["download_id"]).collect()
    latest_valid = {row.source: row for row in outcomes if row.status == LANDED}
    download_errors = {
        row.source: row.reason for row in outcomes if row.status == FAILED
    }
    for source, reason in download_errors.items():
        logger.warning("A download of %s failed: %s", source, reason)

    def publish_source(source: str) -> int:
        download = latest_valid[source]
        df = downloads.table(download.download_id, download.columns)
        publish_csv(df, workspace.raw_table(source), workspace.superseded(source))
        return download.n_rows

    failed_writes = (
        latest_valid.keys()
        - _ingest_each_source(
            validation_df.sparkSession, latest_valid, publish_source
        ).keys()
    )
    if failed_writes or (strict and download_errors):
        raise IngestionError(failed_writes | download_errors.keys(), report)
    return report


def ingest_source(
    downloads: Downloads, source: str, workspace: Workspace, strict: bool = True
) -> DataFrame:
    """Call `run_ingestion` for a single source, leaving the rest of the raw zone unchanged."""
    _validate_sources([source])
    return run_ingestion(downloads.of_source(source), workspace, strict)


def ingest_files(
    spark: SparkSession, paths: Mapping[str, str], workspace: Workspace
) -> DataFrame:
    """Ingest CSV files, given a mapping of source name to path or URI.

    Files are validated like downloads. Returns `source`, `status`, `n_rows` and `n_columns`. If a
    source fails, the rest are still ingested, then one `IngestionError` is raised with that report.
    """
    _validate_sources(paths)

    def ingest_csv(source: str) -> tuple[int, int]:
        with scratch_scope(spark):
            report = run_ingestion(
                Downloads.of_files(spark, source, paths[source]), workspace
            )
            return report.select("n_rows", "n_columns").first()

    shapes = _ingest_each_source(spark, paths, ingest_csv)
    report = create_local_table(
        spark,
        [
            (s, LANDED, *shapes[s]) if s in shapes else (s, FAILED, None, None)
            for s in paths
        ],
        "source string, status string, n_rows bigint, n_columns int",
    ).frame
    if len(shapes) < len(paths):
        raise IngestionError(paths.keys() - shapes.keys(), report)
    return report


def load_feed(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Load a raw Parquet or CSV table, casting only `row_id` and the key columns to integers."""
    return cast_key_columns(_read_feed(spark, data_dir, source))


def load_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the three raw tables for the cleaning stage, keyed by source name."""
    return map_concurrently(
        spark, SOURCES, lambda source: load_feed(spark, data_dir, source)
    )


def load_raw(spark: SparkSession, data_dir: str) -> TypedFeeds:
    """Load the three raw tables for ad hoc analysis, inferring their schemas from all rows.

    Schema inference requires a full scan of each table, which `load_feeds` avoids.
    """
    raw_tables = map_concurrently(
        spark, SOURCES, lambda source: _read_feed(spark, data_dir, source)
    )
    profiles = [
        profile_types(drop_columns(df, [ROW_ID])).select(
            F.lit(source).alias("source"), "*"
        )
        for source, df in raw_tables.items()
    ]
    schemas = materialize(union_all(profiles))
    column_types = {source: {} for source in SOURCES}
    for row in schemas.collect():
        column_types[row.source][row.column_name] = row.data_type
    typed_tables = {
        source: parse_integers(apply_types(df, column_types[source]), [ROW_ID])
        for source, df in raw_tables.items()
    }
    return TypedFeeds(typed_tables, schemas)


def with_row_order(df: DataFrame) -> DataFrame:
    """Add `row_id` to a newly read table if missing, ordered by file path and then row position.

    Each CSV file must have been read in full by a single task, as `read_table` does.
    """
    if ROW_ID in df.columns:
        return df
    paths = sorted(df.inputFiles())
    position_expr = f"monotonically_increasing_id() % {1 << _POSITION_BITS}"
    if paths and "row_index" in df.select("_metadata.*").columns:
        position_expr = "_metadata.row_index"
    indexed_df = df.selectExpr(
        f"{position_expr} AS {ROW_ID}", "*", "input_file_name() AS _file"
    )
    if len(paths) < 2:
        return indexed_df.drop("_file")
    file_ranks = create_local_table(
        df.sparkSession, enumerate(paths), "_rank bigint, _file string"
    )
    row_id = F.expr(f"shiftleft(_rank, {_POSITION_BITS}) + {ROW_ID}")
    return (
        join_lookup(indexed_df, file_ranks, ["_file"])
        .withColumn(ROW_ID, row_id)
        .drop("_file", "_rank")
    )


def cast_key_columns(df: DataFrame) -> DataFrame:
    """Cast the integer columns of a newly read table, since no cleaning rule casts them."""
    return parse_integers(with_row_order(df), (ROW_ID, *INTEGER_COLUMNS))


def _read_feed(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read a raw table as stored. CSV files too large for one task are parsed in parallel."""
    path = find_table(spark, data_dir, source, STAGE)
    max_bytes = MAX_CSV_TASK_BYTES.get(spark)
    if path.endswith(".csv") and files.total_bytes(spark, path) > max_bytes:
        large_files = spark.read.load(path, "binaryFile").where(
            F.col("length") > max_bytes
        )
        if not large_files.isEmpty():
            return read_csv_in_blocks(spark, path)
    return read_table(spark, path)


def _validate_sources(sources: Iterable[str]) -> None:
    for source in sources:
        if source not in SOURCES:
            raise ValueError(
                f"Unknown source '{source}'. Valid sources: {', '.join(SOURCES)}."
            )


def _ingest_each_source(
    spark: SparkSession, sources: Iterable[str], ingest_fn: Callable
) -> dict:
    """Run `ingest_fn` on each source concurrently. Log failures and return successful results."""

    def try_ingest(source: str):
        try:
            result = ingest_fn(source)
        except (
            PySparkException,
            Py4JJavaError,
            OSError,
            MalformedCsvError,
            IngestionError,
        ):
            logger.exception("Could not land %s", source)
            return None
        logger.info("Landed %s", source)
        return result

    results = map_concurrently(spark, sources, try_ingest)
    return {source: result for source, result in results.items() if result is not None}
