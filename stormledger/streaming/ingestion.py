"""Streaming CSV ingestion. Malformed records are quarantined without failing their download."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.feeds import FEED_COLUMNS, KEY, SOURCES
from stormledger.functions.csv_text import (
    MISSING_TOKENS,
    count_fields,
    split_fields,
    get_field,
)
from stormledger.functions.names import sql_list
from stormledger.operators.joins import join_lookup
from stormledger.sources import files
from stormledger.sources.downloads import (
    download_error,
    record_error,
    with_header_columns,
)
from stormledger.sources.scratch import measure
from stormledger.sources.tables import write_parquet
from stormledger.sources.versions import VersionStore
from stormledger.streaming.runner import StreamJob, start_stream

QUARANTINE = "quarantine"
OTHER_SOURCES = "other_sources"

_SKIPPED = "skipped"
_RECORDS = "records"
_COUNTS = "counts"
_COUNTERS = ("n_landed", "n_quarantined", "n_skipped", "n_without_key")

# Expected columns of each destination table. Unexpected columns go into the `extra` map, so each
# table keeps a fixed schema and loses no data when the source headers drift.
_TABLE_COLUMNS = {**FEED_COLUMNS, OTHER_SOURCES: (KEY,)}
_FIELDS = list(
    dict.fromkeys(name for columns in _TABLE_COLUMNS.values() for name in columns)
)
_LINEAGE_COLUMNS = ("download_id", "record_id", "source")
_STORAGE_SCHEMA = f"""
    download_id bigint, record_id bigint, source string,
    {", ".join(f"{name} string" for name in _FIELDS)},
    extra map<string, string>, reason string, csv_text string, destination string"""


def stream_ingest_records(
    records: DataFrame,
    download_log: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamJob:
    """Append each record to its source's table or to the quarantine; see `read_ingested`.

    Each micro-batch is read once and written partitioned by destination table. The job's result
    holds the landed, quarantined and empty record counts for each download.
    """
    spark = records.sparkSession
    download_layouts = measure(_resolve_download_layouts(download_log))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_store = _get_batch_versions(spark, folder, _COUNTS)
        if counts_store.has(batch_id):
            return
        routed_df = _route_records(
            join_lookup(batch_df, download_layouts, ["download_id"])
        )
        path = _get_batch_versions(spark, folder, _RECORDS).folder(batch_id)
        written_df = spark.read.schema(_STORAGE_SCHEMA).parquet(
            write_parquet(routed_df, path, ["destination"])
        )
        # Compute the counts from the output files and write them last, as they commit the batch.
        write_parquet(_count_records(written_df), counts_store.folder(batch_id))

    def read_total_counts() -> DataFrame:
        counts_df = spark.read.parquet(*_list_committed_folders(spark, folder, _COUNTS))
        return counts_df.groupBy("download_id").agg(
            *(F.sum(name).alias(name) for name in _COUNTERS)
        )

    return StreamJob(
        start_stream(records, folder, process_batch, interval), read_total_counts
    )


def read_ingested(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the committed batches of a source's table, `OTHER_SOURCES` or `QUARANTINE`."""
    columns = (
        ("reason", "csv_text")
        if table_name == QUARANTINE
        else (*_TABLE_COLUMNS[table_name], "extra")
    )
    partition_paths = (
        f"{batch_folder}/destination={table_name}"
        for batch_folder in _list_committed_folders(spark, folder, _RECORDS)
    )
    existing_paths = [path for path in partition_paths if files.exists(spark, path)]
    return (
        spark.read.schema(_STORAGE_SCHEMA)
        .parquet(*existing_paths)
        .select(*_LINEAGE_COLUMNS, *columns)
    )


def _list_committed_folders(
    spark: SparkSession, folder: str, subfolder: str
) -> list[str]:
    latest_batch_id = _get_batch_versions(spark, folder, _COUNTS).latest()
    if latest_batch_id is None:
        raise FileNotFoundError(f"No batch has been ingested into {folder} yet.")
    return _get_batch_versions(spark, folder, subfolder).folders(
        range(latest_batch_id + 1)
    )


def _get_batch_versions(
    spark: SparkSession, folder: str, subfolder: str
) -> VersionStore:
    return VersionStore(spark, files.join(folder, subfolder))


def _resolve_download_layouts(log_df: DataFrame) -> DataFrame:
    """Resolve each download's destination table, error (if any) and header column positions."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN array({sql_list(columns)})"
        for name, columns in _TABLE_COLUMNS.items()
    )
    return (
        with_header_columns(log_df)
        .withColumn("fault", download_error())
        .selectExpr(
            "download_id",
            "source",
            "fault",
            "columns",
            f"if(source IN ({sql_list(SOURCES)}), source, '{OTHER_SOURCES}') AS destination",
        )
        .selectExpr(
            "*",
            f"""transform(array({sql_list(_FIELDS)}),
                          name -> if(array_contains(CASE destination {when_clauses} END, name),
                                     int(array_position(columns, name)) - 1, -1)) AS positions""",
        )
        .selectExpr(
            "*",
            "array_except(sequence(0, array_size(columns) - 1), positions) AS others",
        )
    )


def _route_records(records: DataFrame) -> DataFrame:
    """Assign each record a `destination`, parsing valid records and giving the rest a `reason`."""
    download_failure_reason = F.expr(
        "if(destination IS NULL, 'unknown_download', fault)"
    )
    destination_sql = f"""
        CASE WHEN nvl(csv_text, '') = '' THEN '{_SKIPPED}'
             WHEN is_sound THEN destination
             ELSE '{QUARANTINE}'
        END"""
    # Suffix duplicate header names with their position, since map keys must be unique.
    map_key_sql = "if(array_position(columns, columns[i]) = i + 1, columns[i], columns[i] || '#' || i)"
    raw_extra = F.expr(
        f"map_from_entries(transform(others, i -> struct({map_key_sql}, get(fields, i))))"
    )
    extra = F.transform_values(
        raw_extra, lambda _, value: F.when(~value.isin(*MISSING_TOKENS), value)
    )
    is_valid = F.col("is_sound")
    return (
        records.withColumn("n_fields", count_fields("csv_text"))
        .selectExpr(
            "*",
            "(fault IS NULL AND n_fields <= array_size(columns)) IS TRUE AS is_sound",
        )
        .withColumn("fields", F.when(is_valid, split_fields("csv_text")))
        .select(
            *_LINEAGE_COLUMNS,
            *(
                get_field("fields", f"positions[{i}]").alias(name)
                for i, name in enumerate(_FIELDS)
            ),
            F.when(is_valid, extra).alias("extra"),
            F.when(
                ~is_valid, F.coalesce(download_failure_reason, record_error())
            ).alias("reason"),
            F.when(~is_valid, F.col("csv_text")).alias("csv_text"),
            F.expr(f"{destination_sql} AS destination"),
        )
    )


def _count_records(written_df: DataFrame) -> DataFrame:
    is_landed = f"destination NOT IN ('{QUARANTINE}', '{_SKIPPED}')"
    conditions = (
        is_landed,
        f"destination = '{QUARANTINE}'",
        f"destination = '{_SKIPPED}'",
        f"{is_landed} AND {KEY} IS NULL",
    )
    count_exprs = [F.expr(f"count_if({condition})") for condition in conditions]
    return (
        written_df.groupBy("download_id")
        .agg(*count_exprs)
        .toDF("download_id", *_COUNTERS)
    )
