"""Bulk CSV downloads, stored as a download log and a table of raw records."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.concurrency import map_concurrently
from stormledger.feeds import ROW_ID, SOURCES
from stormledger.functions.csv_text import count_fields, split_fields, get_field
from stormledger.functions.names import sql_list, sql_text
from stormledger.operators.joins import join_lookup, filter_by_keys
from stormledger.sources.csv_records import MalformedCsvError, read_records
from stormledger.sources.scratch import (
    Measured,
    create_local_table,
    materialize,
    measure,
)
from stormledger.sources.tables import read_named

LANDED = "landed"
FAILED = "failed"

_LOG_SCHEMA = "download_id bigint, source string, http_status int, header string"


@dataclass(frozen=True)
class Downloads:
    """A set of downloaded CSV files.

    `log` has `download_id`, `source`, `http_status` and `header`. `records` has `download_id`,
    `record_id` (the order within a file) and `csv_text`. Storing one record per row allows even a
    single large file with multiline fields to be parsed in parallel.
    """

    log: DataFrame
    records: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Downloads":
        """Load the `downloads` and `download_records` tables from `folder`."""
        table_names = ("downloads", "download_records")
        return cls(
            *map_concurrently(
                spark, table_names, partial(read_named, spark, folder)
            ).values()
        )

    @classmethod
    def of_files(cls, spark: SparkSession, source: str, path: str) -> "Downloads":
        """Build a single download from a CSV file or a folder of CSV files with the same header."""
        records = materialize(read_records(spark, path))
        headers = records.where("is_header").select("csv_text").distinct().take(2)
        if len(headers) != 1:
            raise MalformedCsvError(
                f"{path} has no header, or its files differ in theirs."
            )
        log = create_local_table(
            spark, [(1, source, None, headers[0].csv_text)], _LOG_SCHEMA
        )
        data_df = records.where("NOT is_header")
        return cls(
            log.frame, data_df.selectExpr("1L AS download_id", "record_id", "csv_text")
        )

    def check(self) -> DataFrame:
        """Validate each download, returning its `status`, failure `reason`, counts and `columns`.

        Records are aggregated to one row per download before being joined to the log.
        """
        record_stats_df = (
            self.records.where("csv_text != ''")
            .select("download_id", count_fields("csv_text").alias("n_fields"))
            .groupBy("download_id")
            .agg(
                F.count("*").alias("n_records"),
                F.expr(
                    "if(count(n_fields) < count(*), NULL, max(n_fields)) AS n_fields"
                ),
            )
        )
        failure_reason = F.coalesce(
            download_error(),
            F.expr(f"if(source IN ({sql_list(SOURCES)}), NULL, 'unknown_source')"),
            F.when(F.isnotnull("n_records"), record_error()),
        )
        return (
            with_header_columns(self.log)
            .join(record_stats_df, "download_id", "left")
            .withColumn("reason", failure_reason)
            .selectExpr(
                "download_id",
                "source",
                f"if(reason IS NULL, '{LANDED}', '{FAILED}') AS status",
                "if(reason IS NULL, coalesce(n_records, 0), NULL) AS n_rows",
                "if(reason IS NULL, array_size(columns), NULL) AS n_columns",
                "reason",
                "columns",
            )
        )

    def of_source(self, source: str) -> "Downloads":
        """Filter to one source's downloads to avoid parsing records from other sources."""
        source_log = measure(self.log.where(F.col("source") == source))
        return Downloads(
            source_log.frame, filter_by_keys(self.records, source_log, ["download_id"])
        )

    def table(self, download_id: int, header: Sequence[str]) -> DataFrame:
        """Parse a valid download into string columns, with a leading `row_id` for record order."""
        column_names = deduplicate_column_names(header, reserved=[ROW_ID])
        return (
            self.records.where(f"download_id = {download_id:d} AND csv_text != ''")
            .select("record_id", split_fields("csv_text").alias("fields"))
            .select(
                "record_id",
                *(get_field("fields", index) for index in range(len(column_names))),
            )
            .toDF(ROW_ID, *column_names)
        )

    def parsed(self, selected_downloads: Measured) -> DataFrame:
        """Return the records of the selected downloads, with their `fields` and `columns`.

        `selected_downloads` holds rows from `check`. Downloads with different headers are read in
        a single scan; see `field`.
        """
        records = self.records.where("csv_text != ''")
        matched_df = join_lookup(records, selected_downloads, ["download_id"], "inner")
        return matched_df.withColumn("fields", split_fields("csv_text")).drop(
            "csv_text"
        )


def read_csv_in_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files of any size, with headers, as string columns. Add `row_id` if it is absent."""
    download = Downloads.of_files(spark, path, path)
    download_id, header = with_header_columns(download.log)[
        "download_id", "columns"
    ].first()
    df = download.table(download_id, header)
    return (
        df.drop(ROW_ID).toDF(*deduplicate_column_names(header))
        if ROW_ID in header
        else df
    )


def with_header_columns(log_df: DataFrame) -> DataFrame:
    """Parse the header into a `columns` array, stripping any leading byte order mark."""
    header = F.regexp_replace("header", r"\A\uFEFF", "")
    return log_df.withColumn("header", header).withColumn(
        "columns", split_fields("header")
    )


def download_error() -> Column:
    """Return the error code for an unreadable download, or null if it is readable."""
    return F.expr("""
        CASE WHEN http_status >= 400 THEN 'http_error'
             WHEN header IS NULL OR header = '' THEN 'no_header'
        END""")


def record_error() -> Column:
    """Validate a record's `n_fields` against the header `columns`; return an error code or null."""
    return F.expr("""
        CASE WHEN n_fields IS NULL THEN 'unclosed_quote'
             WHEN n_fields > array_size(columns) THEN 'too_many_fields'
        END""")


def field(name: str) -> Column:
    """Return a parsed record's value for column `name`, or null if it is not in the header."""
    return get_field("fields", f"int(array_position(columns, {sql_text(name)})) - 1")


def deduplicate_column_names(
    header: Sequence[str], reserved: Sequence[str] = ()
) -> list[str]:
    """Return unique column names, filling in blanks and adding numeric suffixes to duplicates."""
    used_names = {name.lower() for name in reserved}
    unique_names = []
    for position, raw_name in enumerate(header):
        name = base_name = raw_name or f"Unnamed: {position}"
        suffix = 0
        while name.lower() in used_names:
            suffix += 1
            name = f"{base_name}.{suffix}"
        used_names.add(name.lower())
        unique_names.append(name)
    return unique_names
