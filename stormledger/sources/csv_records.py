"""Split CSV files with multiline quoted fields into records in parallel.

Spark's built-in reader processes each multiline file in a single task, because a task starting
mid-file cannot tell whether it is inside a quoted field. This module first summarizes each block
for both possible initial quote states. A prefix scan over those summaries, one row per block,
resolves each block's actual initial state, and a second pass then assigns record IDs.

The quote state transition of a segment (a line, a range of lines or a block) is held in two flags:

    opens  the segment ends inside a quoted field if it starts outside one
    stays  the segment ends inside a quoted field if it starts inside one
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from stormledger.functions.csv_text import has_unclosed_quote
from stormledger.operators.joins import join_lookup
from stormledger.settings import MAX_CSV_TASK_BYTES
from stormledger.sources.scratch import stage

_BLOCK_KEYS = ("file", "block")


class MalformedCsvError(ValueError):
    """Raised when the input files cannot be read as a single CSV table."""


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory as one `csv_text` row per record, without the line terminator.

    `record_id` is ordered by file name, then by position in the file. `is_header` marks each
    file's first record. Records too large for a single task are rejected before assembly.
    """
    lines = _propagate_quote_state(_read_lines(spark, path), _running_line_window())
    blocks = stage(_resolve_block_boundaries(lines))
    file_end_states = blocks.frame.groupBy("file").agg(
        F.max_by("opens", "block").alias("is_open")
    )
    unclosed_quote = file_end_states.where("is_open").first()
    if unclosed_quote:
        raise MalformedCsvError(
            f"A quoted field in {unclosed_quote.file} is never closed."
        )
    unterminated_blocks = blocks.frame.where("n_ends = 0").groupBy(
        "file", "first_record"
    )
    exceeds_limit = F.sum("n_bytes") > MAX_CSV_TASK_BYTES.get(spark)
    if (
        oversized_record := unterminated_blocks.agg(exceeds_limit.alias("too_long"))
        .where("too_long")
        .first()
    ):
        raise MalformedCsvError(
            f"A record in {oversized_record.file} is too long; look for a stray quote."
        )

    block_starts = blocks.select(*_BLOCK_KEYS, "starts_inside", "first_record")
    records = _assemble_records(
        _assign_record_ids(join_lookup(lines, block_starts, _BLOCK_KEYS))
    )
    return records.withColumn("csv_text", F.rtrim("csv_text", F.lit("\r")))


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its `file`, `block`, in-block sort key `line` and quote state flags."""
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line",
        "value AS csv_text",
        """'"' || value AS continued""",
    )
    opens_quote = has_unclosed_quote("csv_text")
    stays_quoted = ~F.col("csv_text").contains('"') | has_unclosed_quote("continued")
    return lines.withColumns({"opens": opens_quote, "stays": stays_quoted}).drop(
        "continued"
    )


def _running_line_window() -> WindowSpec:
    line_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("line")
    return line_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _propagate_quote_state(
    segments: DataFrame, running_window: WindowSpec
) -> DataFrame:
    """Replace each segment's quote state flags with the cumulative flags over `running_window`.

    A segment with equal flags resets the state, since its end state is independent of earlier
    segments. From the last reset onward, each segment with `opens` set toggles the state.
    """
    flip = F.col("opens").cast("int")
    flips_before_reset = F.when(F.col("opens") == F.col("stays"), F.col("flips") - flip)
    cumulative_flags = {
        "opens": F.expr("(flips - coalesce(forgotten, 0)) % 2 = 1"),
        "stays": F.expr("(flips - coalesce(forgotten, -1)) % 2 = 1"),
    }
    return (
        segments.withColumn("flips", F.sum(flip).over(running_window))
        .withColumn("forgotten", F.max(flips_before_reset).over(running_window))
        .withColumns(cumulative_flags)
        .drop("flips", "forgotten")
    )


def _resolve_block_boundaries(lines: DataFrame) -> DataFrame:
    """Compute each block's initial quote state (`starts_inside`) and `first_record` ID."""
    block_summaries = lines.groupBy(*_BLOCK_KEYS).agg(
        F.max_by("opens", "line").alias("opens"),
        F.max_by("stays", "line").alias("stays"),
        F.expr("count_if(NOT opens) AS ends_from_outside"),
        F.expr("count_if(NOT stays) AS ends_from_inside"),
        F.expr("sum(octet_length(csv_text)) AS n_bytes"),
    )
    block_window = Window.orderBy(*_BLOCK_KEYS)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        _propagate_quote_state(block_summaries, running_window)
        .withColumn("starts_inside", F.lag("opens", default=False).over(block_window))
        .withColumn(
            "n_ends", F.expr("if(starts_inside, ends_from_inside, ends_from_outside)")
        )
        .withColumn(
            "first_record", F.sum("n_ends").over(running_window) - F.col("n_ends")
        )
    )


def _assign_record_ids(lines: DataFrame) -> DataFrame:
    """Assign a `record_id` to each line and flag single-line records and headers."""
    line_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("line")
    begins_record = F.coalesce(
        F.lag("ends_record").over(line_window), ~F.col("starts_inside")
    )
    end_flag = F.col("ends_record").cast("int")
    return (
        lines.withColumn("ends_record", F.expr("NOT if(starts_inside, stays, opens)"))
        .withColumn(
            "record_id",
            F.col("first_record")
            + F.sum(end_flag).over(_running_line_window())
            - end_flag,
        )
        .withColumn("is_whole", begins_record & F.col("ends_record"))
        .withColumn("is_header", F.expr("block = 0 AND record_id = first_record"))
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Concatenate lines into one row per record, shuffling only the few multiline records."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line", "csv_text")))
    record_text = F.array_join(sorted_lines["csv_text"], "\n")
    multiline_records = (
        lines.where("NOT is_whole")
        .groupBy("record_id")
        .agg(F.bool_or("is_header").alias("is_header"), record_text.alias("csv_text"))
    )
    return (
        lines.where("is_whole")
        .select(*multiline_records.columns)
        .union(multiline_records)
    )
