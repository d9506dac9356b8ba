"""Streaming reader and writer for WARC 1.1 archives, represented as a table of payload chunks.

Each row has `record_id`, `chunk_no`, the record's WARC `headers` and `http_head`, and one payload
chunk in `data`. Tasks hold only a few chunks of a record in memory, regardless of its size.
Archives are accessed through Arrow file systems: local or mounted directories, HDFS, S3 and GCS.
"""

import functools
import hashlib
import io
import itertools
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.llm.tasks import SLICE_BYTES, Batches, ColumnArrays, map_batches
from stormledger.operators.columns import existing_columns
from stormledger.sources import files

CHUNK_BYTES = 64 << 10

# Target span size. The manifest splits archives into spans at record boundaries for parallel reads.
SPAN_BYTES = 32 << 20

_MANIFEST = "_manifest"
_SPANS_SCHEMA = "path string, start long, n_bytes long"
_CHUNKS_SCHEMA = (
    "record_id string, chunk_no int, is_last boolean, headers map<string, string>, "
    "http_head binary, data binary, bytes_so_far long, digest_so_far string, origin string"
)
_MAX_HEAD_BYTES = 16 << 20
_BUFFER_BYTES = 1 << 20
_END_OF_RECORD = b"\r\n\r\n"
_GZIP_WBITS = 31


class CorruptArchiveError(ValueError):
    """Raised when a record is malformed or truncated."""


class Chunk(NamedTuple):
    """A row of the table that `read_archives` returns."""

    record_id: str | None
    chunk_no: int
    is_last: bool
    headers: dict[str, str]
    http_head: bytes
    data: bytes
    bytes_so_far: int
    digest_so_far: str
    origin: str


class _OutputChunk(NamedTuple):
    """A chunk to write. A record's first chunk stores the WARC and HTTP headers in `head`."""

    record_id: str
    chunk_no: int
    head: bytes | None
    payload_bytes: int
    data: bytes


def write_archives(
    chunks: DataFrame, folder: str, in_order: bool = False, gzip_level: int = 1
) -> None:
    """Write a table of chunks as `.warc.gz` files, one per task, with a gzip member per record.

    `folder` must not contain archives from a previous call. Set `in_order` to skip the shuffle if
    each record's chunks are already contiguous and in ascending order. The job fails if a record's
    chunk sizes do not add up to its Content-Length.

    Each task attempt writes to a unique file name, and Spark then commits a manifest of the files
    from successful attempts, so task retries neither drop nor duplicate records.
    """
    if not in_order:
        record_keys = existing_columns(chunks, ["record_id", "origin"])
        chunks = chunks.repartition(*record_keys).sortWithinPartitions(
            *record_keys, "chunk_no"
        )
    header_lines_sql = r"""transform(map_entries(headers),
        field -> concat(field.key, ': ', regexp_replace(field.value, '[\r\n]', ' '), '\r\n'))"""
    warc_header_sql = (
        rf"binary(concat('WARC/1.1\r\n', array_join({header_lines_sql}, ''), '\r\n'))"
    )
    output_df = chunks.selectExpr(
        "record_id",
        "chunk_no",
        f"if(chunk_no = 0, concat({warc_header_sql}, nvl(http_head, X'')), NULL) AS head",
        "bigint(headers['Content-Length']) - length(nvl(http_head, X'')) AS payload_bytes",
        "nvl(data, X'') AS data",
    )
    output_dir = files.qualify_path(chunks.sparkSession, folder)
    span_bytes = SPAN_BYTES

    def write_partition(batches: Batches) -> Iterator[ColumnArrays]:
        rows = (
            _OutputChunk(*(value.as_py() for value in row))
            for batch in batches
            for row in zip(*batch.columns, strict=True)
        )
        if first_row := next(rows, None):
            compressed_chunks = _compress_chunks(
                itertools.chain([first_row], rows), gzip_level
            )
            yield _write_file(compressed_chunks, output_dir, span_bytes)

    map_batches(output_df, write_partition, _SPANS_SCHEMA).write.parquet(
        files.join(folder, _MANIFEST, "spans")
    )


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under `folder` into a chunk table.

    Each row also has `is_last` and the payload's cumulative `bytes_so_far` and `digest_so_far`
    (hex SHA-1), so a record's last row gives the full size and digest. `origin` distinguishes
    records with the same ID. A record with no payload yields one empty chunk. Header names are
    normalised to their canonical case. Without a manifest, each archive is read by a single task.
    """
    spans = _list_spans(spark, folder)

    def read_partition(batches: Batches) -> Iterator[ColumnArrays]:
        rows = (
            row
            for batch in batches
            for span in batch.to_pylist()
            for row in _read_span(**span, chunk_bytes=chunk_bytes)
        )
        return _batch_chunks(rows)

    return map_batches(
        spans.repartitionByRange(spans.count() or 1, "path", "start"),
        read_partition,
        _CHUNKS_SCHEMA,
    )


def read_records(stream: BinaryIO, chunk_bytes: int, name: str = "") -> Iterator[Chunk]:
    """Parse an uncompressed stream of WARC records into chunk rows."""
    lines = iter(lambda: stream.readline(_MAX_HEAD_BYTES), b"")
    for record_index, version in enumerate(
        line for line in lines if not line.isspace()
    ):
        headers = _parse_headers(_read_header_block(stream, _MAX_HEAD_BYTES))
        if not (
            version.startswith(b"WARC/")
            and headers.get("Content-Length", "").isdecimal()
        ):
            raise CorruptArchiveError(f"No WARC record starts at {version[:40]!r}.")
        record_id = headers.get("WARC-Record-ID")
        block_bytes = int(headers["Content-Length"])
        is_http = headers.get("Content-Type", "").startswith("application/http")
        http_head = (
            _read_header_block(stream, min(block_bytes, _MAX_HEAD_BYTES))
            if is_http
            else b""
        )

        payload_bytes = block_bytes - len(http_head)
        digest = hashlib.sha1()
        for chunk_no, start in enumerate(range(0, payload_bytes or 1, chunk_bytes)):
            end = min(start + chunk_bytes, payload_bytes)
            data = stream.read(end - start)
            if len(data) < end - start:
                raise CorruptArchiveError(f"Record {record_id} is cut short.")
            digest.update(data)
            yield Chunk(
                record_id=record_id,
                chunk_no=chunk_no,
                is_last=end == payload_bytes,
                headers=headers,
                http_head=http_head,
                data=data,
                bytes_so_far=end,
                digest_so_far=digest.hexdigest(),
                origin=f"{name}#{record_index}",
            )


def _read_header_block(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, stopping after `max_bytes` bytes."""
    header_block = bytearray()
    while line := stream.readline(max_bytes - len(header_block)):
        header_block += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header_block)


def _parse_headers(header_block: bytes) -> dict[str, str]:
    """Parse headers, unfolding continuation lines and comma-joining repeated headers."""
    headers = {}
    for line in re.sub(
        r"\r?\n[ \t]+", " ", header_block.decode(errors="replace")
    ).split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            name = _normalize_header_name(name)
            value = value.strip(" \t\r")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


@functools.lru_cache(1024)
def _normalize_header_name(name: str) -> str:
    return re.sub(
        r"\b(Warc|Id|Uri|Ip)\b", lambda acronym: acronym[0].upper(), name.title()
    )


def _read_span(
    path: str, start: int, n_bytes: int, chunk_bytes: int
) -> Iterator[Chunk]:
    file_system, fs_path = _resolve_filesystem(path)
    with file_system.open_input_file(fs_path) as file:
        stream = file.get_stream(start, n_bytes)
        if path.endswith(".gz"):
            stream = pa.CompressedInputStream(stream, "gzip")
        buffered = io.BufferedReader(stream, _BUFFER_BYTES)
        try:
            yield from read_records(buffered, chunk_bytes, f"{path}@{start}")
        except (CorruptArchiveError, OSError) as error:
            raise CorruptArchiveError(f"Cannot read {path}: {error}") from error


def _batch_chunks(rows: Iterable[Chunk]) -> Iterator[ColumnArrays]:
    """Group chunk rows into columnar batches of about `SLICE_BYTES`."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += (
            sum(map(len, row.headers.values())) + len(row.http_head) + len(row.data)
        )
        if batch_bytes >= SLICE_BYTES:
            yield list(map(list, zip(*batch, strict=True)))
            batch, batch_bytes = [], 0
    if batch:
        yield list(map(list, zip(*batch, strict=True)))


def _compress_chunks(
    chunks: Iterable[_OutputChunk], gzip_level: int
) -> Iterator[tuple[bytes, bool]]:
    """Gzip the chunks, yielding (compressed bytes, end-of-record flag) pairs."""
    expected_key, remaining_bytes = None, 0
    for chunk in chunks:
        if expected_key is None and chunk.head is not None:
            compressor = zlib.compressobj(gzip_level, wbits=_GZIP_WBITS)
            remaining_bytes = chunk.payload_bytes
            yield compressor.compress(chunk.head), False
        elif expected_key != (chunk.record_id, chunk.chunk_no):
            raise CorruptArchiveError(
                f"Chunks are missing or misplaced at {chunk.record_id}."
            )
        remaining_bytes -= len(chunk.data)
        expected_key = (
            (chunk.record_id, chunk.chunk_no + 1) if remaining_bytes else None
        )
        yield compressor.compress(chunk.data), False
        if not remaining_bytes:
            yield compressor.compress(_END_OF_RECORD) + compressor.flush(), True
    if expected_key is not None:
        raise CorruptArchiveError(
            f"Record {expected_key[0]} does not match its Content-Length."
        )


def _write_file(
    compressed_chunks: Iterable[tuple[bytes, bool]], folder: str, span_bytes: int
) -> ColumnArrays:
    """Write an archive to a hidden temp file, rename it when complete, and return its spans."""
    name = f"{uuid.uuid4().hex}.warc.gz"
    file_system, fs_path = _resolve_filesystem(folder)
    file_system.create_dir(fs_path)
    span_offsets, bytes_written = [0], 0
    temp_path = f"{fs_path}/.{name}.open"
    with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as file:
        for data, is_record_end in compressed_chunks:
            bytes_written += file.write(data)
            if is_record_end and bytes_written - span_offsets[-1] >= span_bytes:
                span_offsets.append(bytes_written)
    file_system.move(temp_path, f"{fs_path}/{name}")
    bounds = list(itertools.pairwise(sorted({*span_offsets, bytes_written})))
    return [
        [name] * len(bounds),
        [start for start, _ in bounds],
        [end - start for start, end in bounds],
    ]


def _list_spans(spark: SparkSession, folder: str) -> DataFrame:
    manifest_path = files.join(folder, _MANIFEST, "spans")
    if files.is_write_complete(spark, manifest_path):
        prefix = F.lit(files.qualify_path(spark, folder) + "/")
        spans = spark.read.schema(_SPANS_SCHEMA).parquet(manifest_path)
        return spans.withColumn("path", F.concat(prefix, "path"))
    if files.exists(spark, manifest_path):
        raise CorruptArchiveError(
            f"The archives in {folder} were not written to their end."
        )
    archive_files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return archive_files.selectExpr("path", "0L AS start", "length AS n_bytes")


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe=":/@")
    )
