import base64
import gzip
import hashlib
import io
import tracemalloc

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from stormledger.llm import warc_files
from stormledger.llm.warc_files import (
    CorruptArchiveError,
    read_archives,
    read_records,
    write_archives,
)
from stormledger.llm.web_archive import archive_pages, describe_records
from tests.llm.corpus import to_multiset, generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"

# All pages, URLs and archives in this module are synthetic.
ROWS = [
    *((page_id, f"https://a.example/{page_id}", "é" * 500) for page_id in range(6)),
    *((page_id, "https://b.example/", "x" * 999) for page_id in (10, 11)),
    (20, None, None),
    (21, "https://c.example/a b\r\nWARC-Type: revisit", ""),
    (22, "https://c.example/ü", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"),
    *[(23, "https://d.example/", generate_text("long", 60_000))] * 2,
    (None, "https://e.example/", generate_text("long", 60_000)),
]


def expected_records(rows):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(row[0] or 0 for row in rows if row[2] == html)
        is_revisit = len(payload) >= 1000 and page_id != canonical_id
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha1(
            payload
        ).hexdigest(), *type_and_reference


def read_record_metadata(spark, archive_dir):
    records_df = describe_records(
        read_archives(spark, str(archive_dir), chunk_bytes=700)
    )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def make_warc_record(payload: bytes, extra_headers: bytes = b"") -> bytes:
    header_template = (
        b"WARC/1.0\r\nWARC-Record-ID: <urn:x:%d>\r\n%bcontent-length: %d\r\n\r\n"
    )
    return (
        header_template % (len(payload), extra_headers, len(payload))
        + payload
        + b"\r\n\r\n"
    )


def test_pages_round_trip_through_original_and_copied_archives(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc_files, "SPAN_BYTES", 100)
    original_dir = tmp_path / "first run"
    copy_dir = tmp_path / "copy"
    archive_pages(
        with_conflicting_columns(frame(PAGE_SCHEMA, ROWS)),
        str(original_dir),
        chunk_bytes=333,
    )
    write_archives(
        read_archives(spark, str(original_dir), chunk_bytes=4096), str(copy_dir)
    )
    assert (
        to_multiset(read_record_metadata(spark, original_dir))
        == to_multiset(read_record_metadata(spark, copy_dir))
        == to_multiset(expected_records(ROWS))
    )

    raw = b"".join(
        gzip.decompress(file.read_bytes()) for file in original_dir.glob("*.warc.gz")
    )
    assert (
        raw.count(b"WARC/1.1\r\nWARC-Type: ") == len(ROWS)
        and raw.count("é".encode()) == 500
    )
    assert (
        b"WARC-Target-URI: https://c.example/a%20b%0D%0AWARC-Type:%20revisit\r\n" in raw
    )


def test_external_archive_chunks_include_running_digests(spark, tmp_path):
    payload = bytes(range(256)) * 10
    (tmp_path / "plain one.warc").write_bytes(
        make_warc_record(payload, b"Note: folded\r\n\tline\r\n")
    )
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(make_warc_record(b"")) * 2)
    chunks = sorted(
        read_archives(spark, str(tmp_path), 1000).collect(), key=lambda row: row[:2]
    )
    assert [row.is_last for row in chunks] == [True, True, False, False, True]
    assert b"".join(row.data for row in chunks) == payload
    assert chunks[-1].headers["Note"] == "folded line"
    for row in chunks:
        assert (
            row.digest_so_far == hashlib.sha1(payload[: row.bytes_so_far]).hexdigest()
        )


def test_large_record_is_streamed_with_bounded_memory():
    stream = io.BytesIO(make_warc_record(bytes(50_000_000)))
    tracemalloc.start()
    n_chunks = sum(1 for _ in read_records(stream, 100_000))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_chunks == 500 and peak_bytes < 1_000_000


@pytest.mark.parametrize(
    "damaged", [make_warc_record(b"payload")[:-8], b"HTTP/1.1 200 OK\r\n\r\n"]
)
def test_corrupt_archive_raises_error(damaged):
    with pytest.raises(CorruptArchiveError):
        list(read_records(io.BytesIO(damaged), 100))


def test_write_rejects_record_with_missing_chunk(spark, tmp_path):
    (tmp_path / "one.warc").write_bytes(make_warc_record(bytes(300)))
    chunks_df = read_archives(spark, str(tmp_path), 100).where("chunk_no != 1")
    with pytest.raises(PythonException, match="missing or misplaced"):
        write_archives(chunks_df, str(tmp_path / "copy"))
    with pytest.raises(CorruptArchiveError):
        read_archives(spark, str(tmp_path / "copy"))


def test_task_retry_does_not_duplicate_records(spark, frame, tmp_path, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 1)

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    archive_pages(
        frame(PAGE_SCHEMA, ROWS).coalesce(2).mapInArrow(fail_once, PAGE_SCHEMA),
        str(tmp_path),
    )
    assert to_multiset(read_record_metadata(spark, tmp_path)) == to_multiset(
        expected_records(ROWS)
    )


def test_empty_input_writes_no_records(spark, frame, tmp_path):
    archive_pages(frame(PAGE_SCHEMA, []), str(tmp_path))
    assert read_record_metadata(spark, tmp_path).collect() == []


def test_payload_is_verified_against_declared_digest(spark, tmp_path):
    digest = hashlib.sha1(b"payload").digest()
    hex_digest = f"sha1:{digest.hex()}"
    base32_digest = f"sha1:{base64.b32encode(digest).decode()}"
    # Synthetic records, some with a deliberately corrupted payload.
    cases = {
        "hex": (hex_digest, "payload", True),
        "base 32": (base32_digest, "payload", True),
        "changed hex": (hex_digest, "paYload", False),
        "changed base 32": (base32_digest, "paYload", False),
        "other algorithm": (f"md5:{'a' * 32}", "payload", None),
        "undeclared": ("", "payload", None),
    }
    records = (
        f"WARC/1.1\r\nWARC-Record-ID: {name}\r\nWARC-Payload-Digest: {declared_digest}\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n{payload}\r\n\r\n"
        for name, (declared_digest, payload, _) in cases.items()
    )
    (tmp_path / "crawl.warc").write_bytes("".join(records).encode())
    metadata_df = describe_records(read_archives(spark, str(tmp_path), chunk_bytes=3))
    is_intact_by_id = dict(metadata_df.select("record_id", "is_intact").collect())
    assert is_intact_by_id == {
        name: is_intact for name, (*_, is_intact) in cases.items()
    }
