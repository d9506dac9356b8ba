"""Archive web pages as WARC records with payload deduplication."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.llm.documents import bind_once
from stormledger.llm.warc_files import CHUNK_BYTES, write_archives
from stormledger.operators.joins import N_ROWS, join_lookup, join_salted
from stormledger.sources.scratch import materialize, stage

# WARC 1.1 profile URI for a revisit record whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_PAGE_ID_FIELD = "Page-ID"
_NO_URL = "about:blank"

# Base32 alphabets used by RFC 4648 and by Spark's `conv`, respectively.
_BASE_32_DIGITS = "abcdefghijklmnopqrstuvwxyz234567"
_CONV_DIGITS = "0123456789abcdefghijklmnopqrstuv"


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> None:
    """Write a record for each row of `pages` (`page_id`, `url`, `html`) to archives in `folder`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest
    ID becomes a response record and the rest become revisit records that refer to it. Payloads are
    matched by SHA-256 because SHA-1 is vulnerable to collision attacks.

    A null `html` becomes an empty payload, and a null `url` is written as about:blank. Spaces and
    control characters in URLs are percent-encoded. Null IDs rank lowest. Rows tied for the highest
    ID are all written as responses, and duplicate rows produce duplicate records.
    """
    records = _with_revisit_targets(_build_records(pages), min_revisit_bytes)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    http_head = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        F.length("payload"),
    )
    stored_payload = F.when(F.col("original").isNull(), F.col("payload")).otherwise(
        F.lit(b"")
    )
    chunks = (
        records.withColumns(
            {"http_head": http_head.cast("binary"), "stored": stored_payload}
        )
        .select(
            "record_id",
            _build_warc_headers(warc_date).alias("headers"),
            "http_head",
            "stored",
        )
        .select(
            "*",
            F.posexplode(_split_into_chunks("stored", chunk_bytes)).alias(
                "chunk_no", "data"
            ),
        )
    )
    write_archives(chunks, folder, in_order=True)


def describe_records(chunks: DataFrame) -> DataFrame:
    """Summarise a chunk table as one row per record, resolving revisits to their responses.

    Returns `record_id`, `record_type`, `page_id`, `url`, and the `payload_bytes` and
    `payload_digest` (hex SHA-1) computed on read. A revisit inherits its response's size and digest
    and has that response's page ID in `refers_to`; all three are null if the response is missing.

    `is_intact` indicates whether the computed digest matches the SHA-1 declared in the record's
    headers. It is null if either is missing.
    """
    last_chunks = chunks.where("is_last").withColumn(
        "declared", _parse_payload_digest()
    )
    records = materialize(
        last_chunks.selectExpr(
            "record_id",
            "headers['WARC-Type'] AS record_type",
            f"try_cast(headers['{_PAGE_ID_FIELD}'] AS bigint) AS page_id",
            f"nullif(headers['WARC-Target-URI'], '{_NO_URL}') AS url",
            "headers['WARC-Refers-To'] AS response_id",
            "bytes_so_far AS payload_bytes",
            "digest_so_far AS payload_digest",
            "declared",
        )
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    revisits = records.where(is_revisit).drop(*payload_cols)
    responses = non_revisits.groupBy(F.col("record_id").alias("response_id")).agg(
        F.max("page_id").alias("refers_to"),
        *(F.max(name).alias(name) for name in payload_cols),
    )
    key_sizes = revisits.groupBy("response_id").agg(F.count("*").alias(N_ROWS))
    resolved_revisits = join_salted(revisits, responses, ["response_id"], key_sizes)
    return (
        non_revisits.unionByName(resolved_revisits, allowMissingColumns=True)
        .withColumn("is_intact", F.unhex("payload_digest") == F.col("declared"))
        .drop("response_id", "declared")
    )


def _parse_payload_digest() -> Column:
    """Decode the hex or Base32 SHA-1 digest header to 20 bytes, or null if missing or invalid."""
    header_value = F.lower(F.col("headers")["WARC-Payload-Digest"])
    encoded_digest = F.regexp_extract(
        header_value, "^sha1:([0-9a-f]{40}|[a-z2-7]{32})$", 1
    )
    digits = F.translate(encoded_digest, _BASE_32_DIGITS, _CONV_DIGITS)
    hex_parts = [
        F.lpad(F.conv(digits.substr(pos, 8), 32, 16), 10, "0")
        for pos in range(1, 32, 8)
    ]
    n_digits = F.length(encoded_digest)
    return F.unhex(
        F.when(n_digits == 40, encoded_digest).when(
            n_digits == 32, F.concat(*hex_parts)
        )
    )


def _build_records(pages: DataFrame) -> DataFrame:
    normalized_df = pages.selectExpr(
        "bigint(page_id) AS page_id",
        f"nvl(string(url), '{_NO_URL}') AS url",
        "nvl(binary(html), X'') AS payload",
    )
    encoded_url_sql = r"""if(url RLIKE '[\\x00-\\x20\\x7F]', array_join(transform(split(url, ''),
        c -> if(ascii(c) <= 32 OR ascii(c) = 127, printf('%%%02X', ascii(c)), c)), ''), url)"""
    # Use a name-based UUID (version 8) so record IDs are deterministic across task retries.
    record_id_sql = """regexp_replace(sha2(concat_ws(' ', nvl(string(page_id), ''), url, content), 256),
        '^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*', '<urn:uuid:$1-$2-8$3-8$4-$5>')"""
    hashed_df = normalized_df.withColumns(
        {"url": F.expr(encoded_url_sql), "content": F.sha2("payload", 256)}
    )
    return hashed_df.withColumn("record_id", F.expr(record_id_sql))


def _with_revisit_targets(records: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an `original` column with each revisit's target record, or null for non-revisits."""
    canonical_record = F.max(F.struct("page_id", "record_id", "url")).alias("original")
    duplicate_payloads = stage(
        records.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(canonical_record, F.count("*").alias(N_ROWS))
        .where(f"{N_ROWS} > 1")
    )
    joined_df = join_lookup(
        records, duplicate_payloads, ["content"], key_sizes=duplicate_payloads.frame
    )
    return joined_df.withColumn(
        "original", F.expr("if(page_id <=> original.page_id, NULL, original)")
    )


def _build_warc_headers(warc_date: str) -> Column:
    is_revisit = F.col("original").isNotNull()
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("payload")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        _PAGE_ID_FIELD: F.col("page_id").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (
            F.length("http_head") + F.length("stored").cast("long")
        ).cast("string"),
    }
    header_map = F.map_from_arrays(F.lit(list(fields)), F.array(*fields.values()))
    return F.map_filter(header_map, lambda _, value: value.isNotNull())


def _split_into_chunks(payload_col: str, chunk_bytes: int) -> Column:
    def split_payload(payload: Column) -> Column:
        last_pos = F.greatest(F.length(payload), F.lit(1))
        starts = F.sequence(F.lit(1), last_pos, F.lit(chunk_bytes))
        return F.transform(
            starts, lambda start: payload.substr(start, F.lit(chunk_bytes))
        )

    return bind_once(F.col(payload_col), split_payload)
