"""Corpus-wide passage deduplication using content-defined chunking over lines.

A chunk ends wherever a rolling hash over the last few line hashes is divisible by the mean chunk
length. Boundaries depend only on those lines, so a passage is split the same way wherever it
appears. Passages rarely align with these boundaries, so every sliding window of the minimum
removable length is also a chunk. The union of a text's duplicate chunks is removed from it.

Chunks are first counted by fingerprint, and only those that share one are compared byte for byte.
Everything here is Spark SQL; no Python runs on the executors.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.llm.documents import doc_id, bind_once, text_or_empty
from stormledger.operators.joins import N_ROWS, join_lookup, join_salted
from stormledger.sources.scratch import materialize, stage

_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_SPANS_TYPE = "array<struct<start: int, n_lines: int>>"


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for splitting texts into chunks of LF-delimited lines.

    Boundaries come from a rolling hash over `window` lines and occur every `mean_lines` lines on
    average. A chunk is removable only if it has at least `min_lines` non-blank lines. Any
    `min_lines` consecutive non-blank lines also form a chunk, regardless of boundaries. Removable
    chunks cover every line of a text that meets this minimum, so a later copy is removed entirely.
    """

    window: int = 2
    mean_lines: int = 3
    min_lines: int = 2
    fingerprint: Callable[[Column], Column] = F.xxhash64

    def __post_init__(self):
        if min(self.window, self.mean_lines, self.min_lines) < 1:
            raise ValueError("window, mean_lines and min_lines must be at least 1.")

    def chunks(self, lines: Column) -> Column:
        """Return the removable chunks of `lines`: `start` (0-based), `n_lines`, `fingerprint`."""

        def with_fingerprint(span: Column) -> Column:
            return span.withField(
                "fingerprint", self.fingerprint(_span_bytes(lines, span))
            )

        def exceeds_min_window(span: Column) -> Column:
            first = F.get(lines, span.start)
            last = F.get(lines, span.start + span.n_lines - 1)
            n_non_blank = F.size(F.filter(_slice_lines(lines, span), _is_non_blank))
            has_blank_edge = ~(_is_non_blank(first) & _is_non_blank(last))
            return n_non_blank >= F.when(has_blank_edge, self.min_lines).otherwise(
                self.min_lines + 1
            )

        non_blank_indices = F.array_compact(
            F.transform(lines, lambda line, i: F.when(_is_non_blank(line), i))
        )
        coarse_spans = F.filter(self._spans(lines), exceeds_min_window)
        fine_spans = bind_once(
            bind_once(non_blank_indices, self._windows),
            lambda windows: _extend_to_blank_edges(windows, lines),
        )
        return F.transform(F.concat(coarse_spans, fine_spans), with_fingerprint)

    def _windows(self, line_indices: Column) -> Column:
        """Return the span of each sliding window of `min_lines` entries in `line_indices`."""

        def window_span(start: Column, index: Column) -> Column:
            return _make_span(
                start, F.get(line_indices, index + self.min_lines - 1) + 1
            )

        return F.filter(
            F.transform(line_indices, window_span),
            lambda span: span.n_lines.isNotNull(),
        )

    def _spans(self, lines: Column) -> Column:
        def boundary_after(rolling_hash: Column, index: Column) -> Column:
            is_last = index + 1 == F.size(lines)
            return F.when(
                (F.pmod(rolling_hash, self.mean_lines) == 0) | is_last, index + 1
            )

        def to_spans(ends: Column) -> Column:
            return F.transform(
                ends,
                lambda end, i: _make_span(F.nvl(F.get(ends, i - 1), F.lit(0)), end),
            )

        hashes = F.transform(lines, lambda line: F.xxhash64(line))
        return bind_once(
            F.array_compact(F.transform(bind_once(hashes, self._roll), boundary_after)),
            to_spans,
        )

    def _roll(self, hashes: Column) -> Column:
        """Compute each line's cyclic polynomial hash: XOR the window's hashes, rotated by lag."""

        def rotated_hash(index: Column, lag: int) -> Column:
            value = F.nvl(F.get(hashes, index - lag), F.lit(0))
            return F.shiftleft(value, lag).bitwiseOR(
                F.shiftrightunsigned(value, 64 - lag)
            )

        def rolling_hash(current_hash: Column, index: Column) -> Column:
            previous_hashes = (
                rotated_hash(index, lag) for lag in range(1, self.window)
            )
            return reduce(
                lambda acc, value: acc.bitwiseXOR(value), previous_hashes, current_hash
            )

        return F.transform(hashes, rolling_hash)


def remove_repeated_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove duplicate chunks from the texts, keeping the first occurrence of each.

    Returns one row per row of `docs`: `doc_id`, the remaining `text`, the original `n_lines`,
    `n_removed_lines`, `n_removed_bytes` and the `removed` line spans (disjoint and non-adjacent).

    Occurrences are ordered by document id, then by position in the text; two texts that share an
    id are ordered by their hashes. A null text is returned as empty, and an empty text has no
    lines. Duplicate input rows do not count as extra occurrences of their chunks, and neither does
    an occurrence that overlaps the first.
    """
    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    exploded_chunks = F.posexplode_outer(
        bind_once(_split_lines(), config.chunks)
    ).alias("number", "span")
    chunks = materialize(texts.select(*_DOCUMENT_KEYS, exploded_chunks))
    # Each row has one first chunk (null if none), so rows per key can be counted without the texts.
    key_sizes = (
        chunks.where("nvl(number, 0) = 0")
        .groupBy(*_DOCUMENT_KEYS)
        .agg(F.count("*").alias(N_ROWS))
    )
    candidates = _find_candidate_chunks(chunks.where("span IS NOT NULL").drop("number"))
    duplicates = _find_duplicate_chunks(
        _with_spans(texts, key_sizes, candidates, "inner")
    )

    spans = F.nvl(F.col("spans"), F.array().cast(_SPANS_TYPE))
    remaining_text = bind_once(
        _split_lines(),
        lambda lines: F.array_join(_remove_spans(lines, F.col("spans")), "\n"),
    )
    texts_with_spans = _with_spans(texts, key_sizes, duplicates, "left")
    deduplicated = texts_with_spans.withColumn(
        "spans", _merge_spans(F.col("spans"))
    ).select(
        "doc_id",
        F.when(F.col("spans").isNull(), F.col("text"))
        .otherwise(remaining_text)
        .alias("text"),
        F.when(F.col("text") == "", 0)
        .otherwise(F.size(_split_lines()))
        .alias("n_lines"),
        F.aggregate(spans, F.lit(0), lambda acc, span: acc + span.n_lines).alias(
            "n_removed_lines"
        ),
        F.octet_length("text").alias("n_removed_bytes"),
        spans.alias("removed"),
    )
    return deduplicated.withColumn(
        "n_removed_bytes", F.col("n_removed_bytes") - F.octet_length("text")
    )


def _find_candidate_chunks(spans: DataFrame) -> DataFrame:
    """Return the document keys and `span` of each chunk whose fingerprint occurs more than once."""
    chunks = spans.withColumn("fingerprint", F.col("span.fingerprint"))
    counts = chunks.groupBy("fingerprint").agg(F.count("*").alias(N_ROWS))
    shared_fingerprints = materialize(counts.where(f"{N_ROWS} > 1"))
    return join_salted(
        chunks, shared_fingerprints, ["fingerprint"], shared_fingerprints, "semi"
    )


def _find_duplicate_chunks(candidates: DataFrame) -> DataFrame:
    """Return the document keys and `span` of each candidate identical to an earlier chunk."""

    def with_bytes(lines: Column) -> Column:
        return F.transform(
            "spans", lambda span: span.withField("passage", _span_bytes(lines, span))
        )

    chunks = materialize(
        candidates.select(
            *_DOCUMENT_KEYS, F.inline(bind_once(_split_lines(), with_bytes))
        )
    )
    position = F.struct(
        F.col("doc_id").isNull().alias("has_no_id"), *_DOCUMENT_KEYS, "start"
    )
    content_keys = ["fingerprint", "passage"]
    first_occurrences = materialize(
        chunks.groupBy(*content_keys).agg(
            F.min(position).alias("first"), F.count("*").alias(N_ROWS)
        )
    )
    key_sizes = first_occurrences.groupBy("fingerprint").agg(
        F.sum(N_ROWS).alias(N_ROWS)
    )
    first_end = F.col("first").withField(
        "start", F.col("first.start") + F.col("n_lines")
    )
    duplicates = join_salted(
        chunks,
        first_occurrences,
        content_keys,
        key_sizes,
        "semi",
        position >= first_end,
    )
    return duplicates.select(
        *_DOCUMENT_KEYS, F.struct("start", "n_lines").alias("span")
    )


def _with_spans(
    texts: DataFrame, key_sizes: DataFrame, chunks: DataFrame, how: str
) -> DataFrame:
    """Join each text to its sorted `spans` from `chunks`. There are at most two spans per line."""
    spans = chunks.groupBy(*_DOCUMENT_KEYS).agg(
        F.sort_array(F.collect_set("span")).alias("spans")
    )
    return join_lookup(
        texts, stage(spans), _DOCUMENT_KEYS, how, match_nulls=True, key_sizes=key_sizes
    )


def _extend_to_blank_edges(windows: Column, lines: Column) -> Column:
    """Append spans that extend the first and last windows over leading and trailing blank lines."""
    first = F.get(windows, 0)
    last = F.get(windows, F.size(windows) - 1)
    leading_span = F.when(
        first.start > 0, _make_span(F.lit(0), first.start + first.n_lines)
    )
    trailing_span = F.when(
        last.start + last.n_lines < F.size(lines), _make_span(last.start, F.size(lines))
    )
    return F.concat(windows, F.array_compact(F.array(leading_span, trailing_span)))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into sorted, disjoint spans."""

    def to_contiguous_spans(line_indices: Column) -> Column:
        run_starts = F.filter(
            line_indices, lambda n, i: ~F.get(line_indices, i - 1).eqNullSafe(n - 1)
        )
        run_ends = F.filter(
            line_indices, lambda n, i: ~F.get(line_indices, i + 1).eqNullSafe(n + 1)
        )
        return F.zip_with(
            run_starts, run_ends, lambda first, last: _make_span(first, last + 1)
        )

    covered_lines = F.transform(
        spans, lambda span: F.sequence(span.start, span.start + span.n_lines - 1)
    )
    return bind_once(
        F.sort_array(F.array_distinct(F.flatten(covered_lines))), to_contiguous_spans
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    """Return the lines not covered by `spans`, which must be sorted and disjoint."""
    starts = F.array_prepend(
        F.transform(spans, lambda span: span.start + span.n_lines), 0
    )
    ends = F.array_append(F.transform(spans, lambda span: span.start), F.size(lines))
    return F.flatten(
        F.zip_with(
            starts, ends, lambda start, end: _slice_lines(lines, _make_span(start, end))
        )
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _make_span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), (end - start).alias("n_lines"))


def _slice_lines(lines: Column, span: Column) -> Column:
    return F.slice(lines, span.start + 1, span.n_lines)


def _span_bytes(lines: Column, span: Column) -> Column:
    return F.array_join(_slice_lines(lines, span), "\n").cast("binary")
