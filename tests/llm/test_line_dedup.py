from itertools import pairwise, product

import pytest
import xxhash
from pyspark.sql import functions as F

from stormledger.llm.line_dedup import ChunkingConfig, remove_repeated_chunks
from stormledger.settings import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    to_multiset,
    build_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.work import with_read_counter

SHARED_PASSAGE = [generate_text(("shared", i), 6) for i in range(30)]


def make_page(seed: int, n_before: int, passage: list[str]) -> str:
    unique_lines = [generate_text((seed, i), 6) for i in range(n_before + 3)]
    return "\n".join([*unique_lines[:n_before], *passage, *unique_lines[n_before:]])


ROWS = [
    *((i, make_page(i, i, SHARED_PASSAGE)) for i in range(8)),
    (20, make_page(20, 2, [generate_text(("inner", n % 15), 4) for n in range(45)])),
    (21, make_page(21, 2, SHARED_PASSAGE[:1])),
    (22, "\n" * 40),
    (23, "\n" * 40),
    (24, "\r\n".join(SHARED_PASSAGE)),
    *[(25, make_page(25, 20, []))] * 2,
    (26, make_page(26, 20_000, SHARED_PASSAGE)),
    (None, "\n".join(SHARED_PASSAGE)),
    *build_edge_case_documents(),
]


def chunk_lines(lines: list[str]):
    non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
    yield from ((first, last + 1) for first, last in pairwise(non_blank_indices))
    if len(non_blank_indices) >= 2:
        yield from ((0, non_blank_indices[1] + 1), (non_blank_indices[-2], len(lines)))
    start, previous_hash = 0, 0
    for end, line in enumerate(lines, 1):
        line_hash = xxhash.xxh64_intdigest(line.encode(), 42)
        rolling_hash = (line_hash ^ (previous_hash << 1 | previous_hash >> 63)) % 2**64
        if (rolling_hash - (rolling_hash >> 63 << 64)) % 3 == 0 or end == len(lines):
            yield start, end
            start = end
        previous_hash = line_hash


def brute_force(rows):
    seen, cleaned = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, first_end_by_chunk, removed_indices = (text or "").split("\n"), {}, set()
        for start, end in sorted(chunk_lines(lines)):
            chunk = tuple(lines[start:end])
            is_duplicate = (
                chunk in seen or first_end_by_chunk.setdefault(chunk, end) <= start
            )
            if is_duplicate and sum(bool(line.strip()) for line in chunk) >= 2:
                removed_indices.update(range(start, end))
        seen.update(first_end_by_chunk)
        cleaned[doc_id, text] = "\n".join(
            line for n, line in enumerate(lines) if n not in removed_indices
        )
    return [(doc_id, cleaned[doc_id, text]) for doc_id, text in rows]


def test_chunk_deduplication_matches_brute_force(frame):
    result = remove_repeated_chunks(
        with_conflicting_columns(frame(DOCUMENT_SCHEMA, ROWS))
    )
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    rows = result.collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(brute_force(ROWS))

    by_id = {row.doc_id: row for row in rows}
    texts = dict(ROWS)
    assert all(
        by_id[unchanged_id].removed == [] for unchanged_id in (0, 21, 23, 24, 25)
    )
    assert all(
        by_id[shifted_id].n_removed_lines == 30 for shifted_id in (*range(1, 8), 26)
    )
    assert by_id[20].n_removed_bytes == len(texts[20]) - len(by_id[20].text) > 0
    assert (by_id[9001].n_lines, by_id[22].n_lines) == (0, 41)


@pytest.mark.parametrize("min_lines", [2, 3])
def test_fully_removes_short_duplicate_passages_within_unique_text(frame, min_lines):
    rows, expected = [], []
    for n in range(40):
        n_lines, n_before = 2 + n % 4, n % 5
        passage = [generate_text(("passage", n, line), 27) for line in range(n_lines)]
        first_page = make_page(n, 2, passage)
        later_page = make_page(100 + n, n_before, passage)
        rows += [(n, first_page), (100 + n, later_page)]
        deduplicated = (make_page(100 + n, n_before, []), [(n_before, n_lines)])
        expected += [
            (n, first_page, []),
            (100 + n, *(deduplicated if n_lines >= min_lines else (later_page, []))),
        ]
    result = remove_repeated_chunks(
        frame(DOCUMENT_SCHEMA, rows), ChunkingConfig(min_lines=min_lines)
    )
    assert sorted(result.select("doc_id", "text", "removed").collect()) == sorted(
        expected
    )


def test_fully_removes_later_duplicates_of_short_texts(frame):
    texts = [
        prefix
        + separator.join(
            generate_text(("copy", n, line), 27) for line in range(2 + n % 3)
        )
        + suffix
        for n, (prefix, separator, suffix) in enumerate(
            product(["", "\n", " \n\n"], ["\n", "\n\n"], ["", "\n", "\n\t\n", "\n" * 9])
        )
    ]
    result = remove_repeated_chunks(frame(DOCUMENT_SCHEMA, enumerate(texts * 3)))
    assert to_multiset(result.select("doc_id", "text")) == to_multiset(
        enumerate(texts + [""] * 2 * len(texts))
    )


def test_keeps_first_occurrence_of_self_overlapping_chunk(frame):
    result = remove_repeated_chunks(
        frame(DOCUMENT_SCHEMA, [(1, "a\na\na"), (2, "\n".join("b" * 9))])
    )
    assert to_multiset(result.select("doc_id", "text")) == to_multiset(
        [(1, "a\na\na"), (2, "b\nb")]
    )


def test_resolves_fingerprint_collisions_by_content_without_broadcast(frame, set_conf):
    set_conf(MAX_BROADCAST_BYTES.key, 100)
    set_conf(MAX_GROUP_ROWS.key, 500)
    collision_config = ChunkingConfig(fingerprint=lambda passage: F.length(passage) % 2)
    result = remove_repeated_chunks(frame(DOCUMENT_SCHEMA, ROWS), collision_config)
    assert to_multiset(result.select("doc_id", "text")) == to_multiset(
        brute_force(ROWS)
    )


def test_scans_input_only_three_times_without_broadcast(frame, set_conf):
    set_conf(MAX_BROADCAST_BYTES.key, 100)
    rows = [*ROWS[:8], *[(None, None)] * 100]
    docs, n_read = with_read_counter(frame(DOCUMENT_SCHEMA, rows))
    assert to_multiset(
        remove_repeated_chunks(docs).select("doc_id", "text")
    ) == to_multiset(brute_force(rows))
    assert n_read.value == 3 * len(rows)


def test_empty_input_returns_no_rows(frame):
    assert remove_repeated_chunks(frame(DOCUMENT_SCHEMA, [])).collect() == []


def test_rejects_zero_window_size():
    with pytest.raises(ValueError, match="at least 1"):
        ChunkingConfig(window=0)
