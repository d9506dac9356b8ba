import bisect
import random
from collections import defaultdict

import numpy as np
import pytest

from stormledger.llm.packing import (
    TOKEN_TYPE,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from stormledger.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    to_multiset,
    build_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

PIECE_SCHEMA = "piece_id long, length long"


def count_best_fit_bins(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def group_and_validate_sequences(rows, capacity: int) -> dict[int, list]:
    """Group pieces by sequence in offset order, asserting they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


def test_packing_efficiency_is_close_to_serial_best_fit_decreasing(frame, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(1)
    lengths = [1 + int(rng.lognormvariate(4.5, 0.8)) % 256 for _ in range(4000)] + [
        1
    ] * 2000
    packed_rows = pack_pieces(frame(PIECE_SCHEMA, enumerate(lengths)), 256).collect()
    assert to_multiset(row[:2] for row in packed_rows) == to_multiset(
        enumerate(lengths)
    )
    assert len(
        group_and_validate_sequences(packed_rows, 256)
    ) <= 1.003 * count_best_fit_bins(lengths, 256)


def test_each_piece_is_assigned_to_best_fit_sequence(frame):
    lengths = [60, 70, 80, 55, 30, 30, 20]
    sequences = group_and_validate_sequences(
        pack_pieces(frame(PIECE_SCHEMA, enumerate(lengths)), 100).collect(), 100
    )
    assignments = {
        sequence_id: [row.piece_id for row in rows]
        for sequence_id, rows in sequences.items()
    }
    assert assignments == {0: [0, 5], 1: [1, 4], 2: [2, 6], 3: [3]}


def test_packing_preserves_all_tokens(frame, tokenizer, library_ids):
    boundary_docs = [(100 + n, " a" * n) for n in (62, 63, 64, 127, 128)]
    rows = [
        *((n, generate_text(n, 5 * n)) for n in range(10)),
        *boundary_docs,
        *build_edge_case_documents(),
    ]
    expected = []
    for doc_id, text in rows:
        token_ids = np.array([*library_ids(text), 2], TOKEN_TYPE)
        starts = [0, *range(len(token_ids) % 64 or 64, len(token_ids), 64)]
        for piece_index, piece in enumerate(np.split(token_ids, starts[1:])):
            expected.append(
                (doc_id, piece_index, starts[piece_index], len(piece), piece.tobytes())
            )

    pieces_df = tokenize_and_split(
        with_conflicting_columns(frame(DOCUMENT_SCHEMA, rows)), tokenizer, 64, end_id=2
    )
    packed_df = materialize(pack_pieces(pieces_df, 64))
    assert to_multiset(
        packed_df.select("doc_id", "piece", "start", "length", "ids")
    ) == to_multiset(expected)
    sequences = group_and_validate_sequences(packed_df.collect(), 64)
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: b"".join(row.ids for row in rows)
        for sequence_id, rows in sequences.items()
    }


@pytest.mark.parametrize("length", [0, 101, None])
def test_rejects_invalid_piece_length(frame, length):
    with pytest.raises(ValueError, match="between 1 and 100"):
        pack_pieces(frame(PIECE_SCHEMA, [(1, length)]), 100)


def test_empty_input_returns_no_rows(frame, tokenizer):
    assert (
        pack_pieces(
            tokenize_and_split(frame(DOCUMENT_SCHEMA, []), tokenizer, 64, 2), 64
        ).collect()
        == []
    )
