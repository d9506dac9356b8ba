"""Pack tokenized documents into fixed-length sequences with bulk-synchronous best-fit bin packing.

Each round runs a distributed sort of the pending pieces and the gaps (free space in sequences) by
descending size. Best fit then reduces to bracket matching, with gaps as opening brackets and pieces
as closing ones: a piece matches the smallest preceding gap not assigned to a longer piece. A prefix
sum gives each entry its nesting depth, and adjacent entries at each depth are paired. Pieces that
compete for a gap therefore get successive gaps, by rank. The longest unmatched pieces start new
sequences, the gaps are updated, and the next round begins.

The maximum pending length drops by at least a fifth per round, so the number of rounds depends only
on the sequence length, not on the corpus size.
"""

from collections.abc import Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormledger.llm.documents import doc_id, text_or_empty
from stormledger.llm.prefix_sums import with_prefix_sum
from stormledger.llm.tasks import Batches, ColumnArrays, map_batches, slice_text_batches
from stormledger.llm.tokenization import Tokenizer
from stormledger.sources.scratch import create_local_table, materialize

TOKEN_TYPE = np.dtype("<u4")


def tokenize_and_split(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split only documents longer than `capacity`.

    Returns a materialized table of `doc_id`, `piece` (0-based), `start`, `length`, `ids`
    (little-endian uint32) and a unique `piece_id`. Only a document's first piece can be shorter
    than `capacity`.

    A null or empty text produces one piece containing only `end_id`. Rows are split independently,
    so a document repeated in a mix is packed once per occurrence.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1.")

    def tokenize_batches(batches: Batches) -> Iterator[ColumnArrays]:
        for batch in slice_text_batches(batches):
            doc_indices, *pieces = _split_tokens(
                tokenizer.encode(batch["text"]), capacity, end_id
            )
            yield [batch["doc_id"].take(doc_indices), *pieces]

    texts = docs.select(doc_id(), F.make_valid_utf8(text_or_empty()).alias("text"))
    pieces = map_batches(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )
    return materialize(pieces.withColumn("piece_id", F.monotonically_increasing_id()))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add a `sequence_id` and a contiguous `offset` to rows with a unique `piece_id` and a `length`.

    A sequence's id is that of its first piece. Ties between pieces or gaps are broken by id.
    Raises `ValueError` if a length is null or not between 1 and `capacity`.
    """
    pending = pieces.selectExpr(
        "piece_id AS id", "bigint(length) AS size", "true AS is_piece"
    )
    piece_counts, _ = _count_sizes(pending)
    if not piece_counts.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"Every length must lie between 1 and {capacity}.")

    # No two pieces over half the capacity can share a sequence, so they skip best-fit matching.
    is_large = 2 * F.col("size") > capacity
    placed = [
        pending.where(is_large).selectExpr(
            "id", "size", "id AS sequence_id", "0L AS offset"
        )
    ]
    entries = pending.where(~is_large).unionByName(_remaining_gaps(placed[0], capacity))
    while True:
        piece_counts, gap_counts = _count_sizes(entries)
        if not piece_counts:
            break
        matches = _match_pieces_to_gaps(
            entries, _compute_slots_per_gap(piece_counts, gap_counts)
        )
        assignments = materialize(
            _assign_positions(matches, capacity, max(piece_counts))
        )
        placed.append(assignments.where("sequence_id IS NOT NULL"))
        entries = materialize(_build_next_round_entries(entries, assignments, capacity))

    positions = reduce(DataFrame.union, placed).selectExpr(
        "id AS piece_id", "sequence_id", "offset"
    )
    return pieces.drop("sequence_id", "offset").join(positions, "piece_id")


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """Return one row per sequence: its `ids` and the ordered `doc_ids` and `lengths` of its pieces."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        placed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )


def _split_tokens(tokens: pa.ListArray, capacity: int, end_id: int) -> ColumnArrays:
    """Return the document row index, piece index, start, length and token ids of each piece."""
    counts = pc.list_value_length(tokens).to_numpy().astype(np.int64)
    ids = np.insert(tokens.flatten().to_numpy(), counts.cumsum(), end_id).astype(
        TOKEN_TYPE
    )
    n_pieces = counts // capacity + 1
    doc_indices = np.repeat(np.arange(len(counts)), n_pieces)
    piece_indices = (
        np.arange(len(doc_indices)) - (n_pieces.cumsum() - n_pieces)[doc_indices]
    )
    ends = counts[doc_indices] % capacity + 1 + piece_indices * capacity
    lengths = np.minimum(ends, capacity)
    offsets = (np.append(0, lengths.cumsum()) * TOKEN_TYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    packed = pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers)
    return [doc_indices, piece_indices, ends - lengths, lengths, packed]


def _count_sizes(entries: DataFrame) -> tuple[dict[int, int], dict[int, int]]:
    """Count pieces and gaps by size. Collects at most two rows per possible size."""
    counts = {True: {}, False: {}}
    for is_piece, size, count in entries.groupBy("is_piece", "size").count().collect():
        counts[is_piece][size] = count
    return counts[True], counts[False]


def _compute_slots_per_gap(
    piece_counts: Mapping[int, int], gap_counts: Mapping[int, int]
) -> dict[int, int]:
    """Compute how many pieces a gap of each size accepts in this round.

    This is the number guaranteed to fit, or fewer if smaller gaps can hold the eligible pieces.
    """
    slots = {}
    max_length = n_fitting = n_unassigned = 0
    for size in sorted(piece_counts.keys() | gap_counts.keys()):
        if size in piece_counts:
            n_fitting += piece_counts[size]
            max_length, n_unassigned = size, n_fitting
        if size in gap_counts and n_unassigned > 0:
            slots[size] = min(size // max_length, -(-n_unassigned // gap_counts[size]))
            n_unassigned -= slots[size] * gap_counts[size]
    return slots


def _best_fit_order() -> list[Column]:
    return [F.desc("size"), F.asc("is_piece"), F.asc("id")]


def _match_pieces_to_gaps(entries: DataFrame, slots: Mapping[int, int]) -> DataFrame:
    """Return each piece with its best-fit `gap`, or else its `rank` among the unmatched pieces."""
    slot_lookup = create_local_table(
        entries.sparkSession, slots.items(), "size long, slots long"
    )
    with_slots = entries.join(slot_lookup.broadcast_if_small(), "size", "left")
    depth_delta = F.expr("if(is_piece, -1, slots)")
    with_depth = with_prefix_sum(
        with_slots.where(depth_delta.isNotNull()),
        [],
        _best_fit_order(),
        depth_delta,
        "depth",
    )
    levels = "explode(if(is_piece, array(depth), sequence(depth + 1, depth + slots)))"
    # Gaps and pieces alternate within a level, and each size appears at most twice per level.
    level_window = Window.partitionBy("level").orderBy(*_best_fit_order())
    return (
        with_depth.withColumn("level", F.expr(levels))
        .withColumn("gap", F.lag(F.struct("id", "size")).over(level_window))
        .where("is_piece")
        .selectExpr("id", "size", "gap", "-level AS rank")
    )


def _assign_positions(matches: DataFrame, capacity: int, max_length: int) -> DataFrame:
    """Assign each piece a `sequence_id` (null if deferred to a later round) and an `offset`."""
    min_per_sequence = capacity // max_length
    per_sequence = f"({capacity} DIV size)"
    bin_key = f"""CASE
        WHEN gap IS NOT NULL THEN struct(0L AS kind, gap.id AS number)
        WHEN {per_sequence} <= {min_per_sequence + min_per_sequence // 4}
            THEN struct({per_sequence} AS kind, rank DIV {per_sequence} AS number)
        ELSE struct(-1L AS kind, id AS number)
    END"""
    bin_window = Window.partitionBy("home").orderBy(F.desc("size"), "id")
    sequence_id = F.coalesce("gap.id", F.first("id").over(bin_window))
    used_capacity = capacity - F.coalesce("gap.size", F.lit(capacity))
    return matches.withColumn("home", F.expr(bin_key)).select(
        "id",
        "size",
        F.when(F.col("home.kind") >= 0, sequence_id).alias("sequence_id"),
        (used_capacity + F.sum("size").over(bin_window) - F.col("size")).alias(
            "offset"
        ),
    )


def _remaining_gaps(placed: DataFrame, capacity: int) -> DataFrame:
    return placed.selectExpr(
        "sequence_id AS id", f"{capacity} - offset - size AS size", "false AS is_piece"
    )


def _build_next_round_entries(
    entries: DataFrame, assignments: DataFrame, capacity: int
) -> DataFrame:
    updated_gaps = _remaining_gaps(
        assignments.where("sequence_id IS NOT NULL"), capacity
    )
    gaps = (
        entries.where("NOT is_piece")
        .unionByName(updated_gaps)
        .groupBy("id", "is_piece")
        .agg(F.min("size").alias("size"))
    )
    pending = assignments.where("sequence_id IS NULL").selectExpr(
        "id", "size", "true AS is_piece"
    )
    return pending.unionByName(gaps.where("size > 0"))
