"""Near-duplicate embedding detection using random-hyperplane LSH (Charikar, 2002).

Each hash table buckets a vector by the signs of its projections onto a few hyperplanes. Candidates
are prefiltered with short sign sketches, so full vectors are shuffled only for likely matches.
Each remaining pair is verified by exact cosine similarity in the first table where it collides.

By the triangle inequality, vectors within half the threshold angle of a centre are all linked. This
identifies dense clusters in large buckets, whose links are counted without pairwise comparisons.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.llm import tiles
from stormledger.llm.components import (
    connected_components,
    compute_star_edges,
    with_component_ids,
)
from stormledger.llm.tasks import Batches, ColumnArrays, as_lists, map_batches
from stormledger.operators.joins import N_ROWS, join_lookup, join_salted
from stormledger.sources.scratch import materialize, stage

BLOCK_ROWS = 512

_SKETCH_BITS = 128
_MAX_SIGN_BITS = 32
_TABLE_BITS = 14

# Prevents rounding errors from admitting a vector just beyond half the threshold angle.
_DENSE_CLUSTER_MARGIN = 1e-9


@dataclass(frozen=True)
class Hyperplanes:
    """LSH with `n_tables` tables of `n_bits` hyperplanes, for cosine similarity >= `threshold`."""

    threshold: float
    n_bits: int
    n_tables: int
    seed: int = 0

    @classmethod
    def sized(cls, n_buckets: float, threshold: float, recall: float) -> "Hyperplanes":
        """Choose enough bits for `n_buckets` and enough tables to reach `recall` at `threshold`."""
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1.")
        n_bits = min(math.ceil(math.log2(max(n_buckets, 16))), _MAX_SIGN_BITS)
        collision_prob = (1 - math.acos(threshold) / math.pi) ** n_bits
        n_tables = math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
        if n_tables >> _TABLE_BITS:
            raise ValueError(f"This threshold and recall would take {n_tables} tables.")
        return cls(threshold, n_bits, n_tables)

    def hash(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's bucket in every table and its sketch from separate hyperplanes."""
        dimension = vectors.shape[1]
        shape = (dimension, _SKETCH_BITS + self.n_tables * self.n_bits)
        signs = vectors @ np.random.default_rng(self.seed).standard_normal(shape) > 0
        table_signs = signs[:, _SKETCH_BITS:].reshape(-1, self.n_tables, self.n_bits)
        table_ids = (dimension << _TABLE_BITS) + np.arange(self.n_tables)
        buckets = np.einsum("vtb,b->vt", table_signs, 1 << np.arange(self.n_bits))
        sketches = np.packbits(signs[:, :_SKETCH_BITS], axis=1).view(np.int64)
        return (table_ids << _MAX_SIGN_BITS) + buckets, sketches

    def max_flips(self, angle_fraction: float = 1.0) -> float:
        """Return the Hamming distance cutoff for sketches.

        It is five standard deviations above the mean at `angle_fraction` of the threshold angle.
        """
        flip_prob = angle_fraction * math.acos(self.threshold) / math.pi
        return (
            _SKETCH_BITS * flip_prob
            + 5 * math.sqrt(_SKETCH_BITS * flip_prob * (1 - flip_prob))
            + 1
        )


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Group (`vec_id`, `embedding`) rows into connected components by cosine similarity.

    Returns `vec_id`, `n_links`, `component_id` (the smallest id in the component) and `kept` for
    each row. Pairs below `threshold` are never linked, and a pair exactly at the threshold is found
    with probability `recall`.

    Vectors that are null, empty, all zero or contain a null or non-finite element have no links,
    and vectors of different dimensions never link. Each row is a separate node, so duplicate rows
    link to each other. A component's id is null only if all its ids are null.
    """
    rows = materialize(_assign_node_ids(embeddings))
    vectors = rows.where("vector IS NOT NULL").select("node", "vector")
    planes = Hyperplanes.sized(4 * rows.count() / block_rows, threshold, recall)
    schema = "node long, buckets array<long>, sketch array<long>"
    hashed = materialize(map_batches(vectors, partial(_hash_vectors, planes), schema))
    clusters = materialize(_find_dense_clusters(hashed, vectors, planes, block_rows))

    members = hashed.join(clusters, "node", "left").selectExpr(
        "explode(buckets) AS bucket",
        "node",
        "nvl(centre, node) AS group",
        "1 AS load",
        "sketch",
    )
    tiled = tiles.tiles_across_groups(members, block_rows).drop("load")
    candidates = materialize(
        tiles.map_tiles(tiled, partial(_filter_by_sketch, planes), tiled.schema)
    )
    with_vectors = (
        candidates.drop("sketch")
        .join(vectors, "node")
        .join(hashed.drop("sketch"), "node")
    )
    verified = tiles.map_tiles(
        with_vectors,
        partial(_verify_candidates, planes),
        "node long, n_links long, to long",
    )

    cluster_sizes = materialize(
        clusters.groupBy("centre").agg(F.count("*").alias(N_ROWS))
    )
    cluster_members = join_salted(clusters, cluster_sizes, ["centre"], cluster_sizes)
    edges = materialize(
        verified.union(cluster_members.selectExpr("node", f"{N_ROWS} - 1", "centre"))
    )
    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    with_degrees = (
        rows.select("node", "vec_id").join(degrees, "node", "left").fillna(0, "n_links")
    )
    labelled = with_component_ids(
        with_degrees, connected_components(edges.select("node", "to")), "vec_id"
    )
    return labelled.selectExpr(
        "vec_id", "n_links", "component_id", "vec_id <=> component_id AS kept"
    )


def _assign_node_ids(embeddings: DataFrame) -> DataFrame:
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    return embeddings.selectExpr(
        "monotonically_increasing_id() AS node",
        "bigint(vec_id) AS vec_id",
        f"if({is_valid}, embedding, NULL) AS vector",
    )


def _hash_vectors(planes: Hyperplanes, batches: Batches) -> Iterator[ColumnArrays]:
    for rows in _group_by_dimension(batches):
        yield [
            rows["node"],
            *map(as_lists, planes.hash(_to_scaled_matrix(rows["vector"]))),
        ]


def _find_dense_clusters(
    hashed: DataFrame, vectors: DataFrame, planes: Hyperplanes, max_rows: int
) -> DataFrame:
    """Return `node` and `centre` for vectors near a centre sampled from one of their large buckets.

    All vectors rank the samples by the same hash, so cluster members agree on one centre.
    """
    members = hashed.selectExpr("explode(buckets) AS bucket", "node", "sketch")
    sample_key = F.struct(F.xxhash64("node").alias("lot"), "node", "sketch")
    bucket_sizes = materialize(
        members.groupBy("bucket")
        .agg(F.count("*").alias(N_ROWS))
        .where(f"{N_ROWS} > {max_rows}")
    )
    large_bucket_rows = materialize(
        join_salted(members, bucket_sizes, ["bucket"], bucket_sizes, "semi")
    )
    samples = large_bucket_rows.groupBy("bucket").agg(F.min(sample_key).alias("drawn"))
    bit_diffs = "zip_with(sketch, drawn.sketch, (own, other) -> bit_count(own ^ other))"
    is_close = F.expr(
        f"aggregate({bit_diffs}, 0, (a, b) -> a + b)"
    ) <= planes.max_flips(0.5)
    assignments = materialize(
        join_salted(
            large_bucket_rows, samples, ["bucket"], bucket_sizes, "inner", is_close
        )
        .groupBy("node")
        .agg(F.min("drawn").node.alias("centre"))
    )
    # A centre assigned to another centre's cluster does not form its own.
    centre_vectors = vectors.join(assignments.where("node = centre"), "node", "semi")
    centres = stage(centre_vectors.toDF("centre", "middle"))
    min_cosine = math.cos(math.acos(planes.threshold) / 2) + _DENSE_CLUSTER_MARGIN

    def verify_assignments(batches: Batches) -> Iterator[ColumnArrays]:
        for rows in _group_by_dimension(batches):
            node_matrix = _to_scaled_matrix(rows["vector"])
            centre_matrix = _to_scaled_matrix(rows["middle"])
            cosines = np.vecdot(node_matrix, centre_matrix) / (
                _l2_norms(node_matrix) * _l2_norms(centre_matrix)
            )
            yield rows.select(["node", "centre"]).filter(cosines >= min_cosine).columns

    pairs = join_lookup(assignments.join(vectors, "node"), centres, ["centre"], "inner")
    return map_batches(pairs, verify_assignments, "node long, centre long")


def _filter_by_sketch(
    planes: Hyperplanes, rows: pa.RecordBatch
) -> Iterator[ColumnArrays]:
    """Keep rows that have a candidate in their tile within the Hamming distance cutoff."""
    signs = (
        np.unpackbits(_lists_to_matrix(rows["sketch"]).view(np.uint8), axis=1)
        * np.float32(2)
        - 1
    )
    is_candidate = np.zeros(len(rows), bool)
    for left, right, pair_mask in _iter_tile_sides(rows):
        is_close = pair_mask & (
            signs[left] @ signs[right].T >= _SKETCH_BITS - 2 * planes.max_flips()
        )
        is_candidate[left] |= is_close.any(axis=1)
        is_candidate[right] |= is_close.any(axis=0)
    yield rows.filter(is_candidate).columns


def _verify_candidates(
    planes: Hyperplanes, rows: pa.RecordBatch
) -> Iterator[ColumnArrays]:
    """Yield each linked node's count of new links per tile and its local component root (`to`)."""
    nodes = rows["node"].to_numpy()
    buckets = _lists_to_matrix(rows["buckets"])
    results = []
    for left, right, pair_mask in _iter_tile_sides(rows):
        left_matrix = _to_scaled_matrix(rows["vector"][left])
        right_matrix = _to_scaled_matrix(rows["vector"][right])
        cosines = (
            left_matrix
            @ right_matrix.T
            / np.outer(_l2_norms(left_matrix), _l2_norms(right_matrix))
        )
        is_new = pair_mask & (cosines >= planes.threshold)
        for table in range(
            np.argmax(buckets[left.start] == rows["bucket"][left.start].as_py())
        ):
            is_new &= buckets[left, table, None] != buckets[right, table]
        left_indices, right_indices = np.nonzero(is_new)
        endpoints = nodes[left][left_indices], nodes[right][right_indices]
        linked_nodes, n_links = np.unique(endpoints, return_counts=True)
        leaves, roots = compute_star_edges(*endpoints)
        targets = linked_nodes.copy()
        targets[np.searchsorted(linked_nodes, leaves)] = roots
        results.append(np.stack([linked_nodes, n_links, targets]))
    yield list(np.hstack(results))


def _iter_tile_sides(rows: pa.RecordBatch) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield each tile's left and right slices and a mask of the pairs to compare."""
    sides = rows["side"].to_numpy()
    groups = rows["group"].to_numpy()
    for start, stop in tiles.tile_bounds(rows):
        split = start + int(np.sum(sides[start:stop] == tiles.LEFT))
        if sides[start] == tiles.WITHIN:
            tile = slice(start, stop)
            yield tile, tile, groups[tile, None] < groups[tile]
        else:
            left = slice(start, split)
            right = slice(split, stop)
            yield left, right, groups[left, None] != groups[right]


def _group_by_dimension(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"])
        yield from (
            batch.filter(pc.equal(lengths, length)) for length in lengths.unique()
        )


def _lists_to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _to_scaled_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert vectors to float64, scaling each by a power of two so squaring cannot overflow."""
    vectors = _lists_to_matrix(lists).astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=1)
