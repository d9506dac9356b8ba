import math
from collections import Counter

import numpy as np
import pytest

from stormledger.llm import embedding_dedup
from stormledger.llm.embedding_dedup import Hyperplanes, find_similar_vectors
from tests.llm.corpus import (
    to_multiset,
    component_ids,
    index_pairs,
    with_conflicting_columns,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def sample() -> list[tuple]:
    rng = np.random.default_rng(5)
    tight_centroid, loose_centroid = rng.standard_normal((2, 16))
    chain = [[math.cos(step / 3), math.sin(step / 3), 0] for step in range(12)]
    vectors = [
        *rng.standard_normal((120, 16)).tolist(),
        *(tight_centroid + 0.02 * rng.standard_normal((90, 16))).tolist(),
        *(loose_centroid + 0.3 * rng.standard_normal((90, 16))).tolist(),
        *[tight_centroid.tolist()] * 20,
        (-tight_centroid).tolist(),
        *chain,
        [1, 0, 0, 0],
        [9, 3, 3, 1],
        *[None, [], [0, 0, 0], [1, None, 0], [1, math.nan, 0], [math.inf, 0, 0]] * 2,
    ]
    rows = [(i * 37 % 1009, vector) for i, vector in enumerate(vectors)]
    return [*rows, rows[0], (None, vectors[1]), (None, [5, 5])]


def brute_force(rows):
    def is_similar(a, b) -> bool:
        if not (a and b and len(a) == len(b) and any(a) and any(b)) or None in a + b:
            return False
        return math.sumprod(a, b) / (math.hypot(*a) * math.hypot(*b)) >= 0.9

    ids = [row[0] for row in rows]
    edges = [
        (i, j) for i, j in index_pairs(len(rows)) if is_similar(rows[i][1], rows[j][1])
    ]
    degrees = Counter(np.ravel(edges))
    components = component_ids(ids, edges)
    return [
        (ids[i], degrees[i], components[i], ids[i] == components[i])
        for i in range(len(rows))
    ]


@pytest.mark.parametrize("block_rows", [512, 16])
def test_degrees_and_components_match_brute_force(frame, block_rows):
    embeddings = with_conflicting_columns(frame(EMBEDDING_SCHEMA, sample()))
    result = find_similar_vectors(embeddings, recall=1 - 1e-6, block_rows=block_rows)
    assert to_multiset(result) == to_multiset(brute_force(sample()))


def test_counts_dense_cluster_edges_without_pairwise_comparison(frame, monkeypatch):
    captured_tiles = []
    build_tiles = embedding_dedup.tiles.tiles_across_groups
    monkeypatch.setattr(
        embedding_dedup.tiles,
        "tiles_across_groups",
        lambda *a: captured_tiles.append(build_tiles(*a)) or captured_tiles[0],
    )
    scales = np.geomspace(1e-200, 1e200, 3000)[:, None]
    cluster = (1 + 0.01 * np.random.default_rng(0).standard_normal((3000, 8))) * scales
    result = find_similar_vectors(frame(EMBEDDING_SCHEMA, enumerate(cluster.tolist())))
    assert to_multiset(result.select("n_links", "component_id")) == {(2999, 0): 3000}
    assert captured_tiles[0].isEmpty()


def test_lsh_tables_reach_target_recall_at_threshold():
    rng = np.random.default_rng(1)
    vectors, orthogonal = np.linalg.qr(rng.standard_normal((4000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    planes = Hyperplanes.sized(n_buckets=4096, threshold=0.9, recall=0.95)
    buckets, sketches = planes.hash(vectors)
    other_buckets, other_sketches = planes.hash(
        0.9 * vectors + math.sqrt(0.19) * orthogonal
    )
    hamming_distances = np.bitwise_count(
        (sketches ^ other_sketches).view(np.uint64)
    ).sum(axis=1)
    is_candidate = (buckets == other_buckets).any(axis=1) & (
        hamming_distances <= planes.max_flips()
    )
    assert 0.93 < is_candidate.mean() < 0.98


def test_empty_input_returns_no_rows(frame):
    assert find_similar_vectors(frame(EMBEDDING_SCHEMA, [])).collect() == []
