"""Near-duplicate detection using MinHash banding, Bayesian pruning and exact verification.

This follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Distinct texts that share a band
are compared within a tile, first by signature only. Candidates that pass the sequential test are
joined to their texts, and get an edge only if their full shingle sets meet the threshold.

An oversized bucket is split into blocks, whose edges are enough to merge a large duplicate cluster
into one component. Texts that only share boilerplate are pruned by counting shared shingles, and a
second pass compares bucket members that are still in different components. Bucket size is never
capped, and tasks emit spanning edges rather than all matching pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.llm import tiles
from stormledger.llm.components import connected_components, with_component_ids
from stormledger.llm.documents import (
    doc_id,
    filter_documents,
    text_digest,
    text_or_empty,
)
from stormledger.llm.minhash import MinHash, Shingles
from stormledger.llm.tasks import (
    SLICE_BYTES,
    ColumnArrays,
    as_binary,
    as_lists,
    as_matrix,
    map_texts,
    find_group_bounds,
)
from stormledger.operators.joins import N_ROWS, join_salted
from stormledger.sources.scratch import leaving_only_its_result, materialize

# Approximate number of texts per block. Long texts count once per `_BYTES_PER_LOAD` bytes.
BLOCK_LOAD = 256
_BYTES_PER_LOAD = 16 << 10


@leaving_only_its_result
def find_near_duplicates(
    docs: DataFrame, /, minhash: MinHash = MinHash(), block_load: int = BLOCK_LOAD
) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Returns each row's `doc_id`, `digest`, `n_shingles`, `component_id` (the smallest id in its
    component) and `kept` (whether the two ids match). The `percent` threshold is inclusive.

    A text that is null or has no words never matches. A component's id is null only if all its
    document ids are null. Duplicate rows get the same result.
    """
    texts = docs.select(
        doc_id(), text_digest().alias("digest"), text_or_empty().alias("text")
    )
    rows = materialize(_with_lsh_bands(texts, minhash))
    nodes = materialize(
        rows.where("n_shingles > 0")
        .groupBy("digest")
        .agg(
            *(F.min(name).alias(name) for name in ("node", "doc_id", "n_bytes")),
            F.first("bands").alias("bands"),
            F.count("*").alias(N_ROWS),
        )
    )
    load_expr = (
        f"least(ceil(n_bytes / {_BYTES_PER_LOAD}), ceil({block_load} / 2)) AS load"
    )
    members = nodes.selectExpr("explode(bands) AS bucket", "node", load_expr)
    blocks = materialize(tiles.tiles_within_blocks(members, block_load))
    candidates = materialize(_find_candidates(texts, rows, nodes, blocks, minhash))
    roots = _find_component_roots(blocks, candidates, minhash, block_load)

    labeled_nodes = with_component_ids(
        nodes.select("node", "doc_id", "digest"), roots, "doc_id"
    )
    return (
        join_salted(
            rows, labeled_nodes.select("digest", "component_id"), ["digest"], nodes
        )
        .selectExpr(
            "doc_id",
            "digest",
            "n_shingles",
            "nvl(component_id, doc_id) AS component_id",
        )
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows of `docs` kept by `find_near_duplicates`, with duplicate rows removed.

    Distinct texts that share a component's smallest id are all kept.
    """
    return filter_documents(docs, find_near_duplicates(docs, minhash))


def _with_lsh_bands(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def compute_features(batch: pa.StringArray) -> ColumnArrays:
        shingles = Shingles(batch, minhash.width)
        sizes = list(map(len, shingles.hashed_sets()))
        return [pc.binary_length(batch), sizes, as_lists(minhash.band_keys(shingles))]

    features = map_texts(
        texts, compute_features, "n_bytes long, n_shingles long, bands array<long>"
    )
    return features.withColumn("node", F.monotonically_increasing_id())


def _find_candidates(
    texts: DataFrame,
    rows: DataFrame,
    nodes: DataFrame,
    blocks: DataFrame,
    minhash: MinHash,
) -> DataFrame:
    """Return the `bands`, `signature` and `content` of each node that shares a bucket."""

    def compute_signatures(batch: pa.StringArray) -> ColumnArrays:
        return [as_binary(minhash.signatures(Shingles(batch, minhash.width)))]

    candidate_nodes = blocks.select("node").distinct().withColumn("kept", F.lit(True))
    candidate_texts = filter_documents(
        texts, rows.join(candidate_nodes, "node", "left").fillna(False, "kept")
    )
    contents = candidate_texts.selectExpr("digest", "text AS content", "text")
    with_signatures = map_texts(contents, compute_signatures, "signature binary")
    return with_signatures.join(nodes, "digest").select(
        "node", "bands", "signature", "content"
    )


def _find_component_roots(
    blocks: DataFrame, candidates: DataFrame, minhash: MinHash, block_load: int
) -> DataFrame:
    """Find each node's `root` using edges within blocks, then edges across split buckets."""
    deduplicated_blocks = _deduplicate_buckets(blocks, candidates)
    block_edges = _find_duplicate_edges(
        deduplicated_blocks.withColumn("group", F.col("node")), candidates, minhash
    )
    roots = connected_components(block_edges)
    split_members = blocks.where("is_split").select("bucket", "node", "load")
    if split_members.isEmpty():
        return roots
    grouped = split_members.join(roots, "node", "left").selectExpr(
        *split_members.columns, "nvl(root, node) AS group", "false AS is_split"
    )
    remaining_members = _prune_unmatchable_members(
        materialize(grouped), candidates, minhash, block_load
    )
    if not _has_mixed_bucket(remaining_members):
        return roots
    cross_edges = _find_duplicate_edges(
        tiles.tiles_across_groups(remaining_members, block_load), candidates, minhash
    )
    return (
        roots
        if cross_edges.isEmpty()
        else connected_components(roots.union(cross_edges))
    )


def _deduplicate_buckets(blocks: DataFrame, candidates: DataFrame) -> DataFrame:
    """Deduplicate unsplit buckets with identical members, keeping the earliest band's bucket.

    Near duplicates share most of their bands, but a pair is compared only in its first shared band.
    """
    unsplit = blocks.where("NOT is_split")
    earliest_buckets = (
        unsplit.groupBy("bucket")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
        .groupBy("nodes")
        .agg(F.collect_list("bucket").alias("buckets"))
        .selectExpr("nodes[0] AS node", "buckets")
        .join(candidates.select("node", "bands"), "node")
        .selectExpr(
            "get(filter(bands, band -> array_contains(buckets, band)), 0) AS bucket"
        )
    )
    return unsplit.join(earliest_buckets, "bucket", "semi").unionByName(
        blocks.where("is_split")
    )


def _has_mixed_bucket(members: DataFrame) -> bool:
    buckets = members.groupBy("bucket").agg(
        F.expr("min(group) < max(group) AS is_mixed")
    )
    return buckets.where("is_mixed").count() > 0


def _prune_unmatchable_members(
    members: DataFrame, candidates: DataFrame, minhash: MinHash, block_load: int
) -> DataFrame:
    """Prune members of buckets whose load outside their largest group exceeds `block_load`.

    A text can gain an edge there only if at least `percent` of its shingles occur in other groups.
    """
    group_loads = members.groupBy("bucket", "group").agg(F.sum("load").alias("load"))
    large_buckets = materialize(
        group_loads.groupBy("bucket")
        .agg(F.sum("load").alias(N_ROWS), F.max("load").alias("largest"))
        .where(f"{N_ROWS} - largest > {block_load}")
    )
    if large_buckets.isEmpty():
        return members
    members_to_check = join_salted(
        members, large_buckets, ["bucket"], large_buckets, "semi"
    )
    other_members = join_salted(
        members, large_buckets, ["bucket"], large_buckets, "anti"
    )
    texts = members_to_check.select("node", "group").distinct().join(candidates, "node")
    shingle_sets = map_texts(
        texts.selectExpr("node", "group", "content AS text"),
        lambda batch: [Shingles(batch, minhash.width).hashed_sets()],
        "shingles array<long>",
    )
    node_shingles = materialize(shingle_sets).selectExpr(
        "node",
        "group",
        "bigint(size(shingles)) AS n_own",
        "explode(shingles) AS shingle",
    )
    shared_shingles = materialize(
        node_shingles.groupBy("shingle")
        .agg(F.expr("min(group) < max(group) AS is_shared"), F.count("*").alias(N_ROWS))
        .where("is_shared")
    )
    counts = (
        join_salted(
            node_shingles, shared_shingles, ["shingle"], shared_shingles, "semi"
        )
        .groupBy("node", "n_own")
        .count()
    )
    matchable_nodes = counts.where(minhash.is_link(F.col("count"), F.col("n_own")))
    return materialize(
        other_members.unionByName(
            members_to_check.join(matchable_nodes, "node", "semi")
        )
    )


def _find_duplicate_edges(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return spanning edges between groups that have near duplicates in the given tiles."""
    with_signatures = members.join(candidates.drop("content"), "node")
    filtered = materialize(
        tiles.map_tiles(
            with_signatures,
            partial(_filter_by_signature, minhash),
            with_signatures.schema,
        )
    )
    with_texts = filtered.join(candidates.select("node", "content"), "node")
    return materialize(
        tiles.map_tiles(
            with_texts, partial(_verify_candidates, minhash), "a long, b long"
        )
    )


def _filter_by_signature(
    minhash: MinHash, rows: pa.RecordBatch
) -> Iterator[ColumnArrays]:
    keep_mask = np.zeros(len(rows), bool)
    for left, right in _iter_candidate_pairs(minhash, rows):
        keep_mask[left] = keep_mask[right] = True
    yield rows.filter(keep_mask).columns


def _iter_candidate_pairs(minhash: MinHash, rows: pa.RecordBatch) -> Iterator[tuple]:
    """Yield pairs that pass the Bayesian test and are not handled by an earlier shared band.

    Split buckets compare a pair in two bands, so their differing blocks connect a large cluster.
    """
    bands = rows["bands"].flatten().to_numpy().reshape(len(rows), -1)
    is_earlier = (bands == rows["bucket"].to_numpy()[:, None]).cumsum(axis=1) == 0
    is_split = rows["is_split"].to_numpy(zero_copy_only=False)
    signatures = as_matrix(rows["signature"])
    groups = rows["group"].to_numpy()
    for left, right in tiles.iter_pair_indices(rows):
        is_cross_group = groups[left] != groups[right]
        left, right = minhash.prune(
            signatures, left[is_cross_group], right[is_cross_group]
        )
        n_earlier = ((bands[left] == bands[right]) & is_earlier[left]).sum(axis=1)
        should_compare = n_earlier <= is_split[left]
        yield left[should_compare], right[should_compare]


def _verify_candidates(
    minhash: MinHash, rows: pa.RecordBatch
) -> Iterator[ColumnArrays]:
    """Yield edges verified on full shingle sets, a few megabytes of whole tiles at a time."""
    starts, stops = np.array(tiles.tile_bounds(rows)).T
    cumulative_bytes = pc.binary_length(rows["content"]).to_numpy().cumsum()[stops - 1]
    for start_tile, stop_tile in find_group_bounds(cumulative_bytes // SLICE_BYTES):
        batch = rows.slice(
            starts[start_tile], stops[stop_tile - 1] - starts[start_tile]
        )
        edges = np.array(list(_iter_spanning_edges(minhash, batch)), np.intp).reshape(
            -1, 2
        )
        yield list(batch["group"].to_numpy()[edges.T])


def _iter_spanning_edges(
    minhash: MinHash, rows: pa.RecordBatch
) -> Iterator[tuple[int, int]]:
    """Yield verified row index pairs, skipping pairs already connected by earlier edges."""
    shingle_sets = Shingles(rows["content"], minhash.width).exact_sets()
    sizes = np.array(list(map(len, shingle_sets)))
    in_src_set = np.zeros(sizes.sum(), bool)
    labels = rows["group"].to_numpy().copy()
    for left, right in _iter_candidate_pairs(minhash, rows):
        src_indices, split_points = np.unique(left, return_index=True)
        for src, candidates in zip(
            src_indices, np.split(right, split_points)[1:], strict=True
        ):
            candidates = candidates[labels[candidates] != labels[src]]
            if not len(candidates):
                continue
            in_src_set[shingle_sets[src]] = True
            hits = in_src_set[np.concatenate([shingle_sets[dst] for dst in candidates])]
            in_src_set[shingle_sets[src]] = False
            n_shared = np.add.reduceat(
                hits, sizes[candidates].cumsum() - sizes[candidates]
            )
            matches = candidates[
                minhash.is_link(n_shared, sizes[src] + sizes[candidates] - n_shared)
            ]
            merged_labels, first_indices = np.unique(labels[matches], return_index=True)
            labels[np.isin(labels, merged_labels)] = labels[src]
            yield from ((src, dst) for dst in matches[first_indices])
