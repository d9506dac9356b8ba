"""Pairwise comparison within hash buckets, using bounded-size tiles instead of materialized pairs.

A bucket that is too large for one tile is split into blocks, and a tile holds one or two blocks.
Members already known to be connected share a `group`. A bucket's largest group needs no tiles of
its own, so the cost of a very large duplicate cluster is linear in its size.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormledger.llm.tasks import (
    Batches,
    ColumnArrays,
    map_batches,
    find_group_bounds,
    rebatch_by_key,
)
from stormledger.operators.joins import N_ROWS, join_salted
from stormledger.sources.scratch import materialize, stage

# Values of `side`: WITHIN rows are compared with each other, LEFT rows with every RIGHT row.
WITHIN, LEFT, RIGHT = 0, 1, 2

_TILE_KEYS = ["bucket", "tile"]
_PAIR_BATCH_SIZE = 1 << 17


def tiles_within_blocks(members: DataFrame, block_load: int) -> DataFrame:
    """Build one tile per block of each bucket that has more than one member.

    Expects `bucket`, `node` and `load`, and adds `tile`, `side` and `is_split`. Where `is_split`
    is false, the tile covers the whole bucket.
    """
    # The first `block_load + 1` rows either cover a bucket or show that it is oversized. Spark also
    # applies this limit before the shuffle, so a skewed bucket never lands in a single task.
    window = Window.partitionBy("bucket")
    first_rows = materialize(
        members.withColumn("_place", F.row_number().over(window.orderBy("node")))
        .where(F.col("_place") <= block_load + 1)
        .withColumns(
            {N_ROWS: F.count("*").over(window), "_total": F.sum("load").over(window)}
        )
        .where(f"{N_ROWS} > 1")
    )
    fits_one_block = F.greatest(N_ROWS, "_total") <= block_load
    unsplit_tiles = first_rows.where(fits_one_block).selectExpr(
        *members.columns, "0L AS tile", f"{WITHIN} AS side", "false AS is_split"
    )
    oversized_buckets = stage(
        first_rows.where(~fits_one_block & (F.col("_place") == 1)).select("bucket")
    )
    if not oversized_buckets.n_rows:
        return unsplit_tiles
    # Materialize directly after the join so that Spark can split its skewed partitions.
    members_to_split = materialize(
        members.join(oversized_buckets.frame, "bucket", "semi")
    )
    return unsplit_tiles.unionByName(_assign_blocks(members_to_split, block_load))


def _assign_blocks(members: DataFrame, block_load: int) -> DataFrame:
    n_blocks = F.ceil(F.sum("load") / block_load).alias("n_blocks")
    bucket_sizes = materialize(
        members.groupBy("bucket").agg(n_blocks, F.count("*").alias(N_ROWS))
    )
    return join_salted(
        members, bucket_sizes, ["bucket"], bucket_sizes, "inner"
    ).selectExpr(
        *members.columns,
        "pmod(xxhash64(bucket, node), n_blocks) AS tile",
        f"{WITHIN} AS side",
        "n_blocks > 1 AS is_split",
    )


def tiles_across_groups(members: DataFrame, block_load: int) -> DataFrame:
    """Build tiles that pair any two bucket members with different `group` values exactly once."""
    group_sizes = members.groupBy("bucket", "group").agg(
        F.sum("load").alias("load"), F.count("*").alias(N_ROWS)
    )
    multi_group_buckets = materialize(
        group_sizes.groupBy("bucket")
        .agg(
            F.max(F.struct("load", "group")).alias("largest"),
            F.sum("load").alias("total"),
            F.sum(N_ROWS).alias(N_ROWS),
        )
        .where("total > largest.load")
    )
    # In an oversized bucket, the largest group is isolated in the last blocks, which are paired
    # only with the other groups' blocks.
    isolated_load = f"if(total > {block_load}, largest.load, 0)"
    n_isolated_blocks = f"ceil({isolated_load} / {block_load})"
    n_other_blocks = f"ceil((total - {isolated_load}) / {block_load})"
    is_isolated = f"total > {block_load} AND group = largest.group"
    node_hash = "xxhash64(bucket, node)"
    block_assignments = join_salted(
        members, multi_group_buckets, ["bucket"], multi_group_buckets, "inner"
    ).selectExpr(
        *members.columns,
        f"if({is_isolated}, {n_other_blocks} + pmod({node_hash}, {n_isolated_blocks}), pmod({node_hash}, {n_other_blocks})) AS block",
        f"explode(sequence(0L, {n_other_blocks} + if({is_isolated}, 0, {n_isolated_blocks}) - 1)) AS partner",
    )
    return block_assignments.selectExpr(
        *members.columns,
        "shiftleft(least(block, partner), 32) + greatest(block, partner) AS tile",
        f"if(block = partner, {WITHIN}, if(block < partner, {LEFT}, {RIGHT})) AS side",
    )


def map_tiles(
    tiles: DataFrame,
    function: Callable[[pa.RecordBatch], Iterable[ColumnArrays]],
    schema,
) -> DataFrame:
    """Apply `function` to batches of complete tiles, each sorted by side."""

    def process_partition(batches: Batches) -> Iterator[ColumnArrays]:
        for batch in rebatch_by_key(batches, _TILE_KEYS):
            yield from function(batch)

    partitioned_df = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "side", "node"
    )
    return map_batches(partitioned_df, process_partition, schema)


def tile_bounds(batch: pa.RecordBatch) -> list[tuple[int, int]]:
    """Return the (start, stop) row indices of each tile in a batch."""
    return find_group_bounds(*(batch[name].to_numpy() for name in _TILE_KEYS))


def iter_pair_indices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each tile's candidate pairs in bounded-size chunks."""
    starts, stops = np.array(tile_bounds(batch)).T
    sides = batch["side"].to_numpy()
    tile_ends = np.repeat(stops, stops - starts)
    n_right = np.repeat(np.add.reduceat(sides == RIGHT, starts), stops - starts)
    n_pairs = np.select(
        [sides == WITHIN, sides == LEFT],
        [tile_ends - np.arange(len(batch)) - 1, n_right],
    )
    pair_ends = n_pairs.cumsum()
    for start, stop in find_group_bounds(pair_ends // _PAIR_BATCH_SIZE):
        left = np.repeat(np.arange(start, stop), n_pairs[start:stop])
        yield left, tile_ends[left] - pair_ends[left] + np.arange(
            pair_ends[start] - n_pairs[start], pair_ends[stop - 1]
        )
