"""Distributed connected components for graphs too large for a single machine.

Each iteration partitions edges by their larger endpoint, contracts each partition into stars, and
repoints each edge to its grandparent (pointer jumping). A task emits at most one edge per node, and
edges are never grouped by their smaller endpoint, so large components and hubs do not cause skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.llm.tasks import Batches, ColumnArrays, map_batches, rebatch_by_key
from stormledger.operators.joins import N_ROWS, join_lookup, join_salted
from stormledger.sources.scratch import materialize, stage

_STAR_EDGES_SCHEMA = "node long, parent long, is_home boolean"
_EDGE_BATCH_SIZE = 1 << 20


def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` in a two-column integer edge list to `root`, its component's smallest node.

    Root nodes and isolated nodes are excluded from the result.
    """
    edges_df = map_batches(
        links.toDF("node", "parent"),
        lambda b: map(_contract_edges, b),
        _STAR_EDGES_SCHEMA,
    )
    while True:
        partitioned_df = (
            edges_df.select("node", "parent")
            .repartition("node")
            .sortWithinPartitions("node")
        )
        star_edges = stage(
            map_batches(partitioned_df, _contract_sorted_batches, _STAR_EDGES_SCHEMA)
        )
        owned_edges = star_edges.where("is_home").select("node", "parent")
        parent_lookup = owned_edges.renamed({"parent": "next"}).renamed(
            {"node": "parent"}
        )
        joined_df = join_lookup(star_edges.frame, parent_lookup, ["parent"])
        if joined_df.where("next IS NOT NULL OR NOT is_home").count() == 0:
            return star_edges.frame.selectExpr("node", "parent AS root")
        edges_df = joined_df.selectExpr("node", "nvl(next, parent) AS parent")


def with_component_ids(
    nodes_df: DataFrame, roots_df: DataFrame, id_col: str
) -> DataFrame:
    """Add `component_id`, the smallest `id_col` value in the component, to each distinct `node`."""
    node_roots_df = materialize(
        nodes_df.join(roots_df, "node", "left").withColumn(
            "root", F.nvl("root", "node")
        )
    )
    components_df = materialize(
        node_roots_df.groupBy("root")
        .agg(F.min(id_col).alias("component_id"), F.count("*").alias(N_ROWS))
        .where(f"{N_ROWS} > 1")
    )
    labeled_df = join_salted(
        node_roots_df, components_df.drop(N_ROWS), ["root"], components_df
    )
    return labeled_df.withColumn("component_id", F.nvl("component_id", id_col)).drop(
        "root"
    )


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes and their roots, where a root is its component's smallest node."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes[roots] != nodes
    return nodes[is_leaf], nodes[roots][is_leaf]


def _contract_edges(links: pa.RecordBatch) -> ColumnArrays:
    """Contract edges into stars. `is_home` marks nodes whose outgoing edges this task owns."""
    owned_nodes = links["node"].to_numpy()
    nodes, roots = compute_star_edges(owned_nodes, links["parent"].to_numpy())
    return [nodes, roots, np.isin(nodes, owned_nodes)]


def _contract_sorted_batches(batches: Batches) -> Iterator[ColumnArrays]:
    return map(_contract_edges, rebatch_by_key(batches, ["node"], _EDGE_BATCH_SIZE))
