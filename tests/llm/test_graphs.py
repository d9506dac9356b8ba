import random
from collections import Counter

from stormledger.llm import tiles
from stormledger.llm.components import connected_components
from stormledger.settings import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from tests.llm.corpus import component_ids, index_pairs


def test_finds_components_of_path_and_star_graphs_across_partitions(frame, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    set_conf(MAX_BROADCAST_BYTES.key, 500)
    set_conf(MAX_GROUP_ROWS.key, 50)
    rng = random.Random(3)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:], strict=False),
        *((599, leaf) for leaf in range(300, 500)),
        *(tuple(rng.choices(range(500, 599), k=2)) for _ in range(60)),
    ]
    rng.shuffle(edges)
    expected = enumerate(component_ids(list(range(600)), edges))
    roots = connected_components(frame("a long, b long", edges))
    assert sorted(roots.collect()) == [
        (node, root) for node, root in expected if node != root
    ]


def test_generates_cross_group_pairs_exactly_once_in_bounded_tiles(frame, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    groups = [0] * 150 + [1] * 20 + list(range(2, 22))
    rows = [(5, node, group, 1) for node, group in enumerate(groups)]
    members = frame("bucket long, node long, group long, load int", rows)
    tiled_df = tiles.tiles_across_groups(members, block_load=10)

    def iter_node_pairs(batch):
        nodes = batch["node"].to_numpy()
        return (
            [nodes[left], nodes[right]]
            for left, right in tiles.iter_pair_indices(batch)
        )

    pair_counts = Counter(
        map(
            frozenset,
            tiles.map_tiles(tiled_df, iter_node_pairs, "a long, b long").collect(),
        )
    )
    assert pair_counts == {
        frozenset((i, j)): 1
        for i, j in index_pairs(len(groups))
        if groups[i] or groups[j]
    }
    assert max(row["count"] for row in tiled_df.groupBy("tile").count().collect()) < 40
