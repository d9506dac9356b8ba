import numpy as np
import pyarrow as pa
import pytest

from stormledger.llm import tiles
from stormledger.llm.minhash import MinHash, Shingles
from stormledger.llm.near_dedup import find_near_duplicates
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    to_multiset,
    component_ids,
    replace_words,
    build_edge_case_documents,
    index_pairs,
    generate_text,
    with_conflicting_columns,
)
from tests.work import measured_work


def shingle_set(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force(rows, threshold_percent):
    doc_ids = [row[0] for row in rows]
    shingle_sets = [shingle_set(row[1]) for row in rows]

    def meets_jaccard_threshold(a: set, b: set) -> bool:
        return bool(a) and 100 * len(a & b) >= threshold_percent * (
            len(a) + len(b) - len(a & b)
        )

    labels = component_ids(
        doc_ids,
        [
            (i, j)
            for i, j in index_pairs(len(rows))
            if meets_jaccard_threshold(shingle_sets[i], shingle_sets[j])
        ],
    )
    return [
        (i, len(s), label, i == label)
        for i, s, label in zip(doc_ids, shingle_sets, labels, strict=True)
    ]


def build_corpus() -> list[tuple]:
    words = [f"w{i}" for i in range(400)]
    texts = [
        *(replace_words(generate_text("crowd", 150), n, n % 4) for n in range(80)),
        *(
            generate_text("passage", 100) + " " + generate_text(n, 15)
            for n in range(30)
        ),
        *(" ".join(words[start : start + 200]) for start in range(0, 200, 10)),
        *(" ".join(f"at{n}" for n in range(size + 4)) for size in (100, 85)),
        *(" ".join(f"below{n}" for n in range(size + 4)) for size in (100, 84)),
        *(generate_text(n, 50) for n in range(100, 120)),
        *("Few words" + " " * n for n in range(25)),
        "few\tWORDS",
        "few words",
        "few words few",
        "É",
        "é",
        replace_words(generate_text("long", 60_000), 0, 100),
    ]
    return [
        (i * 37 % 1009, text) for i, text in enumerate(texts)
    ] + build_edge_case_documents()


@pytest.mark.parametrize("block_load", [256, 3])
def test_components_match_brute_force_regardless_of_bucket_splitting(frame, block_load):
    docs_df = with_conflicting_columns(frame(DOCUMENT_SCHEMA, build_corpus()))
    result_df = find_near_duplicates(docs_df, MinHash(percent=85), block_load).drop(
        "digest"
    )
    assert to_multiset(result_df) == to_multiset(brute_force(build_corpus(), 85))


def test_skewed_near_duplicate_and_boilerplate_buckets_skip_second_pass(
    frame, monkeypatch
):
    monkeypatch.delattr("stormledger.llm.tiles.tiles_across_groups")
    original = generate_text("original", 300)
    boilerplate = generate_text("boilerplate", 80)
    near_duplicates = [
        (doc_id, replace_words(original, doc_id, 1)) for doc_id in range(1500)
    ]
    boilerplate_docs = [
        (doc_id, f"{boilerplate} {generate_text(doc_id, 25)}")
        for doc_id in range(1500, 5000)
    ]
    result_df = find_near_duplicates(
        frame(DOCUMENT_SCHEMA, near_duplicates + boilerplate_docs),
        MinHash(percent=85),
        block_load=64,
    )
    assert to_multiset(result_df.select("component_id")) == {(0,): 1500} | {
        (n,): 1 for n, _ in boilerplate_docs
    }


def test_tiling_shuffles_once_and_keeps_all_members_of_skewed_buckets(
    spark, frame, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "20k")
    pairs = [(node // 2, node, 1) for node in range(40_000)]
    at_capacity = [(-1, node, 1) for node in range(8)]
    over_capacity = [(-2, node, 4) for node in range(3)]
    skewed = [(-3, node, 1) for node in range(10_000)]
    singletons = [(-4, 0, 1), (-5, 0, 20)]
    members_df = frame(
        "bucket long, node long, load long",
        pairs + at_capacity + over_capacity + skewed + singletons,
    )
    with measured_work(spark) as metrics:
        tiled_rows = tiles.tiles_within_blocks(members_df, block_load=8).collect()
    assert to_multiset(
        row[:3] for row in tiled_rows if not row.is_split
    ) == to_multiset(pairs + at_capacity)
    assert to_multiset(row[:3] for row in tiled_rows if row.is_split) == to_multiset(
        over_capacity + skewed
    )
    assert max(to_multiset((row.bucket, row.tile) for row in tiled_rows).values()) < 30
    assert metrics.rows_shuffled < 1.01 * members_df.count()


def test_near_duplicates_sharing_multiple_bands_are_compared_once(frame, monkeypatch):
    member_counts = []
    original_map_tiles = tiles.map_tiles

    def map_tiles_spy(members_df, *args):
        member_counts.append(members_df.count())
        return original_map_tiles(members_df, *args)

    monkeypatch.setattr(tiles, "map_tiles", map_tiles_spy)
    near_duplicates = [
        (doc_id, replace_words(generate_text(doc_id // 2, 300), doc_id, 1))
        for doc_id in range(60)
    ]
    rows = near_duplicates + build_edge_case_documents()
    result_df = find_near_duplicates(
        frame(DOCUMENT_SCHEMA, rows), MinHash(percent=85)
    ).drop("digest")
    assert to_multiset(result_df) == to_multiset(brute_force(rows, 85))
    assert max(member_counts) == len(near_duplicates)


def test_empty_input_returns_no_rows(frame):
    assert find_near_duplicates(frame(DOCUMENT_SCHEMA, [])).collect() == []


def make_overlapping_pairs(n_shared: int, n_pairs: int = 400) -> Shingles:
    """Build pairs of shingle sets with union size 100 and intersection size `n_shared`."""
    sizes = [100, n_shared] * n_pairs
    texts = [
        " ".join(f"p{i // 2}w{n}" for n in range(size + 4))
        for i, size in enumerate(sizes)
    ]
    return Shingles(pa.array(texts), 5)


def test_signatures_estimate_similarity_with_binomial_variance():
    signatures = MinHash().signatures(make_overlapping_pairs(60))
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.6, abs=0.01)
    assert match_rates.std() == pytest.approx(np.sqrt(0.6 * 0.4 / 256), rel=0.2)


@pytest.mark.parametrize(("n_shared", "n_survivors"), [(85, 400), (60, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    n_shared, n_survivors
):
    minhash = MinHash(percent=85)
    left_indices = np.arange(0, 800, 2)
    candidates, _ = minhash.prune(
        minhash.signatures(make_overlapping_pairs(n_shared)),
        left_indices,
        left_indices + 1,
    )
    assert len(candidates) == n_survivors


def test_lower_miss_probability_prunes_less_and_shortens_bands():
    aggressive = MinHash(miss_probability=0.05)
    conservative = MinHash(miss_probability=1e-8)
    assert all(
        a > b
        for a, b in zip(aggressive.min_matches, conservative.min_matches, strict=True)
    )
    assert aggressive.band_length > conservative.band_length
