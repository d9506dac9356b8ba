import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from stormledger.llm import exact_dedup
from stormledger.llm.exact_dedup import (
    Snapshot,
    find_exact_duplicates,
    find_batch_duplicates,
)
from stormledger.llm.fuse_filter import FuseFilter
from stormledger.settings import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from stormledger.sources.scratch import measure
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    to_multiset,
    build_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

ROWS = [
    *((doc_id, generate_text(doc_id % 3 and doc_id % 41, 10)) for doc_id in range(100)),
    *((doc_id, generate_text(doc_id, 10)) for doc_id in range(100, 130)),
    *enumerate(["same", "Same", "same ", "é", "é"], 200),
    (-5, generate_text("long", 60_000)),
    *build_edge_case_documents(),
]


def brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = hashlib.sha256(text.encode()).digest()
        yield from (
            (doc_id, digest, keep_id, doc_id == keep_id, len(ids)) for doc_id in ids
        )


def test_exact_duplicates_match_group_by_text(frame):
    result = find_exact_duplicates(
        with_conflicting_columns(frame(DOCUMENT_SCHEMA, ROWS)), n_batches=3
    )
    assert to_multiset(result) == to_multiset(brute_force(ROWS))


def test_resolves_key_collisions_by_content_without_broadcast(frame, set_conf):
    set_conf(MAX_BROADCAST_BYTES.key, 0)
    set_conf(MAX_GROUP_ROWS.key, 10)
    result = find_exact_duplicates(
        frame(DOCUMENT_SCHEMA, ROWS), key=lambda text: F.length(text) % 3
    )
    assert to_multiset(result) == to_multiset(brute_force(ROWS))


def test_empty_input_returns_no_rows(frame):
    assert find_exact_duplicates(frame(DOCUMENT_SCHEMA, [])).collect() == []


def test_snapshot_takes_precedence_over_new_batch_and_is_immutable(
    spark, frame, tmp_path
):
    path = str(tmp_path / "snapshot")
    Snapshot.write(frame(DOCUMENT_SCHEMA, [(1, "old"), (2, "other")]), path)
    batch_df = frame(DOCUMENT_SCHEMA, [(7, "old"), (8, "new"), (9, "new"), (1, "old")])
    result = find_batch_duplicates(batch_df, [Snapshot(spark, path)]).drop("digest")
    assert sorted(result.collect()) == [
        (1, 1, True, False),
        (7, 1, True, False),
        (8, 9, False, False),
        (9, 9, False, True),
    ]
    with pytest.raises(AnalysisException):
        Snapshot.write(batch_df, path)


def test_snapshot_filters_have_no_false_negatives_and_few_false_positives(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "KEYS_PER_TASK", 1000)
    docs = spark.range(30_000).selectExpr("id AS doc_id", "string(id) AS text")
    snapshot = Snapshot.write(docs.where("doc_id < 2000"), str(tmp_path / "snapshot"))
    keys = docs.selectExpr("doc_id", "xxhash64(binary(text)) AS key")
    candidate_ids = [
        row.doc_id for row in snapshot.screen(measure(keys)).join(keys, "key").collect()
    ]
    assert (
        sorted(candidate_ids)[:2000] == list(range(2000))
        and len(candidate_ids) < 2000 + 28_000 / 150
    )


@pytest.mark.parametrize("n_keys", [0, 1, 2, 3, 11, 100, 5000, 300_000])
def test_fuse_filter_meets_accuracy_and_size_bounds(n_keys):
    keys = np.random.default_rng(n_keys).integers(-(2**63), 2**63, n_keys + 100_000)
    members = keys[:n_keys]
    non_members = keys[n_keys:]
    fuse_filter = FuseFilter.build(np.tile(members, 2))
    assert fuse_filter.contains(members).all()
    assert fuse_filter.contains(non_members).mean() == pytest.approx(1 / 256, rel=0.25)
    assert len(fuse_filter.cells) <= 1.2 * n_keys + 1000
