import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stormledger.llm.mixing import (
    MixConfig,
    letter_share,
    mix_sources,
    plan_mix,
    word_count,
)
from stormledger.settings import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from tests.llm.corpus import (
    to_multiset,
    build_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
RECIPE = MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)


def test_default_size_and_quality_match_reference_across_character_classes(frame):
    characters = [*map(chr, range(0x180)), *"    　﻿٣，😀"]
    texts = [f"{c}a{c}{c}b{c}" for c in characters] + [
        text for _, text in build_edge_case_documents()
    ]

    def compute_expected_metrics(text: str | None) -> tuple[int, float]:
        data = (text or "").encode()
        letters = re.sub(rb"[!-@\[-`{-~]", b"", data)
        return len(data.split()), (len(letters) + 1) / (len(data) + 1)

    actual = frame("text string", texts).select(word_count(), letter_share()).collect()
    assert actual == list(map(compute_expected_metrics, texts))


@pytest.mark.parametrize("measure", [word_count, letter_share])
def test_default_size_and_quality_avoid_slow_character_ranges(frame, measure):
    (expression,) = frame(DOCUMENT_SCHEMA, []).select(measure()).columns
    assert not re.search(r"[^\\\s]-\S", expression)


def test_targets_are_capped_and_excess_is_redistributed(frame):
    sizes = {"Z": 100, "a": 250, "é": 400, "￿": 0, "😀": 950, None: 300}
    docs_df = frame(
        DOCUMENT_SCHEMA,
        [(n, "w " * sizes[source], source) for n, source in enumerate(sizes)],
    )
    # Of the 3,000-word budget, "Z" is capped at 200, then "a" at 500; the rest is split 1:2:1.
    expected_targets = {"Z": 200, "a": 500, "é": 575, "￿": 0, "😀": 1150, None: 575}
    assert {
        row.source: row.target for row in plan_mix(docs_df, RECIPE).collect()
    } == expected_targets


def test_plan_takes_full_epochs_then_prefix_in_sampling_key_order(frame, set_conf):
    rows = [(n, generate_text(n, 1 + n % 30), "abcd"[n % 7 % 4]) for n in range(600)]
    rows += [(doc_id, text, None) for doc_id, text in build_edge_case_documents()]
    docs_df = with_conflicting_columns(frame(DOCUMENT_SCHEMA, rows))
    quality = F.expr("nvl(doc_id & 3, 0) + 1")
    config = MixConfig({"a": 1, "b": 3, "c": 50, None: 30}, budget=0.75, max_epochs=2)
    baseline_rows = plan_mix(docs_df, config, quality=quality).collect()

    by_source = defaultdict(list)
    for row in baseline_rows:
        sampling_key = -math.log((row.draw % 2**64 // 2**11 + 1) / 2**53) / (
            (row.doc_id or 0) % 4 + 1
        )
        by_source[row.source].append((sampling_key, -row.copies, row))
    for keyed_rows in by_source.values():
        sorted_rows = [
            row for *_, row in sorted(keyed_rows, key=lambda entry: entry[:2])
        ]
        epochs, remaining = divmod(
            sorted_rows[0].target, sum(row.size for row in sorted_rows)
        )
        for row in sorted_rows:
            assert row.taken == row.size * (epochs + (row.size / 2 <= remaining))
            remaining -= row.size
    copies = {
        source: {row.copies for *_, row in by_source[source]} for source in "abcd"
    }
    assert copies == {"a": {0, 1}, "b": {1, 2}, "c": {2}, "d": {0}}

    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_conf(MAX_BROADCAST_BYTES.key, 0)
    set_conf(MAX_GROUP_ROWS.key, 50)
    assert to_multiset(
        plan_mix(docs_df.repartition(5), config, quality=quality)
    ) == to_multiset(baseline_rows)


def test_documents_are_sampled_by_quality_weight(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'s' AS source"
    )
    quality = F.expr("array(1, 4, double('nan'))[doc_id % 3]")
    sampled_df = plan_mix(docs_df, MixConfig([1], budget=0.2), quality=quality).where(
        "copies = 1"
    )
    sample_rates = {
        n: k / 10_000
        for n, k in Counter(row.doc_id % 3 for row in sampled_df.collect()).items()
    }
    assert sum(sample_rates.values()) == pytest.approx(0.6) and 2 not in sample_rates
    assert math.log(1 - sample_rates[1]) / math.log(
        1 - sample_rates[0]
    ) == pytest.approx(4, rel=0.1)


def test_mix_row_counts_match_plan(frame):
    rows = [(doc_id, text, "a") for doc_id, text in build_edge_case_documents()]
    rows += [(1, "the same row", "b")] * 1500 + [
        (n, generate_text(n, 9), None) for n in range(2, 50)
    ]
    docs_df = with_conflicting_columns(frame(DOCUMENT_SCHEMA, rows))
    planned_counts = Counter()
    for row in plan_mix(docs_df, RECIPE).collect():
        planned_counts[row.doc_id, row.source] += row.copies
    mixed_df = mix_sources(docs_df, RECIPE)
    assert (
        mixed_df.columns == docs_df.columns
        and to_multiset(mixed_df).keys() <= to_multiset(docs_df).keys()
    )
    assert (
        to_multiset(mixed_df.select("doc_id", "source")) == planned_counts
        and planned_counts[1, "b"] == 3000
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_corpus_without_words(frame, rows):
    plan_df = plan_mix(frame(DOCUMENT_SCHEMA, rows), RECIPE).select(
        "size", "target", "taken"
    )
    assert plan_df.collect() == [(0, 0, 0)] * len(rows)
