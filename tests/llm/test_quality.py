import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stormledger.llm import quality, queries
from stormledger.llm.text_statistics import text_statistics
from stormledger.sources.scratch import materialize
from stormledger.sources.tables import read_named
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    build_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

# Synthetic corruptions used to generate low-quality text.
CORRUPTIONS = (
    lambda words: [word.upper() + "?!" for word in words],
    lambda words: words[:4] * (len(words) // 4),
    lambda words: [f"<li>{word}</li>" for word in words],
    lambda words: [str(len(word) * 7919) for word in words],
)


def is_high_quality(doc_id: int) -> bool:
    return doc_id % 10 < 7


def make_text(doc_id: int) -> str:
    words = generate_text(doc_id, 60 + doc_id % 200).split()
    return " ".join(
        words if is_high_quality(doc_id) else CORRUPTIONS[doc_id // 10 % 4](words)
    )


ROWS = [(doc_id, make_text(doc_id)) for doc_id in range(1500)]
TRUSTED_IDS = [doc_id for doc_id in range(0, 1000, 3) if is_high_quality(doc_id)]


def test_classifies_unseen_texts_without_negative_labels(frame):
    docs_df = with_conflicting_columns(
        frame(
            DOCUMENT_SCHEMA,
            [*ROWS, (5000, ROWS[1200][1]), *build_edge_case_documents()],
        )
    )
    trusted_df = frame("doc_id long", [*TRUSTED_IDS, *TRUSTED_IDS, None])
    rows = quality.score_quality(
        docs_df, trusted_df, learn_from=F.col("doc_id") < 1000
    ).collect()
    by_id = {row.doc_id: row for row in rows}
    assert len(rows) == docs_df.count() and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([by_id[n].kept == is_high_quality(n) for n in range(1000, 1500)]) > 0.99
    )
    assert by_id[5000].score == pytest.approx(by_id[1200].score)
    assert by_id[9001].score == pytest.approx(by_id[9002].score)


def test_estimates_prior_with_multiple_shards_and_bounded_sample(frame):
    features_df = materialize(
        quality.extract_text_features(frame(DOCUMENT_SCHEMA, ROWS))
    )
    trusted_df = features_df.where(F.col("doc_id").isin(TRUSTED_IDS))
    config = quality.TrainingConfig(max_trusted=200, shard_rows=300)
    model = quality.fit_quality_model(trusted_df, features_df, config)
    assert model.prior == pytest.approx(0.7, abs=0.05)
    scored_rows = model.with_scores(features_df).collect()
    assert (
        np.mean(
            [(row.score >= 0.5) == is_high_quality(row.doc_id) for row in scored_rows]
        )
        > 0.99
    )


@pytest.mark.parametrize("prior", [0.2, 0.99])
def test_non_negative_risk_gradients_match_finite_differences(prior):
    def compute_risk(margins):
        positive, unlabeled = np.split(1 / (1 + np.exp(-margins)), [2])
        return prior * (1 - positive).mean() + max(
            0, unlabeled.mean() - prior * positive.mean()
        )

    margins = np.array([2.0, 0.5, 1.0, -3.0, 0.2])
    numerical_gradients = [
        (compute_risk(margins + step) - compute_risk(margins - step)) / 2e-6
        for step in np.eye(5) * 1e-6
    ]
    gradients = quality.non_negative_slopes(prior, margins[:2], margins[2:])
    assert np.concatenate(gradients) == pytest.approx(numerical_gradients, abs=1e-8)


def test_text_statistics_are_independent_of_batching():
    texts = ["", "a a", "a", "a b a b a b", "x\nx\ny", " ", generate_text(1, 300), "a"]
    unbatched_stats = np.vstack([text_statistics(pa.array([text])) for text in texts])
    assert np.array_equal(text_statistics(pa.array(texts)), unbatched_stats)
    adjacent_repeats, word_repeats, bigram_repeats, four_gram_repeats, _ = (
        unbatched_stats[3, -7:-2] ** 2
    )
    assert (
        adjacent_repeats,
        word_repeats,
        bigram_repeats,
        four_gram_repeats,
    ) == pytest.approx((0, 4 / 6, 3 / 6, 1 / 6))


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_keeps_all_documents_when_trusted_set_is_empty(frame, rows):
    scored_df = quality.score_quality(
        frame(DOCUMENT_SCHEMA, rows), frame("doc_id long", [])
    )
    assert [(row.score, row.kept) for row in scored_df.collect()] == [
        (0.5, True)
    ] * len(rows)


def test_held_out_recall_per_class_on_sample_tables(spark, sample_dir):
    held_out_df = queries.quality_scores(spark, sample_dir).where("held_out")
    labeled_df = held_out_df.join(read_named(spark, sample_dir, "labels"), "doc_id")
    recalls = (
        labeled_df.groupBy("quality")
        .agg(F.expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert len(recalls) == 2 and min(recall for _, recall in recalls) > 0.95
