import math
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from stormledger.llm import language_id, queries
from stormledger.llm.language_id import identify_languages, train_language_profiles
from stormledger.settings import MAX_BROADCAST_BYTES
from stormledger.sources.scratch import materialize
from stormledger.sources.tables import read_named
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    build_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.work import measured_work

LABELLED_SCHEMA = "doc_id long, text string, lang string"
ALPHABETS = {"aa": "aeioklmnp", "bb": "aeiouklrstß", "cc": "абвгдеи"}
TRAINING_ROWS = [
    (n, generate_text((lang, n), 80, ALPHABETS[lang]), lang)
    for lang in ALPHABETS
    for n in range(20)
]


def features(text: str | None, length: int) -> list[str]:
    words = regex.findall(r"\p{L}[\p{L}\p{M}]*", (text or "").lower())
    padded = [f" {word} " if length > 1 else word for word in words]
    ngrams = [
        word[i : i + length] for word in padded for i in range(len(word) - length + 1)
    ]
    return ngrams if length else words


def brute_force(texts):
    counts = {
        length: {lang: Counter() for lang in ALPHABETS} for length in (0, 4, 3, 2, 1)
    }
    for _, text, lang in TRAINING_ROWS:
        for length, by_lang in counts.items():
            by_lang[lang].update(features(text, length))
    totals = {
        n: {lang: c.total() for lang, c in by_lang.items()}
        for n, by_lang in counts.items()
    }

    def score_word(word: str, lang: str) -> float:
        for n, by_lang in counts.items():
            known_features = [
                key
                for key in features(word, n)
                if any(key in c for c in by_lang.values())
            ]
            probs = [by_lang[lang][key] / totals[n][lang] for key in known_features]
            if probs:
                unseen_prob = 0.5 / max(totals[n].values())
                return sum(math.log(prob or unseen_prob) for prob in probs) / len(
                    known_features
                )
        return 0

    for words in (features(text, 0) for text in texts):
        scores = {
            lang: sum(score_word(word, lang) for word in words) for lang in ALPHABETS
        }
        best_lang = max(scores, key=scores.get)
        normalizer = sum(
            math.exp((s - scores[best_lang]) / math.sqrt(len(words) or 1))
            for s in scores.values()
        )
        yield (
            (best_lang, pytest.approx(1 / normalizer, rel=1e-4))
            if words
            else ("und", 0)
        )


def test_predictions_match_brute_force(frame):
    unseen_texts = [
        generate_text((lang, "new", n), n, ALPHABETS[lang])
        for lang in ALPHABETS
        for n in (1, 2, 9)
    ]
    rows = [
        *enumerate([*unseen_texts, "12 + 3 ́", "漢字", "KLM-БВГ,ost"]),
        *build_edge_case_documents(),
    ]
    train_df = frame(
        LABELLED_SCHEMA,
        [*TRAINING_ROWS, (None, None, "aa"), (1, "never learned", None)],
    )
    profiles = train_language_profiles(with_conflicting_columns(train_df))
    result = identify_languages(
        with_conflicting_columns(frame(DOCUMENT_SCHEMA, rows)), profiles
    ).collect()
    assert [row.doc_id for row in result] == [doc_id for doc_id, _ in rows]
    assert [row[1:] for row in result] == list(brute_force(text for _, text in rows))


@pytest.mark.parametrize(("max_entries", "max_bytes"), [(900, 2**26), (0, 0)])
def test_scores_do_not_depend_on_broadcast_limits(
    frame, set_conf, max_entries, max_bytes
):
    set_conf(MAX_BROADCAST_BYTES.key, max_bytes)
    train_words = [word for _, text, _ in TRAINING_ROWS[::7] for word in text.split()]
    unseen_texts = [
        generate_text((lang, "new", n), n, ALPHABETS[lang])
        for lang in ALPHABETS
        for n in (1, 2, 9)
    ]
    texts = [
        *train_words,
        *unseen_texts,
        *(f"{word}-{word} {word}" for word in train_words[:20]),
        "漢字",
        None,
    ]
    profiles = train_language_profiles(
        frame(LABELLED_SCHEMA, TRAINING_ROWS), max_entries=max_entries
    )
    result = identify_languages(
        frame(DOCUMENT_SCHEMA, [(None, text) for text in texts]), profiles
    ).collect()
    assert [row[1:] for row in result] == list(brute_force(texts))


def test_long_tail_words_are_not_shuffled_per_occurrence(spark, frame, set_conf):
    set_conf(MAX_BROADCAST_BYTES.key, 0)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    texts = [text for _, text, _ in TRAINING_ROWS]
    n_copies = 30
    profiles = materialize(
        train_language_profiles(frame(LABELLED_SCHEMA, TRAINING_ROWS), max_entries=0)
    )
    with measured_work(spark) as metrics:
        result = identify_languages(
            frame(DOCUMENT_SCHEMA, enumerate(texts * n_copies)), profiles
        ).collect()
    assert [row[1:] for row in result] == list(brute_force(texts)) * n_copies
    n_words = n_copies * sum(len(features(text, 0)) for text in texts)
    assert metrics.rows_shuffled < n_words / 10


def test_rare_word_lookup_does_not_shuffle_documents(spark, frame):
    texts = [" ".join(text.split()[:3]) for _, text, _ in TRAINING_ROWS] + [None, ""]
    n_copies = 300
    profiles = materialize(
        train_language_profiles(frame(LABELLED_SCHEMA, TRAINING_ROWS), max_entries=0)
    )
    docs = frame(DOCUMENT_SCHEMA, [(None, text) for text in texts * n_copies])
    with measured_work(spark) as metrics:
        result = identify_languages(docs, profiles).collect()
    assert [row[1:] for row in result] == list(brute_force(texts)) * n_copies
    # Each prediction is shuffled once to restore the row order.
    assert metrics.rows_shuffled < 1.5 * len(result)


def test_out_of_vocabulary_words_are_scored_map_side(spark, frame):
    train_words = [
        word
        for word in features(TRAINING_ROWS[0][1] + TRAINING_ROWS[25][1], 0)
        if len(word) > 3
    ]
    texts = [
        " ".join(a + infix + b for b in train_words for infix in "aeio")
        for a in train_words
    ]
    edge_cases = [(7, "xq xq 漢字"), (7, "aq aq"), (None, texts[0]), (8, None), (9, "")]
    rows = [*enumerate(texts), *edge_cases, *edge_cases]
    profiles = materialize(
        train_language_profiles(frame(LABELLED_SCHEMA, TRAINING_ROWS))
    )
    with measured_work(spark) as metrics:
        result = identify_languages(frame(DOCUMENT_SCHEMA, rows), profiles).collect()
    assert [row.doc_id for row in result] == [doc_id for doc_id, _ in rows]
    assert [row[1:] for row in result] == list(brute_force(text for _, text in rows))
    n_words = sum(len(text.split()) for text in texts)
    assert metrics.rows_shuffled < profiles.count() + n_words / 10


@pytest.mark.parametrize("block_bytes", [1, 2**21])
def test_scores_do_not_depend_on_block_or_shard_size(
    frame, set_conf, monkeypatch, block_bytes
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    monkeypatch.setattr(language_id, "_BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(language_id, "_SHARD_WORDS", 50)
    train_words = [word for _, text, _ in TRAINING_ROWS[::9] for word in text.split()]
    rows = [*[(None, "12")] * 60, *enumerate(train_words), *build_edge_case_documents()]
    profiles = train_language_profiles(
        frame(LABELLED_SCHEMA, TRAINING_ROWS), max_entries=900
    )
    result = identify_languages(
        frame(DOCUMENT_SCHEMA, rows).coalesce(2), profiles
    ).collect()
    assert [row.doc_id for row in result] == [doc_id for doc_id, _ in rows]
    assert [row[1:] for row in result] == list(brute_force(text for _, text in rows))


@pytest.mark.parametrize("texts", [[], [None], ["two", "neither", "one"]])
def test_word_only_model_gives_out_of_vocabulary_words_zero_weight(frame, texts):
    train_df = frame(LABELLED_SCHEMA, [(1, "one", "aa"), (2, "two", "bb")])
    profiles = train_language_profiles(train_df, max_gram=0, max_entries=0)
    result = identify_languages(
        frame(DOCUMENT_SCHEMA, enumerate(texts)), profiles
    ).collect()
    confidence = pytest.approx(2 / 3)
    expected = {
        None: ("und", 0),
        "one": ("aa", confidence),
        "two": ("bb", confidence),
        "neither": ("aa", 0.5),
    }
    assert [row[1:] for row in result] == [expected[text] for text in texts]


def test_small_model_respects_max_entries_and_backs_off_to_ngrams(frame):
    profiles = train_language_profiles(
        frame(LABELLED_SCHEMA, TRAINING_ROWS), max_entries=900
    )
    assert 300 < profiles.where("in_head").count() <= 900
    rows = [
        (n, generate_text(("new", n), 40, alphabet))
        for n, alphabet in enumerate(ALPHABETS.values())
    ]
    result = identify_languages(frame(DOCUMENT_SCHEMA, rows), profiles).collect()
    assert [row.lang_pred for row in result] == list(ALPHABETS)


@pytest.mark.parametrize("rows", [[], [(1, "some words")]])
def test_predicts_undetermined_without_training_data(frame, rows):
    result = identify_languages(
        frame(DOCUMENT_SCHEMA, rows),
        train_language_profiles(frame(LABELLED_SCHEMA, [])),
    )
    assert result.collect() == [(1, "und", 0)] * len(rows)


def test_held_out_accuracy_on_sample_tables(spark, sample_dir):
    held_out = queries.languages(spark, sample_dir).where("held_out")
    eval_df = held_out.join(read_named(spark, sample_dir, "documents"), "doc_id")
    assert eval_df.agg(F.expr("avg(int(lang_pred = lang))")).first()[0] > 0.97
