import os

import pyarrow as pa
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stormledger.llm import tokenization
from stormledger.llm.token_counts import TokenCountCache, count_tokens
from stormledger.llm.tokenization import Tokenizer
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    to_multiset,
    build_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.work import measured_work

FRAGMENTS = [*" \n\t\r\x1c\x85    　àé漢😀1.,'", " ", " ", "'s", "the", "<|endoftext|>"]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_library_token_ids(tokenizer, library_ids, texts):
    assert tokenizer.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == [
        library_ids(text) for text in texts
    ]


def test_encoding_is_correct_after_memo_cache_reset(
    tokenizer, library_ids, monkeypatch
):
    monkeypatch.setattr(tokenization, "_MEMO_BYTES", 2000)
    for text in (generate_text(seed, 100) for seed in range(10)):
        assert tokenizer.encode(pa.array([text])).to_pylist() == [library_ids(text)]


def test_other_tokenizer_types_encode_whole_texts(spark):
    texts = ["", "Mixed  Case\nand more", generate_text(1, 50)]
    hf_tokenizer = tokenizers.Tokenizer.from_file(
        get_tokenizer_path("word_bpe_49k.json")
    )
    sp_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )
    expected = {
        "word_bpe_49k.json": [
            hf_tokenizer.encode(t, add_special_tokens=False).ids for t in texts
        ],
        "piece_bpe_32k.model": sp_tokenizer.encode(texts),
    }
    for name, token_ids in expected.items():
        assert (
            Tokenizer.load(spark, get_tokenizer_path(name))
            .encode(pa.array(texts))
            .to_pylist()
            == token_ids
        )


def test_only_distinct_cache_misses_are_encoded(
    spark, frame, tokenizer, library_ids, tmp_path
):
    cache = TokenCountCache(spark, str(tmp_path / "cache"))
    first_batch = [
        *((n, generate_text(n % 5, 20)) for n in range(20)),
        *build_edge_case_documents(),
    ]
    second_batch = [*first_batch, (30, "new <|endoftext|>"), (31, "new <|endoftext|>")]
    cached_texts = set()
    for rows in (first_batch, second_batch, second_batch):
        counts_df = count_tokens(
            with_conflicting_columns(frame(DOCUMENT_SCHEMA, rows)), tokenizer, cache
        )
        texts = [(doc_id, text or "") for doc_id, text in rows]
        assert to_multiset(counts_df.drop("digest")) == to_multiset(
            (i, len(text.encode()), len(library_ids(text)), text in cached_texts)
            for i, text in texts
        )
        cached_texts |= {text for _, text in texts}
        assert cache.entries(tokenizer).count() == len(cached_texts)


def test_cache_is_keyed_by_tokenizer_and_normalized_text(
    spark, frame, tokenizer, tmp_path
):
    cache = TokenCountCache(spark, str(tmp_path / "cache"))
    # Seed the cache with a duplicated fake entry, so this count can only come from a cache hit.
    fake_entries_df = spark.range(2).selectExpr(
        "unhex(sha2('word', 256)) AS digest", "777L AS n_tokens"
    )
    cache.append(tokenizer, fake_entries_df)
    docs_df = frame(DOCUMENT_SCHEMA, [(1, "WORD")])
    other_tokenizer = Tokenizer.load(spark, get_tokenizer_path("piece_bpe_32k.model"))
    for current_tokenizer, n_tokens in ((tokenizer, 777), (other_tokenizer, 1)):
        assert to_multiset(
            count_tokens(docs_df, current_tokenizer, cache, F.lower).select("n_tokens")
        ) == {(n_tokens,): 1}


def test_small_batch_scans_cache_once_without_shuffling_it(
    spark, frame, tokenizer, tmp_path, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    cache = TokenCountCache(spark, str(tmp_path / "cache"))
    # Fake cache entries: the text str(n) has a token count of n.
    entry_exprs = ["unhex(sha2(string(id), 256)) AS digest", "id AS n_tokens"]
    cache.append(tokenizer, spark.range(100_000).selectExpr(*entry_exprs))
    with measured_work(spark) as metrics:
        counts_df = count_tokens(
            frame(DOCUMENT_SCHEMA, [(1, "777"), (2, "word")]), tokenizer, cache
        )
        assert to_multiset(counts_df.select("n_tokens", "was_cached")) == {
            (777, True): 1,
            (1, False): 1,
        }
    assert metrics.rows_read < 101_000 and metrics.rows_shuffled < 100


def test_empty_input_returns_no_rows(spark, frame, tokenizer, tmp_path):
    cache = TokenCountCache(spark, str(tmp_path / "cache"))
    assert count_tokens(frame(DOCUMENT_SCHEMA, []), tokenizer, cache).collect() == []
