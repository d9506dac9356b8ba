"""Language identification by word frequencies, backing off to character n-grams.

Implements the HeLI method (Jauhiainen et al., 2016). A word in any language's vocabulary is scored
by its log frequency in each language. An out-of-vocabulary (OOV) word gets the mean score of its
known n-grams, at the longest length that has a match. A text's score is the sum over its words.

Frequencies are counted over all training texts and stored in a table without pruning. The most
frequent words are broadcast to every task. Each block of texts looks up its remaining distinct
words in bulk, and only OOV words are joined to the n-grams. The texts are bucketed by block, so the
lookup shuffles the matching entries rather than the texts' words.
"""

import math
from collections.abc import Callable, Iterator
from functools import cache, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from stormledger.llm.documents import doc_id, text_or_empty
from stormledger.llm.tasks import (
    Batches,
    ColumnArrays,
    as_lists,
    get_bytes_and_offsets,
    map_batches,
    map_texts,
    find_group_bounds,
    splitmix64,
    slice_text_batches,
)
from stormledger.llm.words import Words, hash_words
from stormledger.operators.joins import N_ROWS, join_lookup, join_salted
from stormledger.settings import get_shuffle_partitions
from stormledger.sources.bucketed import materialize_bucketed
from stormledger.sources.scratch import Measured, materialize, stage

UNDETERMINED = "und"

# Sentinel `length` for whole-word entries; n-gram entries have lengths of 1 or more.
_WORD_ENTRY_LENGTH = 0

# A word is a letter followed by any number of letters and combining marks.
_WORD_SEPARATOR_PATTERN = r"^\PL+|[^\pL\pM]\PL*"

# Target size of a block of consecutive texts, measured by their score sums and unscored words.
_BLOCK_BYTES = 2 << 20

# Approximate maximum number of words per table shard, including the words being looked up.
_SHARD_WORDS = 500_000

# `lang_id` is an index into the sorted list of languages.
_ENTRY_COLUMNS = ("lang_id", "key", "value")


class _Vocabulary:
    """Per-language log frequencies for either the most frequent words or one block's words."""

    def __init__(self, entries: pd.DataFrame, lang_ids: range, unseen: float):
        codes, keys = pd.factorize(entries["key"].to_numpy())
        self._keys = pd.Index(keys)
        values = entries["value"].to_numpy()
        lang_rows = entries.groupby("lang_id").indices
        self._known = [
            (codes[lang_rows.get(x, [])], values[lang_rows.get(x, [])])
            for x in lang_ids
        ]
        self._unseen = unseen

    def score(
        self, tokens: Words, words: Words
    ) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Return each text's word count, per-language score sums and words not in this vocabulary."""
        key_indices = self._keys.get_indexer(
            _keys(words.distinct, _WORD_ENTRY_LENGTH)[0]
        )

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return tokens.per_text(
                words.per_text(word_values[words.codes])[tokens.codes]
            )

        sums = np.empty((tokens.n_texts, len(self._known)))
        for lang_id, (known_indices, values) in enumerate(self._known):
            # Words missing from this vocabulary have index -1, which selects the appended zero.
            key_scores = np.append(np.full(len(self._keys), self._unseen), 0)
            key_scores[known_indices] = values
            sums[:, lang_id] = sum_per_text(key_scores[key_indices])
        n_words = sum_per_text(np.ones(len(key_indices))).astype(np.int64)
        return n_words, sums, _select_word_occurrences(tokens, words, key_indices < 0)


def train_language_profiles(
    docs: DataFrame, max_gram: int = 4, max_entries: int = 1_000_000
) -> DataFrame:
    """Count all words and n-grams in the texts with a non-null `lang`.

    Returns `lang`, `length` (0 for words), `key` (a hash), `count`, `total` (per language and
    length) and `in_head`, which flags up to `max_entries` entries of the most frequent words for
    broadcast. A word's flag is the same in all its languages and does not affect scores. Duplicate
    rows are each counted.
    """

    def count_entries(batches: Batches) -> Iterator[ColumnArrays]:
        for rows in slice_text_batches(batches):
            for lang in rows["lang"].unique():
                yield from _count_words_and_ngrams(
                    lang, rows["text"].filter(pc.equal(rows["lang"], lang)), max_gram
                )

    labelled = docs.where("lang IS NOT NULL").select(
        F.col("lang").cast("string"), _valid_utf8_text()
    )
    profile_keys = ["lang", "length"]
    counts = materialize(
        map_batches(
            labelled, count_entries, "lang string, length int, key long, count long"
        )
        .groupBy(*profile_keys, "key")
        .agg(F.sum("count").alias("count"))
        .withColumn("overall", F.sum("count").over(Window.partitionBy("length", "key")))
    )
    # A corpus of N words has fewer than sqrt(2N) distinct counts, so this window is small.
    is_word = F.col("length") == _WORD_ENTRY_LENGTH
    histogram = (
        counts.where(is_word)
        .groupBy("length", "overall")
        .agg(F.count("*").alias(N_ROWS))
    )
    running_total = F.sum(N_ROWS).over(
        Window.partitionBy("length").orderBy(F.desc("overall"))
    )
    tail = histogram.withColumn("n_held", running_total).where(
        F.col("n_held") > max_entries
    )
    in_head = is_word & (
        F.col("overall") > (tail.agg(F.max("overall")).first()[0] or 0)
    )
    totals = stage(counts.groupBy(*profile_keys).agg(F.sum("count").alias("total")))
    entries = join_lookup(counts, totals, profile_keys, "inner")
    return entries.withColumn("in_head", in_head).drop("overall")


def identify_languages(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Predict each row's language from its text, returning `doc_id`, `lang_pred` and a 0-1 `score`.

    Texts that are null or have no letters get 'und' with score 0, as do all texts if `profiles` is
    empty. Ties (e.g. for an unknown script) resolve to the first language in code point order.
    Null and duplicate ids are passed through, and row order is preserved.
    """
    is_rare = (F.col("length") == _WORD_ENTRY_LENGTH) & ~F.col("in_head")
    by_profile = profiles.groupBy("lang", "length", "total")
    profile_stats = (
        by_profile.agg(F.count_if(is_rare).alias("n_rare")).toArrow().to_pandas()
    )
    if profile_stats.empty:
        defaults = F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        return docs.select(doc_id(), *defaults)
    languages = sorted(set(profile_stats["lang"]))
    # Smoothing: an unseen entry counts as half an occurrence in the language with the most data.
    max_totals = profile_stats.groupby("length")["total"].max()
    unseen = {
        int(length): math.log(0.5 / total) for length, total in max_totals.items()
    }
    lang_id = F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
    log_freq = F.log(F.col("count") / F.col("total"))
    log_freqs = profiles.withColumns({"lang_id": lang_id, "value": log_freq})

    build_vocab = partial(
        _Vocabulary, lang_ids=range(len(languages)), unseen=unseen[_WORD_ENTRY_LENGTH]
    )
    head_vocab = build_vocab(
        log_freqs.where("in_head").select(*_ENTRY_COLUMNS).toArrow().to_pandas()
    )
    n_rare = int(profile_stats["n_rare"].sum())
    rows, n_unscored = _materialize_partial_scores(
        _score_frequent_words(docs, head_vocab), by_block=n_rare > 0
    )
    if n_unscored and n_rare:
        min_shards = math.ceil((n_unscored + n_rare) / _SHARD_WORDS)
        n_shards = max(min_shards, get_shuffle_partitions(docs.sparkSession))
        rare_entries = _lookup_rare_words(rows, log_freqs.where(is_rare), n_shards)
        rows, n_unscored = _materialize_partial_scores(
            _add_rare_word_scores(rows, rare_entries, build_vocab)
        )
    unseen_ngram_scores = {
        length: score
        for length, score in unseen.items()
        if length != _WORD_ENTRY_LENGTH
    }
    if n_unscored and unseen_ngram_scores:
        rows = _add_oov_word_scores(rows, log_freqs, languages, unseen_ngram_scores)
    return rows.select("row", "doc_id", *_verdict(languages)).orderBy("row").drop("row")


def _materialize_partial_scores(
    rows: DataFrame, by_block: bool = False
) -> tuple[DataFrame, int]:
    """Materialize partially scored texts and count the unscored words (`rest`) in the same pass."""
    observation = Observation()
    observed = rows.observe(observation, F.sum(F.size("rest")).alias("n_words"))
    materialized = (
        materialize_bucketed(observed, "block") if by_block else materialize(observed)
    )
    return materialized, observation.get["n_words"] or 0


def _score_frequent_words(docs: DataFrame, head_vocab: _Vocabulary) -> DataFrame:
    """Broadcast `head_vocab` and score each text against it.

    Returns `doc_id`, `row`, `block`, `n_words`, per-language `sums` and the unscored words (`rest`).
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(head_vocab)

    def score_batches(batches: Batches) -> Iterator[ColumnArrays]:
        n_bytes = 0
        for rows in slice_text_batches(batches):
            n_words, sums, unscored = broadcast_vocab.value.score(
                *_tokenize(rows["text"])
            )
            block = np.full(len(rows), n_bytes // _BLOCK_BYTES)
            yield [rows["doc_id"], block, n_words, as_lists(sums), unscored]
            n_bytes += sums.nbytes + unscored.nbytes

    schema = (
        "doc_id long, block long, n_words long, sums array<double>, rest array<string>"
    )
    scored = map_batches(
        docs.select(doc_id(), _valid_utf8_text()), score_batches, schema
    )
    block = F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("block")
    return scored.withColumns({"row": F.monotonically_increasing_id(), "block": block})


def _lookup_rare_words(
    rows: DataFrame, rare_entries: DataFrame, n_shards: int
) -> DataFrame:
    """Look up unscored words in `rare_entries`, returning one row of lists per block and shard.

    Words are deduplicated within each block before the lookup to avoid hot keys.
    """

    def build_requests(batches: Batches) -> Iterator[ColumnArrays]:
        for batch in batches:
            for start, stop in find_group_bounds(batch["block"].to_numpy()):
                keys, _ = _keys(
                    batch["rest"][start:stop].flatten().unique(), _WORD_ENTRY_LENGTH
                )
                shard_ids = keys % n_shards
                shards, sizes = np.unique(shard_ids, return_counts=True)
                block = pa.repeat(batch["block"][start], len(shards))
                yield [
                    block,
                    shards,
                    _build_list_array(sizes, pa.array(keys[shard_ids.argsort()])),
                ]

    def lookup_in_shard(shard_requests: pa.Table, entries: pa.Table) -> pa.Table:
        keys = shard_requests["keys"].combine_chunks()
        blocks = shard_requests["block"].take(keys.value_parent_indices())
        lookup_keys = pa.table({"block": blocks, "key": keys.flatten()})
        matches = lookup_keys.join(entries, "key", join_type="inner", use_threads=False)
        # Rare words have few distinct values, so sorting makes them compress well.
        matches = matches.sort_by([("lang_id", "ascending"), ("value", "ascending")])
        return matches.group_by("block", use_threads=False).aggregate(
            [(x, "list") for x in _ENTRY_COLUMNS]
        )

    schema = "block long, shard long, keys array<long>"
    requests = map_batches(
        rows.select("block", "rest"), build_requests, schema
    ).groupBy("shard")
    table = rare_entries.select(
        *_ENTRY_COLUMNS, F.pmod("key", F.lit(n_shards)).alias("shard")
    ).groupBy("shard")
    schema = "block long, lang_id_list array<int>, key_list array<long>, value_list array<double>"
    return requests.cogroup(table).applyInArrow(lookup_in_shard, schema)


def _add_rare_word_scores(
    rows: DataFrame,
    rare_entries: DataFrame,
    build_vocab: Callable[[pd.DataFrame], _Vocabulary],
) -> DataFrame:
    """Add the scores of each block's matched words to `sums` and remove those words from `rest`."""
    passthrough_cols = ["block", "row", "doc_id", "n_words"]

    def score_block(texts: pa.Table, matches: pa.Table) -> pa.Table:
        entries = pa.table(
            {x: pc.list_flatten(matches[f"{x}_list"]) for x in _ENTRY_COLUMNS}
        ).to_pandas()
        tokens = Words.of_lists(texts["rest"].combine_chunks())
        # These tokens are already split, so each is one word.
        indices = np.arange(len(tokens.distinct))
        words = Words(tokens.distinct, indices, indices, len(indices))
        _, sums, unscored = build_vocab(entries).score(tokens, words)
        sums += pc.list_flatten(texts["sums"]).to_numpy().reshape(sums.shape)
        return pa.table(
            {
                **{x: texts[x] for x in passthrough_cols},
                "sums": as_lists(sums),
                "rest": unscored,
            }
        )

    schema = rows.select(*passthrough_cols, "sums", "rest").schema
    return (
        rows.groupBy("block")
        .cogroup(rare_entries.groupBy("block"))
        .applyInArrow(score_block, schema)
    )


def _add_oov_word_scores(
    rows: DataFrame,
    log_freqs: DataFrame,
    languages: list[str],
    unseen: dict[int, float],
) -> DataFrame:
    """Add the n-gram scores of each text's out-of-vocabulary words (`rest`) to its `sums`."""
    score_cols = _score_column_names(languages)

    @cache
    def get_ngrams(length: int) -> Measured:
        def build_score_col(lang: str, name: str) -> Column:
            log_freq = F.max(F.when(F.col("lang") == lang, F.col("value")))
            return F.nvl(log_freq, F.lit(unseen[length])).alias(name)

        by_key = log_freqs.where(F.col("length") == length).groupBy("key")
        return stage(by_key.agg(*map(build_score_col, languages, score_cols)))

    oov_words = rows.select("block", "row", F.posexplode("rest").alias("place", "text"))
    scored = _score_occurrences(
        oov_words, get_ngrams, sorted(unseen, reverse=True), score_cols
    )
    oov_sums = (
        reduce(
            DataFrame.unionByName, (part.select("row", *score_cols) for part in scored)
        )
        .groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in score_cols))
    )
    sums = F.array(
        *(
            F.col("sums")[i] + F.nvl(F.col(x), F.lit(0.0))
            for i, x in enumerate(score_cols)
        )
    )
    has_oov = F.size("rest") > 0
    updated = rows.where(has_oov).join(oov_sums, "row", "left").withColumn("sums", sums)
    return rows.where(~has_oov).unionByName(updated.drop(*score_cols))


def _score_occurrences(
    rest: DataFrame,
    get_ngrams: Callable[[int], Measured],
    lengths: list[int],
    score_cols: list[str],
) -> Iterator[DataFrame]:
    """Yield DataFrames of `row` and scores, covering every word in `rest` with a known n-gram.

    If the longest n-grams can be broadcast, nearly all words are scored without a shuffle. The
    others are deduplicated, scored and shuffle-joined back, since their number grows with the corpus.
    """
    longest_ngrams = get_ngrams(lengths[0])
    if longest_ngrams.fits_broadcast():
        with_keys = materialize_bucketed(_with_ngram_keys(rest, lengths[0]), "block")
        scored = materialize(
            _average_ngram_scores(with_keys, longest_ngrams, score_cols, "left")
        )
        yield scored.dropna()
        unmatched = stage(scored.where(F.isnull(score_cols[0])).select("row", "place"))
        lengths = lengths[1:]
        if not (unmatched.n_rows and lengths):
            return
        rest = materialize(rest.join(unmatched.frame, ["row", "place"], "semi"))
    rest = rest.withColumn("word", F.xxhash64("text"))
    word_counts = materialize(
        rest.groupBy("word", "text").agg(F.count("*").alias(N_ROWS))
    )
    scores = _score_words(word_counts.drop(N_ROWS), get_ngrams, lengths, score_cols)
    yield join_salted(
        rest.select("row", "word"), scores, ["word"], word_counts, "inner"
    )


def _score_words(
    words: DataFrame,
    get_ngrams: Callable[[int], Measured],
    lengths: list[int],
    score_cols: list[str],
) -> DataFrame:
    """Score each `word` in every language using its longest known n-grams."""
    results = []
    for length in lengths:
        with_keys = _with_ngram_keys(words, length)
        results.append(
            materialize(
                _average_ngram_scores(
                    with_keys, get_ngrams(length), score_cols, "inner"
                )
            )
        )
        unmatched = stage(words.join(results[-1], "word", "anti"))
        if not unmatched.n_rows:
            break
        words = unmatched.frame
    return reduce(DataFrame.unionByName, results)


def _with_ngram_keys(words: DataFrame, length: int) -> DataFrame:
    """Replace each word's `text` with the `keys` of its n-grams."""

    def hash_ngrams(word_batch: pa.StringArray) -> ColumnArrays:
        keys, word_indices = _keys(word_batch, length)
        return [
            _build_list_array(
                np.bincount(word_indices, minlength=len(word_batch)), pa.array(keys)
            )
        ]

    return map_texts(words, hash_ngrams, "keys array<long>")


def _average_ngram_scores(
    words: DataFrame, table: Measured, score_cols: list[str], how: str
) -> DataFrame:
    """Replace each word's `keys` with the per-language mean score of those found in `table`."""
    group_cols = words.drop("keys").columns
    keys = words.select(*group_cols, F.explode_outer("keys").alias("key"))
    joined = join_lookup(keys, table, ["key"], how)
    return joined.groupBy(*group_cols).agg(
        *(F.avg(name).alias(name) for name in score_cols)
    )


def _score_column_names(languages: list[str]) -> list[str]:
    return [f"score_{index}" for index in range(len(languages))]


def _verdict(languages: list[str]) -> tuple[Column, Column]:
    """Build the predicted language and confidence columns from `sums` and `n_words`."""
    has_words = F.col("n_words") > 0
    max_score = F.array_max("sums")
    prediction = F.element_at(
        F.lit(languages), F.array_position("sums", max_score).cast("int")
    )
    # Words in a text are far from independent, so use sqrt(n_words) as the softmax temperature.
    normalizer = F.aggregate(
        "sums",
        F.lit(0.0),
        lambda acc, x: acc + F.exp((x - max_score) / F.sqrt("n_words")),
    )
    return (
        F.when(has_words, prediction).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(has_words, 1 / normalizer).otherwise(0.0).alias("score"),
    )


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty()).alias("text")


def _tokenize(texts: pa.StringArray) -> tuple[Words, Words]:
    """Split texts into space-separated tokens, and each distinct token into lowercase words."""
    tokens = Words.split(texts)
    parts = pc.split_pattern_regex(
        pc.utf8_lower(tokens.distinct), _WORD_SEPARATOR_PATTERN
    )
    return tokens, Words.of_lists(parts)


def _select_word_occurrences(
    tokens: Words, words: Words, word_mask: np.ndarray
) -> pa.ListArray:
    """Return each text's occurrences of the distinct words selected by `word_mask`."""
    is_selected = word_mask[words.codes]
    sizes = words.per_text(is_selected)
    by_token = _build_list_array(sizes, words.distinct.take(words.codes[is_selected]))
    n_selected = sizes[tokens.codes]
    return _build_list_array(
        tokens.per_text(n_selected),
        by_token.take(tokens.codes[n_selected > 0]).flatten(),
    )


def _build_list_array(sizes: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, sizes.cumsum()).astype(np.int32), values
    )


def _count_words_and_ngrams(
    lang: pa.Scalar, texts: pa.StringArray, max_gram: int
) -> Iterator[ColumnArrays]:
    tokens, words = _tokenize(texts)
    word_counts = np.bincount(words.codes, np.bincount(tokens.codes)[words.owners])
    for length in range(max_gram + 1):
        keys, word_indices = _keys(words.distinct, length)
        codes, distinct = pd.factorize(keys)
        counts = np.bincount(codes, word_counts[word_indices]).astype(np.int64)
        yield [
            pa.repeat(lang, len(distinct)),
            np.full(len(distinct), length),
            distinct,
            counts,
        ]


def _keys(words: pa.StringArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the words or their n-grams, and the source word index of each hash.

    Words are padded with a space on each side for n-grams longer than one character.
    """
    if length == _WORD_ENTRY_LENGTH:
        return hash_words(words).view(np.int64), np.arange(len(words))
    padding = " " if length > 1 else ""
    padded = pc.binary_join_element_wise(padding, words, padding, "")
    code_points = np.frombuffer(
        get_bytes_and_offsets(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    word_indices = np.arange(len(words)).repeat(pc.utf8_length(padded).to_numpy())
    end_word_indices = word_indices[length - 1 :]
    starts = np.flatnonzero(word_indices[: len(end_word_indices)] == end_word_indices)
    keys = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        keys = splitmix64(keys + code_points[starts + offset])
    return keys.view(np.int64), word_indices[starts]
