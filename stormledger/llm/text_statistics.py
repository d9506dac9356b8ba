"""Surface-level text features that apply to any language with space-delimited words."""

import itertools
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stormledger.llm.tasks import get_bytes_and_offsets, splitmix64
from stormledger.llm.words import Words

# ASCII character classes, each measured as a fraction of a text's bytes.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".",
    ",;:",
    "!?",
    "\"'()-",
    "<>[]{}/\\|=_",
    "#$%&*+@^`~",
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for chars in _CHARACTER_CLASSES] for byte in range(256)]
)
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20


def text_statistics(texts: pa.StringArray) -> np.ndarray:
    """Compute one feature row per text: length, character classes, word lengths and repetition.

    Ratios are square-rooted and sizes are log-scaled so that every feature has a range of about 1.
    """
    words = Words.split(texts)
    n_words = words.per_text()
    lengths = pc.binary_length(words.distinct).to_numpy()[words.codes]
    word_hashes = splitmix64((words.owners << 32 | words.codes).astype(np.uint64))
    counts = [
        words.per_text(lengths <= _SHORT_WORD_BYTES),
        words.per_text(lengths > _LONG_WORD_BYTES),
        words.per_text(word_hashes == _lag_word_hashes(word_hashes, words, 1)),
        *(
            words.per_text(_flag_duplicates(_ngram_keys(word_hashes, words, n)))
            for n in (1, 2, 4)
        ),
    ]
    word_ratios = np.column_stack(counts) / np.maximum(n_words, 1)[:, None]
    mean_length = words.per_text(lengths) / np.maximum(n_words, 1)
    ratios = np.column_stack(
        [_character_class_ratios(texts), word_ratios, _duplicate_line_ratio(texts)]
    )
    log_sizes = [np.log1p(n_words) / 10, np.log1p(mean_length) / 3]
    return np.column_stack([np.sqrt(ratios), *log_sizes]).astype(np.float32)


def _character_class_ratios(texts: pa.StringArray) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(texts)
    counts = [
        np.bincount(data[a:b], minlength=256) for a, b in itertools.pairwise(offsets)
    ]
    return (
        np.array(counts, float)
        @ _BYTE_CLASS_MATRIX
        / np.maximum(np.diff(offsets), 1)[:, None]
    )


def _duplicate_line_ratio(texts: pa.StringArray) -> np.ndarray:
    lines = Words.of_lists(pc.split_pattern(texts, "\n"))
    n_duplicates = lines.per_text(_flag_duplicates(lines.owners << 32 | lines.codes))
    return n_duplicates / np.maximum(lines.per_text(), 1)


def _lag_word_hashes(word_hashes: np.ndarray, words: Words, lag: int) -> np.ndarray:
    """Return the hash of the word `lag` positions earlier in the same text, or 1 if none exists."""
    lagged = np.ones_like(word_hashes)
    same_text = words.owners[lag:] == words.owners[:-lag]
    lagged[lag:] = np.where(same_text, word_hashes[:-lag], 1)
    return lagged


def _ngram_keys(word_hashes: np.ndarray, words: Words, n: int) -> np.ndarray:
    """Return a hash key for the n-gram ending at each word. Keys sort by text index first."""
    hashes = word_hashes
    for lag in range(1, n):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + _lag_word_hashes(
            word_hashes, words, lag
        )
    index_bits = words.n_texts.bit_length()
    return (
        words.owners.astype(np.uint64) << 64 - index_bits
        | splitmix64(hashes) >> index_bits
    )


def _flag_duplicates(keys: np.ndarray) -> np.ndarray:
    """Flag duplicate keys in sorted order rather than input order.

    Keys must sort by text index first, so that each text gets one flag per duplicate it contains.
    """
    sorted_keys = np.sort(keys)
    return np.concatenate(
        [np.zeros(min(len(keys), 1), bool), sorted_keys[1:] == sorted_keys[:-1]]
    )
