"""Vectorised tokenisation, dictionary encoding and word hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: word `i` is `distinct[codes[i]]`, from text `owners[i]`."""

    distinct: pa.StringArray
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def split(cls, texts: pa.StringArray) -> "Words":
        """Tokenise texts on ASCII whitespace."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_lists(cls, token_lists: pa.ListArray) -> "Words":
        """Build from one token list per text, dropping empty tokens."""
        tokens = token_lists.flatten()
        text_indices = pc.list_parent_indices(token_lists)
        is_word = pc.not_equal(tokens, "")
        encoded = tokens.filter(is_word).dictionary_encode()
        codes = encoded.indices.to_numpy()
        return cls(
            encoded.dictionary,
            codes,
            text_indices.filter(is_word).to_numpy(),
            len(token_lists),
        )

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum per-word `values` by text, or count each text's words if `values` is omitted."""
        return np.bincount(self.owners, values, self.n_texts)


def hash_words(words: pa.StringArray) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))
