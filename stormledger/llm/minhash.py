"""Word shingling, MinHash signatures and Bayesian pruning of candidate pairs."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stormledger.llm.tasks import as_binary, splitmix64
from stormledger.llm.words import Words, hash_words

_BYTE_VALUES = 256


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Texts are near duplicates if the Jaccard similarity of their `width`-word shingle sets is at
    least `percent`. The first `n_band_hashes` hashes are split into the longest bands whose false
    negative rate is at most `miss_probability`. Candidate pairs are then compared on `n_batches`
    batches of separate hashes, and are pruned once the posterior probability of reaching `percent`
    falls below `miss_probability`.
    """

    percent: int = 80
    width: int = 5
    miss_probability: float = 1e-4
    n_band_hashes: int = 192
    n_batches: int = 8
    batch_hashes: int = 32

    def __post_init__(self):
        if not (
            0 < self.percent <= 100 and 0 < self.miss_probability < 1 and self.width > 0
        ):
            raise ValueError(
                "Need 0 < percent <= 100, 0 < miss_probability < 1 and width > 0."
            )
        if not self.band_length:
            raise ValueError("This miss probability needs more band hashes.")

    @cached_property
    def band_length(self) -> int:
        """The number of hashes in a band."""

        def meets_miss_bound(length: int) -> bool:
            band_miss_probability = 1 - (self.percent / 100) ** length
            return (
                band_miss_probability ** (self.n_band_hashes // length)
                <= self.miss_probability
            )

        return max(
            filter(meets_miss_bound, range(1, self.n_band_hashes // 2 + 1)), default=0
        )

    @cached_property
    def min_matches(self) -> list[int]:
        """The minimum cumulative hash matches a pair needs after each batch to avoid pruning.

        Assumes a uniform prior on similarity and accounts for one-byte hash collisions.
        """
        similarity = (np.arange(2000) + 0.5) / 2000
        match_prob = similarity + (1 - similarity) / _BYTE_VALUES
        meets_threshold = similarity >= min(self.percent / 100, similarity[-1])
        bounds = []
        for n_compared in self.batch_hashes * np.arange(1, self.n_batches + 1):
            matches = np.arange(n_compared + 1)[:, None]
            log_likelihood = matches * np.log(match_prob) + (
                n_compared - matches
            ) * np.log1p(-match_prob)
            posterior = np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            should_prune = (
                posterior @ meets_threshold
                < self.miss_probability * posterior.sum(axis=1)
            )
            bounds.append(int(min(should_prune.sum(), n_compared)))
        return bounds

    def band_keys(self, shingles: "Shingles") -> np.ndarray:
        """Return one 64-bit key per text and band."""
        n_bands = self.n_band_hashes // self.band_length
        minima = shingles.minima(0, n_bands * self.band_length)
        keys = splitmix64(np.arange(1, n_bands + 1, dtype=np.uint64))
        for offset in range(self.band_length):
            keys = splitmix64(keys + minima[:, offset :: self.band_length])
        return keys.view(np.int64)

    def signatures(self, shingles: "Shingles") -> np.ndarray:
        """Return one byte per text and hash, using hashes not used for banding to avoid bias."""
        minima = shingles.minima(self.n_band_hashes, self.n_batches * self.batch_hashes)
        return splitmix64(minima.astype(np.uint64)).astype(np.uint8)

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index pairs that meet `min_matches` after every batch."""
        matches = np.zeros(len(left), np.int64)
        batches = np.hsplit(signatures, self.n_batches)
        for batch, threshold in zip(batches, self.min_matches, strict=True):
            matches += (batch[left] == batch[right]).sum(axis=1)
            keep_mask = matches >= threshold
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
        return left, right

    def is_link[Counts](self, n_intersection: Counts, n_union: Counts) -> Counts:
        """Apply the exact Jaccard threshold test to integer arrays or columns."""
        return 100 * n_intersection >= self.percent * n_union


class Shingles:
    """Word shingles for a batch of texts, after ASCII lowercasing.

    A text with fewer than `width` words has one shingle, and a text with no words has none.
    """

    def __init__(self, texts: pa.StringArray, width: int):
        words = Words.split(pc.ascii_lower(texts))
        n_words = words.per_text()
        self._counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
        self._starts = self._counts.cumsum() - self._counts
        self._distinct = words.distinct
        # Right-pad each text with code -1 so that short texts still produce a full-width shingle.
        padded = np.full(len(words.codes) + width * len(texts), -1, np.int32)
        padded[np.arange(len(words.codes)) + width * words.owners] = words.codes
        shifts = (n_words + width).cumsum() - (n_words + width) - self._starts
        shingle_starts = np.arange(self._counts.sum()) + shifts.repeat(self._counts)
        self._columns = [padded[offset:][shingle_starts] for offset in range(width)]

    def minima(self, start: int, count: int) -> np.ndarray:
        """Return each text's MinHash values for `count` hash functions from index `start`."""
        seeds = np.arange(start + 1, start + count + 1, dtype=np.uint64)
        values = (self._hashes >> 32).astype(np.uint32)
        permuted = np.empty_like(values)
        non_empty = np.flatnonzero(self._counts)
        minima = np.zeros((len(self._counts), count), np.uint32)
        for i, multiplier in enumerate(splitmix64(seeds).astype(np.uint32) | 1):
            np.multiply(values, multiplier, out=permuted)
            minima[non_empty, i] = np.minimum.reduceat(
                permuted, self._starts[non_empty]
            )
        return minima

    def hashed_sets(self) -> list[np.ndarray]:
        """Return each text's shingle set as 64-bit hashes that are stable across tasks."""
        return list(
            map(_distinct, np.split(self._hashes.view(np.int64), self._starts[1:]))
        )

    def exact_sets(self) -> list[np.ndarray]:
        """Return each text's shingle set as collision-free, 0-based dictionary codes."""
        encoded = as_binary(np.stack(self._columns, axis=1)).dictionary_encode()
        return list(
            map(_distinct, np.split(encoded.indices.to_numpy(), self._starts[1:]))
        )

    @cached_property
    def _hashes(self) -> np.ndarray:
        word_hashes = np.append(hash_words(self._distinct), np.uint64(0))
        hashes = np.zeros(self._counts.sum(), np.uint64)
        for codes in self._columns:
            word_hashes = splitmix64(word_hashes)
            hashes += word_hashes[codes]
        return splitmix64(hashes)


def _distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
