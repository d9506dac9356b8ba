"""Binary fuse filters (Graf and Lemire, 2022) for static sets of 64-bit keys, at about 9 bits per key."""

import itertools
import math
from dataclasses import dataclass

import numpy as np

from stormledger.llm.tasks import splitmix64

_ARITY = 3
_MAX_SEGMENT_BITS = 18


@dataclass(frozen=True)
class FuseFilter:
    """An approximate membership filter with no false negatives and a 1/256 false positive rate.

    A key matches if its cells in three consecutive segments XOR to its 8-bit fingerprint.
    """

    seed: int
    segment_bits: int
    cells: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from signed 64-bit keys, which may contain duplicates."""
        keys = np.unique(keys)
        # Sizing parameters from the paper, with which construction succeeds for nearly every seed.
        log_n = math.log(max(len(keys), 2))
        segment_bits = min(int(log_n / math.log(3.33) + 2.25), _MAX_SEGMENT_BITS)
        n_cells = len(keys) * max(1.125, 0.875 + 0.25 * math.log(1e6) / log_n)
        n_segments = max(math.ceil(n_cells / 2**segment_bits), _ARITY)
        attempts = (
            cls(
                seed,
                segment_bits,
                np.zeros((n_segments + seed // 8) << segment_bits, np.uint8),
            )
            for seed in itertools.count()
        )
        return next(attempt for attempt in attempts if attempt._fill(keys))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the set."""
        cell_indices, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.cells[cell_indices], axis=1) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = splitmix64(keys.view(np.uint64) + np.uint64(self.seed + 1))
        n_starts = (len(self.cells) >> self.segment_bits) - _ARITY + 1
        steps = np.arange(_ARITY, dtype=np.uint64)
        segments = ((hashes >> 32) * n_starts >> 32)[:, None] + steps
        offsets = (
            splitmix64(hashes)[:, None] >> steps * _MAX_SEGMENT_BITS
        ) % 2**self.segment_bits
        return ((segments << self.segment_bits) + offsets).astype(
            np.intp
        ), hashes.astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton cells in rounds, then assign the cells in reverse order.

        Returns False if any keys cannot be peeled.
        """
        cell_indices, fingerprints = self._locate(keys)
        degrees = np.bincount(cell_indices.ravel(), minlength=len(self.cells))
        key_index_sums = np.zeros(len(self.cells), np.int64)
        np.add.at(
            key_index_sums, cell_indices.ravel(), np.arange(len(keys)).repeat(_ARITY)
        )

        rounds = []
        singletons = np.flatnonzero(degrees == 1)
        while len(singletons):
            peeled, first_indices = np.unique(
                key_index_sums[singletons], return_index=True
            )
            rounds.append((peeled, singletons[first_indices]))
            affected_cells = cell_indices[peeled].ravel()
            np.subtract.at(degrees, affected_cells, 1)
            np.subtract.at(key_index_sums, affected_cells, peeled.repeat(_ARITY))
            singletons = affected_cells[degrees[affected_cells] == 1]
        if degrees.any():
            return False

        for peeled, target_cells in reversed(rounds):
            current_xor = np.bitwise_xor.reduce(
                self.cells[cell_indices[peeled]], axis=1
            )
            self.cells[target_cells] = fingerprints[peeled] ^ current_xor
        return True
