"""Minimal perfect hash function using about three bits per key (Limasset et al., 2017).

Keys are hashed into a bit array, and each key without a collision sets its bit. Colliding keys are
rehashed into a smaller array at the next level. A key's slot is the rank of its bit: the number of
set bits before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from scorebox.llm.arrays import lengths_to_offsets, splitmix64

_CELLS_PER_KEY = 2


def hash_rows(keys: np.ndarray, seed: int) -> np.ndarray:
    """Compute a 64-bit hash of each row of integers. Collisions are independent across seeds."""
    hashes = splitmix64(np.full(len(keys), seed + 1, np.uint64))
    for column in keys.T:
        hashes = splitmix64(hashes + column.astype(np.uint64))
    return hashes


@dataclass(frozen=True)
class PerfectHash:
    """Maps the n keys it was built from to 0 .. n-1, and other keys to an arbitrary slot or -1."""

    level_words: np.ndarray
    words: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function from distinct rows of integers."""
        if len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("The keys of a perfect hash function must be distinct.")
        levels = []
        while len(keys):
            n_cells = 64 * -(-len(keys) * _CELLS_PER_KEY // 64)
            cells = _hash_to_cells(keys, len(levels), n_cells)
            is_singleton = np.bincount(cells, minlength=n_cells) == 1
            levels.append(np.packbits(is_singleton, bitorder="little").tobytes())
            keys = keys[~is_singleton[cells]]
        header = np.array([len(levels), *(len(level) // 8 for level in levels)], "<u8")
        return cls.from_bytes(b"".join([header.tobytes(), *levels]))

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        """Deserialise the output of :meth:`to_bytes`."""
        values = np.frombuffer(data, "<u8")
        level_words, words = np.split(values[1:], [int(values[0])])
        return cls(level_words, words, lengths_to_offsets(np.bitwise_count(words)))

    def to_bytes(self) -> bytes:
        """Serialise as little-endian 64-bit words: level count, words per level, bit arrays."""
        n_levels = np.array([len(self.level_words)], "<u8")
        return np.concatenate([n_levels, self.level_words, self.words]).tobytes()

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot. A known key probes fewer than two levels on average."""
        slots = np.full(len(keys), -1)
        pending, word_offset = np.arange(len(keys)), 0
        for level, n_words in enumerate(self.level_words.tolist()):
            cells = _hash_to_cells(keys[pending], level, 64 * n_words)
            word_idx = word_offset + cells // 64
            prefix_bits = self.words[word_idx] << (63 - cells % 64).astype(np.uint64)
            hits = prefix_bits >= np.uint64(1 << 63)
            slots[pending[hits]] = (
                self.ranks[word_idx] + np.bitwise_count(prefix_bits) - 1
            )[hits]
            pending = pending[~hits]
            word_offset = word_offset + n_words
            if not len(pending):
                break
        return slots


def _hash_to_cells(keys: np.ndarray, level: int, n_cells: int) -> np.ndarray:
    return (hash_rows(keys, level) % np.uint64(n_cells)).astype(np.int64)
