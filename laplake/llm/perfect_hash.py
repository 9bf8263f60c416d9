"""A minimal perfect hash function for 128-bit keys, using about three bits per key.

Keys are hashed into a bit array with two bits per key. Keys that don't collide set their bit, and
colliding keys are rehashed into a smaller array at the next level. A key's slot is the rank of its
bit, i.e. the number of set bits before it. See Limasset et al., "Fast and Scalable Minimal Perfect
Hashing for Massive Key Sets" (2017).
"""

import numpy as np

from laplake.llm.arrays import Ragged, mix64, lengths_to_offsets


class PerfectHash:
    """Maps n distinct keys, given as high and low uint64 arrays, to the slots 0 to n - 1."""

    def __init__(self, levels: Ragged):
        self.levels = levels
        self._bits_before = lengths_to_offsets(np.bitwise_count(levels.values))

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> "PerfectHash":
        levels = []
        while len(high):
            word_count = len(high) // 32 + 1
            positions = _bit_positions(high, low, len(levels), word_count)
            has_one_key = np.bincount(positions, minlength=64 * word_count) == 1
            levels.append(np.packbits(has_one_key, bitorder="little").view("<u8"))
            high = high[~has_one_key[positions]]
            low = low[~has_one_key[positions]]
            if len(levels) > 200:
                raise ValueError("the keys of a perfect hash must be distinct")
        bits = np.concatenate([np.empty(0, np.uint64), *levels])
        return cls(
            Ragged.from_lengths(bits, np.array([len(level) for level in levels], int))
        )

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to -1 or to an arbitrary slot."""
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        for level, word_count in enumerate(self.levels.lengths.tolist()):
            positions = _bit_positions(high[pending], low[pending], level, word_count)
            word_indices = self.levels.offsets[level] + (positions >> 6)
            prefix_bits = self.levels.values[word_indices] << (
                63 - (positions & 63)
            ).view(np.uint64)
            is_set = prefix_bits >> 63 == 1
            rank = self._bits_before[word_indices] + np.bitwise_count(prefix_bits) - 1
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
        return slots


def _bit_positions(
    high: np.ndarray, low: np.ndarray, level: int, word_count: int
) -> np.ndarray:
    return (mix64(high + mix64(low + level)) % (64 * word_count)).view(np.int64)
