"""A minimal perfect hash function built from cascading bit arrays (Limasset et al., 2017).

Each level hashes the remaining keys into twice as many bits and sets the bits hit by exactly one
key. A key's slot is its bit's rank: the number of preceding set bits. Uses about 3.3 bits per key.
"""

from dataclasses import dataclass

import numpy as np

from tillsight.llm.arrays import sizes_to_offsets, mix64


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash, stored as per-level bit counts and bits packed into 64-bit words."""

    level_sizes: np.ndarray
    bits: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a one-to-one mapping from the n distinct rows of 64-bit words to slots 0..n - 1."""
        keys = np.unique(keys, axis=0)
        levels = []
        while len(keys):
            num_bits = 64 * -(-len(keys) // 32)
            positions = _hash_positions(keys, len(levels), num_bits)
            levels.append(np.bincount(positions, minlength=num_bits) == 1)
            keys = keys[~levels[-1][positions]]
        packed = np.packbits(
            np.concatenate([np.empty(0, bool), *levels]), bitorder="little"
        )
        return cls(
            np.array([len(level) for level in levels], np.int64), packed.view("<u8")
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys map to an arbitrary slot or -1."""
        word_ranks = sizes_to_offsets(np.bitwise_count(self.bits))
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        for level, bit_offset in enumerate(sizes_to_offsets(self.level_sizes)[:-1]):
            positions = bit_offset + _hash_positions(
                keys[unresolved], level, int(self.level_sizes[level])
            )
            word_index = positions >> 6
            bit_mask = 1 << (positions & 63).astype(np.uint64)
            is_set = self.bits[word_index] & bit_mask > 0
            rank = word_ranks[word_index] + np.bitwise_count(
                self.bits[word_index] & bit_mask - 1
            )
            slots[unresolved[is_set]] = rank[is_set]
            unresolved = unresolved[~is_set]
        return slots


def _hash_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    hashes = mix64(np.full(len(keys), level + 1, np.uint64))
    for words in keys.T:
        hashes = mix64(hashes ^ words)
    return (hashes % num_bits).astype(np.int64)
