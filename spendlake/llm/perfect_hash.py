"""A minimal perfect hash of 64-bit keys, as a cascade of bit arrays (Limasset et al., 2017).

Each level has two bits per remaining key. A key that hashes without a collision sets its bit, and
colliding keys move to the next level. A key's slot is its rank: the number of set bits before its
own. A lookup takes 1.6 probes on average, regardless of the number of keys.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np

from spendlake.llm.arrays import mix64, lengths_to_offsets

_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps ``n`` keys onto the slots ``0`` to ``n - 1`` without storing the keys."""

    bits: np.ndarray
    level_offsets: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> Self:
        """Build a perfect hash function for ``keys``, which must be distinct."""
        if len(np.unique(keys)) < len(keys):
            raise ValueError("A perfect hash needs distinct keys")
        bits, sizes = np.zeros(0, bool), []
        while len(keys):
            size = -(-_BITS_PER_KEY * len(keys) // 64) * 64
            positions = _hash_positions(keys, len(sizes), size)
            is_unique = np.bincount(positions, minlength=size) == 1
            bits = np.concatenate([bits, is_unique])
            keys = keys[~is_unique[positions]]
            sizes.append(size)
        return cls(
            np.packbits(bits, bitorder="little").view("<u8"),
            lengths_to_offsets(np.array(sizes)),
        )

    @cached_property
    def _set_bits_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.bits))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot. Unknown keys map to an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, end) in enumerate(pairwise(self.level_offsets.tolist())):
            word, bit = np.divmod(
                start + _hash_positions(keys[pending], level, end - start), 64
            )
            prefix_bits = self.bits[word] << (63 - bit).astype(np.uint64)
            is_set = (prefix_bits >> 63).astype(bool)
            ranks = self._set_bits_before[word] + np.bitwise_count(prefix_bits) - 1
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            if not len(pending):
                break
        return slots


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(mix64(keys.astype(np.uint64)) + (level + 1)) % size).astype(np.int64)
