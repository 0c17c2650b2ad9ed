"""Hash functions for word shingles and byte windows, and a hash-based lookup index."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import xxhash

# 2^64 divided by the golden ratio: an odd multiplier that propagates every input bit into the high bits.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
# Matches the seed of Spark's `xxhash64`, so shingle hashes can be reproduced in SQL.
_SEED = 42
_COLLISION_MARKER = -1


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the unsigned XXH64 hash of every space-joined shingle of `width` words, including duplicates.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than `width` words
    produces one shingle, and a text with no words produces none.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, offset, None) for offset in range(min(width, len(words))))
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * np.uint64(GOLDEN_RATIO_64)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def hash_to_slots(values: np.ndarray, bits: int, attempt: int = 0) -> np.ndarray:
    """Hash each unsigned 64-bit value to one of 2^`bits` slots. Each `attempt` uses a different multiplier."""
    slots = values * np.uint64(pow(GOLDEN_RATIO_64, attempt + 1, 1 << 64))
    slots >>= 64 - bits
    return slots.view(np.int64)


class HashIndex:
    """Maps distinct, ascending unsigned 64-bit values to their indices. Collisions are rehashed into the next table."""

    def __init__(self, values: np.ndarray) -> None:
        if (values[1:] <= values[:-1]).any():
            raise ValueError("The values must be distinct and ascending")
        self._tables: list[tuple[int, np.ndarray]] = []
        indices = np.arange(len(values), dtype=np.min_scalar_type(-1 - len(values)))
        while len(values):
            bits = len(values).bit_length() + 2
            table = np.zeros(1 << bits, indices.dtype)
            slots = hash_to_slots(values, bits, len(self._tables))
            table[slots] = indices
            table[slots[table.take(slots) != indices]] = _COLLISION_MARKER
            self._tables.append((bits, table))
            collisions = np.flatnonzero(table.take(slots) == _COLLISION_MARKER)
            values = values.take(collisions)
            indices = indices.take(collisions)

    def of(self, values: np.ndarray, attempt: int = 0) -> np.ndarray:
        """Look up the index of each value. All `values` must be present in this index."""
        if not len(values):
            return np.empty(0, np.int64)
        bits, table = self._tables[attempt]
        indices = table.take(hash_to_slots(values, bits, attempt))
        collisions = np.flatnonzero(indices == _COLLISION_MARKER)
        indices[collisions] = self.of(values.take(collisions), attempt + 1)
        return indices


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """View contiguous bytes as overlapping little-endian 64-bit words, one per offset along the last axis."""
    return np.ndarray(
        (*data.shape[:-1], data.shape[-1] - 7), "<u8", data, strides=data.strides
    )


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of `width` bytes, in about log2(width / 8) passes."""
    current_width = min(width, 8)
    words = sliding_uint64_view(
        np.concatenate([data, np.zeros(8 - current_width, np.uint8)])
    )
    hashes = mix64(words & np.uint64((1 << 8 * current_width) - 1))
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * np.uint64(GOLDEN_RATIO_64) + hashes[step:])
        current_width += step
    return hashes
