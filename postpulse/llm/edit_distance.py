"""Myers's bit-parallel algorithm (1999) for the minimum edit distance between a pattern and any substring of a text.

Each column of the edit distance matrix is encoded as two bit vectors: its positive and negative vertical deltas.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable

import numpy as np

WORD_BITS = 64
# A single bit vector of arbitrary length, or an array of 64-bit vectors.
Bits = int | np.ndarray


def symbol_masks(pattern: Iterable[Hashable]) -> dict[Hashable, int]:
    """Map each symbol to a bitmask of its positions in the pattern."""
    masks: dict[Hashable, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        masks[symbol] |= 1 << position
    return masks


def substring_distance(pattern: str, text: str) -> int:
    """Return the substring edit distance for a single pattern of any length."""
    masks = symbol_masks(pattern)
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) >> 1
    vertical_pos, vertical_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        vertical_pos, vertical_neg, horizontal_pos, horizontal_neg = _next_column(
            masks[symbol], vertical_pos, vertical_neg
        )
        vertical_pos &= full_mask
        distance += bool(horizontal_pos & high_bit) - bool(horizontal_neg & high_bit)
        min_distance = min(min_distance, distance)
    return min_distance


def substring_distances(
    lengths: np.ndarray, match_masks: Iterable[np.ndarray]
) -> np.ndarray:
    """Return substring edit distances for a batch of (pattern, text) pairs, with patterns of 1 to 64 symbols.

    The n-th array in `match_masks` holds each pattern's bitmask for the n-th symbol of its text.
    """
    high_bit = np.uint64(1) << (lengths - 1).astype(np.uint64)
    vertical_pos = ~np.zeros_like(high_bit)
    vertical_neg = np.zeros_like(high_bit)
    min_distances = distances = lengths
    for match_mask in match_masks:
        vertical_pos, vertical_neg, horizontal_pos, horizontal_neg = _next_column(
            match_mask, vertical_pos, vertical_neg
        )
        distances = (
            distances
            + (horizontal_pos & high_bit > 0)
            - (horizontal_neg & high_bit > 0)
        )
        min_distances = np.minimum(min_distances, distances)
    return min_distances


def _next_column(
    match_mask: Bits, vertical_pos: Bits, vertical_neg: Bits
) -> tuple[Bits, Bits, Bits, Bits]:
    """Return the next column's positive and negative vertical deltas, followed by its horizontal deltas."""
    diagonal_zero = (
        (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
        | match_mask
        | vertical_neg
    )
    horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
    horizontal_neg = vertical_pos & diagonal_zero
    shifted_pos = horizontal_pos << 1
    return (
        (horizontal_neg << 1) | ~(diagonal_zero | shifted_pos),
        shifted_pos & diagonal_zero,
        horizontal_pos,
        horizontal_neg,
    )
