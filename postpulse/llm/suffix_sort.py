"""Two-stage suffix sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003) of one block of bytes.

A suffix is *S-type* if it sorts before its successor, the suffix starting one byte later, and *L-type*
otherwise. Only S-type suffixes are sorted by comparison. The order of the L-type suffixes is induced
from them in one scan over the first-byte buckets.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from postpulse.llm.batches import sizes_to_offsets

_COMPARISON_BATCH_SIZE = 2048


def suffix_array(data: np.ndarray, mask: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions selected by `mask`, sorted by the first `depth` bytes of their suffixes.

    The data is treated as if padded with infinitely many trailing zeros.
    """
    padded = np.concatenate([data, np.zeros(depth, np.uint8)])
    text = padded[: len(data) + 1]
    mask = np.append(mask, False)
    s_type_mask = _is_s_type(text)
    required_mask = _with_inducers(mask, s_type_mask)
    s_positions = np.flatnonzero(required_mask & s_type_mask)
    prefixes = sliding_window_view(padded, depth)[s_positions].view(f"S{depth}").ravel()
    order = _induced_sort(
        text,
        s_positions[np.argsort(prefixes, kind="stable")],
        required_mask & ~s_type_mask,
    )
    return order[mask[order]]


def lcp_array(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix length of each suffix in `order` with the previous one, capped at `depth`."""
    prefixes = sliding_window_view(
        np.concatenate([data, np.zeros(depth + 1, np.uint8)]), depth + 1
    )
    lcp = np.zeros(len(order), np.int64)
    for start in range(1, len(order), _COMPARISON_BATCH_SIZE):
        batch = prefixes[order[start - 1 : start + _COMPARISON_BATCH_SIZE]]
        mismatches = batch[1:] != batch[:-1]
        mismatches[:, depth] = True
        lcp[start : start + len(mismatches)] = mismatches.argmax(axis=1)
    return lcp


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Flag positions whose next different byte is greater. The last run has none and is also treated as S-type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    run_is_s_type = np.append(text[run_ends] < text[run_ends + 1], True)
    return np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1, append=len(text) - 1))


def _with_inducers(mask: np.ndarray, s_type_mask: np.ndarray) -> np.ndarray:
    """Extend `mask` with the successors of each selected L-type suffix, through the first S-type suffix."""
    positions = np.arange(len(mask), dtype=np.int32)
    last_selected = np.maximum.accumulate(np.where(mask, positions, -1))
    last_s_type = np.maximum.accumulate(np.where(s_type_mask, positions, -1))
    return last_selected > np.append(-1, last_s_type[:-1])


def _induced_sort(
    text: np.ndarray, sorted_s_positions: np.ndarray, l_type_mask: np.ndarray
) -> np.ndarray:
    """Sort the given suffixes by placing each scanned suffix's L-type predecessor at the head of its own bucket."""
    s_bounds = sizes_to_offsets(np.bincount(text[sorted_s_positions], minlength=256))
    bounds = s_bounds + sizes_to_offsets(np.bincount(text[l_type_mask], minlength=256))
    order = np.empty(bounds[-1], np.int64)
    bucket_heads = bounds[:-1].copy()

    def induce_predecessors(suffixes: np.ndarray) -> None:
        # Position 0 wraps around to the last suffix, which is never L-type.
        predecessors = suffixes[l_type_mask[suffixes - 1]] - 1
        predecessors = predecessors[np.argsort(text[predecessors], kind="stable")]
        sizes = np.bincount(text[predecessors], minlength=256)
        bucket_heads[:] += sizes
        order[
            np.repeat(bucket_heads - np.cumsum(sizes), sizes)
            + np.arange(len(predecessors))
        ] = predecessors

    for byte in np.flatnonzero(np.diff(bounds)):
        cursor = bounds[byte]
        while cursor < bucket_heads[byte]:
            pending = order[cursor : bucket_heads[byte]]
            cursor = bucket_heads[byte]
            induce_predecessors(pending)
        order[cursor : bounds[byte + 1]] = sorted_s_positions[
            s_bounds[byte] : s_bounds[byte + 1]
        ]
        induce_predecessors(order[cursor : bounds[byte + 1]])
    return order
