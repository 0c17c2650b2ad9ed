"""The character map of a SentencePiece normalizer, such as NFKC, as a deterministic transducer.

Models store the map as a double-array trie over UTF-8 bytes, whose final states point to their replacements.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from postpulse.llm.batches import (
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    text_slices,
)

# Bit masks for a 32-bit trie unit: the incoming byte label, the final-state flag, and the leaf value.
_LABEL = 0x800000FF
_FINAL = 0x100
_VALUE = 0x7FFFFFFF
_CHUNK_BYTES = 1 << 18


class CharacterMap:
    """Normalizes text using leftmost-longest rule matching. Unmatched characters are left unchanged."""

    def __init__(self, serialized: bytes):
        trie_bytes = int.from_bytes(serialized[:4], "little")
        self._units = np.frombuffer(serialized, "<u4", trie_bytes // 4, 4).astype(
            np.int64
        )
        # The next state is the current state's base XOR the input byte. Bit 9 scales the offset by 256.
        self._bases = np.arange(len(self._units)) ^ (
            self._units >> 10 << (self._units >> 6 & 8)
        )
        self._replacements = np.frombuffer(serialized, np.uint8, offset=4 + trie_bytes)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalize each string. Matches never cross string boundaries."""
        chunks = [
            self._rewritten(texts[row_slice])
            for row_slice in text_slices(texts, _CHUNK_BYTES)
        ]
        return pa.concat_arrays(chunks) if chunks else texts

    def _rewritten(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        starts, ends, repl_offsets = self._longest_rules(data, offsets)
        is_selected = _select_non_overlapping(starts, ends)
        starts = starts[is_selected]
        ends = ends[is_selected]
        repl_offsets = repl_offsets[is_selected]
        # Map each input byte to a range in a buffer holding the input followed by the replacements.
        source_offsets = np.arange(len(data))
        sizes = np.ones(len(data), np.int64)
        sizes[concat_ranges(starts, ends - starts)] = 0
        source_offsets[starts] = len(data) + repl_offsets
        sizes[starts] = (
            self._terminators[np.searchsorted(self._terminators, repl_offsets)]
            - repl_offsets
        )
        output = np.append(data, self._replacements)[
            concat_ranges(source_offsets, sizes)
        ]
        new_offsets = sizes_to_offsets(sizes)[offsets].astype(np.int32)
        return pa.Array.from_buffers(
            pa.string(),
            len(texts),
            [None, pa.py_buffer(new_offsets), pa.py_buffer(output)],
        )

    def _longest_rules(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and replacement offset of the longest match at each matching position."""
        ends, repl_offsets = np.zeros((2, len(data)), np.int64)
        text_ends = np.repeat(offsets[1:], np.diff(offsets))
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        states, depth = np.zeros(len(starts), np.int64), 0
        while len(starts):
            labels = data[starts + depth]
            states = self._bases[states] ^ labels
            depth = depth + 1
            is_active = self._units[states] & _LABEL == labels
            is_final = is_active & (self._units[states] & _FINAL > 0)
            ends[starts[is_final]] = starts[is_final] + depth
            repl_offsets[starts[is_final]] = (
                self._units[self._bases[states[is_final]]] & _VALUE
            )
            is_active &= starts + depth < text_ends[starts]
            starts = starts[is_active]
            states = states[is_active]
        starts = np.flatnonzero(ends)
        return starts, ends[starts], repl_offsets[starts]


def _select_non_overlapping(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask that greedily selects non-overlapping ranges from left to right. The ranges must be sorted."""
    is_selected = np.ones(len(starts), bool)
    overlap_indices = np.flatnonzero(starts[1:] < np.maximum.accumulate(ends)[:-1])
    last_end = 0
    for index in np.union1d(overlap_indices, overlap_indices + 1).tolist():
        if starts[index] < last_end:
            is_selected[index] = False
        else:
            last_end = ends[index]
    return is_selected
