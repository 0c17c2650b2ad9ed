"""Vectorized equivalents of the text expressions, for models that run on Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The two uppercase letters that Arrow lowercases differently from Spark and Python.
_SPECIAL_CAPITALS = "İΣ"
_ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_TO_SPACES = bytes.maketrans(_ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS))


def lower(texts: pa.Array) -> pa.Array:
    """Lowercase `texts`, matching Spark's behavior."""
    lowered = pc.utf8_lower(texts)
    raw_bytes = _concat_bytes(texts)
    if not any(capital.encode() in raw_bytes for capital in _SPECIAL_CAPITALS):
        return lowered
    needs_fallback = pc.fill_null(
        pc.match_substring_regex(texts, f"[{_SPECIAL_CAPITALS}]"), False
    )
    python_lowered = pa.array(
        [text.lower() for text in texts.filter(needs_fallback).to_pylist()], texts.type
    )
    return pc.replace_with_mask(lowered, needs_fallback, python_lowered)


def _concat_bytes(texts: pa.Array) -> bytes:
    """Return the concatenated UTF-8 bytes of all texts."""
    return bytes(texts.buffers()[2] or b"")


class TextBatch:
    """A batch of texts shared by several models and tokenized at most once."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self._words: tuple[np.ndarray, pa.DictionaryArray] | None = None

    def __len__(self) -> int:
        return len(self.texts)

    def find(self, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and term index of every word that matches one of `terms`."""
        if self._words is None:
            self._words = self._split()
        row_indices, words = self._words
        # Ignore the empty tokens produced by splitting.
        term_lookup = pc.if_else(
            pc.equal(words.dictionary, ""), None, pc.index_in(words.dictionary, terms)
        )
        term_indices = pc.fill_null(term_lookup, -1).to_numpy()[
            words.indices.to_numpy()
        ]
        return row_indices[term_indices >= 0], term_indices[term_indices >= 0]

    def _split(self) -> tuple[np.ndarray, pa.DictionaryArray]:
        # After replacing ASCII non-letters with spaces, most tokens are words; only the rest need the regex.
        lowered = lower(self.texts)
        buffers = [
            *lowered.buffers()[:2],
            pa.py_buffer(_concat_bytes(lowered).translate(_TO_SPACES)),
        ]
        cleaned = pa.Array.from_buffers(
            lowered.type, len(lowered), buffers, offset=lowered.offset
        )
        token_lists = pc.ascii_split_whitespace(cleaned)
        tokens = token_lists.flatten()
        row_indices = token_lists.value_parent_indices().to_numpy()
        is_alpha = pc.utf8_is_alpha(tokens).to_numpy(zero_copy_only=False)
        subtokens = pc.split_pattern_regex(tokens.filter(~is_alpha), r"\PL+")
        subtoken_row_indices = row_indices[~is_alpha][
            subtokens.value_parent_indices().to_numpy()
        ]
        words = pa.concat_arrays([tokens.filter(is_alpha), subtokens.flatten()])
        return (
            np.concatenate([row_indices[is_alpha], subtoken_row_indices]),
            words.dictionary_encode(),
        )
