"""Find benchmark items in documents using approximate string matching with a pigeonhole filter.

An item with a budget of k edits is split into k + 1 pieces, so any match contains one piece exactly.
An Aho-Corasick automaton finds all such hits in one pass. The same principle applies to runs of
adjacent pieces: at least one run has fewer edits than pieces. Each hit is therefore verified against its
run, which fits in a machine word, before the full item. Neither filter introduces false negatives.
"""

from __future__ import annotations

import math
import string
import unicodedata
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, pmod, size, sort_array, xxhash64

from postpulse.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    map_texts,
    concat_ranges,
    to_struct_array,
    slice_by_size,
    encode_utf8,
)
from postpulse.llm.edit_distance import (
    WORD_BITS,
    substring_distance,
    substring_distances,
    symbol_masks,
)
from postpulse.operators.joins import collect_if_small, estimate_row_bytes
from postpulse.operators.rows import unique_column_name, with_column_computed_once
from postpulse.sources.scratch import Scratch

_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_PIECES_PER_RUN = 4
# Runs compare code points modulo this value, which keeps the bitmasks small and can only add false positives.
_ALPHABET_SIZE = 64
_HITS_PER_BATCH = 1 << 14
# Unicode character name prefixes for scripts written without spaces between words.
_UNSPACED_SCRIPTS = (
    "CJK",
    "IDEOGRAPHIC",
    "HIRAGANA",
    "KATAKANA",
    "HALFWIDTH KATAKANA",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
)


def with_matches(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    *,
    error_rate: float = 0.1,
    shortest_item: int = 20,
    block_bytes: int = 4 << 20,
    into: str = "matches",
) -> DataFrame:
    """Add an array column `into` with the `item_id`, `distance` and `budget` of each item found in the text.

    `items` must have `item_id` and `text` columns. Both sides are lowercased, with consecutive whitespace
    and ASCII punctuation collapsed to one space. An item matches if its edit distance to some substring
    of the text is at most `error_rate` times the item's length; `distance` is the minimum such distance.

    Items under `shortest_item` characters are prone to chance matches, so they get an edit budget
    of 0 and must start and end on word boundaries. In scripts without spaces, any position is a boundary.

    Texts and items that are null or empty after normalisation never match. Items are deduplicated;
    duplicate documents each get their matches. Documents are never shuffled. A benchmark larger than
    `block_bytes` is processed in multiple passes.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = items.select("item_id", encode_utf8("text").alias("text")).distinct()
    total_bytes = items.agg(F.sum(estimate_row_bytes(items))).collect()[0][0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)
    scratch = Scratch(docs.sparkSession) if num_blocks > 1 else None
    checkpoint_df = None
    for block in range(num_blocks):
        matches = _matches(
            items.where(pmod(xxhash64(*items), num_blocks) == block),
            text,
            error_rate,
            shortest_item,
        )
        if block:
            prev_checkpoint_df = checkpoint_df
            checkpoint_df = scratch.save(docs)
            if prev_checkpoint_df is not None:
                scratch.release(prev_checkpoint_df)
            docs = checkpoint_df
            matches = concat(into, matches)
        docs = with_column_computed_once(docs, into, sort_array(matches))
    return docs


def decontaminate(
    docs: DataFrame, items: DataFrame, text: str = "text", **options: float
) -> DataFrame:
    """Return the rows of `docs` that match no benchmark item, unchanged. `options` are passed to `with_matches`."""
    matches_col = unique_column_name(docs, "matches")
    return (
        with_matches(docs, items, text, into=matches_col, **options)
        .where(size(matches_col) == 0)
        .drop(matches_col)
    )


def normalise_text(text: bytes) -> str:
    """Lowercase the text, replace ASCII punctuation with spaces, and trim and collapse whitespace."""
    return " ".join(
        text.translate(_PUNCTUATION_TO_SPACES).decode(errors="replace").lower().split()
    )


def _matches(
    items: DataFrame, text: str, error_rate: float, shortest_item: int
) -> Column:
    block = collect_if_small(items)
    if block is None:
        raise ValueError(
            "A block of the benchmark is too large to broadcast; lower block_bytes or split its items"
        )
    broadcast_block = items.sparkSession.sparkContext.broadcast(block)
    matcher = _Matcher(broadcast_block, error_rate, shortest_item)
    item_id_type = items.schema["item_id"].dataType.simpleString()
    return map_texts(
        matcher.find,
        f"array<struct<item_id:{item_id_type},distance:int,budget:int>>",
        text,
    )


def _is_exact_match(item: str, text: str, start: int) -> bool:
    """Return whether `item` occurs exactly at `start`, with a word boundary at both ends."""
    boundaries = start, start + len(item)
    return text.startswith(item, start) and not any(
        _is_inside_word(text, boundary) for boundary in boundaries
    )


def _is_inside_word(text: str, position: int) -> bool:
    return 0 < position < len(text) and all(
        unicodedata.category(character)[0] in "LMN"
        and not unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS)
        for character in text[position - 1 : position + 1]
    )


class _Piece(NamedTuple):
    content: str
    item: int
    offset_in_item: int
    run: int
    offset_in_run: int
    run_length: int
    run_budget: int


class _Index:
    """An Aho-Corasick index that maps each distinct piece to its locations in the benchmark items."""

    def __init__(self, items: list[str], budgets: list[int]):
        pieces, runs = [], []
        for index, (item, budget) in enumerate(zip(items, budgets)):
            if not item:
                continue
            split_points = [
                len(item) * piece // (budget + 1) for piece in range(budget + 2)
            ]
            for first_piece in range(0, budget + 1, _PIECES_PER_RUN):
                boundaries = split_points[
                    first_piece : first_piece + _PIECES_PER_RUN + 1
                ]
                # A run's edit bound also holds for its prefix, so long runs can be truncated to a machine word.
                run = item[boundaries[0] : boundaries[-1]][:WORD_BITS]
                pieces += [
                    _Piece(
                        item[start:end],
                        index,
                        start,
                        len(runs),
                        start - boundaries[0],
                        len(run),
                        len(boundaries) - 2,
                    )
                    for start, end in pairwise(boundaries)
                ]
                runs.append(run)
        pieces.sort()
        self.pieces = (
            np.rec.fromrecords(
                [piece[1:] for piece in pieces], names=_Piece._fields[1:]
            )
            if pieces
            else None
        )
        self.lengths = np.array([len(piece.content) for piece in pieces], np.int64)
        # For pieces with identical content, the automaton stores the first index and `alike` stores the count.
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self.alike = np.zeros(len(pieces), np.int64)
        for piece_index, piece in enumerate(pieces):
            if piece.content not in self.automaton:
                self.automaton.add_word(piece.content, piece_index)
            self.alike[self.automaton.get(piece.content)] += 1
        self.automaton.make_automaton()
        self.masks = np.zeros((len(runs), _ALPHABET_SIZE), np.uint64)
        for index, run in enumerate(runs):
            for symbol, mask in symbol_masks(
                ord(character) % _ALPHABET_SIZE for character in run
            ).items():
                self.masks[index, symbol] = mask

    def alignments(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield (hit position, item index, implied item start) for each hit whose run is within its edit budget."""
        if self.pieces is None:
            return
        ends, first_indices = (
            np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int64)
            .reshape(-1, 2)
            .T
        )
        symbols = (
            np.frombuffer(text.encode("utf-32-le"), np.uint32) % _ALPHABET_SIZE
        ).astype(np.uint8)
        for chunk in slice_by_size(self.alike[first_indices], _HITS_PER_BATCH):
            piece_counts = self.alike[first_indices[chunk]]
            hits = np.repeat(
                ends[chunk] + 1 - self.lengths[first_indices[chunk]], piece_counts
            )
            pieces = self.pieces[concat_ranges(first_indices[chunk], piece_counts)]
            starts, mask_offsets = (
                hits - pieces.offset_in_run - pieces.run_budget,
                pieces.run * _ALPHABET_SIZE,
            )
            steps = range((pieces.run_length + 2 * pieces.run_budget).max())
            match_masks = (
                self.masks.take(mask_offsets + symbols.take(starts + step, mode="clip"))
                for step in steps
            )
            within_budget = (
                substring_distances(pieces.run_length, match_masks) <= pieces.run_budget
            )
            hits = hits[within_budget]
            pieces = pieces[within_budget]
            yield from zip(
                hits.tolist(),
                pieces["item"].tolist(),
                (hits - pieces.offset_in_item).tolist(),
            )


class _Matcher:
    """Matches texts against one broadcast block of benchmark items. The index is built once per task."""

    def __init__(self, block: Broadcast, error_rate: float, shortest_item: int):
        self._block = block
        self._error_rate = error_rate
        self._shortest_item = shortest_item

    @cached_property
    def _items(self) -> list[str]:
        return [normalise_text(item) for item in self._block.value["text"].to_pylist()]

    @cached_property
    def _budgets(self) -> list[int]:
        return [
            int(len(item) * self._error_rate) if len(item) >= self._shortest_item else 0
            for item in self._items
        ]

    @cached_property
    def _index(self) -> _Index:
        return _Index(self._items, self._budgets)

    def find(self, raw_texts: pa.Array) -> pa.Array:
        texts = [normalise_text(raw_text) for raw_text in raw_texts.to_pylist()]
        offsets = sizes_to_offsets([len(text) + 1 for text in texts]).tolist()
        candidate_starts: dict[tuple[int, int], set[int]] = defaultdict(set)
        for hit, item_index, start in self._index.alignments("\n".join(texts)):
            row = bisect_right(offsets, hit) - 1
            candidate_starts[row, item_index].add(start - offsets[row])
        verified_matches = [
            (row, item_index, distance, self._budgets[item_index])
            for row, item_index in sorted(candidate_starts)
            if (
                distance := self._distance(
                    item_index, texts[row], candidate_starts[row, item_index]
                )
            )
            <= self._budgets[item_index]
        ]
        rows, item_indices, distances, budgets = (
            np.array(verified_matches, np.int32).reshape(-1, 4).T.copy()
        )
        item_ids = self._block.value["item_id"].take(item_indices).combine_chunks()
        matches = to_struct_array(item_id=item_ids, distance=distances, budget=budgets)
        return to_list_array(
            sizes_to_offsets(np.bincount(rows, minlength=len(texts))), matches
        )

    def _distance(self, item_index: int, text: str, candidate_starts: set[int]) -> int:
        """Return the minimum edit distance around the candidate starts, merging overlapping windows to scan them once."""
        pattern = self._items[item_index]
        budget = self._budgets[item_index]
        if len(pattern) < self._shortest_item:
            return (
                0
                if any(
                    _is_exact_match(pattern, text, start) for start in candidate_starts
                )
                else budget + 1
            )
        windows: list[list[int]] = []
        for start in sorted(candidate_starts):
            if not windows or start - budget > windows[-1][1]:
                windows.append([max(0, start - budget), 0])
            windows[-1][1] = start + len(pattern) + budget
        return min(
            substring_distance(pattern, text[start:end]) for start, end in windows
        )
