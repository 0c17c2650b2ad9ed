"""Valid adjacent pieces in a BPE encoding: pairs whose concatenation encodes back to the same two pieces.

Until a merge crosses their boundary, two adjacent pieces merge exactly as they do in isolation. Each piece's
merges are therefore recorded once, as its *merge history*, and a pair is validated by replaying both histories.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd

from postpulse.llm.hashing import GOLDEN_RATIO_64

_CACHE_BITS = 20
_NO_ARC = np.iinfo(np.int64).min


def merge_steps(
    text: str, merges: dict[str, float]
) -> Iterator[tuple[list[str], float]]:
    """Yield the symbols before each merge and its cost, merging the cheapest, then leftmost, pair. The last cost is infinite."""
    symbols = list(text) or [""]
    while True:
        costs = [
            merges.get(left + right, math.inf) for left, right in pairwise(symbols)
        ]
        yield symbols, (min_cost := min(costs, default=math.inf))
        if min_cost == math.inf:
            return
        index = costs.index(min_cost)
        symbols[index] += symbols.pop(index + 1)


def build_merge_histories(
    pieces: list[str], merges: dict[str, float]
) -> dict[str, np.ndarray]:
    """Return the concatenated merge steps of all pieces and every mergeable symbol pair. A symbol is a piece or a character."""
    symbol_ids = {
        symbol: n
        for n, symbol in enumerate(dict.fromkeys(["", *merges, *"".join(pieces)]))
    }
    steps, first_steps, reachable = [], [], []
    for piece in [*pieces, ""]:
        first_steps.append(len(steps))
        for symbols, cost in merge_steps(piece, merges):
            steps.append((symbol_ids[symbols[0]], symbol_ids[symbols[-1]], cost))
        reachable.append(len(symbols) == 1)
    pair_costs = {
        symbol_ids[piece[:split]] << 32 | symbol_ids[piece[split:]]: cost
        for piece, cost in merges.items()
        for split in range(1, len(piece))
        if piece[:split] in symbol_ids and piece[split:] in symbol_ids
    }
    return {
        **dict(
            zip(
                ("first_symbols", "last_symbols", "next_costs"),
                map(np.array, zip(*steps)),
            )
        ),
        "first_steps": np.array(first_steps),
        "reachable": np.array(reachable),
        "joins": np.array(list(pair_costs), np.int64),
        "join_costs": np.array([*pair_costs.values(), math.inf]),
    }


class Grammar(dict[int, float]):
    """Maps the arc `size * previous piece + next piece` to its weight: 0 if allowed, otherwise infinite.

    The previous piece is -1 at the start of a word. Use indexing for a single arc or `weights` for a batch.
    A piece given as "" may be adjacent to any other.
    """

    def __init__(
        self,
        pieces: list[str],
        merges: dict[str, float],
        history: dict[str, np.ndarray],
    ):
        super().__init__()
        self.size = len(pieces)
        self._pieces = [*pieces, ""]
        self._merges = merges
        self._history = history
        self._joins = pd.Index(history["joins"])
        self._known_arcs = np.full(1 << _CACHE_BITS, _NO_ARC)
        self._allowed = np.zeros(1 << _CACHE_BITS, bool)

    def weights(self, arcs: np.ndarray) -> np.ndarray:
        slots = (
            arcs.view(np.uint64) * np.uint64(GOLDEN_RATIO_64)
            >> np.uint64(64 - _CACHE_BITS)
        ).view(np.int64)
        allowed = self._allowed[slots]
        misses = np.flatnonzero(self._known_arcs[slots] != arcs)
        if len(misses):
            inverse, unique_arcs = pd.factorize(arcs[misses])
            allowed[misses] = self._stay_apart(*np.divmod(unique_arcs, self.size))[
                inverse
            ]
            self._known_arcs[slots[misses]] = arcs[misses]
            # When several new arcs collide on a slot, only one is cached.
            cached = misses[self._known_arcs[slots[misses]] == arcs[misses]]
            self._allowed[slots[cached]] = allowed[cached]
        return np.where(allowed, 0.0, math.inf)

    def __missing__(self, arc: int) -> float:
        if len(self) >> _CACHE_BITS:
            self.clear()
        pair = [
            piece
            for piece_id in divmod(arc, self.size)
            if (piece := self._pieces[piece_id])
        ]
        *_, (symbols, _) = merge_steps("".join(pair), self._merges)
        self[arc] = 0.0 if not pair or symbols == pair else math.inf
        return self[arc]

    def _stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether each pair's histories both finish before a cross-boundary merge becomes the cheapest, leftmost one."""
        history = self._history
        is_valid = history["reachable"][left_ids] & history["reachable"][right_ids]
        pairs = np.flatnonzero(is_valid)
        left_steps = history["first_steps"][left_ids[pairs]]
        right_steps = history["first_steps"][right_ids[pairs]]
        while len(pairs):
            boundary_keys = (
                history["last_symbols"][left_steps] << 32
                | history["first_symbols"][right_steps]
            )
            boundary_costs = history["join_costs"][
                self._joins.get_indexer(boundary_keys)
            ]
            left_costs = history["next_costs"][left_steps]
            right_costs = history["next_costs"][right_steps]
            crosses_boundary = (boundary_costs < left_costs) & (
                boundary_costs <= right_costs
            )
            is_valid[pairs[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.minimum(left_costs, right_costs) < math.inf
            )
            left_first = left_costs <= right_costs
            pairs = pairs[is_active]
            left_steps = (left_steps + left_first)[is_active]
            right_steps = (right_steps + ~left_first)[is_active]
        return is_valid
