"""A SentencePiece model as a cascade of weighted finite-state transducers over the tropical semiring.

- The *normaliser* applies the model's character map, normalises whitespace and prepends the word
  boundary marker to a text.
- The *lexicon* is a trie that consumes bytes and emits a piece, with its negated score as the cost. An
  out-of-vocabulary character is handled by the *byte fallback* instead, which emits one piece per byte.
- The *grammar* tracks the previous piece. For a unigram model any piece may follow. For a BPE model it
  allows only pairs that BPE would leave unmerged, and a sequence is a valid BPE encoding if and only if
  every adjacent pair is allowed (Berglund et al., 2024). Its arcs are built lazily.

Composing an input with the cascade gives a lattice, whose shortest path is the encoding.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import sentencepiece_model_pb2 as model_format

from postpulse.llm.batches import (
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    text_slices,
)
from postpulse.llm.character_map import CharacterMap
from postpulse.llm.merge_grammar import Grammar, build_merge_histories

# Inside the cascade, a space represents the word boundary marker.
_MARK, _SPACE = "▁", ord(" ")
_AT_START, _IN_WORD, _IN_GAP = range(3)
# SentencePiece gives an unknown character the maximum piece cost plus this penalty.
_UNKNOWN_PENALTY = 10.0
_LATTICE_BYTES = 1 << 18
_MIN_ARCS_TO_VECTORIZE = 32


@dataclass
class Transducer:
    """The compiled cascade. Arc `n` of the lexicon leads to state `n + 1`; state 0 is the root."""

    character_map: (
        bytes  # normaliser: the model's precompiled character map; empty if it has none
    )
    marks: (
        np.ndarray
    )  # normaliser: [state, input is a space] -> number of boundary markers to emit first
    skips_leading_spaces: bool
    arcs: np.ndarray  # lexicon: 256 * state + byte
    outputs: np.ndarray  # lexicon: state -> the piece that ends there, or -1
    fallback: np.ndarray  # byte -> piece
    costs: np.ndarray  # piece -> weight
    surfaces: list[bytes]  # piece -> its surface form as bytes
    merged_pieces: list[
        str
    ]  # grammar: piece -> its text, or "" if not produced by BPE merges
    merges: dict[str, float]  # grammar: each piece's cost as a BPE merge
    history: dict[str, np.ndarray]  # grammar: the merges that produce each piece
    spans_words: bool

    @classmethod
    def compile(cls, model_bytes: bytes) -> Transducer:
        """Compile a unigram or BPE model with byte fallback. Other models raise `ValueError`."""
        model = model_format.ModelProto.FromString(model_bytes)
        _check_supported(model)
        piece_types = model_format.ModelProto.SentencePiece
        spec = model.normalizer_spec
        normal_pieces = (
            (n, piece.piece)
            for n, piece in enumerate(model.pieces)
            if piece.type == piece_types.NORMAL
        )
        pieces = {
            piece_id: piece.replace(_MARK, " ") for piece_id, piece in normal_pieces
        }
        costs = np.array([-piece.score for piece in model.pieces])
        surfaces = [pieces.get(n, "").encode() for n in range(len(costs))]
        fallback = np.zeros(256, np.int32)
        for piece_id, piece in enumerate(model.pieces):
            if piece.type == piece_types.BYTE:
                surfaces[piece_id] = bytes.fromhex(piece.piece[3:5])
                fallback[surfaces[piece_id][0]] = piece_id
            elif piece.type == piece_types.UNKNOWN:
                surfaces[piece_id] = model.trainer_spec.unk_surface.encode()
        is_char_start = np.arange(256) & 0xC0 != 0x80
        costs[fallback] = is_char_start * (costs[list(pieces)].max() + _UNKNOWN_PENALTY)
        prefix = int(spec.add_dummy_prefix)
        collapse_spaces = spec.remove_extra_whitespaces
        is_bpe = model.trainer_spec.model_type == model_format.TrainerSpec.BPE
        merged_pieces = [
            pieces.get(piece_id, "") if is_bpe else "" for piece_id in range(len(costs))
        ]
        merges = {
            piece: cost for piece, cost in zip(merged_pieces, costs.tolist()) if piece
        }
        return cls(
            spec.precompiled_charsmap,
            np.array(
                (
                    [[prefix, 0], [0, 0], [1, 0]]
                    if collapse_spaces
                    else [[prefix, prefix + 1], [0, 1], [0, 1]]
                ),
                np.uint8,
            ),
            collapse_spaces,
            *_build_trie((piece_id, surfaces[piece_id]) for piece_id in pieces),
            fallback,
            costs,
            surfaces,
            merged_pieces,
            merges,
            build_merge_histories(merged_pieces, merges),
            any(" " in piece.lstrip(" ") for piece in pieces.values()),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode strings as piece ids. No path crosses a word boundary, so each distinct word is encoded once."""
        words, text_bounds = self._normalised_words(texts)
        words = words.dictionary_encode()
        paths = [
            self._shortest_paths(words.dictionary[chunk])
            for chunk in text_slices(words.dictionary, _LATTICE_BYTES)
        ]
        encoded_words = pa.concat_arrays(
            paths or [pa.array([], pa.list_(pa.int32()))]
        ).take(words.indices)
        return to_list_array(
            encoded_words.offsets.to_numpy()[text_bounds], encoded_words.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes by running the cascade in reverse."""
        surfaces = (
            pa.array(self.surfaces, pa.binary()).take(ids.flatten()).fill_null(b"")
        )
        texts = pc.binary_join(
            to_list_array(
                sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy()), surfaces
            ),
            b"",
        )
        if not self.marks[_AT_START, 0]:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
        )

    def _normalised_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise and split the texts, returning the words and each text's offset into them."""
        if self.character_map:
            texts = self._character_map.apply(texts)
        if self.skips_leading_spaces:
            texts = pc.ascii_ltrim(texts, " ")
        data, offsets = flatten_bytes(pc.replace_substring(texts, _MARK, " "))
        is_space = data == _SPACE
        states = np.append(
            np.uint8(_AT_START),
            np.where(is_space, np.uint8(_IN_GAP), np.uint8(_IN_WORD)),
        )
        states[offsets] = _AT_START
        output_offsets = np.zeros(len(states), np.int32)
        np.cumsum(
            self.marks.ravel()[2 * states[:-1] + is_space] + ~is_space,
            dtype=np.int32,
            out=output_offsets[1:],
        )
        output = np.full(output_offsets[-1] + 1, _SPACE, np.uint8)
        output[output_offsets[1:][~is_space] - 1] = data[~is_space]
        is_word_start = np.append(
            True,
            (output[1:] == _SPACE) & (output[:-1] != _SPACE) & (not self.spans_words),
        )
        is_word_start[output_offsets[offsets]] = True
        bounds = np.flatnonzero(is_word_start).astype(np.int32)
        words = pa.Array.from_buffers(
            pa.binary(),
            len(bounds) - 1,
            [None, pa.py_buffer(bounds), pa.py_buffer(output)],
        )
        return words, np.searchsorted(bounds, output_offsets[offsets])

    def _composed(
        self, data: np.ndarray, word_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build the lattice for the concatenated words, returning each arc's start offset and piece id."""
        is_char_start = data & 0xC0 != 0x80
        char_starts = np.flatnonzero(is_char_start)
        starts = char_starts
        states = np.zeros(len(char_starts), np.int64)
        matches = []
        while len(starts):
            positions = starts + len(matches)
            states = self._arc_numbers.get_indexer(256 * states + data[positions]) + 1
            pieces = self.outputs[states]
            matches.append((starts[pieces >= 0], pieces[pieces >= 0]))
            is_active = (states > 0) & (positions + 1 < word_ends[starts])
            starts = starts[is_active]
            states = states[is_active]
        starts, pieces = map(np.concatenate, zip(*matches))
        char_indices = np.cumsum(is_char_start) - 1
        is_single_char = (
            char_indices[starts] == char_indices[starts + self._lengths[pieces] - 1]
        )
        is_piece = np.zeros(len(char_starts), bool)
        is_piece[char_indices[starts[is_single_char]]] = True
        unknown_positions = np.flatnonzero(~is_piece[char_indices])
        return np.append(starts, unknown_positions), np.append(
            pieces, self.fallback[data[unknown_positions]]
        )

    def _shortest_paths(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(words)
        word_indices = np.repeat(np.arange(len(words)), np.diff(offsets))
        starts, pieces = self._composed(data, offsets[1:][word_indices])
        depths = starts - offsets[word_indices[starts]]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        # A word has a node before each byte and one after the last.
        first_nodes = offsets + np.arange(len(offsets))
        sources = (starts + word_indices[starts])[order]
        best_pieces = self._relaxed(
            sources, pieces[order], sizes_to_offsets(np.bincount(depths)), first_nodes
        )
        on_path = np.zeros(len(best_pieces), bool)
        nodes = first_nodes[1:] - 1
        while len(nodes):
            on_path[nodes] = True
            nodes = nodes - self._lengths[best_pieces[nodes]]
            nodes = nodes[best_pieces[nodes] >= 0]
        return to_list_array(
            sizes_to_offsets(on_path)[first_nodes],
            best_pieces[on_path].astype(np.int32),
        )

    def _relaxed(
        self,
        sources: np.ndarray,
        pieces: np.ndarray,
        depth_offsets: np.ndarray,
        first_nodes: np.ndarray,
    ) -> np.ndarray:
        """Relax arcs, sorted by depth within their word, and return the last piece of each node's shortest path.

        One backpointer per node is enough: the grammar is either stateless or allows one path per prefix.
        Relaxation is vectorised across words, except for the tails of the few longest, which run arc by arc.
        """
        best_costs = np.full(first_nodes[-1], math.inf)
        best_pieces = np.full(first_nodes[-1], -1)
        best_costs[first_nodes[:-1]] = 0
        targets = sources + self._lengths[pieces]
        costs = self.costs[pieces]
        grammar = self._grammar
        tail_depth = (
            np.flatnonzero(np.diff(depth_offsets) >= _MIN_ARCS_TO_VECTORIZE).max(
                initial=-1
            )
            + 1
        )
        for start, end in pairwise(depth_offsets[: tail_depth + 1].tolist()):
            source = sources[start:end]
            target = targets[start:end]
            piece = pieces[start:end]
            cost = (
                best_costs[source]
                + costs[start:end]
                + grammar.weights(best_pieces[source] * grammar.size + piece)
            )
            improved = cost < best_costs[target]
            best_costs[target[improved]], best_pieces[target[improved]] = (
                cost[improved],
                piece[improved],
            )
        best_costs_view = best_costs.data
        best_pieces_view = best_pieces.data
        tails = (
            arcs[depth_offsets[tail_depth] :].data
            for arcs in (sources, targets, pieces, costs)
        )
        for source, target, piece, cost in zip(*tails):
            cost += (
                best_costs_view[source]
                + grammar[best_pieces_view[source] * grammar.size + piece]
            )
            if cost < best_costs_view[target]:
                best_costs_view[target], best_pieces_view[target] = cost, piece
        return best_pieces

    @cached_property
    def _character_map(self) -> CharacterMap:
        return CharacterMap(self.character_map)

    @cached_property
    def _arc_numbers(self) -> pd.Index:
        return pd.Index(self.arcs)

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.array([len(surface) for surface in self.surfaces])

    @cached_property
    def _grammar(self) -> Grammar:
        return Grammar(self.merged_pieces, self.merges, self.history)


def _build_trie(pieces: Iterable[tuple[int, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    arcs: dict[int, int] = {}
    outputs = {}
    for piece_id, surface in pieces:
        state = 0
        for byte in surface:
            state = arcs.setdefault(256 * state + byte, len(arcs) + 1)
        outputs[state] = piece_id
    return np.array(list(arcs)), np.array(
        [outputs.get(state, -1) for state in range(len(arcs) + 1)], np.int32
    )


def _check_supported(model: model_format.ModelProto) -> None:
    trainer = model.trainer_spec
    piece_types = model_format.ModelProto.SentencePiece
    unsupported_conditions = {
        "is neither unigram nor BPE": trainer.model_type
        not in (trainer.UNIGRAM, trainer.BPE),
        "has no byte fallback": not trainer.byte_fallback,
        "marks the ends of words": trainer.treat_whitespace_as_suffix,
        "does not mark words": not model.normalizer_spec.escape_whitespaces,
        "has user-defined or unused pieces": any(
            p.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for p in model.pieces
        ),
    }
    if reasons := [
        reason for reason, applies in unsupported_conditions.items() if applies
    ]:
        raise ValueError(
            f"This SentencePiece model cannot be compiled: it {', and it '.join(reasons)}"
        )
