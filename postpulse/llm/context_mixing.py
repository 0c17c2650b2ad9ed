"""Score texts with online logistic context mixing, as in the PAQ compressors (Mahoney, 2005).

Each predictor uses the last few bytes as its context and looks up the next-bit counts from the
training corpus. A mixer sums their log-odds using a weight set selected by a *gate*: the bit position
within the byte and the number of predictors whose context was seen in training. A final refinement stage
scales the sum by a confidence-dependent gain. Both stages start every text from the same state and update
online, always after the bits have been scored, so a score is independent of the other texts being scored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, posexplode, xxhash64
from pyspark.sql.types import StructType

from postpulse.llm.batches import (
    SLICE_BYTES,
    TextColumn,
    sizes_to_offsets,
    text_slices,
    encode_utf8,
)
from postpulse.llm.context_counts import (
    BLOCK_SCHEMA,
    ContextCounts,
    Counts,
    distinct,
    prefix_counts,
)
from postpulse.llm.hashing import HashIndex, sliding_uint64_view, mix64, hash_to_slots
from postpulse.operators.rows import unique_column_name
from postpulse.sources.scratch import cleaning_up, releasing_shuffles

_END_MARKER = b"\n"
_NORMALISATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()
_HISTORY_BYTES = 8
# The remaining three bits of a context key store its order.
_CONTEXT_BITS = 53
# Unhashed contexts are left-aligned to this width, latest byte first, so those with a common suffix sort together.
_EXACT_CONTEXT_BITS = 48
# Log-odds are quantised to one byte with this step size.
_STEP = 1 / 12
_PSEUDO_COUNT = 0.3
_BYTES_BETWEEN_UPDATES = 128
_TEXTS_PER_BATCH = 96
_CONFIDENCE_LEVELS = 12
_MIXER_RATE, _REFINEMENT_RATE = 0.002, 0.0005
_GAIN_RANGE = 0.25, 2.0
_KEYS_AT_ONCE = 1 << 15
_CHUNK_BYTES = 1 << 17
# Holding out a fold leaves most of the counts even in a small corpus, and small folds train for multiple epochs.
_FEWEST_FOLDS, _FEWEST_TUNING_STEPS = 8, 8


class MixerState(NamedTuple):
    """Parameters learned online: mixer `weights[predictor, gate, bit]` and refinement `gains[confidence]`."""

    weights: np.ndarray
    gains: np.ndarray


class Predictions(NamedTuple):
    """Packed log-odds `odds[key_id, predictor]`, the key ID of each byte (`kinds`), and the text `offsets`."""

    odds: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray

    def groups(self) -> list[np.ndarray]:
        """Return text indices sorted by descending length and batched for vectorised mixing."""
        order = np.argsort(-np.diff(self.offsets), kind="stable")
        return np.split(order, range(_TEXTS_PER_BATCH, len(order), _TEXTS_PER_BATCH))


@dataclass(frozen=True)
class Contexts:
    """The set of predictors, each defined by its order (context length in bytes).

    Contexts of up to six bytes are keyed by their raw bytes, longer ones by a 53-bit hash.
    """

    orders: tuple[int, ...] = (1, 2, 4, 6)

    def __post_init__(self) -> None:
        if not self.orders or not all(
            1 <= order <= _HISTORY_BYTES for order in self.orders
        ):
            raise ValueError(f"Every order must be from 1 to {_HISTORY_BYTES}")

    def count(self, texts: list[bytes]) -> Counts:
        """Count the (context, next byte) pairs of every order in the normalised `texts`."""
        order_counts, prev_order = [], _HISTORY_BYTES
        for order in sorted(set(self.orders), reverse=True):
            if 8 * prev_order > _CONTEXT_BITS:
                order_counts.append(_counted(texts, order))
            else:
                # Roll up the higher order: its keys hold the raw contexts and are far fewer than the input bytes.
                keys, frequencies = order_counts[-1]
                order_counts.append(
                    Counts.tallied(
                        _ngram_keys(
                            _histories_from_keys(keys), keys.astype(np.uint8), order
                        ),
                        frequencies,
                    )
                )
            prev_order = order
        return Counts(*map(np.concatenate, zip(*reversed(order_counts))))

    def within(self, texts: list[bytes]) -> np.ndarray:
        """Return the distinct context keys of the normalised `texts` in ascending order."""
        unused_bits = 64 - 8 * max(self.orders)
        histories = (
            _distinct_per_byte(texts, lambda history, _: history >> unused_bits)
            << unused_bits
        )
        orders = sorted(set(self.orders))
        return np.concatenate(
            [
                distinct(_context_keys(histories, order), mostly_sorted=True)
                for order in orders
            ]
        )

    def predict(
        self,
        texts: list[bytes],
        tables: Sequence[Counts],
        left_out: np.ndarray | None = None,
    ) -> Predictions:
        """Predict the normalised `texts` from the summed `tables`, excluding `left_out` copies of each text."""
        max_order, *lower_orders = sorted(set(self.orders), reverse=True)
        key_ids, query, histories = _factorize_keys(texts, max_order, left_out)
        odds = {max_order: log_odds(tables, query)}
        indices = slice(None)
        for order in lower_orders:
            reduced_ids, query, histories = _reduce_order(query, histories, order)
            indices = reduced_ids[indices]
            odds[order] = log_odds(tables, query).take(indices)
        del query, histories, indices
        offsets = sizes_to_offsets([len(text) for text in texts])
        return Predictions(
            np.stack([odds[order] for order in self.orders], axis=1), key_ids, offsets
        )


def normalise_text(text: bytes) -> bytes:
    """Lowercase ASCII letters, trim and collapse whitespace, and append the end marker."""
    text = text.translate(_NORMALISATION_TABLE).strip()
    while len(collapsed := text.replace(b"  ", b" ")) < len(text):
        text = collapsed
    return text + _END_MARKER


def log_odds(tables: Sequence[Counts], query: Counts) -> np.ndarray:
    """Return the log-odds of each query key's eight bits given its context, packed into 64 bits.

    Counts are summed over `tables` and `query`. The `query` counts can be negative to exclude held-out data.
    """
    quantised = np.empty((len(query.keys), 8), np.int8)
    for chunk in query.whole_contexts(_KEYS_AT_ONCE):
        for bit, (matching, total) in zip(
            reversed(range(8)), pairwise(prefix_counts(tables, query.take(chunk)))
        ):
            ratio = (matching.astype(np.float32) + _PSEUDO_COUNT) / (
                (total - matching).astype(np.float32) + _PSEUDO_COUNT
            )
            quantised[chunk, bit] = np.rint(np.log(ratio) / _STEP).clip(-127, 127)
    return quantised.view(np.int64).ravel()


def code_lengths(
    texts: list[bytes], contexts: Contexts, tables: Sequence[Counts], start: MixerState
) -> np.ndarray:
    """Return the code length in bits of each normalised text, using the summed `tables`."""
    predictions = contexts.predict(texts, tables)
    bits = np.empty(len(texts))
    for group in predictions.groups():
        bits[group] = _mix(predictions, group, start)[0]
    return np.maximum(bits, 0)


def _mix(
    predictions: Predictions,
    texts: np.ndarray,
    start: MixerState,
    *,
    priced: bool = True,
) -> tuple[np.ndarray, MixerState]:
    """Return code lengths in bits and the mean final state. `texts` must hold text indices, longest text first.

    Texts are processed as a vectorised batch, each with its own state. All log-odds refer to the
    observed next bit; the model is symmetric, so this does not leak the target.
    If `priced` is false, the state is updated but code lengths are not accumulated.
    """
    batch_size, window_size, (num_predictors, num_gates, _) = (
        len(texts),
        _BYTES_BETWEEN_UPDATES,
        start.weights.shape,
    )
    starts = predictions.offsets[texts]
    sizes = predictions.offsets[texts + 1] - starts
    windows = sliding_window_view(predictions.kinds, window_size)
    weights = np.repeat(start.weights[:, None], batch_size, axis=1)
    gains = np.tile(start.gains, batch_size)
    row_indices = np.arange(batch_size)[:, None]
    nats = np.zeros(batch_size)
    gate_ids = np.arange(num_gates, dtype=np.min_scalar_type(num_gates))[:, None]
    gate_offsets = num_gates * row_indices
    level_offsets = (_CONFIDENCE_LEVELS * row_indices).astype(np.int32)
    # Reuse the large buffers and update them in place so they stay in the CPU cache.
    buffers = np.empty((2, num_predictors * batch_size * window_size * 8), np.float32)
    scratch = np.empty((2, batch_size, window_size * 8), np.float32)
    for offset in range(0, sizes[0], window_size):
        num_active = np.count_nonzero(sizes > offset)
        packed = (
            predictions.odds.take(
                windows[starts[:num_active] + offset], axis=0, mode="clip"
            )
            .transpose(2, 0, 1)
            .copy()
        )
        padding = np.maximum(offset + window_size - sizes[:num_active], 0)
        if padding[-1]:
            np.copyto(
                packed,
                0,
                where=np.arange(window_size) >= window_size - padding[:, None],
            )
        gate = (
            (packed.astype(np.uint8) != 0)
            .view(np.uint8)
            .sum(axis=0, dtype=gate_ids.dtype)
        )
        inputs, selected_weights = buffers[:, : 8 * packed.size].reshape(
            2, num_predictors, num_active, window_size, 8
        )
        inputs[:] = packed.view(np.int8).reshape(inputs.shape)
        scaled_weights = (weights[:, :num_active] * np.float32(_STEP)).reshape(
            num_predictors, -1, 8
        )
        scaled_weights.take(
            gate + gate_offsets[:num_active], axis=1, out=selected_weights, mode="clip"
        )
        logits = np.einsum(
            "pn,pn->n",
            selected_weights.reshape(num_predictors, -1),
            inputs.reshape(num_predictors, -1),
        ).reshape(num_active, -1)
        logits.clip(0.5 - _CONFIDENCE_LEVELS, _CONFIDENCE_LEVELS - 0.5, out=logits)
        work, temp = scratch[:, :num_active]
        level = (
            np.abs(logits, out=work).astype(np.int32) + level_offsets[:num_active]
        ).astype(np.int64)
        np.multiply((-gains).take(level, out=work, mode="clip"), logits, out=work)
        inverse_prob = np.add(np.exp(work, out=temp), 1, out=work)
        if priced:
            # Padding bits have all-zero inputs, so each has no gradient and costs exactly one bit.
            nats[:num_active] += (
                np.log(inverse_prob, out=temp).sum(axis=1) - 8 * math.log(2) * padding
            )
        error = np.subtract(1, np.divide(1, inverse_prob, out=work), out=work)
        inputs *= error.reshape(num_active, window_size, 8)
        one_hot = (gate[:, None] == gate_ids).view(np.uint8).astype(np.float32)
        weights[:, :num_active] += np.float32(_MIXER_RATE * _STEP) * (one_hot @ inputs)
        gain_gradient = np.bincount(
            level.ravel(), np.multiply(error, logits, out=work).ravel(), len(gains)
        )
        (gains + _REFINEMENT_RATE * gain_gradient).clip(*_GAIN_RANGE, out=gains)
    return nats / math.log(2), MixerState(
        weights.mean(axis=1), gains.reshape(batch_size, -1).mean(axis=0)
    )


@dataclass(frozen=True)
class ContextMixer:
    """A fitted model: the predictors' counts and the initial mixer state used for every text."""

    contexts: Contexts
    counts: ContextCounts
    start: MixerState

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        contexts: Contexts = Contexts(),
        *,
        common_keys: int = 1 << 21,
    ) -> ContextMixer:
        """Fit the model on every bit of every text. Nulls are treated as empty and duplicate rows all count.

        The initial state is trained on every distinct text in full, using counts that exclude that
        text and its duplicates to simulate unseen data.
        With no training texts, the model assigns eight bits to every byte.

        At most `common_keys` counts, for the most frequent contexts, are broadcast. The rest are joined
        to the texts, so their number is unbounded and the threshold does not affect results.
        """
        texts = docs.select(encode_utf8(text).alias("text"))

        def count_batch(batch: pa.RecordBatch) -> Iterator[Counts]:
            return (
                contexts.count(_normalise_texts(batch["text"][chunk]))
                for chunk in text_slices(batch["text"])
            )

        with releasing_shuffles(docs.sparkSession):
            total_bytes = (
                texts.agg(F.sum(octet_length("text") + 1)).collect()[0][0] or 0
            )
            counts = ContextCounts.gather(texts, count_batch, total_bytes, common_keys)
            return cls(
                contexts,
                counts,
                _fit_initial_state(texts, total_bytes, contexts, counts),
            )

    def score(
        self,
        docs: DataFrame,
        text: str = "text",
        extra_columns: Sequence[TextColumn] = (),
    ) -> DataFrame:
        """Add `score` (log10 probability of the full text) and `bits_per_byte` (lower is more typical) to `docs`.

        Existing columns with these names are replaced. Null or blank text is scored as just the end marker, and
        identical texts score the same. `extra_columns` run in the same Python worker, avoiding a second one per task.
        """
        contexts = self.contexts
        start = self.start
        make_block = self.counts.block_maker
        # If the text is not a top-level column (e.g. a nested field), append it as a temporary last column.
        num_columns = len(docs.columns)
        is_top_level = text in docs.columns
        text_index, input_df = (
            (docs.columns.index(text), docs)
            if is_top_level
            else (num_columns, docs.select("*", encode_utf8(text)))
        )
        renamed_df = input_df.toDF(
            *(f"column_{index}" for index in range(len(input_df.columns)))
        )

        def extract_texts(rows: pa.RecordBatch | pa.Table) -> pa.Array:
            return rows[text_index].cast(pa.large_binary()).fill_null(b"")

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = extract_texts(batch)
                for chunk in text_slices(texts):
                    yield make_block(
                        batch[chunk], contexts.within(_normalise_texts(texts[chunk]))
                    )

        def score_block(rows: pa.Table, tables: list[Counts]) -> pa.Table:
            raw_texts = extract_texts(rows).combine_chunks()
            texts = _normalise_texts(raw_texts)
            bits = code_lengths(texts, contexts, tables, start)
            rows = rows.select(range(num_columns)).append_column(
                "score", [-bits * math.log10(2)]
            )
            rows = rows.append_column(
                "bits_per_byte", [bits / [len(content) for content in texts]]
            )
            for column in extra_columns:
                rows = rows.append_column(column.name, column.kernel(raw_texts))
            return rows

        output_schema = (
            StructType(renamed_df.schema.fields[:num_columns])
            .add("score", "double")
            .add("bits_per_byte", "double")
        )
        for column in extra_columns:
            output_schema.add(column.name, column.result)
        temp_names = {
            name: unique_column_name(docs, name)
            for name in output_schema.names[num_columns:]
        }
        scored_df = self.counts.read(
            renamed_df.mapInArrow(build_blocks, BLOCK_SCHEMA),
            score_block,
            output_schema,
        )
        output_columns = {name: col(column) for name, column in temp_names.items()}
        return (
            scored_df.toDF(*docs.columns, *temp_names.values())
            .withColumns(output_columns)
            .drop(*temp_names.values())
        )


def _normalise_texts(raw_texts: pa.Array) -> list[bytes]:
    return [normalise_text(text) for text in raw_texts.to_pylist()]


def _iter_histories(
    texts: list[bytes],
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield chunks of (positions, histories, bytes), where a history is the preceding eight bytes as a uint64.

    Each text is left-padded with end markers.
    """
    data = np.frombuffer(
        (_END_MARKER * _HISTORY_BYTES).join([b"", *texts, b""]), np.uint8
    )
    is_text = np.ones(len(data), bool)
    is_text[
        sizes_to_offsets([_HISTORY_BYTES + len(text) for text in texts])[:, None]
        + np.arange(_HISTORY_BYTES)
    ] = False
    histories = sliding_uint64_view(data)[:-1]
    following = data[_HISTORY_BYTES:]
    is_text = is_text[_HISTORY_BYTES:]
    offset = 0
    for start in range(0, len(is_text), _CHUNK_BYTES):
        chunk = slice(start, start + _CHUNK_BYTES)
        positions = slice(offset, offset + np.count_nonzero(is_text[chunk]))
        yield positions, histories[chunk].copy()[is_text[chunk]], following[chunk][
            is_text[chunk]
        ]
        offset = positions.stop


def _counted(texts: list[bytes], order: int) -> Counts:
    keys = np.empty(sum(map(len, texts)), np.uint64)
    for positions, histories, following in _iter_histories(texts):
        keys[positions] = _ngram_keys(histories, following, order)
    keys.sort()
    return Counts.of_ascending(keys)


def _distinct_per_byte(
    texts: list[bytes], key_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `key_fn` to every (history, byte) pair and return the distinct keys in ascending order.

    A direct-mapped cache of recent keys drops most duplicates, which is cheaper than deduplicating by sorting.
    """
    slot_bits = (sum(map(len, texts)) // 8 + 1).bit_length()
    cache = np.zeros(1 << slot_bits, np.uint64)
    candidates = [np.empty(0, np.uint64)]
    # Zero hashes to slot 0, so initialise that slot to another value to avoid a false cache hit.
    cache[0] = 1
    for _, histories, following in _iter_histories(texts):
        keys = key_fn(histories, following)
        slots = hash_to_slots(keys, slot_bits)
        misses = np.flatnonzero(cache.take(slots) != keys)
        candidates.append(keys.take(misses))
        cache[slots.take(misses)] = candidates[-1]
    return distinct(np.concatenate(candidates))


def _factorize_keys(
    texts: list[bytes], order: int, left_out: np.ndarray | None
) -> tuple[np.ndarray, Counts, np.ndarray]:
    """Return the key ID of each byte (with trailing padding), the distinct keys, and a sample history per key.

    The keys carry negative counts that subtract `left_out` copies of each text from a count table.
    """
    if left_out is None:
        keys = _distinct_per_byte(texts, partial(_ngram_keys, order=order))
        frequencies = np.zeros(len(keys), np.int64)
    else:
        keys, frequencies = _counted(texts, order)
    offsets = sizes_to_offsets([len(text) for text in texts])
    key_ids = np.zeros(
        offsets[-1] + _BYTES_BETWEEN_UPDATES, np.min_scalar_type(len(keys))
    )
    # The history can be decoded from the key unless the context is hashed.
    key_index = HashIndex(keys)
    sample_histories = _histories_from_keys(keys)
    for positions, histories, following in _iter_histories(texts):
        key_ids[positions] = chunk_key_ids = key_index.of(
            _ngram_keys(histories, following, order)
        )
        if 8 * order > _CONTEXT_BITS:
            sample_histories[chunk_key_ids] = histories
    if left_out is not None:
        for text in np.flatnonzero(left_out != 1):
            np.add.at(
                frequencies,
                key_ids[offsets[text] : offsets[text + 1]],
                left_out[text] - 1,
            )
    return key_ids, Counts(keys, -frequencies), sample_histories


def _reduce_order(
    counts: Counts, histories: np.ndarray, order: int
) -> tuple[np.ndarray, Counts, np.ndarray]:
    """Roll keys up to a lower `order`, returning their new IDs, the summed counts and a sample history per new key."""
    reduced_keys = _ngram_keys(histories, counts.keys.astype(np.uint8), order)
    keys = distinct(reduced_keys)
    key_ids = HashIndex(keys).of(reduced_keys)
    frequencies = np.zeros(len(keys), np.int64)
    sample_histories = np.empty_like(keys)
    np.add.at(frequencies, key_ids, counts.times)
    sample_histories[key_ids] = histories
    return key_ids, Counts(keys, frequencies), sample_histories


def _ngram_keys(histories: np.ndarray, following: np.ndarray, order: int) -> np.ndarray:
    return _context_keys(histories, order) << 8 | following


def _context_keys(histories: np.ndarray, order: int) -> np.ndarray:
    contexts = histories >> 64 - 8 * order
    if 8 * order > _CONTEXT_BITS:
        contexts = mix64(mix64(contexts)) >> 64 - _CONTEXT_BITS
    elif 8 * order < _EXACT_CONTEXT_BITS:
        contexts <<= _EXACT_CONTEXT_BITS - 8 * order
    contexts |= order - 1 << _CONTEXT_BITS
    return contexts


def _histories_from_keys(keys: np.ndarray) -> np.ndarray:
    return keys >> 8 << 64 - _EXACT_CONTEXT_BITS


def _fit_initial_state(
    texts: DataFrame, total_bytes: int, contexts: Contexts, counts: ContextCounts
) -> MixerState:
    """Train a state on each fold of distinct texts and return their mean, weighted by texts per fold.

    Texts are assigned to folds by hash, so the result does not depend on input partitioning.
    """
    num_predictors = len(contexts.orders)
    make_block = counts.block_maker
    uniform_weights = np.full(
        (num_predictors, num_predictors + 1, 8), 1 / num_predictors, np.float32
    )
    default_state = MixerState(uniform_weights, np.ones(_CONFIDENCE_LEVELS, np.float32))

    def build_fold_block(fold: pa.Table) -> pa.Table:
        text_counts = (
            fold.group_by("text", use_threads=False)
            .aggregate([("copies", "sum")])
            .sort_by("text")
        )
        rows = pa.concat_batches(
            text_counts.rename_columns({"copies_sum": "copies"}).to_batches()
        )
        return pa.table(make_block(rows, contexts.within(rows["text"].to_pylist())))

    def train_fold(fold: pa.Table, tables: list[Counts]) -> pa.Table:
        predictions = contexts.predict(
            fold["text"].to_pylist(), tables, fold["copies"].to_numpy()
        )
        groups = predictions.groups()
        state = default_state
        for group in groups * math.ceil(_FEWEST_TUNING_STEPS / len(groups)):
            state = _mix(predictions, group, state, priced=False)[1]
        return pa.table({"texts": [len(fold)], "state": [np.append(*state).tolist()]})

    fold = pmod(
        xxhash64("text"), max(_FEWEST_FOLDS, math.ceil(total_bytes / SLICE_BYTES))
    )
    folds = (
        texts.mapInArrow(_count_duplicates, "text binary, copies long")
        .withColumn("fold", fold)
        .groupBy("fold")
    )
    with cleaning_up():
        states_df = counts.read(
            folds.applyInArrow(build_fold_block, BLOCK_SCHEMA),
            train_fold,
            "texts long, state array<double>",
        )
        grouped_params = states_df.select(
            "texts", posexplode("state").alias("place", "value")
        ).groupBy("place")
        means = sorted(
            grouped_params.agg(
                F.sum(col("value") * col("texts")) / F.sum("texts")
            ).collect()
        )
    if not means:
        return default_state
    weights, gains = np.split(
        np.array([mean for _, mean in means], np.float32), [uniform_weights.size]
    )
    return MixerState(weights.reshape(uniform_weights.shape), gains)


def _count_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield normalised texts with occurrence counts, pre-aggregating duplicates to reduce shuffle size."""
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            text_counts = Counter(_normalise_texts(batch["text"][chunk]))
            yield pa.record_batch(
                {"text": list(text_counts), "copies": list(text_counts.values())}
            )
