"""Exact substring deduplication: remove every repeated passage in a corpus using partitioned suffix arrays.

A *window* is the `length` bytes at a given offset. Its *anchor* (minimizer) is the minimum hash of its shorter
substrings, so identical windows share an anchor and the corpus's suffixes can be partitioned by anchor.
Adjacent windows usually share an anchor too, and are shuffled together as a *segment*.

1. Split texts into segments. A segment whose anchor is unique in the corpus cannot contain duplicates.
2. Fetch the bytes of the remaining segments, once per distinct segment, along with its occurrence count.
3. In each task, build suffix arrays over blocks of complete anchor groups. A window is a duplicate if the
   suffixes that share its `length` bytes account for at least two occurrences.
4. Recursively split anchors with too many windows for one block, using longer substrings. At the last
   level an anchor is the hash of a full window, so groups stay small and no duplicate is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    first,
    inline,
    lit,
    octet_length,
    struct,
    substring,
    when,
    xxhash64,
)

from postpulse.llm.batches import (
    flatten_bytes,
    sizes_to_offsets,
    map_texts,
    concat_ranges,
    slice_by_size,
    encode_utf8,
    rebatch_by_key,
    with_struct_fields,
)
from postpulse.llm.hashing import window_hashes
from postpulse.llm.suffix_sort import lcp_array, suffix_array
from postpulse.operators.joins import (
    detect_hot_keys,
    lookup_join,
    estimate_num_partitions,
    salted_join,
)
from postpulse.operators.rows import unique_column_name, with_column_computed_once
from postpulse.sources.scratch import Scratch, saved

# Texts and distinct segments are both keyed by two 64-bit hashes, so a segment can be processed as a text.
_TEXT_KEYS = ["owner", "content"]
_SEGMENT_KEYS = ["anchor", "digest"]
_SEGMENT_SCHEMA = "owner long, content long, copies long, start int, windows int, anchor long, digest long"
_RUN_SCHEMA = "anchor long, digest long, first int, size int"
_SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_CHUNK_BYTES = 1 << 15


def with_repeats(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    length: int = 200,
    block_windows: int = 1 << 17,
) -> DataFrame:
    """Add `spans` and `kept` to `docs`, replacing any columns with those names.

    `spans` holds the maximal byte ranges (`start`, `end`) covered by `length`-byte substrings that also
    occur elsewhere, in the same text or another. All occurrences count, including overlapping ones. `kept`
    holds the remaining bytes. Null texts are treated as empty, and texts shorter than `length` have no spans.
    `key` is used only to distribute rows and may be null or non-unique; duplicate rows count as occurrences.
    """
    docs_with_runs, runs_col = _with_runs(docs, text, key, length, block_windows)

    def remove_spans(texts: pa.Array, runs_per_text: pa.Array) -> pa.Array:
        spans = [_runs_to_spans(runs, length) for runs in _run_pairs(runs_per_text)]
        deduplicated = [
            b"".join(_split_around_spans(*text_and_spans))
            for text_and_spans in zip(texts.to_pylist(), spans)
        ]
        return pa.array(
            list(zip(spans, deduplicated)),
            pa.struct([("spans", pa.list_(_SPAN_TYPE)), ("kept", pa.binary())]),
        )

    result = map_texts(
        remove_spans,
        "spans array<struct<start:int,end:int>>, kept binary",
        text,
        runs_col,
    )
    return with_struct_fields(docs_with_runs, result).drop(runs_col)


def remove_repeats(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    length: int = 200,
    block_windows: int = 1 << 17,
) -> DataFrame:
    """Remove the spans found by `with_repeats` from `text`, along with any character split by a span boundary.

    Rows left with only whitespace are dropped. Rows without spans are unchanged, including null and empty texts.
    """
    docs_with_runs, runs_col = _with_runs(docs, text, key, length, block_windows)

    def remove_spans(texts: pa.Array, runs_per_text: pa.Array) -> pa.Array:
        spans = (_runs_to_spans(runs, length) for runs in _run_pairs(runs_per_text))
        parts_per_text = (
            _split_around_spans(*text_and_spans)
            for text_and_spans in zip(texts.to_pylist(), spans)
        )
        return pa.array(
            [
                "".join(part.decode(errors="ignore") for part in parts)
                for parts in parts_per_text
            ],
            pa.string(),
        )

    deduplicated_col = unique_column_name(docs_with_runs, "rest")
    is_unchanged = col(runs_col).isNull()
    docs_with_runs = with_column_computed_once(
        docs_with_runs,
        deduplicated_col,
        map_texts(remove_spans, "string", when(~is_unchanged, col(text)), runs_col),
    )
    docs_with_runs = docs_with_runs.where(
        is_unchanged | col(deduplicated_col).rlike(r"\S")
    )
    return docs_with_runs.withColumn(
        text, when(is_unchanged, col(text)).otherwise(col(deduplicated_col))
    ).drop(runs_col, deduplicated_col)


def _with_runs(
    docs: DataFrame, text: str, key: str, length: int, block_windows: int
) -> tuple[DataFrame, str]:
    """Return `docs` with a column of each text's runs of duplicate windows (null if none), and that column's name."""
    if length < 1:
        raise ValueError("length must be at least 1")
    key_hash_col, text_hash_col, runs_col = (
        unique_column_name(docs, name) for name in (*_TEXT_KEYS, "runs")
    )
    keyed_docs = docs.withColumns(
        {key_hash_col: xxhash64(key), text_hash_col: xxhash64(encode_utf8(text))}
    )
    texts = keyed_docs.select(
        key_hash_col, text_hash_col, encode_utf8(text), lit(1).cast("long")
    ).toDF(*_TEXT_KEYS, "bytes", "copies")
    # The composite join key can be skewed only when many rows share both `key` and text.
    hot_text_keys = (
        detect_hot_keys(texts, _TEXT_KEYS) if detect_hot_keys(docs, [key]) else []
    )
    with Scratch(docs.sparkSession) as scratch:
        runs = _RepeatSearch(length, max(1, length // 6), block_windows).repeated_runs(
            texts, hot_text_keys, scratch
        )
        runs_per_text = saved(
            runs.groupBy(*_TEXT_KEYS).agg(
                collect_set(array("first", "size")).alias("runs")
            )
        )
    runs_lookup = _hint_hash_join(
        runs_per_text.toDF(key_hash_col, text_hash_col, runs_col)
    )
    return (
        salted_join(
            keyed_docs,
            runs_lookup,
            [key_hash_col, text_hash_col],
            "left",
            hot_text_keys,
        ).drop(key_hash_col, text_hash_col),
        runs_col,
    )


def _hint_hash_join(build_side: DataFrame) -> DataFrame:
    """Hint a shuffle hash join built on this side (a few bytes per text), so the texts are streamed without sorting."""
    return build_side.hint("shuffle_hash")


@dataclass(frozen=True)
class _RepeatSearch:
    """One level of the search for duplicate `length`-byte windows, with anchors hashed from `anchor_bytes` bytes."""

    length: int
    anchor_bytes: int
    block_windows: int

    def repeated_runs(
        self, texts: DataFrame, hot_text_keys: list[int], scratch: Scratch
    ) -> DataFrame:
        """Return `owner, content, first, size` rows, each a run of `size` duplicate windows starting at offset `first`."""
        segments = scratch.save(texts.mapInArrow(self._segments, _SEGMENT_SCHEMA))
        duplicate_anchors = (
            segments.groupBy("anchor")
            .agg(F.sum("copies").alias("copies"))
            .where("copies > 1")
            .select("anchor")
        )
        hot_anchors = detect_hot_keys(segments, ["anchor"], however_small=True)
        candidates = scratch.save(
            salted_join(
                segments, duplicate_anchors, ["anchor"], "left_semi", hot_anchors
            )
        )
        scratch.release(segments)
        distinct_segments = scratch.save(
            self._fetched(candidates, texts, hot_text_keys)
        )
        hot_segment_keys = detect_hot_keys(
            candidates, _SEGMENT_KEYS, however_small=bool(hot_anchors)
        )
        candidate_runs = salted_join(
            candidates,
            scratch.save(self._runs_in(distinct_segments, scratch)),
            _SEGMENT_KEYS,
            hot=hot_segment_keys,
        )
        scratch.release(distinct_segments)
        return candidate_runs.select(
            *_TEXT_KEYS, (col("start") + col("first")).alias("first"), "size"
        )

    def _fetched(
        self, candidates: DataFrame, texts: DataFrame, hot_text_keys: list[int]
    ) -> DataFrame:
        """Return `anchor, digest, bytes, copies` for each distinct segment, reading the bytes from one occurrence."""
        first_occurrence = (
            first(name).alias(name) for name in (*_TEXT_KEYS, "start", "windows")
        )
        distinct_segments = candidates.groupBy(*_SEGMENT_KEYS).agg(
            F.sum("copies").alias("copies"), *first_occurrence
        )
        segment_list = collect_list(
            struct(*_SEGMENT_KEYS, "copies", "start", "windows")
        ).alias("wanted")
        segments_per_text = _hint_hash_join(
            distinct_segments.groupBy(*_TEXT_KEYS).agg(segment_list)
        )
        size = col("windows") + (self.length - 1)
        return (
            salted_join(
                texts.drop("copies"), segments_per_text, _TEXT_KEYS, hot=hot_text_keys
            )
            .select("bytes", inline("wanted"))
            .select(
                *_SEGMENT_KEYS,
                substring("bytes", col("start") + 1, size).alias("bytes"),
                "copies",
            )
        )

    def _runs_in(self, distinct_segments: DataFrame, scratch: Scratch) -> DataFrame:
        """Find the runs of duplicate windows in distinct segments, deferring oversized anchors to the next level."""
        anchor_sizes = distinct_segments.groupBy("anchor").agg(
            F.sum(self._windows_in("bytes")).alias("windows")
        )
        oversized_anchors, num_oversized = scratch.save_counted(
            anchor_sizes.where(col("windows") > self.block_windows).select("anchor")
        )
        if not num_oversized:
            return self._sorted_runs(distinct_segments)
        runs = self._sorted_runs(
            lookup_join(distinct_segments, oversized_anchors, ["anchor"], "left_anti")
        )
        # Deduplicate, since the fetch join emits a segment once for every row with the same key and text.
        deferred_segments = lookup_join(
            distinct_segments, oversized_anchors, ["anchor"], "left_semi"
        ).distinct()
        if self.anchor_bytes == self.length:
            return runs.union(self._sorted_runs(deferred_segments))
        next_level = replace(
            self, anchor_bytes=self.length - (self.length - self.anchor_bytes) // 4
        )
        return runs.union(
            next_level.repeated_runs(
                scratch.save(deferred_segments.toDF(*_TEXT_KEYS, "bytes", "copies")),
                [],
                scratch,
            )
        )

    def _sorted_runs(self, distinct_segments: DataFrame) -> DataFrame:
        partitioned = distinct_segments.repartition(
            estimate_num_partitions(distinct_segments), "anchor"
        ).sortWithinPartitions("anchor")
        return partitioned.mapInArrow(self._runs, _RUN_SCHEMA)

    def _windows_in(self, bytes_col: str) -> Column:
        return octet_length(bytes_col) - (self.length - 1)

    def _segments(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["bytes"])
            chunk_segments = [
                self._cut(data, offsets, chunk_start)
                for chunk_start in range(0, len(data) - self.length + 1, _CHUNK_BYTES)
            ]
            if not chunk_segments:
                continue
            rows, starts, window_counts, anchors = map(
                np.concatenate, zip(*chunk_segments)
            )
            view, ends = data.data, starts + window_counts + (self.length - 1)
            digests = (
                xxhash.xxh3_64_intdigest(view[start:end])
                for start, end in zip(starts.tolist(), ends.tolist())
            )
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(rows) for name in (*_TEXT_KEYS, "copies")
                    },
                    "start": (starts - offsets[rows]).astype(np.int32),
                    "windows": window_counts.astype(np.int32),
                    "anchor": anchors.view(np.int64),
                    "digest": np.fromiter(digests, np.uint64).view(np.int64),
                }
            )

    def _cut(
        self, data: np.ndarray, offsets: np.ndarray, chunk_start: int
    ) -> tuple[np.ndarray, ...]:
        """Return the row, offset, window count and anchor of each segment in the chunk starting at `chunk_start`."""
        hashes = window_hashes(
            data[chunk_start : chunk_start + _CHUNK_BYTES + self.length - 1],
            self.anchor_bytes,
        )
        # Pack the offset into the low bits so that each occurrence of an anchor starts a new segment.
        # Two identical windows therefore never share a segment, even in periodic text.
        offset_bits = np.uint64((_CHUNK_BYTES + self.length).bit_length())
        packed_hashes = (hashes << offset_bits) | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _rolling_minimum(
            packed_hashes, self.length - self.anchor_bytes + 1
        )
        text_offsets = offsets[
            np.searchsorted(offsets, chunk_start) : np.searchsorted(
                offsets, chunk_start + len(minimizers) + self.length
            )
        ]
        boundaries = (
            np.concatenate([text_offsets, text_offsets - (self.length - 1)])
            - chunk_start
        )
        is_segment_start = np.append(True, minimizers[1:] != minimizers[:-1])
        is_segment_start[
            boundaries[(boundaries >= 0) & (boundaries < len(minimizers))]
        ] = True
        starts = np.flatnonzero(is_segment_start)
        rows = np.searchsorted(offsets, starts + chunk_start, "right") - 1
        in_bounds = starts + chunk_start + self.length <= offsets[rows + 1]
        columns = (
            rows,
            starts + chunk_start,
            np.diff(starts, append=len(minimizers)),
            minimizers[starts] >> offset_bits,
        )
        return tuple(column[in_bounds] for column in columns)

    def _runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "anchor"):
            _, group_starts = np.unique(batch["anchor"].to_numpy(), return_index=True)
            window_counts = np.diff(flatten_bytes(batch["bytes"])[1]) - (
                self.length - 1
            )
            bounds = np.append(group_starts, len(batch))
            for anchor_slice in slice_by_size(
                np.add.reduceat(window_counts, group_starts), self.block_windows
            ):
                yield self._runs_in_block(
                    batch[bounds[anchor_slice.start] : bounds[anchor_slice.stop]]
                )

    def _runs_in_block(self, block: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flatten_bytes(block["bytes"])
        is_window_start = np.zeros(len(data), bool)
        is_window_start[
            concat_ranges(offsets[:-1], np.diff(offsets) - (self.length - 1))
        ] = True
        suffixes = suffix_array(data, is_window_start, self.length)
        group_starts = np.flatnonzero(
            lcp_array(data, suffixes, self.length) < self.length
        )
        occurrence_counts = np.repeat(block["copies"].to_numpy(), np.diff(offsets))[
            suffixes
        ]
        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[suffixes] = np.repeat(
            np.add.reduceat(occurrence_counts, group_starts) > 1,
            np.diff(group_starts, append=len(suffixes)),
        )
        is_run_start = np.append(True, is_duplicate[1:] != is_duplicate[:-1])
        is_run_start[offsets[:-1]] = True
        starts = np.flatnonzero(is_run_start)
        sizes = np.diff(starts, append=len(data))[is_duplicate[starts]]
        starts = starts[is_duplicate[starts]]
        rows = np.searchsorted(offsets, starts, "right") - 1
        runs = {
            "first": (starts - offsets[rows]).astype(np.int32),
            "size": sizes.astype(np.int32),
        }
        return pa.record_batch(
            {name: block[name].take(rows) for name in _SEGMENT_KEYS} | runs
        )


def _rolling_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _run_pairs(runs_per_text: pa.Array) -> Iterator[list[list[int]]]:
    """Return each text's runs as a list of `[first, size]` pairs."""
    pairs = runs_per_text.flatten().flatten().to_numpy().reshape(-1, 2)
    bounds = sizes_to_offsets(
        runs_per_text.value_lengths().fill_null(0).to_numpy()
    ).tolist()
    return (pairs[start:end].tolist() for start, end in zip(bounds, bounds[1:]))


def _runs_to_spans(runs: list[list[int]], length: int) -> list[tuple[int, int]]:
    """Convert runs of windows to byte ranges, merging overlapping and adjacent ranges."""
    spans: list[tuple[int, int]] = []
    for start, size in sorted(runs):
        end = start + size + length - 1
        if spans and start <= spans[-1][1]:
            start = spans[-1][0]
            end = max(end, spans.pop()[1])
        spans.append((start, end))
    return spans


def _split_around_spans(content: bytes, spans: list[tuple[int, int]]) -> list[bytes]:
    boundaries = [0, *(offset for span in spans for offset in span), len(content)]
    return [content[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
