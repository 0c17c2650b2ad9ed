"""How often each byte followed each context, in a table that grows with the corpus.

A *key* is a context's 56 bits and then the byte. The table is stored in shards of whole contexts. Its most
frequent contexts are broadcast; a block of texts asks the shards for each of its other contexts, once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, monotonically_increasing_id
from pyspark.sql.types import StructType

from postpulse.llm.batches import sizes_to_offsets, concat_ranges
from postpulse.llm.hashing import mix64
from postpulse.sources.scratch import releasing_shuffles, saved

BLOCK_SCHEMA = "rows binary, questions array<struct<shard:long,contexts:binary>>"
_QUERIES_TYPE = pa.list_(pa.struct({"shard": pa.int64(), "contexts": pa.binary()}))
_TEXT_BYTES_PER_SHARD = 8 << 20
# Contexts that differ only in so many low bits share a shard. The gaps between their keys then stay small,
# and take few bytes when packed, however many shards there are.
_NEIGHBOUR_BITS = 16
_KEYS_PER_MERGE = 1 << 18
# Reading past so many keys takes about as long as searching for one.
_KEYS_PER_SEARCH = 4


class Counts(NamedTuple):
    """Distinct `keys` in ascending order, and how many `times` each was seen."""

    keys: np.ndarray
    times: np.ndarray

    @classmethod
    def summed(cls, parts: Iterable[Counts]) -> Counts:
        """The sum of `parts`. They are merged a few at a time, so only the sum has to fit in memory."""
        total, waiting, size = _merge_counts([]), [], 0
        for part in parts:
            waiting.append(part)
            size += len(part.keys)
            if size >= max(_KEYS_PER_MERGE, len(total.keys) // 8):
                total = _add_counts(total, _merge_counts(waiting))
                waiting = []
                size = 0
        return _add_counts(total, _merge_counts(waiting))

    @classmethod
    def tallied(cls, keys: np.ndarray, times: np.ndarray) -> Counts:
        """The sum of `times` for each of the `keys`, which may repeat and come in any order."""
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        firsts = _run_starts(keys)
        return cls(keys[firsts], np.add.reduceat(times[order], firsts))

    @classmethod
    def of_ascending(cls, keys: np.ndarray) -> Counts:
        """How often each of the ascending `keys` occurs among them."""
        firsts = _run_starts(keys)
        return cls(keys[firsts], np.diff(firsts, append=len(keys)))

    @classmethod
    def unpacked(cls, column: pa.ChunkedArray) -> Counts:
        """The sum of a column of `packed` counts."""
        halves = (_decompress_columns(part.as_py()) for part in column)
        return cls.summed(
            cls(gaps.cumsum(), times.view(np.int64)) for gaps, times in halves
        )

    def packed(self) -> bytes:
        return _compress_columns(_delta_encode(self.keys), self.times.astype(np.uint64))

    def compact(self) -> Counts:
        """For lookups only: these positive counts in the narrowest type that holds them."""
        return Counts(
            self.keys,
            self.times.astype(np.min_scalar_type(-1 - self.times.max(initial=0))),
        )

    def take(self, places: np.ndarray | slice) -> Counts:
        return Counts(self.keys[places], self.times[places])

    def of(self, contexts: np.ndarray) -> Counts:
        """All counts of some distinct, ascending contexts."""
        begins, ends = self._bounds(contexts)
        return self.take(concat_ranges(begins, ends - begins))

    def around(self, keys: np.ndarray) -> Counts:
        """All counts of the contexts of some ascending keys, with those between them if that is cheaper."""
        (begin, _), (_, end) = self._bounds(keys[[0, -1]] >> 8)
        span = self.take(slice(begin, end))
        return (
            span
            if end - begin <= _KEYS_PER_SEARCH * len(keys)
            else span.of(distinct(keys >> 8))
        )

    def lacks(self, contexts: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.ones(len(contexts), bool)
        return (
            self.keys.take(self.keys.searchsorted(contexts << 8), mode="clip") >> 8
            != contexts
        )

    def whole_contexts(self, keys: int) -> Iterator[slice]:
        """Consecutive ranges of about so many keys that part no context."""
        begins = distinct(self._bounds(self.keys[::keys] >> 8)[0])
        return starmap(slice, pairwise([*begins, len(self.keys)]))

    def _bounds(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.keys.searchsorted(contexts << 8), self.keys.searchsorted(
            contexts << 8 | 255, "right"
        )


@dataclass(frozen=True)
class BlockBuilder:
    """Makes rows of the schema `BLOCKS` inside tasks."""

    common: Broadcast
    shards: int

    def __call__(self, rows: pa.RecordBatch, contexts: np.ndarray) -> pa.RecordBatch:
        """One block: `rows`, and for each shard those of their `contexts` that were not broadcast."""
        rare = contexts[self.common.value.lacks(contexts)]
        questions = [
            (shard, _compress_columns(_delta_encode(rare[places])))
            for shard, places in _partition_by_shard(rare, self.shards)
        ]
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema) as writer:
            writer.write_batch(rows)
        content = zstandard.compress(sink.getvalue().to_pybytes(), 1)
        return pa.record_batch(
            {"rows": [content], "questions": pa.array([questions], _QUERIES_TYPE)}
        )


@dataclass(frozen=True)
class ContextCounts:
    """The whole table: the `common` contexts in every worker, and the `rare` ones in their shards."""

    common: Broadcast
    rare: DataFrame
    shards: int

    @classmethod
    def gather(
        cls,
        rows: DataFrame,
        count: Callable[[pa.RecordBatch], Iterable[Counts]],
        text_bytes: int,
        common_keys: int,
    ) -> ContextCounts:
        """Sum what `count` finds in `rows`, which hold `text_bytes`. At most `common_keys` keys are broadcast."""
        shards = 1 + text_bytes // _TEXT_BYTES_PER_SHARD

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for counts in count(batch):
                    numbers, places = zip(
                        *_partition_by_shard(counts.keys >> 8, shards)
                    )
                    yield pa.record_batch(
                        {
                            "shard": numbers,
                            "counts": [counts.take(at).packed() for at in places],
                        }
                    )

        dealt = rows.mapInArrow(deal, "shard long, counts binary").groupBy("shard")
        table = saved(
            dealt.applyInArrow(
                _split_by_magnitude,
                "shard long, magnitude long, size long, counts binary",
            )
        )
        keys, lowest = 0, math.inf
        for magnitude, size in sorted(
            table.groupBy("magnitude").sum("size").collect(), reverse=True
        ):
            keys += size
            lowest = magnitude if keys <= common_keys else lowest
        is_common = col("magnitude") >= lowest
        common = Counts.unpacked(table.where(is_common).toArrow()["counts"]).compact()
        return cls(
            rows.sparkSession.sparkContext.broadcast(common),
            table.where(~is_common),
            shards,
        )

    @property
    def block_maker(self) -> BlockBuilder:
        return BlockBuilder(self.common, self.shards)

    def read(
        self,
        blocks: DataFrame,
        kernel: Callable[[pa.Table, list[Counts]], pa.Table],
        result: StructType | str,
    ) -> DataFrame:
        """Apply `kernel` to each block's rows and to tables that together hold all counts of its contexts."""
        with releasing_shuffles(blocks.sparkSession):
            common = self.common
            stored = saved(blocks.withColumn("block", monotonically_increasing_id()))
        questions = stored.select("block", inline("questions")).groupBy("shard")
        answers = questions.cogroup(self.rare.groupBy("shard")).applyInArrow(
            _answers, "block long, counts binary"
        )

        def apply(block: pa.Table, answered: pa.Table) -> pa.Table:
            rows = pa.ipc.open_stream(
                zstandard.decompress(block["rows"][0].as_py())
            ).read_all()
            return kernel(
                rows, [common.value, Counts.unpacked(answered["counts"]).compact()]
            )

        return (
            stored.drop("questions")
            .groupBy("block")
            .cogroup(answers.groupBy("block"))
            .applyInArrow(apply, result)
        )


def prefix_counts(tables: Sequence[Counts], asked: Counts) -> Iterator[np.ndarray]:
    """How often each asked key occurs in the sum of `tables` and `asked`, with its last 0, 1, ..., 8 bits ignored."""
    keys, times = map(
        np.concatenate, zip(asked, *(table.around(asked.keys) for table in tables))
    )
    order = np.argsort(keys, kind="stable")
    keys = keys.take(order)
    before = sizes_to_offsets(times.take(order))
    runs = np.flatnonzero(order < len(asked.keys))
    # Keys that agree form a run. A border between two runs goes once all bits that differ across it are ignored.
    borders = np.full(len(before), 256, np.uint16)
    borders[1:-1] = np.minimum(keys[1:] ^ keys[:-1], 256)
    for ignored in range(9):
        stays = borders >= 1 << ignored
        kept = np.flatnonzero(stays)
        runs = stays.cumsum().take(runs) - 1
        borders = borders.take(kept)
        before = before.take(kept)
        yield np.diff(before).take(runs)


def distinct(values: np.ndarray, *, mostly_sorted: bool = False) -> np.ndarray:
    """The distinct values in ascending order. Sorting finds them faster than the hashing of `np.unique`."""
    values = np.sort(values, stable=mostly_sorted)
    return values[_run_starts(values)]


def _merge_counts(parts: list[Counts]) -> Counts:
    return Counts.tallied(
        *map(
            np.concatenate,
            zip(Counts(np.empty(0, np.uint64), np.empty(0, np.int64)), *parts),
        )
    )


def _add_counts(total: Counts, more: Counts) -> Counts:
    """The sum of both, without sorting either again. It uses up `total`."""
    if not len(total.keys):
        return more
    places = total.keys.searchsorted(more.keys)
    is_known = total.keys.take(places, mode="clip") == more.keys
    total.times[places[is_known]] += more.times[is_known]
    if is_known.all():
        return total
    return Counts(
        *(
            np.insert(old, places[~is_known], new)
            for old, new in zip(total, more.take(~is_known))
        )
    )


def _split_by_magnitude(shard: pa.Table) -> pa.Table:
    """A shard's sums, parted by the binary magnitude of how often their context was seen."""
    number = shard["shard"][0].as_py()
    counts = Counts.unpacked(shard["counts"])
    firsts = _run_starts(counts.keys >> 8)
    magnitudes = np.log2(np.add.reduceat(counts.times, firsts)).astype(np.uint8)
    parts = _group_indices(
        np.repeat(magnitudes, np.diff(firsts, append=len(counts.keys)))
    )
    return pa.Table.from_pylist(
        [
            {
                "shard": number,
                "magnitude": m,
                "size": len(at),
                "counts": counts.take(at).packed(),
            }
            for m, at in parts
        ]
    )


def _answers(questions: pa.Table, shard: pa.Table) -> pa.Table:
    counts = Counts.unpacked(shard["counts"])
    found = [
        counts.of(_decompress_columns(gaps).cumsum()).packed()
        for gaps in questions["contexts"].to_pylist()
    ]
    return pa.table(
        {"block": questions["block"], "counts": pa.array(found, pa.binary())}
    )


def _partition_by_shard(
    contexts: np.ndarray, shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    hashes = mix64(mix64(contexts >> _NEIGHBOUR_BITS)) >> 32
    return _group_indices((hashes * shards >> 32).astype(np.min_scalar_type(shards)))


def _group_indices(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each label that occurs, and its places in ascending order."""
    order = np.argsort(labels, kind="stable")
    firsts = _run_starts(labels[order])
    return zip(labels[order[firsts]].tolist(), np.split(order, firsts[1:]))


def _run_starts(values: np.ndarray) -> np.ndarray:
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return np.flatnonzero(starts)


def _delta_encode(ascending: np.ndarray) -> np.ndarray:
    return np.diff(ascending, prepend=np.uint64(0))


def _compress_columns(*columns: np.ndarray) -> bytes:
    """Equally long columns of mostly small 64-bit words, compressed with their bytes of equal rank together.

    Ranks that are zero throughout are left out. A header tells the number of columns and the ranks of each.
    """
    ranks = [
        math.ceil(int(column.max(initial=1)).bit_length() / 8) for column in columns
    ]
    planes = (
        column.view(np.uint8).reshape(-1, 8).T[:used].copy()
        for column, used in zip(columns, ranks)
    )
    return zstandard.compress(b"".join([bytes([len(ranks), *ranks]), *planes]), 1)


def _decompress_columns(content: bytes) -> np.ndarray:
    data = np.frombuffer(zstandard.decompress(content), np.uint8)
    ranks = data[1 : 1 + data[0]].tolist()
    planes = data[1 + len(ranks) :].reshape(sum(ranks), -1)
    columns = np.zeros((len(ranks), planes.shape[1], 8), np.uint8)
    targets = (
        column[:, rank] for column, used in zip(columns, ranks) for rank in range(used)
    )
    for target, plane in zip(targets, planes):
        target[:] = plane
    return columns.view(np.uint64)[..., 0]
