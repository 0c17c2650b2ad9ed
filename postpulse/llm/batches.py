"""Running NumPy and Arrow code over texts inside tasks, a bounded number of bytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.types import DataType

from postpulse.operators.rows import unique_column_name, with_column_computed_once

SLICE_BYTES = 4 << 20


class TextColumn(NamedTuple):
    """A column to be computed in another operator's pass: `kernel` gets a slice of the texts as bytes."""

    name: str
    kernel: Callable[[pa.Array], pa.Array]
    result: DataType


def encode_utf8(text: Column | str) -> Column:
    """The bytes of a text; none for null."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("binary"), lit(b"")
    )


def map_texts(
    kernel: Callable[..., pa.Array],
    result: DataType | str,
    text: Column | str,
    *others: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """One value per row from `kernel`, which gets slices of the texts as bytes, and of the `others`."""

    def apply(*columns: pa.Array) -> pa.Array:
        parts = text_slices(columns[0], slice_bytes)
        return pa.concat_arrays(
            [kernel(*(column[part] for column in columns)) for part in parts]
        )

    return arrow_udf(apply, result)(encode_utf8(text), *others)


def with_struct_fields(rows: DataFrame, record: Column) -> DataFrame:
    """`rows` and the fields of a costly struct, computed once. They replace columns of the same names."""
    name = unique_column_name(rows, "record")
    packed = with_column_computed_once(rows, name, record)
    return packed.withColumns(
        {field: col(name)[field] for field in packed.schema[name].dataType.names}
    ).drop(name)


def slice_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive ranges of items whose sizes add up to `budget` at most. A larger item stands alone."""
    ends = np.cumsum(sizes, dtype=np.int64)
    begin = 0
    while begin < len(sizes):
        end = max(
            begin + 1,
            int(np.searchsorted(ends, ends[begin] - sizes[begin] + budget, "right")),
        )
        yield slice(begin, end)
        begin = end


def text_slices(texts: pa.Array, budget: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive ranges of whole texts with about `budget` bytes each."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + 1, budget)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Batches sorted by `key`, cut again so that the rows of one key are never parted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*held, batch])
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group:
            yield batch[:last_group]
        held = [batch[last_group:]]
    yield from held


def as_strings(texts: pa.Array) -> pa.Array:
    """Bytes as strings; bytes that are not UTF-8 become U+FFFD."""
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets at which they begin, followed by the total."""
    _, offsets, data = texts.buffers()
    kind = (
        np.int64 if texts.type in (pa.large_binary(), pa.large_string()) else np.int32
    )
    bounds = np.frombuffer(offsets, kind, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def sizes_to_offsets(sizes: Iterable[int] | np.ndarray) -> np.ndarray:
    """Where items of these sizes begin when laid end to end, followed by the total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """`range(begin, begin + size)` for each pair, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(begins - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """`values` cut into one list per pair of neighbouring `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Columns of equal length as one struct column."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
