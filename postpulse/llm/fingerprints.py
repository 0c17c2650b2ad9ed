"""Document fingerprints based on FracMinHash (scaled MinHash) sketches of word shingles.

A sketch keeps every shingle hash in the lowest `1 / scale` of the hash range, so it grows with the
text and all texts are sampled at the same rate. Sketches are therefore mergeable and can estimate the
containment of a short text in a much longer one, which fixed-size sketches cannot (Irber et al., 2022).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_remove,
    array_union,
    coalesce,
    get,
    lit,
    size,
    sort_array,
    split,
    try_divide,
    when,
)

from postpulse.llm.batches import to_list_array, sizes_to_offsets, map_texts
from postpulse.llm.hashing import shingle_hashes


@dataclass(frozen=True)
class ShingleSketcher:
    """Builds sketches as sorted arrays of 63-bit hashes, sampling `shingle_words`-word shingles at rate `1 / scale`."""

    scale: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.scale < 1 or self.shingle_words < 1:
            raise ValueError("scale and shingle_words must be at least 1")

    @property
    def highest_hash(self) -> int:
        return ((1 << 63) - 1) // self.scale

    def sketch(self, text: Column | str) -> Column:
        """Compute the sketch of the full text, ignoring ASCII case, whitespace differences and duplicate shingles.

        If all hashes exceed the threshold, the minimum is kept so short texts remain distinguishable.
        Null, empty or blank text produces an empty sketch.
        """

        def sketch_batch(texts: pa.Array) -> pa.Array:
            sketches = [self._sketch_of(content) for content in texts.to_pylist()]
            return to_list_array(
                sizes_to_offsets([len(sketch) for sketch in sketches]),
                np.concatenate(sketches),
            )

        return map_texts(sketch_batch, "array<bigint>", text)

    def merged(self, left: Column, right: Column) -> Column:
        """Return the sketch of the union of both shingle sets, downsampling smaller-scale sketches to this scale."""
        union = sort_array(array_union(left, right))
        return F.filter(
            union, lambda value, index: (value <= self.highest_hash) | (index == 0)
        )

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of `query` shingles in `reference`; null if `query` is too short to be sampled."""
        is_sampled = get(query, 0) <= self.highest_hash
        return when(is_sampled, size(array_intersect(query, reference)) / size(query))

    def _sketch_of(self, text: bytes) -> np.ndarray:
        hashes = (shingle_hashes(text, self.shingle_words) >> np.uint64(1)).view(
            np.int64
        )
        return (
            np.unique(hashes[hashes <= max(self.highest_hash, hashes.min())])
            if len(hashes)
            else hashes
        )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two shingle sets. Return 1 if both sketches are empty."""
    intersection_size = size(array_intersect(left, right))
    return coalesce(
        try_divide(intersection_size, size(left) + size(right) - intersection_size),
        lit(1.0),
    )


def serialize_sketch(sketch: Column) -> Column:
    """Serialize a sketch as a comma-separated string of decimal hashes."""
    return array_join(sketch.cast("array<string>"), ",")


def deserialize_sketch(fingerprint: Column) -> Column:
    """Parse a sketch from the string produced by `serialize_sketch`."""
    return array_remove(split(fingerprint, ","), "").cast("array<bigint>")
