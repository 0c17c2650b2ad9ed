"""Near-duplicate detection with SimHash (Charikar, 2002), matching texts by fingerprint Hamming distance."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from postpulse.llm.batches import map_texts
from postpulse.llm.hamming import BITS, spanning_links
from postpulse.llm.hashing import shingle_hashes
from postpulse.operators.graph.components import compute_contractions
from postpulse.operators.graph.groups import flatten_groupings
from postpulse.operators.joins import detect_hot_keys, salted_join
from postpulse.operators.rows import unique_column_name
from postpulse.sources.scratch import Scratch, saved

# Bit counts are summed as uint16, so cap the batch size to avoid overflow.
_SHINGLES_PER_BATCH = (1 << 16) - 1


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the fingerprint of the full text as a signed long: the bitwise majority of its shingle hashes.

    Tied bits are 0. Null texts and texts without words have a fingerprint of zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bits = np.array(
            [
                _majority_bits(shingle_hashes(content, shingle_words))
                for content in texts.to_pylist()
            ]
        )
        return pa.array(np.packbits(bits).view(np.int64))

    return map_texts(compute_fingerprints, "long", text)


def near_duplicate_groups(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `component_id`, the lowest key in its connected component.

    Texts without words share a fingerprint, so they fall in the same component. Duplicate rows are preserved.
    Null keys are ignored when choosing `component_id`, which is null only if all the component's keys are null.
    """
    fingerprints_df = saved(
        docs.select(
            col(key).alias("key"), simhash(text, shingle_words).alias("fingerprint")
        )
    )
    grouped_df = _with_representatives(fingerprints_df, max_distance)
    return grouped_df.select(
        col("key").alias(key),
        "fingerprint",
        coalesce("leader", "key").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the lowest key in each group from `near_duplicate_groups`.

    Rows are returned unchanged. Null keys sort last. If rows tie, as exact duplicates do, only one is kept.
    """
    simhash_col, hash_col, id_col = (
        unique_column_name(docs, name) for name in ("fingerprint", "digest", "row")
    )
    hashed_df = docs.withColumns(
        {simhash_col: simhash(text, shingle_words), hash_col: xxhash64(text)}
    )
    # Materialise the row ids so that a task retry cannot assign different ones.
    hashed_df = saved(hashed_df.withColumn(id_col, monotonically_increasing_id()))
    sort_key = struct(isnull(key), key, hash_col, id_col)
    grouped_df = _with_representatives(
        hashed_df.select(sort_key, simhash_col).toDF("key", "fingerprint"), max_distance
    )
    duplicates_df = grouped_df.where(
        col("key")[id_col] != col("leader")[id_col]
    ).select(col("key")[id_col].alias(id_col))
    return hashed_df.join(duplicates_df.hint("shuffle_hash"), id_col, "left_anti").drop(
        simhash_col, hash_col, id_col
    )


def _with_representatives(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Add `leader` to `key, fingerprint` rows: the lowest key in the row's group, or null for singletons."""
    return _skew_safe_left_join(
        fingerprints_df,
        _find_representatives(fingerprints_df, max_distance),
        "fingerprint",
    )


def _skew_safe_left_join(
    left_df: DataFrame, right_df: DataFrame, join_key: str
) -> DataFrame:
    return salted_join(
        left_df,
        right_df,
        [join_key],
        "left",
        detect_hot_keys(left_df, [join_key], however_small=True),
    )


def _find_representatives(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return `fingerprint, leader` for groups with multiple rows. Fingerprints are deduplicated before the search."""
    with Scratch(fingerprints_df.sparkSession) as scratch:
        distinct_df = fingerprints_df.groupBy("fingerprint").agg(
            F.min("key").alias("key"), count("*").alias("copies")
        )
        distinct_df, num_distinct = scratch.save_counted(distinct_df)
        contractions = compute_contractions(
            spanning_links(distinct_df, num_distinct, max_distance), scratch
        )
        components_df = (
            flatten_groupings(contractions, scratch)
            if contractions
            else distinct_df.select("fingerprint", "fingerprint").limit(0)
        )
        members_df = distinct_df.join(
            components_df.toDF("fingerprint", "group"), "fingerprint", "left"
        )
        members_df = members_df.where(col("group").isNotNull() | (col("copies") > 1))
        members_df = scratch.save(
            members_df.withColumn("group", coalesce("group", "fingerprint"))
        )
        representatives_df = members_df.groupBy("group").agg(
            F.min("key").alias("leader")
        )
        return saved(
            _skew_safe_left_join(members_df, representatives_df, "group").select(
                "fingerprint", "leader"
            )
        )


def _majority_bits(hashes: np.ndarray) -> np.ndarray:
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)
