"""Hamming-distance similarity join on 64-bit fingerprints, using the general pigeonhole principle (Qin et al., 2018).

The bits are split into partitions, and each fingerprint assigns every partition an exclusive *search
radius*: it probes the buckets that differ from its own by fewer than that many bits. No neighbour is
missed as long as the radii sum to the maximum distance plus one. Each fingerprint chooses the radii
with the fewest estimated candidates, which avoids the partitions where it falls in a hot bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, explode

from postpulse.llm.batches import concat_ranges, slice_by_size
from postpulse.llm.counting import aggregate_counts
from postpulse.llm.hashing import GOLDEN_RATIO_64, mix64
from postpulse.operators.joins import estimate_num_partitions

BITS = 64
# Shuffling a probe costs about as much as verifying this many candidates.
_PROBE_COST = 32
# Buckets are split into tiles of about this many members.
_TILE_MEMBERS = 1024
# Track exact sizes for at most this many of the largest buckets. The rest are assumed average, which affects only cost.
_MAX_HOT_BUCKETS = 100_000
_FINGERPRINTS_PER_BATCH = 2048
_CANDIDATES_PER_BATCH = 1 << 20


def spanning_links(
    fingerprints: DataFrame, num_fingerprints: int, max_distance: int
) -> DataFrame:
    """Return `low, high` edges spanning the connected components of fingerprints at most `max_distance` bits apart.

    The `fingerprint` column of `fingerprints` must hold `num_fingerprints` distinct values. Every candidate
    is verified, but each task emits only a spanning forest of its matches, never all pairs in a bucket.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    fingerprints = fingerprints.select("fingerprint")
    partitions = partition_bits_by_correlation(
        _bit_correlations(fingerprints, num_fingerprints),
        _partition_count(num_fingerprints, max_distance),
    )
    prober = _Prober(
        partitions,
        max_distance,
        num_fingerprints,
        *_find_hot_buckets(fingerprints, num_fingerprints, partitions),
    )
    rows = fingerprints.mapInArrow(
        prober.rows, "tile long, is_probe boolean, fingerprint long"
    )
    tiles = rows.repartition(
        estimate_num_partitions(fingerprints), "tile"
    ).sortWithinPartitions("tile", "is_probe")
    return tiles.mapInArrow(
        lambda batches: _verify_candidates(batches, max_distance), "low long, high long"
    )


def partition_bits_by_correlation(
    correlations: np.ndarray, num_partitions: int
) -> list[list[int]]:
    """Greedily group the most correlated bits into `num_partitions` partitions of nearly equal size.

    This concentrates the skew in a few partitions and keeps the others selective.
    """
    abs_corr = np.abs(correlations) * (1 - np.eye(len(correlations)))
    unassigned = list(range(len(correlations)))
    partitions = []
    for remaining in range(num_partitions, 0, -1):
        size = len(unassigned) // remaining
        group = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        partitions.append(sorted(group))
    return partitions


def allocate_search_radii(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given `costs[query, partition, radius]`, return the cheapest radii that sum to the maximum radius, and their cost."""
    num_queries, num_partitions, num_radii = costs.shape
    min_costs, choices = costs[:, 0], []
    for part in range(1, num_partitions):
        total_costs = np.full((num_queries, num_radii, num_radii), np.inf)
        for radius in range(num_radii):
            total_costs[:, radius:, radius] = (
                min_costs[:, : num_radii - radius] + costs[:, part, radius, None]
            )
        min_costs = total_costs.min(axis=2)
        choices.append(total_costs.argmin(axis=2))
    radii = np.empty((num_queries, num_partitions), np.int64)
    remaining = np.full(num_queries, num_radii - 1)
    for part in range(num_partitions - 1, 0, -1):
        radii[:, part] = choices[part - 1][np.arange(num_queries), remaining]
        remaining -= radii[:, part]
    radii[:, 0] = remaining
    return radii, min_costs[:, -1]


def _partition_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the lowest-cost number of bit partitions for uniform fingerprints. Larger inputs get wider keys."""

    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        radii = [
            (max_distance + 1 + part) // num_partitions
            for part in range(num_partitions)
        ]
        num_probes = sum(
            math.comb(width, distance) for radius in radii for distance in range(radius)
        )
        return num_probes * (_PROBE_COST + num_fingerprints / 2**width)

    return min(range(1, max_distance + 2), key=estimate_cost)


def _bit_correlations(fingerprints: DataFrame, num_fingerprints: int) -> np.ndarray:
    def count_pairs(batch: pa.RecordBatch, counters: np.ndarray) -> None:
        raw_bytes = batch["fingerprint"].to_numpy().view(np.uint8)
        bits = (
            np.unpackbits(raw_bytes, bitorder="little")
            .reshape(-1, BITS)
            .astype(np.float64)
        )
        counters += (bits.T @ bits).astype(np.int64).ravel()

    joint_probs = aggregate_counts(fingerprints, BITS * BITS, count_pairs).reshape(
        BITS, BITS
    ) / max(num_fingerprints, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    std_products = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
    return np.divide(
        covariance,
        std_products,
        out=np.zeros_like(std_products),
        where=std_products > 0,
    )


def _mask_and_tag(partitions: list[list[int]], part: int) -> np.ndarray:
    """Return a partition's mask and tag. A fingerprint's bucket key is `fingerprint & mask ^ tag`."""
    return np.array(
        [sum(1 << bit for bit in partitions[part]), part * GOLDEN_RATIO_64 % 2**BITS],
        np.uint64,
    )


def _find_hot_buckets(
    fingerprints: DataFrame, num_fingerprints: int, partitions: list[list[int]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys of the buckets well above the average size, and their sizes."""
    masks_and_tags = (
        _mask_and_tag(partitions, part).view(np.int64).tolist()
        for part in range(len(partitions))
    )
    buckets = array(
        *(
            col("fingerprint").bitwiseAND(mask).bitwiseXOR(tag)
            for mask, tag in masks_and_tags
        )
    )
    avg_size = num_fingerprints / 2 ** min(map(len, partitions))
    bucket_sizes = (
        fingerprints.select(explode(buckets).alias("bucket")).groupBy("bucket").count()
    )
    hot_buckets = bucket_sizes.where(col("count") > 2 * avg_size + _PROBE_COST).orderBy(
        desc("count"), "bucket"
    )
    top_buckets = hot_buckets.limit(_MAX_HOT_BUCKETS).toArrow()
    bucket_keys = top_buckets["bucket"].to_numpy().view(np.uint64)
    return (
        np.sort(bucket_keys),
        top_buckets["count"].to_numpy()[np.argsort(bucket_keys)],
    )


@dataclass(frozen=True)
class _Prober:
    """Expands each fingerprint into member rows for its own buckets and probe rows for those within its search radii."""

    partitions: list[list[int]]
    max_distance: int
    count: int
    crowded: np.ndarray
    crowded_sizes: np.ndarray

    def rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _FINGERPRINTS_PER_BATCH):
                fingerprints = (
                    batch["fingerprint"][start : start + _FINGERPRINTS_PER_BATCH]
                    .to_numpy()
                    .view(np.uint64)
                )
                for part, radii in enumerate(self._reaches(fingerprints).T):
                    yield self._tiled(fingerprints, part, 0, is_probe=False)
                    for distance in range(radii.max()):
                        yield self._tiled(
                            fingerprints[radii > distance],
                            part,
                            distance,
                            is_probe=True,
                        )

    def _reaches(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's search radius per partition, pruning radii whose probe cost already rules them out."""
        costs = np.full(
            (len(fingerprints), len(self.partitions), self.max_distance + 2), np.inf
        )
        costs[:, :, 0] = 0
        min_costs = np.full(len(fingerprints), np.inf)
        for distance in range(self.max_distance + 1):
            for part, bits in enumerate(self.partitions):
                lower_bounds = costs[:, part, distance] + _PROBE_COST * math.comb(
                    len(bits), distance
                )
                if (can_improve := lower_bounds < min_costs).any():
                    candidate_counts = self._sizes(
                        self._buckets(fingerprints[can_improve], part, distance), part
                    ).sum(axis=1)
                    costs[can_improve, part, distance + 1] = (
                        lower_bounds[can_improve] + candidate_counts
                    )
            radii, min_costs = allocate_search_radii(costs)
        return radii

    def _buckets(
        self, fingerprints: np.ndarray, part: int, distance: int
    ) -> np.ndarray:
        """Return one row per fingerprint with the bucket keys exactly `distance` bits from its own."""
        mask, tag = _mask_and_tag(self.partitions, part)
        flip_masks = [
            sum(1 << bit for bit in bits)
            for bits in combinations(self.partitions[part], distance)
        ]
        return (fingerprints & mask ^ tag)[:, None] ^ np.array(flip_masks, np.uint64)

    def _sizes(self, buckets: np.ndarray, part: int) -> np.ndarray:
        avg_size = self.count / 2 ** len(self.partitions[part])
        if not len(self.crowded):
            return np.full(buckets.shape, avg_size)
        indices = np.searchsorted(self.crowded, buckets) % len(self.crowded)
        return np.where(
            self.crowded[indices] == buckets, self.crowded_sizes[indices], avg_size
        )

    def _tiled(
        self, fingerprints: np.ndarray, part: int, distance: int, is_probe: bool
    ) -> pa.RecordBatch:
        """Split large buckets into square tile grids. Members go to a row and probes to a column, so each pair is compared once."""
        buckets = self._buckets(fingerprints, part, distance)
        grid_sizes = np.ceil(self._sizes(buckets, part).ravel() / _TILE_MEMBERS).astype(
            np.int64
        )
        fingerprints = np.repeat(np.repeat(fingerprints, buckets.shape[1]), grid_sizes)
        grid_size = np.repeat(grid_sizes, grid_sizes).view(np.uint64)
        replica_index = concat_ranges(np.zeros_like(grid_sizes), grid_sizes).view(
            np.uint64
        )
        salt = mix64(mix64(fingerprints)) % grid_size
        row, column = (replica_index, salt) if is_probe else (salt, replica_index)
        tiles = mix64(np.repeat(buckets.ravel(), grid_sizes)) + row * grid_size + column
        columns = [
            tiles.view(np.int64),
            np.full(len(tiles), is_probe),
            fingerprints.view(np.int64),
        ]
        return pa.record_batch(columns, ["tile", "is_probe", "fingerprint"])


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare probes with their tile's members, which must sort first. Only the last tile's members carry over to the next batch."""
    member_tiles = members = np.empty(0, np.int64)
    for batch in batches:
        tiles, is_probe, fingerprints = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        member_tiles = np.append(member_tiles, tiles[~is_probe])
        members = np.append(members, fingerprints[~is_probe])
        probes = fingerprints[is_probe]
        starts = np.searchsorted(member_tiles, tiles[is_probe])
        sizes = np.searchsorted(member_tiles, tiles[is_probe], "right") - starts
        for chunk in slice_by_size(sizes, _CANDIDATES_PER_BATCH):
            low = members[concat_ranges(starts[chunk], sizes[chunk])]
            high = np.repeat(probes[chunk], sizes[chunk])
            is_match = (low < high) & (
                np.bitwise_count((low ^ high).view(np.uint64)) <= max_distance
            )
            yield _spanning_forest(low[is_match], high[is_match])
        member_tiles, members = (
            member_tiles[member_tiles == tiles[-1]],
            members[member_tiles == tiles[-1]],
        )


def _spanning_forest(low: np.ndarray, high: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each non-root node to its root, the smallest node in its connected component."""
    nodes, edges = np.unique(np.concatenate([low, high]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = nodes[roots] != nodes
    return pa.record_batch(
        {"low": nodes[roots][is_non_root], "high": nodes[is_non_root]}
    )
