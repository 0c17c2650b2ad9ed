import random
from itertools import product

import numpy as np
import pytest

from postpulse.llm import hamming, jobs
from postpulse.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.helpers import collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_columns,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_parquet_table,
)


def compute_expected_clusters(rows):
    fingerprints = [brute_force.compute_simhash(text) for _, text in rows]
    clusters = brute_force.cluster_by_hamming_distance(fingerprints, 3)
    cluster_doc_ids = {
        fingerprint: [
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in clusters[fingerprint]
        ]
        for fingerprint in clusters
    }
    min_doc_ids = {
        fingerprint: min(
            (doc_id for doc_id in doc_ids if doc_id is not None), default=None
        )
        for fingerprint, doc_ids in cluster_doc_ids.items()
    }
    return [
        (doc_id, fingerprint, min_doc_ids[fingerprint])
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]


def make_near_duplicates():
    return [
        (10 * seed + variant, generate_text(seed, 900) + f" ENDING {variant}")
        for seed in range(3)
        for variant in range(4)
    ]


def test_allocate_search_radii_minimises_total_cost():
    costs = np.random.default_rng(0).integers(0, 99, (50, 3, 5)).astype(float)
    allocations, min_costs = hamming.allocate_search_radii(costs)
    valid_allocations = [
        candidate for candidate in product(range(5), repeat=3) if sum(candidate) == 4
    ]
    for query_costs, allocation, total_cost in zip(costs, allocations, min_costs):
        assert tuple(allocation) in valid_allocations
        assert (
            query_costs[range(3), allocation].sum()
            == total_cost
            == min(
                query_costs[range(3), candidate].sum()
                for candidate in valid_allocations
            )
        )


def test_correlated_bits_share_a_partition():
    bit_groups = np.arange(64) % 4
    partitions = hamming.partition_bits_by_correlation(
        np.where(bit_groups[:, None] == bit_groups, -0.9, 0.1), 4
    )
    assert sorted(partitions) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]


@pytest.mark.parametrize(
    ("distance", "claimed_count"), [(3, None), (3, 10**10), (6, None), (0, None)]
)
def test_connected_components_match_brute_force_with_skewed_buckets(
    spark, monkeypatch, distance, claimed_count
):
    monkeypatch.setattr(hamming, "_TILE_MEMBERS", 64)
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(100)] + [
        rng.getrandbits(22) for _ in range(400)
    ]
    for _ in range(500):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        )
    fingerprints = {value - 2**63 for value in fingerprints}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    ).coalesce(2)
    edges = collect_sorted_tuples(
        hamming.spanning_links(
            fingerprints_df, claimed_count or len(fingerprints), distance
        )
    )
    assert brute_force.find_connected_components(
        fingerprints, edges
    ) == brute_force.cluster_by_hamming_distance(fingerprints, distance)


def test_clusters_match_brute_force_on_near_duplicates_and_edge_cases(
    spark, nothing_is_small
):
    rows = make_near_duplicates() + make_edge_case_rows()
    actual = [
        (row[0], row[1] % 2**64, row[2])
        for row in collect_sorted_tuples(
            near_duplicate_groups(make_documents_df(spark, rows))
        )
    ]
    assert sort_rows(actual) == sort_rows(compute_expected_clusters(rows))
    assert len({row[2] for row in actual}) < len({row[1] for row in actual})


def test_deduplication_keeps_one_row_per_cluster_including_identical_rows(spark):
    rows = make_near_duplicates() + make_edge_case_rows()
    dropped_ids = {
        doc_id
        for doc_id, _, min_doc_id in compute_expected_clusters(make_near_duplicates())
        if doc_id != min_doc_id
    } | {901, 902}
    expected = {row for row in rows if row[0] not in dropped_ids} - {(None, None)}
    assert collect_columns(
        drop_near_duplicates(make_documents_df(spark, rows)), "doc_id", "text"
    ) == sort_rows(expected)


def test_near_duplicates_job_matches_brute_force(spark, smallest_data):
    docs = read_parquet_table(smallest_data, "documents").to_pydict()
    expected = compute_expected_clusters(list(zip(docs["doc_id"], docs["text"])))
    assert collect_sorted_tuples(
        jobs.near_duplicates(spark, smallest_data)
    ) == sort_rows(
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in expected
    )
