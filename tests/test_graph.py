"""Test the iterative graph jobs against brute-force implementations, and the crawl on a small, hand-checkable graph."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from postpulse.operators.graph import moves
from postpulse.operators.graph.communities import (
    _CommunitySearch,
    detect_communities,
    modularity,
)
from postpulse.operators.graph.components import connected_components
from postpulse.operators.graph.crawl import crawl, endpoint_profiles, build_log_lookup
from postpulse.operators.graph.influence import compute_pagerank
from postpulse.operators.graph.reach import compute_reachability
from postpulse.operators.graph.threads import count_quick_replies, find_thread_roots
from postpulse.plans import common_sql, network
from postpulse.sources.scratch import Scratch
from tests.helpers import at, frame, read_input_rows, run_sql, collect_sorted_tuples


def make_mention_rows(edges):
    return [
        {"id": str(n), "author_id": author, "target_id": target}
        for n, (author, target) in enumerate(edges)
    ]


def mention_log(spark, edges):
    return frame(spark, "mention_log", make_mention_rows(edges))


def ids(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "id string")


def make_chain_edges(prefix, length):
    return list(pairwise(f"{prefix}{n}" for n in range(length)))


def compute_expected_components(rows):
    components = {}
    for row in rows:
        endpoints = [
            node for node in (row["author_id"], row["target_id"]) if node is not None
        ]
        merged = set().union(*(components.get(node, {node}) for node in endpoints))
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (
            (account, min(component), len(component))
            for account, component in components.items()
        ),
        key=repr,
    )


def compute_expected_reach(rows, roots):
    visited = {root: (0, root) for root in roots}
    while True:
        candidates = defaultdict(list)
        for row in rows:
            if (
                row["target_id"] in visited
                and row["author_id"] is not None
                and row["author_id"] not in visited
            ):
                hops, root = visited[row["target_id"]]
                candidates[row["author_id"]].append((hops + 1, root))
        if not candidates:
            return sorted(
                ((account, *shortest) for account, shortest in visited.items()),
                key=repr,
            )
        visited.update({account: min(paths) for account, paths in candidates.items()})


def compute_exact_influence(rows):
    mentions = {
        (r["author_id"], r["target_id"], r["id"])
        for r in rows
        if r["author_id"] not in (None, r["target_id"])
    }
    node_index = {
        account: n
        for n, account in enumerate(
            {node for mention in mentions for node in mention[:2]}
        )
    }
    adjacency = np.zeros((len(node_index), len(node_index)))
    for author, target, _ in mentions:
        adjacency[node_index[target], node_index[author]] += 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(node_index), 0.15),
    )
    return dict(zip(node_index, scores))


def compute_expected_threads(parents):
    def find_root(post_id):
        for depth in range(len(parents)):
            if parents[post_id] not in parents:
                return post_id, depth
            post_id = parents[post_id]
        return None, None

    return sorted(((post_id, *find_root(post_id)) for post_id in parents), key=repr)


def test_components_match_reference_implementation(spark, data):
    assert collect_sorted_tuples(
        network.graph_components(spark, data)
    ) == compute_expected_components(read_input_rows(data, "mention_log"))


def test_components_handle_long_chains_and_isolated_nodes(spark):
    edges = [
        *make_chain_edges("c", 600),
        ("10", "9"),
        ("9", "10"),
        ("self", "self"),
        (None, "unnamed"),
    ]
    assert collect_sorted_tuples(
        connected_components(mention_log(spark, edges))
    ) == compute_expected_components(make_mention_rows(edges))


def test_reachability_matches_breadth_first_search(spark, data):
    roots = run_sql(data, f"FROM {common_sql.WATCHED_ACCOUNTS}")["id"].to_pylist()
    assert collect_sorted_tuples(
        network.graph_reach_hops(spark, data)
    ) == compute_expected_reach(read_input_rows(data, "mention_log"), roots)


def test_reachability_handles_deep_chains_with_back_edges_and_ties(spark):
    edges = [
        *make_chain_edges("c", 14),
        ("c13", "9"),
        ("c13", "10"),
        ("c12", "c1"),
        ("9", "c0"),
        ("10", "outside"),
        (None, "9"),
    ]
    roots = ["9", "10", "unmentioned"]
    assert collect_sorted_tuples(
        compute_reachability(ids(spark, *roots), mention_log(spark, edges))
    ) == compute_expected_reach(make_mention_rows(edges), roots)


def test_reachability_traverses_long_chains_in_few_iterations(spark, monkeypatch):
    one_way = make_chain_edges("c", 300)
    two_way = make_chain_edges("t", 300)
    edges = [
        *one_way,
        *two_way,
        *((b, a) for a, b in two_way),
        ("c299", "10"),
        ("t299", "9"),
    ]
    edges += [
        ("tie", "c0"),
        ("tie", "t0"),
        ("fork", "c5"),
        ("fork", "t3"),
        ("fork", "c9"),
        ("beyond", "fork"),
    ]
    edges += [
        *make_chain_edges("ring", 5),
        ("ring4", "ring0"),
        ("c100", "ring0"),
        ("c20", "c60"),
    ]
    saved_dfs, original_save = [], Scratch.save
    monkeypatch.setattr(
        Scratch,
        "save",
        lambda scratch, df: saved_dfs.append(df) or original_save(scratch, df),
    )
    actual = collect_sorted_tuples(
        compute_reachability(ids(spark, "9", "10"), mention_log(spark, edges))
    )
    assert actual == compute_expected_reach(make_mention_rows(edges), ["9", "10"])
    assert len(saved_dfs) < 70


def test_reachability_is_exact_on_deep_random_graph(spark, nothing_is_small):
    rng = random.Random(2)
    edges = [
        (str(n), str(n + rng.randint(-3, 2)))
        for n in range(90)
        for _ in range(rng.choice([0, 0, 1, 2]))
    ]
    edges += [(str(n), str(n - 2)) for n in range(2, 90)]
    actual = collect_sorted_tuples(
        compute_reachability(ids(spark, "0", "1"), mention_log(spark, edges))
    )
    assert actual == compute_expected_reach(make_mention_rows(edges), ["0", "1"])
    assert max(hops for _, hops, _ in actual) > 30


def test_pagerank_is_within_one_percent_of_exact_solution(spark, data):
    scores = dict(collect_sorted_tuples(network.graph_influence_rank(spark, data)))
    assert scores == pytest.approx(
        compute_exact_influence(read_input_rows(data, "mention_log")), rel=0.01
    )


def test_pagerank_converges_on_graph_with_hub_chain_and_cycle(spark):
    edges = [
        *((f"fan{n}", "c0") for n in range(400)),
        *make_chain_edges("c", 30),
        ("c29", "c28"),
        ("fan1", "dead end"),
    ]
    scores = dict(collect_sorted_tuples(compute_pagerank(mention_log(spark, edges))))
    assert scores == pytest.approx(
        compute_exact_influence(make_mention_rows(edges)), rel=0.01
    )


def test_thread_roots_match_naive_parent_traversal(spark, data):
    fields = f"message_id, {common_sql.data_fields('id')}, {common_sql.linked_id('replied_to')} AS parent"
    reply_edges = run_sql(
        data,
        "FROM "
        + common_sql.deduplicate_posts(
            f"(SELECT {fields} FROM {common_sql.parse_messages()})"
        ),
    )
    parents = dict(
        zip(reply_edges["id"].to_pylist(), reply_edges["parent"].to_pylist())
    )
    assert collect_sorted_tuples(
        network.reply_thread_roots(spark, data)
    ) == compute_expected_threads(parents)


def test_thread_roots_handle_deep_chains_cycles_and_missing_parents(spark):
    parents = {
        **dict(make_chain_edges("deep", 300)),
        "a": "b",
        "b": "c",
        "c": "a",
        "tail": "a",
        "self": "self",
        "top": None,
    }
    posts_df = spark.createDataFrame(parents.items(), "id string, parent_id string")
    assert collect_sorted_tuples(
        find_thread_roots(posts_df)
    ) == compute_expected_threads(parents)


def test_quick_replies_match_brute_force_with_multiple_timestamps_per_id(spark):
    rng = random.Random(5)
    start = at("1969-12-31 23:30:00")
    timestamps = [
        start + timedelta(seconds=100 * n, microseconds=offset)
        for n in range(40)
        for offset in (-1, 0, 1)
    ]
    posts = [
        (
            rng.choice("abcdefg"),
            rng.choice(["a", "b", "x", None]),
            rng.choice(timestamps),
        )
        for _ in range(300)
    ]
    expected = []
    for post_id, created_ts in {
        (post_id, created_ts) for post_id, _, created_ts in posts
    }:
        quick_replies = [
            r
            for r in posts
            if r[1] == post_id != r[0]
            and created_ts <= r[2] <= created_ts + timedelta(seconds=600)
        ]
        if quick_replies:
            expected.append(
                (
                    post_id,
                    created_ts,
                    len({reply[0] for reply in quick_replies}),
                    min(reply[2] for reply in quick_replies),
                )
            )
    posts_df = spark.createDataFrame(
        posts, "id string, parent_id string, created_ts timestamp"
    )
    assert sorted(
        collect_sorted_tuples(count_quick_replies(posts_df, posts_df))
    ) == sorted(expected)


def test_communities_recover_clusters_that_share_a_hub(spark):
    rng = random.Random(3)
    clusters = [
        [f"{cluster_id}-{member}" for member in range(9)] for cluster_id in range(12)
    ]
    edges = [
        edge
        for cluster in clusters
        for edge in combinations(cluster, 2)
        if rng.random() < 0.7
    ]
    edges += [(member, "hub") for cluster in clusters for member in cluster]
    edges += [(first[0], second[1]) for first, second in pairwise(clusters)]
    membership = {
        account: community
        for account, community, _ in collect_sorted_tuples(
            detect_communities(mention_log(spark, edges))
        )
    }
    assert [
        len({membership[member] for member in cluster}) for cluster in clusters
    ] == [1] * len(clusters)
    assert len({membership[cluster[0]] for cluster in clusters}) == len(clusters)


def test_communities_cover_every_account_and_do_not_span_components(spark, sample_data):
    rows = read_input_rows(sample_data, "mention_log")
    membership_df = network.graph_communities(spark, sample_data)
    component_by_account = {
        account: component_id
        for account, component_id, _ in compute_expected_components(rows)
    }
    actual = collect_sorted_tuples(membership_df)
    sizes = Counter(community for _, community, _ in actual)
    assert sorted(account for account, _, _ in actual) == sorted(component_by_account)
    assert all(
        component_by_account[account] == component_by_account[community]
        and community <= account
        for account, community, _ in actual
    )
    assert all(size == sizes[community] for _, community, size in actual)
    assert modularity(frame(spark, "mention_log", rows), membership_df) > 0.5


def test_communities_do_not_depend_on_the_join_strategy(spark, awkward_data, request):
    broadcast_result = collect_sorted_tuples(
        network.graph_communities(spark, awkward_data)
    )
    request.getfixturevalue("nothing_is_small")
    assert (
        collect_sorted_tuples(network.graph_communities(spark, awkward_data))
        == broadcast_result
    )


@pytest.mark.parametrize("heaviest", [2, 1 << 33])
def test_multi_block_sweep_selects_best_move_for_each_node(
    spark, monkeypatch, inputs_are_large, heaviest
):
    monkeypatch.setattr(moves, "_BYTES_PER_BLOCK", 1_000)
    rng = random.Random(5)
    weights = Counter()
    strength = Counter()
    group_strength = Counter()
    pairs = [(hub, node) for hub in (1, 4) for node in range(5, 80)] + [
        rng.sample(range(80), 2) for _ in range(90)
    ]
    for src, dst in [*pairs, (1, 4)]:
        weight = rng.choice([1] * 30 + [heaviest])
        weights.update({(src, dst): weight, (dst, src): weight})
        strength.update({src: weight, dst: weight})
    group_by_node = {node: rng.randrange(50) for node in range(82)}
    inverse_total_strength = 1 / strength.total()
    for node, current_group in group_by_node.items():
        group_strength[current_group] += strength[node]
    tie_breakers = dict(spark.range(50).select("id", xxhash64("id")).collect())
    expected = []
    expected_surplus = 0
    for node, current_group in group_by_node.items():
        weight_by_group, strength_fraction = (
            Counter({current_group: 0}),
            strength[node] * inverse_total_strength,
        )
        for neighbour in (dst for src, dst in weights if src == node):
            weight_by_group[group_by_node[neighbour]] += weights[node, neighbour]
        gains = {
            group: weight - strength_fraction * group_strength[group]
            for group, weight in weight_by_group.items()
        }
        expected_surplus += gains[current_group]
        gains[current_group] += strength_fraction * strength[node] + 1e-9
        best_group = max(
            (gain, tie_breakers[group], group) for group, gain in gains.items()
        )[2]
        expected.append(
            (node, strength[node], best_group if node % 4 else current_group)
        )
    edges = [
        (node, neighbour, weight, strength[node])
        for (node, neighbour), weight in weights.items()
    ]
    assignments = [
        (node, strength[node], group, group_strength[group])
        for node, group in group_by_node.items()
    ]
    with Scratch(spark) as scratch:
        edges = scratch.save(
            spark.createDataFrame(
                edges, "node long, other long, weight long, strength long"
            )
        )
        assignments = scratch.save(
            spark.createDataFrame(
                assignments, "node long, strength long, group long, mass long"
            )
        )
        with moves.AdjacencyBlocks(edges, assignments) as adjacency:
            candidates = scratch.save(
                adjacency.candidates(
                    assignments, col("node") % 4 != 0, inverse_total_strength
                )
            )
        assert candidates.where("node = 1").count() > 5
        assert sorted(collect_sorted_tuples(adjacency.grouping(candidates))) == expected
        assert candidates.agg(F.sum("surplus")).first()[0] == pytest.approx(
            expected_surplus
        )


def test_sweeps_shuffle_far_fewer_rows_than_edge_count(spark, monkeypatch):
    sc = spark.sparkContext
    original_sweep = _CommunitySearch._sweep
    shuffle_record_counts = []
    tracker = sc.statusTracker()
    jvm_context = sc._jsc.sc()

    def instrumented_sweep(*args):
        job_group = f"sweep-{len(shuffle_record_counts)}"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            result = original_sweep(*args)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        jvm_context.listenerBus().waitUntilEmpty()
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        attempts = [
            jvm_context.statusStore().lastStageAttempt(stage_id)
            for stage_id in stage_ids
            if tracker.getStageInfo(stage_id)
        ]
        shuffle_record_counts.append(
            sum(attempt.shuffleWriteRecords() for attempt in attempts)
        )
        return result

    monkeypatch.setattr(_CommunitySearch, "_sweep", instrumented_sweep)
    edges = list(combinations(map(str, range(60)), 2))
    detect_communities(mention_log(spark, edges))
    assert 0 < max(shuffle_record_counts) < len(edges) / 4


def test_algorithms_handle_graph_of_isolated_nodes(spark):
    isolated_df = mention_log(spark, [("a", "a"), (None, "b")])
    assert (
        collect_sorted_tuples(connected_components(isolated_df))
        == collect_sorted_tuples(detect_communities(isolated_df))
        == [("a", "a", 1), ("b", "b", 1)]
    )
    assert collect_sorted_tuples(compute_pagerank(isolated_df)) == []
    assert collect_sorted_tuples(compute_reachability(ids(spark), isolated_df)) == []


def test_crawl_duplicates_edges_unless_frontier_is_distinct(spark):
    lookup = build_log_lookup(
        mention_log(spark, [("B", "A"), ("B", "A"), ("C", "A"), ("D", "B"), ("A", "B")])
    )
    roots_df = ids(spark, "unmentioned", "A")
    first_hop = {(1, "B", "A"): 2, (1, "C", "A"): 1}
    assert Counter(collect_sorted_tuples(crawl(roots_df, lookup))) == {
        **first_hop,
        (2, "D", "B"): 2,
        (2, "A", "B"): 2,
    }
    edges_df = crawl(roots_df, lookup, distinct_frontier=True)
    assert Counter(collect_sorted_tuples(edges_df)) == {
        **first_hop,
        (2, "D", "B"): 1,
        (2, "A", "B"): 1,
    }


def test_user_dimension_has_no_row_limit(spark):
    edges_df = mention_log(spark, [(str(n), "0") for n in range(150)])
    profiles_df = frame(spark, "user_profiles", [{"id": str(n)} for n in range(200)])
    assert endpoint_profiles(edges_df, profiles_df).count() == 150
