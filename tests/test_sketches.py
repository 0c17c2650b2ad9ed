"""Tests that sketch estimates match exact results within their error bounds."""

import random
from collections import Counter, defaultdict

from postpulse.operators import sketches
from postpulse.plans import common_sql, network, reports
from tests.helpers import (
    at,
    frame,
    read_input_rows,
    records,
    run_sql,
    collect_sorted_tuples,
)


def assert_close_counts(estimates, exact_counts):
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - count) <= max(0.05 * count, 2)
        for key, count in exact_counts.items()
    )


def assert_heavy_hitters(heavy_hitters, mentions):
    exact_counts = Counter(
        (row["created_ts"].date(), row["target_id"])
        for row in mentions
        if row["created_ts"]
    )
    daily_totals = Counter(
        row["created_ts"].date() for row in mentions if row["created_ts"]
    )
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.005 * daily_totals[key[0]]
    } <= {row[:2] for row in heavy_hitters}
    for day, target_id, estimate, total in heavy_hitters:
        assert total == daily_totals[day]
        assert exact_counts[day, target_id] >= 0.003 * total
        assert abs(estimate - exact_counts[day, target_id]) <= 0.001 * total


def test_active_authors_within_error_bounds(spark, data):
    authors_by_period = defaultdict(list)
    for row in run_sql(
        data,
        f"FROM {common_sql.filter_valid_event_time('bronze_posts')} WHERE author_id IS NOT NULL",
    ).to_pylist():
        created_ts = row["created_ts"]
        for period in (
            ("hour", at(f"{created_ts:%Y-%m-%d %H}")),
            ("day", at(f"{created_ts:%Y-%m-%d}")),
            ("all", None),
        ):
            authors_by_period[period].append(row["author_id"])
    actual = collect_sorted_tuples(reports.approx_active_authors(spark, data))
    assert {row[:2]: row[2] for row in actual} == {
        period: len(ids) for period, ids in authors_by_period.items()
    }
    assert_close_counts(
        {row[:2]: row[3] for row in actual},
        {period: len(set(ids)) for period, ids in authors_by_period.items()},
    )


def test_active_authors_when_cardinality_far_exceeds_sketch_size(spark):
    posts_df = spark.range(300_000).selectExpr(
        "string(id % 200000) AS author_id", "'2024-01-01T00:00:00Z' AS created_at"
    )
    estimates = {
        row["grain"]: row["authors"]
        for row in records(sketches.estimate_active_authors(posts_df))
    }
    assert_close_counts(estimates, dict.fromkeys(["hour", "day", "all"], 200_000))


def test_active_authors_with_empty_input(spark):
    assert collect_sorted_tuples(
        sketches.estimate_active_authors(frame(spark, "bronze_posts", []))
    ) == [("all", None, 0, 0)]


def test_lag_quantiles_within_error_bounds(spark, data):
    lags_by_hour = defaultdict(list)
    lag_ms_sql = "floor((epoch_us(received_at) - epoch_us(created_ts)) / 1000)"
    received_at_sql = common_sql.to_utc("received_at")
    for row in run_sql(
        data,
        f"SELECT {received_at_sql} AS t, {lag_ms_sql} AS ms FROM {common_sql.filter_valid_event_time('bronze_posts')}",
    ).to_pylist():
        lags_by_hour[at(f"{row['t']:%Y-%m-%d %H}")].append(row["ms"])
    actual = collect_sorted_tuples(reports.approx_lag_quantiles(spark, data))
    assert {hour: post_count for hour, post_count, *_ in actual} == {
        hour: len(values) for hour, values in lags_by_hour.items()
    }
    for hour, post_count, *quantiles in actual:
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            assert value in lags_by_hour[hour]
            assert (
                sum(ms <= value for ms in lags_by_hour[hour])
                >= (probability - 0.005) * post_count
            )
            assert (
                sum(ms < value for ms in lags_by_hour[hour])
                <= (probability + 0.005) * post_count
            )


def test_most_mentioned_within_error_bounds(spark, data):
    assert_heavy_hitters(
        collect_sorted_tuples(network.approx_most_mentioned(spark, data)),
        read_input_rows(data, "mention_log"),
    )


def test_most_mentioned_when_cardinality_far_exceeds_sketch_size(spark):
    target_ids = (
        ["hub"] * 20_000
        + ["just in"] * 300
        + ["just out"] * 179
        + [str(n) for n in range(39_521)]
    )
    random.Random(1).shuffle(target_ids)
    rows = [
        {"id": "1", "target_id": target_id, "created_ts": at("2024-01-01")}
        for target_id in target_ids
    ]
    assert_heavy_hitters(
        collect_sorted_tuples(
            sketches.estimate_most_mentioned(
                frame(spark, "mention_log", rows).coalesce(2)
            )
        ),
        rows,
    )


def test_two_hop_audience_within_error_bounds(spark, data):
    in_neighbors = defaultdict(set)
    for row in read_input_rows(data, "mention_log"):
        if row["author_id"] is not None:
            in_neighbors[row["target_id"]].add(row["author_id"])
    roots = run_sql(data, f"FROM {common_sql.WATCHED_ACCOUNTS}")["id"].to_pylist()
    exact_counts = {
        root: len(
            in_neighbors[root].union(
                *(in_neighbors[neighbor] for neighbor in in_neighbors[root])
            )
        )
        for root in roots
    }
    estimates = dict(
        collect_sorted_tuples(network.approx_two_hop_audience(spark, data))
    )
    assert_close_counts(estimates, exact_counts)
    assert all(estimates[root] == 0 for root, size in exact_counts.items() if size == 0)
