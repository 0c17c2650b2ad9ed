"""Tests for behavior that only matters at scale: skew handling, predicate pushdown and physical plan structure."""

import re

import pytest
from pyspark.sql.functions import (
    asc,
    col,
    desc_nulls_last,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from postpulse.operators import joins
from postpulse.operators.posts import recent
from postpulse.operators.rows import with_global_row_number
from postpulse.plans import crawl, dashboards, ingest, labels, reports
from postpulse.plans.common import DEFAULT_NOW, get_or_seed_gold
from tests.helpers import get_physical_plan, collect_sorted_tuples


@pytest.fixture
def partitions_as_planned(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def make_skewed_df(spark):
    """Build a DataFrame where a third of the rows share one hot key and another third have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 5_000)
    return spark.range(30_000, numPartitions=8).withColumn("key", key)


def make_lookup_df(spark):
    return spark.range(0, 5_000, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, nothing_is_small, how):
    expected_df = make_skewed_df(spark).join(make_lookup_df(spark), ["key"], how)
    assert collect_sorted_tuples(
        joins.salted_join(make_skewed_df(spark), make_lookup_df(spark), ["key"], how)
    ) == collect_sorted_tuples(expected_df)


def test_salted_join_distributes_hot_and_null_keys(
    spark, nothing_is_small, partitions_as_planned
):
    joined_df = joins.salted_join(
        make_skewed_df(spark), make_lookup_df(spark), ["key"], "left"
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_tuples(
            joined_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_salted_join_distributes_duplicate_rows(
    spark, nothing_is_small, partitions_as_planned
):
    joined_df = joins.salted_join(
        make_skewed_df(spark).select("key"), make_lookup_df(spark), ["key"]
    ).where("value = 0")
    assert joined_df.select(spark_partition_id()).distinct().count() >= 4


def test_detect_hot_keys_returns_only_high_frequency_keys(spark, inputs_are_large):
    assert len(joins.detect_hot_keys(make_skewed_df(spark), ["key"])) == 2
    assert joins.detect_hot_keys(make_skewed_df(spark), ["id"]) == []


def test_broadcast_respects_row_and_byte_thresholds(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    assert joins.broadcast_if_small(spark.range(10)).count() == 10
    assert joins.broadcast_if_small(spark.range(11)) is None
    assert (
        joins.broadcast_if_small(
            spark.range(2).select(repeat(lit("x"), 600).alias("wide"))
        )
        is None
    )


def test_global_row_number_spans_partitions_and_preserves_sort_order(
    spark, partitions_as_planned
):
    numbered_df = with_global_row_number(
        make_skewed_df(spark), [desc_nulls_last("key"), asc("id")], "place"
    )
    actual = numbered_df.collect()
    assert numbered_df.select(spark_partition_id()).distinct().count() == 8
    assert [row.place for row in actual] == list(range(1, 30_001))
    assert actual == sorted(
        actual, key=lambda row: (row.key is None, -(row.key or 0), row.id)
    )


@pytest.mark.parametrize(
    "job",
    [
        labels.text_enrich_all,
        labels.text_label_scores,
        ingest.project_post_fields,
        ingest.project_flatten_payload,
    ],
    ids=lambda job: job.__name__,
)
def test_parsing_and_labeling_do_not_shuffle(spark, awkward_data, job):
    plan = get_physical_plan(job(spark, awkward_data))
    assert "Exchange" not in plan and "BatchEvalPython" not in plan


def test_each_message_is_parsed_translated_and_classified_once(spark, awkward_data):
    plan = get_physical_plan(labels.author_sentiment_from_messages(spark, awkward_data))
    # Exclude the fallback parse, which handles the rare messages whose numbers the first parse reformats.
    parse_count = plan.count("from_json(") - plan.count(":[, regexp_replace(")
    assert (parse_count, plan.count("ArrowEvalPython")) == (1, 2)
    assert (
        get_physical_plan(labels.text_label_scores(spark, awkward_data)).count(
            "ArrowEvalPython"
        )
        == 2
    )


@pytest.mark.parametrize(
    "job",
    [
        reports.sentiment_timeline,
        reports.volume_spikes,
        reports.top_topics_per_hour,
        dashboards.sort_newest_first,
    ],
    ids=lambda job: job.__name__,
)
def test_window_calculations_avoid_single_partition(spark, awkward_data, job):
    assert "SinglePartition" not in get_physical_plan(job(spark, awkward_data))


def test_topk_mentions_applies_limit_before_shuffle(spark, awkward_data):
    plan = get_physical_plan(crawl.topk_mentions_per_user(spark, awkward_data))
    assert re.search(r"WindowGroupLimit .*10, Partial", plan)


def test_author_and_time_filters_are_pushed_down(spark, awkward_data):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    assert "EqualTo(author_id,40117)" in get_physical_plan(
        dashboards.filter_author_label(spark, awkward_data)
    )
    assert "GreaterThanOrEqual(created_at," in get_physical_plan(
        dashboards.filter_recent(spark, awkward_data)
    )
    gold_plan = get_physical_plan(
        recent(get_or_seed_gold(spark, awkward_data, None).snapshot(), DEFAULT_NOW)
    )
    assert "GreaterThan(created_ts," in gold_plan
    assert re.search(
        r"PartitionFilters: \[[^\]]*created_date#\d+ >= 2024-01-01", gold_plan
    )
