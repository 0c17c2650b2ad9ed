"""Tests for rerunning jobs against the same output directory and querying the stored tables."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from postpulse.plans import dashboards, deployment, ingest, layers
from postpulse.plans.common import get_or_seed_gold
from postpulse.schemas import LANDED_SCHEMAS
from postpulse.sources.senders import FolderSender
from postpulse.streaming import feeds
from postpulse.streaming.control import run_available_now
from tests.helpers import at, append_input_rows, collect_sorted_tuples


@pytest.fixture
def data(tmp_path):
    """Create empty input tables and return their directory."""
    for table_name in LANDED_SCHEMAS:
        append_input_rows(tmp_path / "landed", table_name, [])
    return str(tmp_path / "landed")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "it's the output")


def post(post_id):
    return {
        "message_id": post_id,
        "id": str(post_id),
        "author_id": "a",
        "created_at": f"2024-01-01T00:30:0{post_id}Z",
    }


def read_json_bodies(folder):
    return [
        json.loads(file.read_text()) for file in sorted(Path(folder).rglob("*.json"))
    ]


def test_each_push_delivers_and_returns_only_current_run_rows(
    spark, data, output, tmp_path
):
    def push_to(destination):
        sender = FolderSender(f"{tmp_path}/{destination}")
        pushed_df = dashboards.sink_dashboard_push(
            spark, data, output=output, sender=sender
        )
        return [json.loads(row)["value"] for row, _ in collect_sorted_tuples(pushed_df)]

    append_input_rows(
        data, "labeled_posts", [{"author_id": "a", "sentiment_analysis": "POS"}]
    )
    assert push_to("first") == [1]
    append_input_rows(
        data, "labeled_posts", [{"author_id": "a", "sentiment_analysis": "POS"}]
    )
    assert push_to("first") == push_to("second") == [2]
    assert [body[0]["value"] for body in read_json_bodies(tmp_path / "first")] == [1, 2]
    assert [body[0]["value"] for body in read_json_bodies(tmp_path / "second")] == [2]


def test_failed_push_is_resent_with_same_payload_id(spark, data, output, tmp_path):
    sender = FolderSender(str(tmp_path / "remote"))

    def send_then_time_out(*args):
        sender(*args)
        raise TimeoutError("no answer")

    append_input_rows(
        data, "labeled_posts", [{"author_id": "a", "sentiment_analysis": "POS"}]
    )
    with pytest.raises(Exception, match="no answer"):
        dashboards.sink_dashboard_push(
            spark, data, output=output, sender=send_then_time_out
        )
    dashboards.sink_dashboard_push(spark, data, output=output, sender=sender)
    assert len(read_json_bodies(tmp_path / "remote")) == 1


def test_lookback_refresh_returns_only_newly_inserted_rows(spark, data, output):
    inserted_per_run = []
    for batch in ([post(1)], [], [post(2)]):
        append_input_rows(data, "bronze_posts", batch)
        inserted_per_run.append(
            collect_sorted_tuples(
                layers.gold_lookback_refresh(spark, data, output=output).select("id")
            )
        )
    assert inserted_per_run == [[("1",)], [], [("2",)]]


def test_second_merge_flags_only_new_rows_as_inserted(spark, data, output):
    append_input_rows(data, "bronze_posts", [post(1)])
    layers.merge_insert_only(spark, data, output=output)
    append_input_rows(data, "bronze_posts", [post(2)])
    merged_df = layers.merge_insert_only(spark, data, output=output)
    assert collect_sorted_tuples(merged_df.select("id", "inserted")) == [
        ("1", False),
        ("2", True),
    ]


def test_republishing_table_appends_only_new_rows(spark, data, output):
    for post_id in (2, 1):
        append_input_rows(data, "bronze_posts", [post(post_id)])
        published_df = ingest.sink_message_publish(spark, data, output=output)
    assert collect_sorted_tuples(published_df.select("message_id")) == [(1,), (2,)]


def test_push_ids_increase_monotonically_across_relabeling(
    spark, data, output, tmp_path
):
    append_input_rows(
        data, "labeled_posts", [{"author_id": "a", "sentiment_analysis": "POS"}]
    )
    gold = get_or_seed_gold(spark, data, output)
    sender = FolderSender(str(tmp_path / "remote"))
    run_available_now(feeds.author_feed_writer_from_table(gold, "a", sender))
    gold.append(gold.snapshot())
    run_available_now(feeds.author_feed_writer_from_table(gold, "a", sender))
    gold.replace(gold.snapshot().withColumn("sentiment_analysis", lit("NEG")))
    run_available_now(feeds.author_feed_writer_from_table(gold, "a", sender))
    assert [
        body[0]["Positive"] for body in read_json_bodies(tmp_path / "remote/sentiment")
    ] == ["1", "2", "0"]


def test_queries_read_stored_tables_in_new_session_using_wall_clock_time(
    spark, data, output
):
    def append_message(message_id, created_at):
        fields = {
            "id": str(message_id),
            "author_id": "a",
            "created_at": created_at.isoformat(),
            "text": "good",
        }
        body = json.dumps({"data": fields}).encode()
        append_input_rows(
            data,
            "broker_messages",
            [{"message_id": message_id, "enqueued_at": created_at, "body": body}],
        )

    append_input_rows(
        data,
        "lexicon",
        [{"model_name": "sentiment_analysis", "label": "POS", "term": "good"}],
    )
    append_input_rows(data, "watchlist", [{"username": "Bo"}])
    append_input_rows(
        data,
        "user_profiles",
        [{"id": "b", "username": "bo", "fetched_at": at("2024-01-01")}],
    )
    append_input_rows(
        data, "mention_log", [{"id": "9", "author_id": "a", "target_id": "b"}]
    )
    append_message(1, at("2024-06-01"))
    deployment.query_stored_tables(spark, data, output=output)
    append_message(2, datetime.now(UTC) + timedelta(hours=1))
    layers.stream_all_layers(spark, data, output=output)

    new_session = spark.newSession()
    missing_input_dir = "no input tables"
    assert collect_sorted_tuples(
        deployment.query_stored_tables(
            new_session, missing_input_dir, output=output, build=False
        ).drop("created_at")
    ) == [
        ("bronze", 1, "2", "a", None),
        ("bronze", 2, "1", "a", None),
        ("dim_users", None, "b", None, None),
        ("gold", None, "1", "a", None),
        ("gold", None, "2", "a", None),
        ("silver", 1, "2", "a", None),
        ("silver", 2, "1", "a", None),
        ("user_mentions", None, None, "a", "b"),
    ]
    silver_df = dashboards.sort_newest_first(
        new_session, missing_input_dir, table="silver.posts", warehouse=output
    )
    assert collect_sorted_tuples(silver_df.select("row_position", "id", "text_en")) == [
        (1, "2", "good"),
        (2, "1", "good"),
    ]
    users_df = dashboards.scan_table(
        new_session, missing_input_dir, table="silver.dim_users", warehouse=output
    )
    assert collect_sorted_tuples(users_df) == [("b", None, "bo")]
    assert collect_sorted_tuples(
        dashboards.filter_recent(
            new_session, missing_input_dir, warehouse=output
        ).select("id")
    ) == [("2",)]
    assert collect_sorted_tuples(
        dashboards.agg_sentiment_summary(
            new_session, missing_input_dir, warehouse=output
        )
    ) == [("a", 2, 0, 0)]
