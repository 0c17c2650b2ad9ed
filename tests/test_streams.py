"""Tests for streaming behavior across micro-batch boundaries, restarts and failures."""

import json
import os
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from postpulse.models.classify import PluginModel
from postpulse.models.enrich import Enricher
from postpulse.operators.merge import KeyRanges
from postpulse.operators.posts import with_layer_columns
from postpulse.plans import (
    common_sql,
    dashboards,
    deployment,
    ingest,
    layers,
    layers_sql,
    live,
    network,
    subscriptions,
)
from postpulse.plans.common import DEFAULT_AUTHOR, create_default_translator
from postpulse.sources import landed
from postpulse.sources.folders import Folder
from postpulse.sources.landed import stream_landed
from postpulse.sources.layers import Layers
from postpulse.sources.senders import FolderSender
from postpulse.sources.tables import Warehouse
from postpulse.streaming import feeds, replay
from postpulse.streaming.control import (
    AVAILABLE_NOW_TRIGGER,
    Streams,
    run_available_now,
)
from postpulse.streaming.conversations import MentionGraph, ReplyCounts
from postpulse.streaming.filters import deduplicate_within_watermark
from postpulse.streaming.ingest import raw_table, dead_letter_writer
from postpulse.streaming.layers import build_gold_writer
from postpulse.streaming.replay import ReplaySource
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    assert_same_rows,
    at,
    frame,
    append_input_rows,
    run_sql,
    collect_sorted_tuples,
)
from tests.test_jobs_against_sql import SQL_BY_JOB

STREAMED_TABLE_BY_JOB = {
    ingest.publish_subscribed_posts: "broker_messages",
    ingest.archive_raw_messages: "broker_messages",
    ingest.replay_archive_files: "broker_messages",
    layers.stream_all_layers: "broker_messages",
    deployment.stream_frames_to_feeds: "broker_messages",
    subscriptions.publish_under_rule_edits: "broker_messages",
    layers.stream_bronze: "broker_messages",
    layers.stream_silver: "bronze_posts",
    layers.stream_gold: "bronze_posts",
    layers.stream_late_split: "bronze_posts",
    subscriptions.stream_changing_rules: "bronze_posts",
    dashboards.stream_author_feed: "labeled_posts",
    dashboards.stream_volume_feed: "bronze_posts",
    dashboards.stream_sliding_volume: "bronze_posts",
    dashboards.stream_live_sentiment: "bronze_posts",
    network.stream_reply_counts: "broker_messages",
    network.stream_mention_edges: "bronze_posts",
}


def write_static_tables(input_dir, streamed_table):
    """Write all edge-case tables except `streamed_table`, and return that table's rows."""
    tables = generate_edge_case_tables()
    for table_name in tables.keys() - {streamed_table}:
        append_input_rows(input_dir, table_name, tables[table_name])
    return tables[streamed_table]


def delete_last_checkpoint_commits(output_dir):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    commit_dirs = list(Path(output_dir).rglob("commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(
            int(entry.name) for entry in commit_dir.iterdir() if entry.name.isdigit()
        )
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def make_post_message(message_id, post_id, created_at, parent_id=None):
    data = {
        "id": post_id,
        "created_at": f"{created_at}Z",
        "referenced_tweets": [{"type": "replied_to", "id": parent_id}],
    }
    return {
        "message_id": message_id,
        "enqueued_at": at("2024-01-02"),
        "body": json.dumps({"data": data}).encode(),
    }


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "landed"), str(tmp_path / "output")


@pytest.mark.parametrize("job", STREAMED_TABLE_BY_JOB, ids=lambda job: job.__name__)
def test_restart_with_replayed_batch_causes_no_data_loss_or_duplicates(
    spark, folders, job
):
    input_dir, output_dir = folders
    rows = write_static_tables(input_dir, STREAMED_TABLE_BY_JOB[job])
    append_input_rows(input_dir, STREAMED_TABLE_BY_JOB[job], rows[:270])
    job(spark, input_dir, output=output_dir)
    delete_last_checkpoint_commits(output_dir)
    append_input_rows(input_dir, STREAMED_TABLE_BY_JOB[job], rows[270:])
    expected = run_sql(input_dir, SQL_BY_JOB[job])
    assert_same_rows(job(spark, input_dir, output=output_dir), expected)
    assert_same_rows(job(spark, input_dir, output=output_dir), expected)


@pytest.mark.parametrize(
    "job",
    [
        layers.stream_all_layers,
        layers.stream_gold,
        dashboards.stream_volume_feed,
        network.stream_reply_counts,
    ],
    ids=lambda job: job.__name__,
)
def test_large_backlog_of_out_of_order_files_matches_reference_sql(
    spark, folders, monkeypatch, job
):
    monkeypatch.setattr(landed, "_BATCH_BYTES", 1)
    monkeypatch.setattr(replay, "BATCH_BYTES", 20_000)
    input_dir, _ = folders
    rows = write_static_tables(input_dir, STREAMED_TABLE_BY_JOB[job])
    for chunk in (rows[250:], rows[100:250], rows[:100]):
        append_input_rows(input_dir, STREAMED_TABLE_BY_JOB[job], chunk)
    assert_same_rows(job(spark, input_dir), run_sql(input_dir, SQL_BY_JOB[job]))


def test_each_message_produces_one_bronze_and_one_silver_row_after_reset(
    spark, awkward_data, folders
):
    _, output_dir = folders
    layers.stream_all_layers(spark, awkward_data, output=output_dir)
    tables = Layers.create(Warehouse.at(spark, output_dir))
    tables.reset()
    gold_df = layers.stream_all_layers(spark, awkward_data, output=output_dir)
    assert_same_rows(gold_df, run_sql(awkward_data, layers_sql.GOLD_FROM_MESSAGES))
    for table in (tables.bronze, tables.silver):
        expected = run_sql(awkward_data, "SELECT message_id FROM broker_messages")
        assert_same_rows(table.read().select("message_id"), expected)


def test_gold_with_stable_times_deduplicates_posts_with_valid_and_invalid_timestamps(
    spark, warehouse, folders
):
    input_dir, _ = folders
    created_at_by_id = {
        "1": "2023-12-30T23:00:00Z",
        "2": "n/a",
        "3": "2024-01-01T00:00:00Z",
    }
    gold = Layers.create(warehouse).gold
    passthrough_enricher = Enricher(lambda df: df.withColumn("text_en", df["text"]))
    for batch_id, post_ids in enumerate(["12", "2", "231"]):
        append_input_rows(
            input_dir,
            "bronze_posts",
            [
                {
                    "message_id": batch_id * 10 + int(n),
                    "id": n,
                    "created_at": created_at_by_id[n],
                }
                for n in post_ids
            ],
        )
        run_available_now(
            build_gold_writer(
                stream_landed(spark, input_dir, "bronze_posts"),
                gold,
                passthrough_enricher,
                stable_times=True,
            )
        )
    assert collect_sorted_tuples(gold.read().select("id", "message_id")) == [
        ("1", 1),
        ("2", 2),
        ("3", 23),
    ]


def test_layer_failure_propagates_and_next_run_recovers(spark, awkward_data, folders):
    def load_broken_model():
        raise OSError("no weights")

    _, output_dir = folders
    failing_enricher = Enricher(
        create_default_translator(spark, awkward_data),
        {"topic_detector": PluginModel(load_broken_model)},
    )
    with pytest.raises(StreamingQueryException, match="no weights"):
        layers.stream_all_layers(
            spark, awkward_data, output=output_dir, enricher=failing_enricher
        )
    assert spark.streams.active == []
    gold_df = layers.stream_all_layers(spark, awkward_data, output=output_dir)
    assert_same_rows(gold_df, run_sql(awkward_data, layers_sql.GOLD_FROM_MESSAGES))


def test_live_deployment_streams_posts_from_producer_to_dashboards(
    spark, awkward_data, warehouse
):
    with live.layers(warehouse, awkward_data) as layer_streams, live.producer(
        warehouse, awkward_data
    ) as producer:
        producer.drain()
        layer_streams.drain()
    with live.author_feed(warehouse, awkward_data) as feed:
        feed.drain()
    gold_df = Layers.create(warehouse).gold.read()
    positive_count = gold_df.where(
        f"author_id = '{DEFAULT_AUTHOR}' AND sentiment_analysis = 'POS'"
    ).count()
    latest_payload_path = max(
        Path(
            warehouse.root.path.removeprefix("file:"), "dashboard", "sentiment"
        ).iterdir()
    )
    assert positive_count > 0
    assert json.loads(latest_payload_path.read_text())[0]["Positive"] == str(
        positive_count
    )


def test_malformed_messages_are_dead_lettered_unchanged_and_counted(
    spark, awkward_data, warehouse
):
    dead_letter_table = raw_table(warehouse, "unreadable")
    messages_df = stream_landed(spark, awkward_data, "broker_messages")
    with Streams(
        dead_letter_writer(messages_df, dead_letter_table),
        trigger=AVAILABLE_NOW_TRIGGER,
    ) as streams:
        streams.wait()
    expected = run_sql(
        awkward_data,
        f"SELECT message_id, body FROM {common_sql.parse_messages(True)} WHERE frame IS NULL",
    )
    assert_same_rows(dead_letter_table.read().select("message_id", "body"), expected)
    assert streams.queries[0].recentProgress[0].observedMetrics["unreadable"][
        "frames"
    ] == len(expected)


def test_author_feed_pushes_zeros_and_empty_arrays_for_unknown_author(
    spark, awkward_data, folders
):
    _, output_dir = folders
    dashboards.stream_author_feed(
        spark, awkward_data, output=output_dir, author_id="' OR ''='"
    )
    payloads = {
        file.parent.name: json.loads(file.read_text())
        for file in Path(output_dir, "dashboard").rglob("*.json")
    }
    zero_counts = {
        "author_id": "' OR ''='",
        "Positive": "0",
        "Negative": "0",
        "Neutral": "0",
    }
    assert payloads == {"sentiment": [zero_counts], "emotion": [], "topic": []}


def test_feed_limits_state_partitions_and_preserves_session_config(
    spark, awkward_data, folders
):
    _, output_dir = folders
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "500")
    dashboards.stream_author_feed(session, awkward_data, output=output_dir)
    assert len(list(Path(output_dir).glob("_progress/*/state/0/[0-9]*"))) == 8
    assert session.conf.get("spark.sql.shuffle.partitions") == "500"


def test_volume_feed_pushes_only_updated_minutes(spark, folders):
    input_dir, output_dir = folders
    for timestamps in (
        ["2024-01-01T00:01:05Z", "2024-01-01T09:00:00Z"],
        ["n/a"],
        ["2024-01-01T02:01:59+02:00"],
    ):
        append_input_rows(
            input_dir, "bronze_posts", [{"created_at": ts} for ts in timestamps]
        )
        dashboards.stream_volume_feed(spark, input_dir, output=output_dir)
    assert [
        json.loads(file.read_text())
        for file in sorted(Path(output_dir, "dashboard").rglob("*.json"))
    ] == [
        [
            {"value": 1, "created_at": f"2024-01-01T{minute}:00.000Z"}
            for minute in ("00:01", "09:00")
        ],
        [{"value": 2, "created_at": "2024-01-01T00:01:00.000Z"}],
    ]


def test_reply_counts_handle_late_arriving_parent_across_midnight(spark, folders):
    input_dir, output_dir = folders
    batches = [
        [
            ("early", "2024-01-01T00:05:00", "top"),
            ("slow", "2024-01-01T00:05:01", "top"),
        ],
        [("top", "2023-12-31T23:55:00", "top")],
        [
            ("early", "2024-01-01T00:05:00", "top"),
            ("late", "2023-12-31T23:55:00", "top"),
        ],
    ]
    counts = []
    for batch in batches:
        append_input_rows(
            input_dir,
            "broker_messages",
            [
                make_post_message(message_id, *post)
                for message_id, post in enumerate(batch)
            ],
        )
        counts.append(
            collect_sorted_tuples(
                network.stream_reply_counts(spark, input_dir, output=output_dir)
            )
        )
    parent_ts = at("2023-12-31 23:55:00")
    assert counts == [
        [],
        [("top", parent_ts, 1, at("2024-01-01 00:05:00"))],
        [("top", parent_ts, 2, parent_ts)],
    ]


def test_bounded_deduplication_emits_each_on_time_post_once(spark, data, folders):
    _, output_dir = folders
    input_rows = run_sql(
        data,
        f"""SELECT id, created_ts, message_id, author_id, text,
            created_ts > max(created_ts) OVER (ORDER BY received_at) - INTERVAL 60 SECOND AS timely
        FROM {common_sql.filter_valid_event_time("bronze_posts")} WHERE id IS NOT NULL""",
    ).to_pylist()
    layers.stream_dedup_bounded(spark, data, output=output_dir)
    delete_last_checkpoint_commits(output_dir)
    deduplicated_rows = [
        (post_id, created_ts.replace(tzinfo=None), *rest)
        for post_id, created_ts, *rest in collect_sorted_tuples(
            layers.stream_dedup_bounded(spark, data, output=output_dir)
        )
    ]
    assert len({row[:2] for row in deduplicated_rows}) == len(deduplicated_rows)
    assert set(deduplicated_rows) <= {tuple(row.values())[:5] for row in input_rows}
    assert {row[:2] for row in deduplicated_rows} >= {
        (row["id"], row["created_ts"]) for row in input_rows if row["timely"]
    }


def test_bounded_deduplication_evicts_state_each_batch_regardless_of_file_mtimes(
    spark, folders, monkeypatch
):
    input_dir, output_dir = folders
    timestamps = [at("2024-01-01") + timedelta(seconds=10 * n) for n in range(3_000)]
    rows = [
        {"message_id": n, "id": str(n), "received_at": ts, "created_at": ts.isoformat()}
        for n, ts in enumerate(timestamps)
    ]
    append_input_rows(input_dir, "bronze_posts", reversed(rows))
    monkeypatch.setattr(
        replay,
        "BATCH_BYTES",
        next(Path(input_dir).rglob("part-*")).stat().st_size // 6 + 1,
    )
    source = ReplaySource(
        input_dir, "bronze_posts", ["received_at"], Folder(spark, output_dir)
    )
    deduplicated_df = deduplicate_within_watermark(
        source.stream(), timedelta(seconds=60)
    )

    def reverse_file_mtimes(_):
        for file in Path(output_dir, "waiting").rglob("part-*"):
            os.utime(file, (0, 1_700_000_000 - int(file.name.split("-")[1])))

    with Streams(
        deduplicated_df.writeStream.format("noop").option(
            "checkpointLocation", f"{output_dir}/progress"
        )
    ) as streams:
        source.play(streams.drain, enter=reverse_file_mtimes)
    progress = streams.queries[0].recentProgress
    assert sum(batch.numInputRows > 0 for batch in progress) == 6
    assert sum(
        batch.sink.numOutputRows for batch in progress if batch.numInputRows
    ) == len(rows)
    assert all(
        state.numRowsTotal < len(rows) / 4
        for batch in progress
        for state in batch.stateOperators
    )
    assert all(
        state.numRowsTotal < len(rows) / 20 for state in progress[-1].stateOperators
    )


def test_batch_with_late_post_prunes_gold_partitions_by_id_range(spark, warehouse):
    def make_posts_df(*days_and_suffixes):
        rows = [
            {"id": f"{day}0{n}", "created_at": f"2024-01-{day}T12:00:00Z"}
            for day, n in days_and_suffixes
        ]
        return with_layer_columns(frame(spark, "bronze_posts", rows))

    def get_scanned_partitions(batch_df):
        return sorted(
            file.split("=")[-1][:10] for file in key_ranges.admit(batch_df).inputFiles()
        )

    gold = Layers.create(warehouse).gold
    gold.append(make_posts_df(*((day, n) for day in range(10, 30) for n in (1, 5))))
    key_ranges = KeyRanges(gold, "id")
    assert get_scanned_partitions(make_posts_df((11, 3), (29, 5), (30, 1))) == [
        "2024-01-11",
        "2024-01-29",
    ]
    gold.append(make_posts_df((30, 1)))
    assert get_scanned_partitions(make_posts_df((30, 1))) == ["2024-01-30"]


def test_gold_checkpoint_is_preserved_on_replace_and_deleted_on_reset(warehouse):
    gold = Layers.create(warehouse).gold
    checkpoint_path = gold.lasting_progress()
    gold.replace(gold.snapshot())
    assert gold.lasting_progress() == checkpoint_path
    assert gold.reset() == []
    assert (
        gold.lasting_progress() != checkpoint_path
        and not Folder(gold.spark, checkpoint_path).exists()
    )


def test_reply_batch_affects_only_its_own_threads(spark, warehouse, folders):
    input_dir, _ = folders
    posts = [("a", "00:00", None), ("b", "00:01", None)]
    posts += [("a1", "00:02", "a"), ("b1", "00:03", "b"), ("a2", "09:00", "a")]
    append_input_rows(
        input_dir,
        "broker_messages",
        [
            make_post_message(0, post_id, f"2024-01-01T{time}:00", parent_id)
            for post_id, time, parent_id in posts
        ],
    )
    reply_counts = ReplyCounts(warehouse)
    run_available_now(
        reply_counts.writer(stream_landed(spark, input_dir, "broker_messages"))
    )
    parents_df, replies_df = reply_counts.touched_by(
        reply_counts.links.snapshot().where("id = 'a1'")
    )
    assert (
        collect_sorted_tuples(parents_df.select("id")),
        collect_sorted_tuples(replies_df.select("id")),
    ) == ([("a",), ("a1",)], [("a1",)])


def test_mention_deduplication_prunes_partitions_by_id_range(spark, warehouse, folders):
    def ingest_posts(*ids_and_days):
        common_fields = {
            "author_id": "a",
            "text": "@bo",
            "received_at": at("2024-01-20"),
        }
        rows = [
            common_fields | {"id": post_id, "created_at": f"2024-01-{day}T12:00:00Z"}
            for post_id, day in ids_and_days
        ]
        append_input_rows(input_dir, "bronze_posts", rows)
        run_available_now(
            graph.mention_writer(
                stream_landed(spark, input_dir, "bronze_posts"), profiles_df
            )
        )

    (input_dir, _), graph = folders, MentionGraph(warehouse)
    profiles_df = frame(
        spark,
        "user_profiles",
        [{"id": "b", "username": "bo", "fetched_at": at("2024-01-01")}],
    )
    ingest_posts(("1", 11), ("2", 12), ("3", 13))
    with patch.object(graph.mentions, "days", wraps=graph.mentions.days) as days_spy:
        ingest_posts(("2", 19), ("4", "unknown"))
    days_spy.assert_called_once_with(["2024-01-12"])
    mentions_df = graph.mentions.read().selectExpr("id", "day(post_date)")
    assert collect_sorted_tuples(mentions_df) == [
        ("1", 11),
        ("2", 12),
        ("3", 13),
        ("4", 20),
    ]


def test_feed_aggregates_large_table_in_multiple_micro_batches(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(landed, "_BATCH_BYTES", 1)
    gold = Layers.create(warehouse).gold
    posts = [
        {
            "author_id": "a",
            "sentiment_analysis": "POS",
            "created_at": f"2024-01-0{n}T12:00:00Z",
        }
        for n in (1, 2)
    ]
    gold.append(with_layer_columns(frame(spark, "labeled_posts", posts)))
    run_available_now(
        feeds.author_feed_writer_from_table(
            gold, "a", FolderSender(str(tmp_path / "remote"))
        )
    )
    payloads = [
        json.loads(file.read_text())
        for file in sorted((tmp_path / "remote/sentiment").glob("*.json"))
    ]
    assert [body[0]["Positive"] for body in payloads] == ["1", "2"]
