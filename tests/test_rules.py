"""Tests for editing subscription rules, including while streams are running."""

import json

from postpulse.plans import live
from postpulse.plans.common import get_post_topic
from postpulse.schemas import LANDED_SCHEMAS, extend_schema
from postpulse.sources.landed import stream_landed
from postpulse.streaming.control import Streams, processing_time_trigger
from postpulse.streaming.filters import rule_match_writer
from postpulse.streaming.subscriptions import FollowedAccounts, RuleSet
from tests.helpers import at, frame, append_input_rows, collect_sorted_tuples

PROFILES = [{"id": "1", "username": "Ana"}, {"id": "2", "username": "Bo"}]


def test_deleting_rule_twice_preserves_first_deletion_timestamp(warehouse):
    rules = RuleSet(warehouse)
    rules.add("r1", ["ana", "bo"], "teams", at("2024-01-01"))
    rules.add("r2", ["bo"])
    for rule_id, day in (
        ("r1", "2024-01-02"),
        ("r1", "2024-01-03"),
        ("unknown", "2024-01-03"),
    ):
        rules.delete(rule_id, at(day))
    assert collect_sorted_tuples(RuleSet(warehouse).in_force()) == [("r2", ["bo"])]
    assert collect_sorted_tuples(
        rules.history().select("deleted_at").dropna().distinct()
    ) == [(at("2024-01-02"),)]


def test_running_stream_applies_rule_changes(spark, warehouse, tmp_path):
    def append_posts(day):
        received_at = at(f"2024-01-0{day}")
        posts = [
            {
                "message_id": day * 10 + n,
                "received_at": received_at,
                "author_id": str(n),
            }
            for n in (1, 2)
        ]
        append_input_rows(tmp_path, "bronze_posts", posts)

    rules = RuleSet(warehouse)
    profiles_df = frame(spark, "user_profiles", PROFILES)
    followed_accounts = FollowedAccounts(rules.history, lambda: profiles_df)
    matches_table = warehouse.table(
        "silver.matches", extend_schema(LANDED_SCHEMAS["bronze_posts"], "rule_ids")
    )
    rules.add("r1", ["ana"], at=at("2024-01-01"))
    append_posts(1)
    writer = rule_match_writer(
        stream_landed(spark, str(tmp_path), "bronze_posts"),
        followed_accounts,
        matches_table,
    )
    with Streams(writer, trigger=processing_time_trigger(0)) as streams:
        streams.drain()
        rules.delete("r1", at("2024-01-02"))
        rules.add("r2", ["BO"], at=at("2024-01-02"))
        append_posts(2)
        streams.drain()
    assert collect_sorted_tuples(
        matches_table.read().select("message_id", "rule_ids")
    ) == [(11, "r1"), (22, "r2")]
    assert followed_accounts() is followed_accounts()


def test_live_producer_applies_rule_additions_and_deletions(spark, warehouse, tmp_path):
    def append_messages(day):
        bodies = {
            day * 10 + n: json.dumps({"data": {"author_id": str(n)}}).encode()
            for n in (1, 2)
        }
        messages = [
            {"message_id": n, "enqueued_at": at(f"2024-01-0{day}"), "body": body}
            for n, body in bodies.items()
        ]
        append_input_rows(tmp_path, "broker_messages", messages)

    append_input_rows(tmp_path, "user_profiles", PROFILES)
    append_input_rows(
        tmp_path, "stream_rules", [{"rule_id": "landed", "username": "ANA"}]
    )
    append_messages(1)
    with live.producer(warehouse, str(tmp_path)) as producer:
        producer.drain()
        RuleSet(warehouse).delete("landed", at("2024-01-02"))
        RuleSet(warehouse).add("new", ["bo"], at=at("2024-01-02"))
        append_messages(2)
        producer.drain()
    assert collect_sorted_tuples(
        get_post_topic(warehouse).read(spark).select("message_id")
    ) == [(11,), (22,)]
