"""Jobs that apply and report on subscription rules."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from datetime import datetime
from functools import partial
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, lit, size

from postpulse.operators import rules
from postpulse.operators.messages import parse_published_posts
from postpulse.plans.common import get_post_topic
from postpulse.schemas import LANDED_SCHEMAS, extend_schema
from postpulse.sources.landed import read_landed, stream_landed
from postpulse.sources.tables import Warehouse
from postpulse.streaming.control import Streams, run_available_now
from postpulse.streaming.filters import rule_match_writer
from postpulse.streaming.ingest import producer_writers
from postpulse.streaming.replay import ReplaySource
from postpulse.streaming.subscriptions import FollowedAccounts, RuleSet

# Edits are applied one call at a time, so longer histories are rejected. `stream_changing_rules` has no limit.
_MAX_EDITED_TERMS = 100_000


def filter_stream_rules(spark: SparkSession, data: str) -> DataFrame:
    """Return posts whose author matches an active rule, with the IDs and tags of the matching rules."""
    posts = read_landed(spark, data, "bronze_posts")
    rule_terms = read_landed(spark, data, "stream_rules")
    matched_posts = rules.with_rule_lists(
        rules.match_active_rules(
            posts, rule_terms, read_landed(spark, data, "user_profiles")
        )
    )
    return matched_posts.select("message_id", "id", "author_id", "rule_ids", "tags")


def list_rules_with_volume(spark: SparkSession, data: str) -> DataFrame:
    """List active rules with their rule text and counts of matching accounts and posts."""
    posts = read_landed(spark, data, "bronze_posts")
    rule_terms = read_landed(spark, data, "stream_rules")
    return rules.compute_rule_volumes(
        rule_terms, read_landed(spark, data, "user_profiles"), posts
    )


def stream_changing_rules(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Filter the post stream by the rules that were active at each post's arrival time."""
    matches_table = Warehouse.at(spark, output).table(
        "silver.subscribed_posts",
        extend_schema(LANDED_SCHEMAS["bronze_posts"], "rule_ids"),
    )
    followed_accounts = FollowedAccounts(
        *(
            partial(read_landed, spark, data, name)
            for name in ("stream_rules", "user_profiles")
        )
    )
    run_available_now(
        rule_match_writer(
            stream_landed(spark, data, "bronze_posts"), followed_accounts, matches_table
        )
    )
    return matches_table.read().select("message_id", "id", "author_id", "rule_ids")


def publish_under_rule_edits(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Replay messages through one producer, adding and deleting rules as the stream reaches each edit's timestamp.

    The stored rule set starts empty. Returns the published posts with their matching rule IDs.
    """
    warehouse = Warehouse.at(spark, output)
    rule_set = RuleSet(warehouse)
    topic = get_post_topic(warehouse)
    edits = _edits(read_landed(spark, data, "stream_rules"), rule_set)
    edit_timestamps = array(*(lit(ts) for ts, _ in edits)).cast("array<timestamp>")
    pending_edits = deque(edit for _, edit in edits)

    def apply_due_edits(target_count: int) -> None:
        while len(edits) - len(pending_edits) < target_count:
            pending_edits.popleft()()

    message_source = ReplaySource(
        data,
        "broker_messages",
        ["enqueued_at", "message_id"],
        warehouse.root / "replay/producer",
    )
    followed_accounts = FollowedAccounts(
        rule_set.history, partial(read_landed, spark, data, "user_profiles")
    )
    with Streams(
        *producer_writers(
            message_source.stream(spread=True), followed_accounts, topic, warehouse
        )
    ) as producer:
        due_edit_count = size(
            F.filter(edit_timestamps, lambda ts: ts <= col("enqueued_at"))
        )
        message_source.play(producer.drain, leg=due_edit_count, enter=apply_due_edits)
    return parse_published_posts(topic.read(spark)).select(
        "message_id", "id", "author_id", "text", "rule_ids"
    )


def _edits(
    rule_terms: DataFrame, rule_set: RuleSet
) -> list[tuple[datetime, Callable[[], None]]]:
    """Build time-ordered (timestamp, callback) edits from each rule's earliest `added_at` and `deleted_at`."""
    if rule_terms.count() > _MAX_EDITED_TERMS:
        raise ValueError(
            f"More than {_MAX_EDITED_TERMS:,} terms are too many to edit one by one"
        )
    min_exprs = (F.min(name).alias(name) for name in ("tag", "added_at", "deleted_at"))
    rule_intervals = rule_terms.groupBy("rule_id").agg(
        collect_set("username").alias("usernames"), *min_exprs
    )
    edits = []
    for rule in rule_intervals.toArrow().to_pylist():
        added_at = rule["added_at"]
        deleted_at = rule["deleted_at"]
        edits.append(
            (
                added_at,
                partial(
                    rule_set.add,
                    rule["rule_id"],
                    rule["usernames"],
                    rule["tag"],
                    added_at,
                ),
            )
        )
        if deleted_at:
            edits.append(
                (deleted_at, partial(rule_set.delete, rule["rule_id"], deleted_at))
            )
    return sorted(edits, key=itemgetter(0))
