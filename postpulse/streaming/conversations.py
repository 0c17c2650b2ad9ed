"""Incrementally maintain the mention graph and reply counts from the post stream.

Both jobs need the full post history, since duplicates and replies can arrive arbitrarily late.
The history is stored in tables rather than in join or deduplication state, so it can grow without
bound and hot keys (heavily replied-to posts or frequently mentioned accounts) do not skew a state partition.
"""

from __future__ import annotations

from datetime import timedelta
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    floor,
    sequence,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from postpulse.functions.times import to_micros, utc_date
from postpulse.operators.graph.network import explode_handles, resolve_handles
from postpulse.operators.graph.threads import QUICK_REPLY_WINDOW, count_quick_replies
from postpulse.operators.joins import lookup_join, prefilter_by_keys
from postpulse.operators.merge import KeyRanges, insert_if_absent
from postpulse.operators.messages import extract_reply_links
from postpulse.operators.posts import filter_valid_event_time, with_layer_columns
from postpulse.operators.profiles import get_current_profiles, with_handle
from postpulse.schemas import DATE, LONG, TIMESTAMP, build_schema
from postpulse.sources.scratch import Scratch, saved
from postpulse.sources.tables import Warehouse
from postpulse.streaming.sinks import build_foreach_batch_writer, build_upsert_writer


class MentionGraph:
    """A weighted mention graph built from the handles in incoming posts."""

    def __init__(self, warehouse: Warehouse):
        edge_keys = ["author_id", "target_id"]
        self.mentions = warehouse.table(
            "silver.post_mentions",
            build_schema("id", *edge_keys, post_date=DATE),
            ["post_date"],
        )
        self.edges = warehouse.keyed_table(
            "gold.mention_edges", build_schema(*edge_keys, weight=LONG), edge_keys
        )

    def mention_writer(self, posts: DataFrame, profiles: DataFrame) -> DataStreamWriter:
        """Return a writer that stores one row per post and mentioned account.

        Rows are partitioned by creation date, falling back to ingest date. The handle lookup is computed once
        per start, and each micro-batch is deduplicated only against partitions with an overlapping post id range.
        """
        keys = ["id", "author_id", "target_id"]
        id_ranges = KeyRanges(self.mentions, "id")
        get_handle_lookup = cache(
            lambda: saved(with_handle(get_current_profiles(profiles)))
        )

        def write_batch(batch_df: DataFrame, _: int) -> None:
            with Scratch(batch_df.sparkSession) as scratch:
                candidate_profiles = prefilter_by_keys(
                    get_handle_lookup(), batch_df.select("handle").distinct()
                )
                mentions = (
                    resolve_handles(batch_df, candidate_profiles)
                    .groupBy(keys)
                    .agg(F.min("post_date").alias("post_date"))
                )
                mentions = scratch.save(mentions)
                insert_if_absent(
                    self.mentions, mentions, keys, among=id_ranges.admit(mentions)
                )

        valid_posts = with_layer_columns(
            posts.dropna(subset=["id", "author_id", "text"])
        )
        post_date = coalesce("created_date", "ingest_date").alias("post_date")
        mentioned_handles = explode_handles(
            valid_posts.select("id", "author_id", "text", post_date)
        )
        return build_foreach_batch_writer(
            mentioned_handles, self.mentions.progress(), write_batch
        )

    def edge_writer(self) -> DataStreamWriter:
        """Return a writer that counts stored mentions per author and target and upserts the changed weights.

        The state store holds one entry per edge, so start this writer with `LARGE_STATE_SETTINGS`.
        """
        weights = (
            self.mentions.bounded_stream()
            .groupBy("author_id", "target_id")
            .agg(count("*").alias("weight"))
        )
        return build_upsert_writer(weights, self.edges)


class ReplyCounts:
    """Quick-reply counts per post, tolerating late and out-of-order posts and replies."""

    def __init__(
        self, warehouse: Warehouse, reply_window: timedelta = QUICK_REPLY_WINDOW
    ):
        self._within = reply_window
        links_schema = build_schema(
            "id", "parent_id", created_ts=TIMESTAMP, created_date=DATE
        )
        self.links = warehouse.table(
            "silver.reply_links", links_schema, ["created_date"]
        )
        counts_schema = build_schema(
            "id", created_ts=TIMESTAMP, replies=LONG, first_reply_ts=TIMESTAMP
        )
        self.counts = warehouse.keyed_table(
            "gold.quick_replies", counts_schema, ["id", "created_ts"]
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that stores each post's parent link and upserts the counts affected by each micro-batch."""
        links = filter_valid_event_time(extract_reply_links(messages)).select(
            "id", "parent_id", "created_ts"
        )
        return build_foreach_batch_writer(links, self.counts.progress, self._absorb)

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch and recompute counts for the affected posts. Duplicate links are counted once."""
        self.links.append(batch_df.withColumn("created_date", utc_date("created_ts")))
        self.counts.upsert(
            count_quick_replies(*self.touched_by(batch_df), self._within), batch_id
        )

    def touched_by(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the stored posts whose counts a batch of links may affect, and their candidate replies.

        Event time is bucketed by the reply window length. A link affects its own post, and its parent in the
        same or previous bucket; a post's quick replies fall in the same or next bucket. Only the date partitions
        covering those buckets are read.
        """
        window_micros = to_micros(self._within)
        time_bucket = floor(unix_micros("created_ts") / window_micros)
        start_date, end_date = (
            utc_date(timestamp_micros((time_bucket + offset) * window_micros))
            for offset in (-1, 2)
        )
        partition_dates = (
            batch_df.select(
                explode(sequence(start_date, end_date).cast("array<string>"))
            )
            .distinct()
            .collect()
        )
        stored_links = self.links.days(day for (day,) in partition_dates).withColumn(
            "slot", time_bucket
        )
        affected_ids = batch_df.select(
            explode(array("id", "parent_id")).alias("id"), "created_ts"
        ).dropna()

        def find_matching_links(join_key: str, max_offset: int) -> DataFrame:
            lookup_keys = affected_ids.select(
                "id", explode(sequence(time_bucket - 1, time_bucket + max_offset))
            ).toDF(join_key, "slot")
            return lookup_join(
                stored_links.dropna(subset=join_key),
                lookup_keys.distinct(),
                [join_key, "slot"],
                "left_semi",
            ).drop("slot")

        return find_matching_links("id", 0), find_matching_links("parent_id", 1)
