"""Reply analysis: thread root resolution and quick reply counts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from postpulse.functions.times import to_micros
from postpulse.operators.joins import salted_join
from postpulse.sources.scratch import Scratch, saved

QUICK_REPLY_WINDOW = timedelta(seconds=600)


def find_thread_roots(posts: DataFrame) -> DataFrame:
    """Return `id, root_id, depth` given one `id, parent_id` row per post; nulls if its ancestry has a cycle.

    A post whose parent is not in the input is a root. Uses pointer jumping: in each iteration, a
    post adopts its ancestor's pointer, so a chain of depth d needs about log2(d) iterations.
    Only unresolved posts are updated. If an iteration resolves none, all remaining posts lead to cycles.
    """
    with Scratch(posts.sparkSession) as scratch:
        edges = scratch.save(posts.select("id", "parent_id"))
        existing_ids = edges.select(
            col("id").alias("parent_id"), lit(True).alias("stored")
        )
        is_root = col("stored").isNull()
        pointers = salted_join(edges, existing_ids, ["parent_id"], "left").select(
            "id",
            when(is_root, col("id")).otherwise(col("parent_id")).alias("ancestor"),
            when(is_root, 0).otherwise(1).cast("bigint").alias("depth"),
            is_root.alias("done"),
        )
        status_counts = array(count_if("done"), count_if(~col("done")))
        iterations = []
        while True:
            pointers, (resolved_count, unresolved_count) = scratch.save_measured(
                pointers, status_counts
            )
            iterations.append(pointers)
            resolved, unresolved = scratch.union(iterations).where(
                "done"
            ), pointers.where("NOT done")
            if not resolved_count or not unresolved_count:
                break
            pointer = struct("ancestor", "depth", "done").alias("above")
            ancestor_pointers = resolved.union(unresolved).select(
                col("id").alias("ancestor"), pointer
            )
            pointers = salted_join(unresolved, ancestor_pointers, ["ancestor"]).select(
                "id",
                "above.ancestor",
                (col("depth") + col("above.depth")).alias("depth"),
                "above.done",
            )
        threads = resolved.select(
            "id", col("ancestor").alias("root_id"), col("depth").cast("int")
        )
        return saved(
            threads.unionByName(unresolved.select("id"), allowMissingColumns=True)
        )


def count_quick_replies(
    parents: DataFrame, replies: DataFrame, reply_window: timedelta = QUICK_REPLY_WINDOW
) -> DataFrame:
    """Return the in-window reply count and first reply time for each `id, created_ts` in `parents` that has any.

    Avoids joining posts to replies, which would be quadratic for an id with many timestamps.
    In descending time order, each reply adds 1 at its timestamp and subtracts 1 a window earlier,
    or at an earlier duplicate of itself. The running sum of these deltas gives each post's count.
    It is computed per id and time bucket, over one row per timestamp.
    """
    window_micros = to_micros(reply_window)
    event_time = col("at")
    created_micros = unix_micros("created_ts").alias("at")
    time_bucket = floor(event_time / window_micros)
    distinct_replies = (
        replies.where("parent_id != id")
        .select(col("id").alias("reply_id"), "parent_id", created_micros)
        .distinct()
    )
    prev_duplicate_time = lag(event_time).over(
        Window.partitionBy("parent_id", "slot", "reply_id").orderBy(event_time)
    )
    deltas = (
        distinct_replies.withColumn(
            "slot", explode(array(time_bucket - 1, time_bucket))
        )
        .withColumn(
            "until", greatest(event_time - window_micros - 1, prev_duplicate_time)
        )
        .selectExpr(
            "parent_id AS id", "slot", "stack(2, at, 1, until, -1) AS (at, change)"
        )
    )
    post_events = parents.select(
        "id", created_micros, lit(0).alias("change")
    ).withColumn("slot", time_bucket)
    timeline = (
        deltas.unionByName(post_events)
        .groupBy("id", "slot", "at")
        .agg(
            F.sum("change").alias("change"),
            bool_or(col("change") == 1).alias("replied"),
            bool_or(col("change") == 0).alias("posted"),
        )
    )
    descending_window = Window.partitionBy("id", "slot").orderBy(event_time.desc())
    reply_counts = timeline.select(
        "id",
        timestamp_micros(event_time).alias("created_ts"),
        F.sum("change").over(descending_window).alias("replies"),
        timestamp_micros(
            F.min(when(col("replied"), event_time)).over(descending_window)
        ).alias("first_reply_ts"),
        "posted",
    )
    return reply_counts.where("posted AND replies > 0").drop("posted")
