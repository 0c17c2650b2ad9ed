"""Approximate aggregations that shuffle fixed-size sketches instead of rows."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from postpulse.functions.times import DAY, HOUR, floor_to, millis_between, utc_date
from postpulse.operators.joins import lookup_join, salted_join
from postpulse.operators.posts import filter_valid_event_time
from postpulse.operators.rows import append_null_row
from postpulse.sources.scratch import saved

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def id_sketch(id_col: str) -> Column:
    """Aggregate non-null IDs into a HyperLogLog sketch, hashing first because the sketch ignores empty strings."""
    return hll_sketch_agg(xxhash64(id_col), _HLL_LOG_REGISTERS)


def estimate_active_authors(posts: DataFrame) -> DataFrame:
    """Count posts exactly and estimate distinct authors per hour, per day and overall by merging hourly sketches."""
    hourly_sketches = (
        filter_valid_event_time(posts.where(col("author_id").isNotNull()))
        .groupBy(floor_to("created_ts", HOUR).alias("hour"))
        .agg(count("*").alias("posts"), id_sketch("author_id").alias("sketch"))
        .withColumn("day", floor_to("hour", DAY))
    )
    grain = (
        when(grouping("day") == 1, "all")
        .when(grouping("hour") == 1, "day")
        .otherwise("hour")
    )
    return (
        append_null_row(hourly_sketches)
        .rollup("day", "hour")
        .agg(
            grain.alias("grain"),
            zeroifnull(F.sum("posts")).alias("posts"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("authors"),
        )
        .where((col("posts") > 0) | (col("grain") == "all"))
        .select(
            "grain", coalesce("hour", "day").alias("period_start"), "posts", "authors"
        )
    )


def estimate_lag_quantiles(
    posts: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Estimate percentiles of ingestion lag (creation to arrival, in milliseconds) per arrival hour."""
    lag_ms = millis_between("created_ts", "received_at")
    quantiles = percentile_approx(
        lag_ms, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        filter_valid_event_time(posts)
        .groupBy(floor_to("received_at", HOUR).alias("hour_start"))
        .agg(count("*").alias("posts"), quantiles.alias("lags"))
        .withColumns(
            {
                f"p{percentile}_ms": col("lags")[index]
                for index, percentile in enumerate(percentiles)
            }
        )
        .drop("lags")
    )


def estimate_most_mentioned(
    mentions: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find daily heavy hitters: accounts with at least `min_share` of the day's mentions.

    Every task keeps a Misra-Gries summary of `1 / max_error` counters per day. The merged summaries
    undercount an account by at most `max_error` of the day's mentions, so the result may include
    accounts up to `max_error` below `min_share`.
    """
    max_counters = math.ceil(1 / max_error)

    def summarise_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summaries: dict[int, pd.Series] = {}
        for batch in batches:
            for day, targets in batch.groupby("day")["target_id"]:
                counts = (
                    pd.concat([summaries.get(day), targets.value_counts()])
                    .groupby(level=0, sort=False)
                    .sum()
                )
                if len(counts) > max_counters:
                    counts -= counts.nlargest(max_counters + 1).iloc[-1]
                summaries[day] = counts[counts > 0]
        for day, counts in summaries.items():
            yield pd.DataFrame(
                {"day": day, "target_id": counts.index, "mentions": counts.to_numpy()}
            )

    dated_df = mentions.dropna(subset="created_ts").select(
        unix_date(utc_date("created_ts")).alias("day"), "target_id"
    )
    daily_totals = dated_df.groupBy("day").agg(count("*").alias("day_mentions"))
    summaries = dated_df.mapInPandas(
        summarise_partition, "day int, target_id string, mentions bigint"
    )
    estimates = summaries.groupBy("day", "target_id").agg(
        F.sum("mentions").alias("mentions")
    )
    return (
        lookup_join(estimates, daily_totals, ["day"])
        .where(col("mentions") >= (min_share - max_error) * col("day_mentions"))
        .select(
            date_from_unix_date("day").alias("mention_date"),
            "target_id",
            "mentions",
            "day_mentions",
        )
    )


def estimate_two_hop_audience(roots: DataFrame, mentions: DataFrame) -> DataFrame:
    """Estimate the number of accounts within two mention hops of each root `id`.

    Builds a sketch of the in-neighbours of each root and of each account that mentions a root, then merges
    the sketches per root. This avoids materialising two-hop paths, which grow quadratically around a hub.
    """
    edges = mentions.dropna(subset="author_id").select("author_id", "target_id")
    root_ids = saved(roots.select(col("id").alias("target_id")))
    first_hop = saved(
        lookup_join(edges, root_ids, ["target_id"], "left_semi").distinct()
    )
    sources = first_hop.select("target_id", col("author_id").alias("via")).unionByName(
        root_ids.withColumn("via", col("target_id"))
    )
    in_edges = lookup_join(
        edges.toDF("author_id", "via"),
        sources.select("via").distinct(),
        ["via"],
        "left_semi",
    )
    sketches = in_edges.groupBy("via").agg(id_sketch("author_id").alias("sketch"))
    return (
        salted_join(sources, sketches, ["via"], "left")
        .groupBy(col("target_id").alias("account_id"))
        .agg(hll_sketch_estimate(hll_union_agg("sketch", True)).alias("audience"))
    )
