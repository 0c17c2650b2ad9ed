"""Data quality audits: gold completeness, translation coverage and label changes after a relabel."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    lower,
    posexplode_outer,
    split,
    struct,
    when,
)

from postpulse.functions.times import utc_date
from postpulse.operators.joins import detect_hot_keys, lookup_join, salted_join
from postpulse.operators.merge import AUTHOR_TIME_KEYS
from postpulse.operators.posts import (
    GOLD_LOOKBACK,
    is_late_arrival,
    first_deliveries,
    with_event_time,
)
from postpulse.schemas import LABELS


def gold_gaps(
    posts: DataFrame, gold: DataFrame, lookback: timedelta = GOLD_LOOKBACK
) -> DataFrame:
    """Count posts by arrival date and `outcome`: in gold, or the reason a scheduled refresh would skip them."""
    deliveries = posts.select("id", "message_id", "received_at", *AUTHOR_TIME_KEYS)
    gold_ids = gold.select("id").distinct().withColumn("in_gold", lit(True))
    gold_keys = (
        gold.select(*AUTHOR_TIME_KEYS).distinct().withColumn("key_taken", lit(True))
    )
    joined_on_id = first_deliveries(deliveries).join(gold_ids, "id", "left")
    joined_on_key = salted_join(
        joined_on_id,
        gold_keys,
        AUTHOR_TIME_KEYS,
        "left",
        detect_hot_keys(deliveries, AUTHOR_TIME_KEYS),
    )
    outcome = (
        when(col("in_gold"), "in_gold")
        .when(col("created_ts").isNull(), "no_time")
        .when(is_late_arrival(lookback), "too_late")
        .when(col("key_taken"), "key_taken")
        .otherwise("pending")
    )
    return (
        with_event_time(joined_on_key)
        .groupBy(
            utc_date("received_at").alias("received_date"), outcome.alias("outcome")
        )
        .agg(count("*").alias("posts"), count_distinct("author_id").alias("authors"))
    )


def translation_coverage(posts: DataFrame, glossary: DataFrame) -> DataFrame:
    """Report glossary coverage of posts and tokens, and the most frequent unknown term, per non-English language."""
    non_english = posts.where(col("text").isNotNull() & ~col("lang").eqNullSafe("en"))
    token_array = array_remove(split(lower("text"), " "), "")
    tokens = non_english.select(
        "message_id", "lang", posexplode_outer(token_array).alias("place", "term")
    )
    entries = glossary.select("lang", "term", lit(True).alias("known"))
    joined = lookup_join(tokens, entries, ["lang", "term"], "left")
    # Compute both metrics in one aggregation by grouping known tokens by post and unknown tokens by term.
    token_counts = joined.groupBy(
        "lang",
        when(col("known"), col("message_id")).alias("translated_post"),
        when(col("known").isNull(), col("term")).alias("unknown"),
    ).agg(
        count("term").alias("pieces"),
        count_if(coalesce("place", lit(0)) == 0).alias("posts"),
    )
    is_known = col("translated_post").isNotNull()
    is_unknown = col("unknown").isNotNull()
    return token_counts.groupBy("lang").agg(
        F.sum("posts").alias("posts"),
        (F.sum("posts") - count("translated_post")).alias("untranslated_posts"),
        F.sum("pieces").alias("pieces"),
        F.sum(when(is_known, col("pieces")).otherwise(0)).alias("known_pieces"),
        F.min(when(is_unknown, struct(-col("pieces"), "unknown")))["unknown"].alias(
            "top_unknown"
        ),
    )


def label_transitions(gold: DataFrame, labels: Iterable[str] = LABELS) -> DataFrame:
    """Count rows per model, old label and new label for the latest relabel."""
    transition_structs = [
        struct(
            lit(name).alias("model_name"),
            col("previous_labels")[name].alias("old_label"),
            col(name).alias("new_label"),
        )
        for name in labels
    ]
    transitions = gold.where(col("previous_labels").isNotNull()).select(
        inline(array(*transition_structs))
    )
    return transitions.groupBy(*transitions.columns).agg(count("*").alias("posts"))
