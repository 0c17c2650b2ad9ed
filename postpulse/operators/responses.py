"""Parse landed social API responses. Failed or malformed responses yield no records and raise no errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    inline,
    json_object_keys,
    max_by,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from postpulse.functions.json_text import is_object, parse_items, parse_strict
from postpulse.operators.joins import salted_join
from postpulse.operators.rows import max_row_per_key, with_column_computed_once
from postpulse.schemas import (
    MENTION_RECORD_SCHEMA,
    STRING,
    USER_RECORD_SCHEMA,
    build_schema,
)
from postpulse.sources.scratch import saved


def _data(schema: StructType) -> Column:
    """Return the body's parsed `data` array, or null. Falls back to per-element parsing if any is not an object."""
    body = col("body")
    parsed_array = parse_strict(body, build_schema(data=ArrayType(schema)))["data"]
    return coalesce(
        parsed_array,
        parse_items(
            parse_strict(body, build_schema(data=ArrayType(STRING)))["data"], schema
        ),
    )


def _filter_successful_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    return responses.where((col("endpoint") == endpoint) & (col("http_status") == 200))


def records(responses: DataFrame, endpoint: str, schema: StructType) -> DataFrame:
    """Explode an endpoint's responses into one row per `data` element, with a 1-based `record_no`."""
    metadata_cols = ("response_id", "user_id", "fetched_at")
    exploded = _filter_successful_responses(responses, endpoint).select(
        *metadata_cols, posexplode(_data(schema)).alias("place", "element")
    )
    return exploded.select(
        *metadata_cols, (col("place") + 1).alias("record_no"), "element.*"
    )


def extract_mention_edges(responses: DataFrame) -> DataFrame:
    """Return every fetched mention as an edge from its author to the requested account."""
    mentions = records(responses, "mentions", MENTION_RECORD_SCHEMA)
    return mentions.select(
        "response_id", "record_no", "id", "author_id", col("user_id").alias("target_id")
    )


def extract_latest_mentions(responses: DataFrame) -> DataFrame:
    """Return `target_id, id, author_id` from each account's latest parseable response, which may have no mentions."""
    mentions = coalesce(
        _data(MENTION_RECORD_SCHEMA), when(is_object(col("body")), array())
    )
    parsed = with_column_computed_once(
        _filter_successful_responses(responses, "mentions").dropna(subset="user_id"),
        "mentions",
        mentions,
    )
    valid = parsed.where(col("mentions").isNotNull()).select(
        "user_id", "fetched_at", "response_id", "mentions"
    )
    latest = max_row_per_key(valid, ["user_id"], "fetched_at", "response_id")
    return latest.select(col("user_id").alias("target_id"), inline("mentions"))


def extract_latest_profiles(responses: DataFrame) -> DataFrame:
    """Return `id, name, username, fetched_at` from the latest record for each account."""
    profiles = (
        records(responses, "users", USER_RECORD_SCHEMA)
        .where(col("id").isNotNull())
        .drop("user_id")
    )
    latest = max_row_per_key(profiles, ["id"], "fetched_at", "response_id", "record_no")
    return latest.select("id", "name", "username", "fetched_at")


def find_failing_lookups(responses: DataFrame) -> DataFrame:
    """Return accounts whose latest mention lookup failed, with their failure count since the last success."""
    body = col("body")
    is_error_free = is_object(body) & ~array_contains(json_object_keys(body), "errors")
    succeeded = col("http_status").eqNullSafe(200) & (
        _data(MENTION_RECORD_SCHEMA).isNotNull() | is_error_free
    )
    mention_responses = responses.where(
        (col("endpoint") == "mentions") & col("user_id").isNotNull()
    )
    attempt_order = struct("fetched_at", "response_id").alias("turn")
    attempts = saved(
        mention_responses.select(
            "user_id", "http_status", attempt_order, succeeded.alias("succeeded")
        )
    )
    last_successes = (
        attempts.where("succeeded")
        .groupBy("user_id")
        .agg(F.max("turn").alias("success"))
    )
    return (
        salted_join(
            attempts.where(~col("succeeded")), last_successes, ["user_id"], "left"
        )
        .where(col("success").isNull() | (col("turn") > col("success")))
        .groupBy("user_id")
        .agg(
            count("*").alias("failures"),
            max_by("http_status", "turn").alias("last_status"),
            F.max("turn.fetched_at").alias("last_fetched_at"),
            F.max("success.fetched_at").alias("last_success_at"),
        )
    )
