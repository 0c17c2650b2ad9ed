"""Conversion between raw messages and posts. A post is a strict UTF-8 JSON body with a `data` object."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_like,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from postpulse.functions import json_text
from postpulse.functions.text import comma_list, repair_encoding, decode_utf8
from postpulse.functions.times import parse_instant, utc_date
from postpulse.operators.posts import with_event_time, with_layer_columns
from postpulse.operators.rows import with_column_computed_once
from postpulse.schemas import (
    BRONZE_SCHEMA,
    ENVELOPE_SCHEMA,
    GEO_SCHEMA,
    LINKED_POST_SCHEMA,
    POST_DATA_SCHEMA,
    POST_FIELDS,
    conform_to_schema,
    build_schema,
)

# The post fields requested by a subscription.
REQUESTED_FIELDS = (
    "id",
    "text",
    "author_id",
    "created_at",
    "geo",
    "lang",
    "in_reply_to_user_id",
    "referenced_tweets",
    "source",
)
_NESTED_FIELDS = (
    "edit_history_tweet_ids",
    "geo",
    "matching_rules",
    "referenced_tweets",
)


def decode_body() -> Column:
    """Decode the message body to a string, or null if it is missing or not valid UTF-8."""
    return decode_utf8(col("body"))


def with_ingest_date(messages: DataFrame) -> DataFrame:
    """Add `ingest_date`, the partition column for raw messages."""
    return messages.withColumn("ingest_date", utc_date("enqueued_at"))


def with_parsed_data(
    messages: DataFrame, *fields: str, raw_controls: bool = False
) -> DataFrame:
    """Add `data`, a struct of the given envelope fields as strings, or null if the body is not a post."""
    schema = build_schema(data=StructType([POST_DATA_SCHEMA[name] for name in fields]))
    return with_column_computed_once(
        messages, "data", _parse_envelope(schema, raw_controls)["data"]
    )


def extract_posts(
    messages: DataFrame, *fields: str, raw_controls: bool = False
) -> DataFrame:
    """Return `message_id`, `enqueued_at` and the given fields as strings for each message that is a post."""
    parsed = with_parsed_data(messages, *fields, raw_controls=raw_controls)
    return parsed.where(col("data").isNotNull()).select(
        "message_id", "enqueued_at", "data.*"
    )


def with_envelope(messages: DataFrame) -> DataFrame:
    """Add `is_post`, every declared `data` field, and `rules_beside`, the top-level rule array.

    The parsed fields are null for messages that are not posts.
    """
    is_post = col("_envelope.data").isNotNull()
    top_level_rules = col("_envelope.matching_rules")
    return with_column_computed_once(
        messages, "_envelope", _parse_envelope(ENVELOPE_SCHEMA)
    ).select(
        *messages.columns,
        is_post.alias("is_post"),
        "_envelope.data.*",
        when(is_post & top_level_rules.startswith("["), top_level_rules).alias(
            "rules_beside"
        ),
    )


def _parse_envelope(schema: StructType, raw_controls: bool = False) -> Column:
    """Parse the top-level and `data` fields of `schema` as strings. This is the shared message body parser.

    Numbers keep their original formatting and nested values become compact JSON with unescaped emoji.
    The few messages that need it are parsed a second time to guarantee this.
    """
    top_level_fields = [name for name in schema.names if name != "data"]
    data_fields = schema["data"].dataType.names
    field_names = [*top_level_fields, *data_fields]

    def flatten_fields(parsed: Column) -> list[Column]:
        return [
            *(parsed[name] for name in top_level_fields),
            *(parsed["data"][name] for name in data_fields),
        ]

    def restore_value(value: Column, name: Column) -> Column:
        is_nested = regexp_like(
            decode_body(), concat(lit('"'), name, lit(r'"\s*:\s*[\[{]'))
        )
        restored = json_text.restore_numbers(value)
        return json_text.bind(
            restored,
            lambda text: when(is_nested, json_text.literal_emoji(text)).otherwise(text),
        )

    def build_envelope(values: Column) -> Column:
        fields = [values[index].alias(name) for index, name in enumerate(field_names)]
        return struct(
            *fields[: len(top_level_fields)],
            struct(*fields[len(top_level_fields) :]).alias("data"),
        )

    def reparse_if_needed(parsed: Column) -> Column:
        reformat_checks = (
            json_text.maybe_reformatted(v, nested=name in _NESTED_FIELDS)
            for v, name in zip(flatten_fields(parsed), field_names)
        )
        reparsed = json_text.parse_strict(
            json_text.protect_numbers(decode_body()), schema, raw_controls=raw_controls
        )
        values = json_text.bind(
            reparsed,
            lambda envelope: zip_with(
                array(*flatten_fields(envelope)), lit(field_names), restore_value
            ),
        )
        return when(
            parsed["data"].isNotNull() & reduce(or_, reformat_checks),
            json_text.bind(values, build_envelope),
        ).otherwise(parsed)

    return json_text.bind(
        json_text.parse_strict(decode_body(), schema, raw_controls=raw_controls),
        reparse_if_needed,
    )


def to_bronze(messages: DataFrame) -> DataFrame:
    """Flatten each message into a bronze row. Rules inside `data` take precedence over top-level rules."""
    posts = with_envelope(messages).withColumns(
        {
            "matching_rules": coalesce("matching_rules", "rules_beside"),
            "tag": coalesce("tag", json_text.text_at(col("rules_beside"), "$[0].tag")),
            "received_at": col("enqueued_at"),
        }
    )
    return conform_to_schema(with_layer_columns(posts), BRONZE_SCHEMA)


def parse_linked_posts() -> Column:
    """Parse a post's reply, repost and quote references into an array of `type, id` structs."""
    return json_text.parse_items(
        json_text.array_items(col("referenced_tweets")), LINKED_POST_SCHEMA
    )


def first_linked_id(links: Column, link_type: str) -> Column:
    """Return the id of the first `parse_linked_posts` entry with the given type."""
    return get(F.filter(links, lambda link: link["type"] == link_type), 0)["id"]


def with_place(posts: DataFrame) -> DataFrame:
    """Add `place_id`, `longitude` and `latitude` from the `geo` JSON string. Missing values are null."""
    geo = when(col("geo") != "{}", json_text.parse_strict(col("geo"), GEO_SCHEMA))
    point = col("_geo.coordinates")
    place_cols = {
        "place_id": col("_geo.place_id"),
        "longitude": json_text.number_at(point, "$.coordinates[0]"),
        "latitude": json_text.number_at(point, "$.coordinates[1]"),
    }
    return (
        with_column_computed_once(posts, "_geo", geo)
        .withColumns(place_cols)
        .drop("_geo")
    )


def extract_post_details(messages: DataFrame) -> DataFrame:
    """Extract each post's requested fields as typed columns, flattening its place and linked posts."""
    posts = with_place(with_event_time(extract_posts(messages, *REQUESTED_FIELDS)))
    linked_id_cols = [
        first_linked_id(col("links"), link_type).alias(f"{link_type}_id")
        for link_type in ("replied_to", "retweeted", "quoted")
    ]
    return with_column_computed_once(posts, "links", parse_linked_posts()).select(
        *(
            "message_id",
            "id",
            "text",
            "author_id",
            "created_ts",
            "place_id",
            "longitude",
            "latitude",
        ),
        *("lang", "in_reply_to_user_id", *linked_id_cols, "source"),
    )


def extract_reply_links(messages: DataFrame) -> DataFrame:
    """Return `message_id, id, created_at, parent_id` for every post with an id. Only replies have a parent."""
    posts = extract_posts(messages, "id", "created_at", "referenced_tweets").where(
        col("id").isNotNull()
    )
    return posts.select(
        "message_id",
        "id",
        "created_at",
        first_linked_id(parse_linked_posts(), "replied_to").alias("parent_id"),
    )


def is_parseable() -> Column:
    """Check whether a frame is a single JSON object, allowing raw control characters in its strings."""
    return json_text.is_object(decode_body(), raw_controls=True)


def normalize_messages(messages: DataFrame) -> DataFrame:
    """Add `normalized` (each parseable frame as strict JSON), `accepted`, and the post's `id` and `text`."""
    normalized = with_column_computed_once(
        messages,
        "normalized",
        json_text.bind(decode_body(), json_text.normalized_object),
    )
    post = json_text.parse_strict(
        col("normalized"), build_schema(data=build_schema("id", "text"))
    )["data"]
    return with_column_computed_once(normalized, "data", post).select(
        *messages.columns,
        col("normalized").isNotNull().alias("accepted"),
        "normalized",
        "data.*",
    )


def frames_to_posts(frames: DataFrame) -> DataFrame:
    """Extract posts from raw frames, keeping the fields that the producer forwards."""
    return extract_posts(
        frames, *REQUESTED_FIELDS, "edit_history_tweet_ids", raw_controls=True
    )


def matched_posts_to_messages(posts: DataFrame) -> DataFrame:
    """Serialize `frames_to_posts` rows and their matched `rules` as messages, repairing the text encoding."""
    fields = [
        (
            json_text.embed_json(col(name)) if name in _NESTED_FIELDS else col(name)
        ).alias(name)
        for name in (*REQUESTED_FIELDS, "edit_history_tweet_ids")
    ]
    rules = transform(
        "rules",
        lambda rule: struct(rule["rule_id"].alias("id"), rule["tag"].alias("tag")),
    )
    body = json_text.json_object(
        struct(*fields).alias("data"), array_distinct(rules).alias("matching_rules")
    )
    repaired = posts.withColumn("text", repair_encoding(col("text")))
    return repaired.select(
        "message_id", "enqueued_at", body.cast("binary").alias("body")
    )


def parse_published_posts(messages: DataFrame) -> DataFrame:
    """Parse the producer's messages into bronze rows and add their matching rule ids as `rule_ids`."""
    rules = json_text.parse_items(
        json_text.array_items(col("matching_rules")), build_schema("id")
    )
    return to_bronze(messages).withColumn("rule_ids", comma_list(rules["id"]))


def bronze_to_messages(bronze: DataFrame) -> DataFrame:
    """Serialize each bronze row as a message. Fields are encoded as strings so they round-trip unchanged."""
    body = json_text.json_object(struct("id", *POST_FIELDS).alias("data"))
    return bronze.select(
        "message_id",
        col("received_at").alias("enqueued_at"),
        body.cast("binary").alias("body"),
    )


def check_each(messages: DataFrame) -> DataFrame:
    """Return `message_id, id, verdict`, where `verdict` is the first row-level validation error, or null."""
    text, data = decode_body(), col("data")
    parse_error = (
        when(col("body").isNull() | text.rlike(r"^[ \t\r\n]*+\z"), "empty")
        .when(json_text.is_object(text), "no_data")
        .otherwise("malformed")
    )
    validation_error = (
        when(data.isNull(), parse_error)
        .when(data["id"].isNull(), "no_id")
        .when(data["author_id"].isNull(), "no_author")
        .when(data["text"].isNull(), "no_text")
        .when(parse_instant(data["created_at"]).isNull(), "bad_time")
    )
    parsed = with_parsed_data(messages, "id", "author_id", "text", "created_at")
    return parsed.select("message_id", "data.id", validation_error.alias("verdict"))


def find_invalid_messages(validation_results: DataFrame) -> DataFrame:
    """Return `message_id, verdict` for `check_each` rows that are invalid or duplicate an earlier valid row."""
    first_valid = (
        validation_results.where(col("verdict").isNull())
        .groupBy("id")
        .agg(F.min("message_id").alias("message_id"))
    )
    rejected = validation_results.join(
        first_valid.select("message_id"), "message_id", "left_anti"
    )
    return rejected.select(
        "message_id", coalesce("verdict", lit("repeat")).alias("verdict")
    )
