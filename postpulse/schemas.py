"""Central schema definitions, and `conform_to_schema` for aligning a DataFrame to a schema by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(*string_fields: str, **typed_fields: DataType) -> StructType:
    """Build a schema of nullable fields, with `string_fields` followed by `typed_fields`."""
    fields = {**dict.fromkeys(string_fields, STRING), **typed_fields}
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(
    schema: StructType, *string_fields: str, **typed_fields: DataType
) -> StructType:
    """Return a copy of `schema` with the given fields appended."""
    return StructType(
        [*schema.fields, *build_schema(*string_fields, **typed_fields).fields]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match `schema`, filling missing columns with null and dropping extras."""
    existing_columns = set(df.columns)
    select_exprs = []
    for field in schema:
        source_expr = f"`{field.name}`" if field.name in existing_columns else "NULL"
        select_exprs.append(
            f"CAST({source_expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
        )
    return df.selectExpr(*select_exprs)


# The post fields that every layer starts with, in table order.
POST_FIELDS = (
    "author_id",
    "created_at",
    "edit_history_tweet_ids",
    "geo",
    "lang",
    "source",
    "text",
    "matching_rules",
    "tag",
)
# The gold label columns, in table order.
SENTIMENT, EMOTION, TOPIC = LABELS = (
    "sentiment_analysis",
    "emotion_analysis",
    "topic_detector",
)
# Maps each report count column to its sentiment label.
SENTIMENTS = {"positive": "POS", "negative": "NEG", "neutral": "NEU"}

# Message schemas. Nested values are declared as strings and read as raw JSON, so a type
# mismatch in one field does not break parsing for the rest of the post.
MESSAGE_SCHEMA = build_schema(message_id=LONG, enqueued_at=TIMESTAMP, body=BinaryType())
ARCHIVED_MESSAGE_SCHEMA = extend_schema(MESSAGE_SCHEMA, ingest_date=DATE)
POST_DATA_SCHEMA = build_schema(
    *POST_FIELDS, "id", "in_reply_to_user_id", "referenced_tweets"
)
ENVELOPE_SCHEMA = build_schema("matching_rules", data=POST_DATA_SCHEMA)
GEO_SCHEMA = build_schema("place_id", "coordinates")
LINKED_POST_SCHEMA = build_schema("type", "id")

# The records in the `data` array of an API response.
MENTION_RECORD_SCHEMA = build_schema("id", "author_id")
USER_RECORD_SCHEMA = build_schema("id", "name", "username")

# Layer schemas. `message_id` and `received_at` identify each row's source message.
_LINEAGE_FIELDS = {
    "id": STRING,
    "created_ts": TIMESTAMP,
    "message_id": LONG,
    "received_at": TIMESTAMP,
}
BRONZE_SCHEMA = build_schema(
    *POST_FIELDS, **_LINEAGE_FIELDS, is_post=BooleanType(), ingest_date=DATE
)
SILVER_SCHEMA = build_schema(
    *POST_FIELDS, "text_en", **_LINEAGE_FIELDS, ingest_date=DATE
)


def build_gold_schema(*extra_labels: str) -> StructType:
    """Build the gold schema, with a label column for each additional classifier."""
    return build_schema(
        *POST_FIELDS,
        "text_en",
        *LABELS,
        *extra_labels,
        **_LINEAGE_FIELDS,
        previous_labels=MapType(STRING, STRING),
        created_date=DATE,
    )


GOLD_SCHEMA = build_gold_schema()

USER_MENTIONS_SCHEMA = build_schema(
    hop=IntegerType(), author_id=STRING, target_id=STRING
)
PROFILE_SCHEMA = extend_schema(USER_RECORD_SCHEMA, fetched_at=TIMESTAMP)

# Input table schemas, keyed by file name.
LANDED_SCHEMAS = {
    "broker_messages": MESSAGE_SCHEMA,
    "bronze_posts": extend_schema(
        build_schema(message_id=LONG, received_at=TIMESTAMP), "id", *POST_FIELDS
    ),
    "labeled_posts": build_schema("id", *POST_FIELDS, "text_en", *LABELS),
    "mention_log": build_schema("id", "author_id", "target_id", created_ts=TIMESTAMP),
    "user_profiles": PROFILE_SCHEMA,
    "api_responses": build_schema(
        response_id=LONG,
        endpoint=STRING,
        user_id=STRING,
        fetched_at=TIMESTAMP,
        http_status=IntegerType(),
        body=STRING,
    ),
    "watchlist": build_schema("username"),
    "stream_rules": build_schema(
        "rule_id", "tag", "username", added_at=TIMESTAMP, deleted_at=TIMESTAMP
    ),
    "glossary": build_schema("lang", "term", "english"),
    "lexicon": build_schema("model_name", "label", "term"),
}
