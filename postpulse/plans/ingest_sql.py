"""DuckDB SQL reference queries for the ingestion jobs."""

from postpulse.plans.common_sql import (
    ACCOUNTS,
    POST_FIELDS,
    data_fields,
    parse_timestamp,
    json_number,
    linked_id,
    parse_messages,
    to_utc,
    with_event_time,
)

_LATIN1_CODES = (
    "list_transform(string_split(text, ''), lambda c: printf('%02x', unicode(c)))"
)
_LATIN1_BYTES = f"unhex(array_to_string({_LATIN1_CODES}, ''))"
REPAIRED_TEXT = rf"""coalesce(
    CASE WHEN regexp_full_match(text, '[\x00-\xFF]+') THEN try(decode({_LATIN1_BYTES})) END, text)"""
_FINGERPRINT = "octet_length(body) AS n_bytes, sha256(body) AS body_sha256"

BRONZE_ROWS = with_event_time(f"""(
    SELECT
        message_id,
        {data_fields("id", "author_id", "created_at", "edit_history_tweet_ids", "geo", "lang", "source", "text")},
        coalesce(json_extract_string(post, '$.data.matching_rules'), beside) AS matching_rules,
        coalesce(json_extract_string(post, '$.data.tag'), json_extract_string(beside, '$[0].tag')) AS tag
    FROM (
        SELECT *, CASE WHEN json_type(post, '$.matching_rules') = 'ARRAY'
            THEN json_extract_string(post, '$.matching_rules') END AS beside
        FROM {parse_messages()}))""")

PUBLISHED_POSTS = f"""
SELECT message_id, p.id, author_id, created_at, lang, source, {REPAIRED_TEXT} AS text, rule_ids
FROM (
    SELECT message_id, {data_fields("id", "author_id", "created_at", "lang", "source", "text")}
    FROM {parse_messages(raw_controls=True)}) p
JOIN (
    SELECT a.id AS author_id, string_agg(DISTINCT rule_id, ',' ORDER BY rule_id) AS rule_ids
    FROM {ACCOUNTS} a JOIN stream_rules r ON lower(r.username) = lower(a.username)
    WHERE deleted_at IS NULL
    GROUP BY a.id) USING (author_id)"""

REPUBLISHED_POSTS = f"SELECT message_id, id, {POST_FIELDS} FROM bronze_posts"

CONSUMED_MESSAGES = f"SELECT message_id, {to_utc('enqueued_at')} AS enqueued_at, {_FINGERPRINT} FROM broker_messages"

ARCHIVED_MESSAGES = f"""
SELECT message_id, {to_utc("enqueued_at")}::DATE AS ingest_date, {_FINGERPRINT} FROM broker_messages"""

REBUILT_DAYS = f"""
SELECT ingest_date, count(*) AS bronze_rows, count(post) AS posts,
    count(DISTINCT id) AS distinct_ids, count(DISTINCT author_id) AS distinct_authors
FROM (SELECT ingest_date, post, {data_fields("id", "author_id")} FROM {parse_messages()})
GROUP BY ingest_date"""

VALIDATION_COUNTS = rf"""
WITH checked AS (
    SELECT message_id, ingest_date, id, CASE
        WHEN body IS NULL OR regexp_full_match(raw, '[ \t\r\n]*') THEN 'empty'
        WHEN frame IS NULL THEN 'malformed'
        WHEN post IS NULL THEN 'no_data'
        WHEN id IS NULL THEN 'no_id'
        WHEN author_id IS NULL THEN 'no_author'
        WHEN text IS NULL THEN 'no_text'
        WHEN {parse_timestamp("created_at")} IS NULL THEN 'bad_time' END AS fault
    FROM (SELECT *, {data_fields("id", "author_id", "text", "created_at")} FROM {parse_messages()}))
SELECT ingest_date, coalesce(fault, CASE WHEN turn = 1 THEN 'ok' ELSE 'repeat' END) AS verdict, count(*) AS messages
FROM (SELECT *, row_number() OVER (PARTITION BY id, fault ORDER BY message_id) AS turn FROM checked)
GROUP BY ALL"""

POST_DETAILS = f"""
SELECT
    message_id,
    {data_fields("id", "text", "author_id")},
    {parse_timestamp("json_extract_string(post, '$.data.created_at')")} AS created_ts,
    json_extract_string(post, '$.data.geo.place_id') AS place_id,
    {json_number("post", "$.data.geo.coordinates.coordinates[0]")} AS longitude,
    {json_number("post", "$.data.geo.coordinates.coordinates[1]")} AS latitude,
    {data_fields("lang", "in_reply_to_user_id")},
    {linked_id("replied_to")} AS replied_to_id,
    {linked_id("retweeted")} AS retweeted_id,
    {linked_id("quoted")} AS quoted_id,
    {data_fields("source")}
FROM {parse_messages()}
WHERE post IS NOT NULL"""

ENVELOPE_FIELDS = f"""
SELECT message_id, post IS NOT NULL AS is_post,
    {data_fields(*POST_FIELDS.split(", "), "id", "in_reply_to_user_id", "referenced_tweets")}
FROM {parse_messages()}"""

FLAT_POSTS = f"SELECT message_id, {POST_FIELDS} FROM {BRONZE_ROWS}"

REPAIRED_TEXTS = f"""
SELECT message_id, text_fixed, text_fixed IS DISTINCT FROM text AS changed
FROM (SELECT *, {REPAIRED_TEXT} AS text_fixed FROM bronze_posts)"""

POST_TIMES = (
    f"SELECT message_id, created_at, created_ts FROM {with_event_time('bronze_posts')}"
)

POST_MINUTES = f"""
SELECT message_id, strftime(created_ts, '%Y-%m-%dT%H:%M:00.000Z') AS minute FROM {with_event_time("bronze_posts")}"""
