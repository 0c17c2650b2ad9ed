"""DuckDB reference queries for the layer jobs."""

from postpulse.plans.common_sql import (
    ACCOUNTS,
    GOLD_COLUMNS,
    LABELS,
    POST_FIELDS,
    classify_posts,
    deduplicate_posts,
    filter_recent,
    translate_posts,
    to_utc,
    with_event_time,
)
from postpulse.plans.ingest_sql import BRONZE_ROWS

_ID_EXISTS = "EXISTS (SELECT 1 FROM labeled_posts g WHERE g.id = p.id)"
_KEY_EXISTS = "EXISTS (SELECT 1 FROM labeled_posts g WHERE g.author_id = p.author_id AND g.created_at = p.created_at)"
_LAG_MICROS = "(epoch_us(received_at) - epoch_us(created_ts))"

GOLD_FROM_MESSAGES = f"SELECT {GOLD_COLUMNS} FROM {classify_posts(translate_posts(deduplicate_posts(BRONZE_ROWS)))}"

BRONZE_FROM_MESSAGES = (
    f"SELECT message_id, {POST_FIELDS}, id, created_ts FROM {BRONZE_ROWS}"
)

SILVER_FROM_BRONZE = f"SELECT message_id, {POST_FIELDS}, text_en, id FROM {translate_posts('bronze_posts')}"

NEW_POSTS_LABELLED = f"""
SELECT {GOLD_COLUMNS} FROM {classify_posts(translate_posts(deduplicate_posts("bronze_posts")))} p WHERE NOT {_ID_EXISTS}"""

RECENT_POSTS_LABELLED = f"""
SELECT id, author_id, created_at, lang, source, text_en, {LABELS}
FROM {classify_posts(translate_posts(filter_recent("bronze_posts", 60)))} p
WHERE NOT {_KEY_EXISTS}"""

BACKFILLED_GOLD = f"""
SELECT {POST_FIELDS}, text_en, {LABELS}, id FROM {classify_posts(translate_posts(deduplicate_posts("bronze_posts")))}"""

MERGED_GOLD = f"""
SELECT id, author_id, created_at, lang, source, text, sentiment_analysis, false AS inserted FROM labeled_posts
UNION ALL
SELECT id, author_id, created_at, lang, source, text, NULL, true FROM bronze_posts p WHERE NOT {_KEY_EXISTS}"""

LABEL_TRANSITIONS = f"""
SELECT model_name, old_label, new_label, count(*) AS posts
FROM (
    SELECT unnest({LABELS.split(", ")}) AS model_name, unnest(stored) AS old_label, unnest([{LABELS}]) AS new_label
    FROM {classify_posts(f"(SELECT text_en, [{LABELS}] AS stored FROM labeled_posts)")})
GROUP BY ALL"""

GOLD_GAPS = f"""
SELECT received_date, outcome, count(*) AS posts, count(DISTINCT author_id) AS authors
FROM (
    SELECT author_id, {to_utc("received_at")}::DATE AS received_date, CASE
        WHEN {_ID_EXISTS} THEN 'in_gold'
        WHEN created_ts IS NULL THEN 'no_time'
        WHEN {_LAG_MICROS} >= 60000000 THEN 'too_late'
        WHEN {_KEY_EXISTS} THEN 'key_taken'
        ELSE 'pending' END AS outcome
    FROM {with_event_time(deduplicate_posts("bronze_posts"))} p)
GROUP BY ALL"""

LATEST_VERSIONS = f"""
SELECT history[1] AS original_id, id, author_id, created_at, text, count(*) OVER edits AS versions
FROM (
    SELECT *, CASE WHEN list_distinct(json_type(listed, '$[*]')) = ['VARCHAR']
        THEN json_extract_string(listed, '$[*]') ELSE [id] END AS history
    FROM (
        SELECT *, CASE WHEN json_valid(edit_history_tweet_ids) THEN edit_history_tweet_ids END AS listed
        FROM {deduplicate_posts("bronze_posts")}))
WINDOW edits AS (PARTITION BY history[1])
QUALIFY row_number() OVER (edits ORDER BY len(history) DESC, id DESC) = 1"""

CONFORMED_GOLD = f"SELECT {POST_FIELDS}, text_en, {LABELS}, id, created_ts FROM {with_event_time('labeled_posts')}"

LAYER_RESET_REPORT = f"""
SELECT layer, replace(names, ' ', '') AS column_names, rows_kept, 0::BIGINT AS rows_after_reset
FROM (
    SELECT 'bronze' AS layer, '{POST_FIELDS}' AS names, count(*) AS rows_kept FROM bronze_posts
    UNION ALL SELECT 'silver', '{POST_FIELDS}, text_en', count(*) FROM labeled_posts
    UNION ALL SELECT 'gold', '{POST_FIELDS}, text_en, {LABELS}', count(*) FROM labeled_posts)"""

APPENDED_BRONZE = f"SELECT message_id, {to_utc('received_at')} AS received_at, id, {POST_FIELDS} FROM bronze_posts"

CURRENT_USERS = f"SELECT id, name, username FROM {ACCOUNTS}"

COPIED_BRONZE = f"""
SELECT message_id, {to_utc("received_at")} AS received_at, id, author_id, created_at, text FROM bronze_posts"""

ROUTE_SUMMARY = f"""
SELECT
    date_trunc('hour', {to_utc("received_at")}) AS hour_start,
    CASE WHEN created_ts IS NULL THEN 'no_time' WHEN {_LAG_MICROS} >= 60000000 THEN 'late' ELSE 'on_time' END AS route,
    count(*) AS posts,
    floor(max({_LAG_MICROS}) / 1000)::BIGINT AS max_lag_ms
FROM {with_event_time("bronze_posts")}
GROUP BY ALL"""
