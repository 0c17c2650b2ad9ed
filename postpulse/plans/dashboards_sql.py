"""DuckDB SQL reference queries for the dashboard jobs."""

from postpulse.plans.common import DEFAULT_AUTHOR
from postpulse.plans.common_sql import (
    GOLD_COLUMNS,
    LABELLED_POSTS,
    LABELS,
    POST_FIELDS,
    SENTIMENT_COUNTS,
    classify_posts,
    filter_recent,
    filter_valid_event_time,
    translate_posts,
)

_AUTHOR_POSTS = f"(SELECT * FROM {LABELLED_POSTS} WHERE author_id = '{DEFAULT_AUTHOR}')"
_MINUTE = "strftime(created_ts, '%Y-%m-%dT%H:%M:00.000Z')"


def _json_row(*columns: str) -> str:
    fields = ", ".join(f"""'"{column}":' || to_json({column})""" for column in columns)
    return f"'{{' || concat_ws(',', {fields}) || '}}'"


def _label_volume(label_columns: str, relation: str = LABELLED_POSTS) -> str:
    return f"SELECT author_id, {label_columns}, count(*) AS value FROM {relation} GROUP BY ALL"


ALL_GOLD_ROWS = f"SELECT id, {POST_FIELDS}, text_en, {LABELS} FROM labeled_posts"

NEWEST_FIRST = f"""
SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, message_id) AS row_position,
    message_id, id, {POST_FIELDS}
FROM bronze_posts"""

RECENT_POSTS = f"""
SELECT message_id, id, author_id, created_at, created_ts, lang, source, text FROM {filter_recent("bronze_posts", 60)}"""

RECENT_GOLD_ROWS = f"SELECT id, {POST_FIELDS}, text_en, {LABELS} FROM {filter_recent(LABELLED_POSTS, 60)}"

RECENT_GOLD_PUSHED = f"SELECT {GOLD_COLUMNS} FROM {filter_recent(LABELLED_POSTS, 60)}"

AUTHOR_NEGATIVE_POSTS = f"""
SELECT id, author_id, created_at, text, text_en, {LABELS} FROM {_AUTHOR_POSTS} WHERE sentiment_analysis = 'NEG'"""

AUTHOR_POSITIVE_COUNT = (
    f"SELECT count(*) AS value FROM {_AUTHOR_POSTS} WHERE sentiment_analysis = 'POS'"
)

SENTIMENT_SUMMARY = f"""
SELECT author_id, {SENTIMENT_COUNTS} FROM labeled_posts WHERE author_id IS NOT NULL GROUP BY author_id"""

EMOTION_VOLUME = _label_volume("emotion_analysis")

TOPIC_VOLUME = _label_volume("topic_detector")

RECENT_MINUTES = f"""
SELECT count(*) AS value, {_MINUTE} AS created_at FROM {filter_recent("bronze_posts", 30)} GROUP BY {_MINUTE}"""

LATEST_MINUTE = f"SELECT * FROM ({RECENT_MINUTES}) ORDER BY created_at DESC LIMIT 1"

LATEST_MINUTE_PUSHED = f"SELECT created_at, value FROM ({LATEST_MINUTE})"

ALL_MINUTES = f"SELECT {_MINUTE} AS created_at, count(*) AS value FROM {filter_valid_event_time('bronze_posts')} GROUP BY {_MINUTE}"

EMOTION_OBJECTS = f"SELECT author_id, {_json_row('value', 'emotion_analysis')} AS json_row FROM ({EMOTION_VOLUME})"

LABEL_COUNT_OBJECTS = f"""
SELECT {_json_row("author_id", *LABELS.split(", "), "value")} AS json_row FROM ({_label_volume(LABELS)})"""

AUTHOR_FEED_OBJECTS = f"""
SELECT 'sentiment' AS feed, json_object('author_id', '{DEFAULT_AUTHOR}',
    'Positive', positive::VARCHAR, 'Negative', negative::VARCHAR, 'Neutral', neutral::VARCHAR)::VARCHAR AS json_row
FROM (SELECT {SENTIMENT_COUNTS} FROM {_AUTHOR_POSTS})
UNION ALL
SELECT 'emotion', {_json_row("value", "emotion_analysis")} FROM ({_label_volume("emotion_analysis", _AUTHOR_POSTS)})
UNION ALL
SELECT 'topic', {_json_row("value", "topic_detector")} FROM ({_label_volume("topic_detector", _AUTHOR_POSTS)})"""

SLIDING_VOLUME = f"""
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, count(*) AS value
FROM (
    SELECT created_ts, time_bucket(INTERVAL 20 SECOND, created_ts) - to_seconds(unnest([0, 20])) AS window_start
    FROM {filter_valid_event_time("bronze_posts")})
WHERE created_ts < window_start + INTERVAL 30 SECOND
GROUP BY window_start"""

SENTIMENT_PER_TAG_AND_MINUTE = f"""
SELECT tag, date_trunc('minute', created_ts) AS minute_start, {SENTIMENT_COUNTS}
FROM {classify_posts(translate_posts(filter_valid_event_time("bronze_posts")), "sentiment_analysis")}
WHERE text IS NOT NULL
GROUP BY ALL"""
