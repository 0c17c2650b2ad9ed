"""DuckDB SQL reference queries for the end-to-end jobs."""

from postpulse.plans.common import DEFAULT_AUTHOR
from postpulse.plans.common_sql import (
    classify_posts,
    deduplicate_posts,
    filter_valid_event_time,
    translate_posts,
)
from postpulse.plans.crawl_sql import CRAWLED_USERS, TWO_HOP_EDGES
from postpulse.plans.ingest_sql import BRONZE_ROWS, PUBLISHED_POSTS

LAST_PUSHED_VALUES = f"""
WITH published AS ({PUBLISHED_POSTS}),
own AS (
    SELECT * FROM {classify_posts(translate_posts(deduplicate_posts("published")))}
    WHERE author_id = '{DEFAULT_AUTHOR}' AND text IS NOT NULL)
SELECT 'volume' AS feed, strftime(created_ts, '%Y-%m-%dT%H:%M:00.000Z') AS item, count(*) AS value
FROM {filter_valid_event_time("published")} GROUP BY ALL
UNION ALL
SELECT 'sentiment', label, count(id)
FROM (VALUES ('POS'), ('NEG'), ('NEU')) labels(label) LEFT JOIN own ON sentiment_analysis = label GROUP BY ALL
UNION ALL
SELECT 'emotion', emotion_analysis, count(*) FROM own GROUP BY ALL
UNION ALL
SELECT 'topic', topic_detector, count(*) FROM own GROUP BY ALL"""

STORED_ROWS = f"""
WITH posts AS (
    SELECT *, row_number() OVER (
        ORDER BY created_at DESC NULLS LAST, id DESC NULLS LAST, author_id DESC NULLS LAST) AS row_position
    FROM {BRONZE_ROWS})
SELECT unnest(['bronze', 'silver']) AS table_name, row_position, id, author_id, created_at, NULL::VARCHAR AS target_id
FROM posts
UNION ALL SELECT 'gold', NULL, id, author_id, created_at, NULL FROM {deduplicate_posts("posts")}
UNION ALL SELECT 'user_mentions', NULL, NULL, author_id, NULL, target_id FROM ({TWO_HOP_EDGES})
UNION ALL SELECT 'dim_users', NULL, id, NULL, NULL, NULL FROM ({CRAWLED_USERS})"""
