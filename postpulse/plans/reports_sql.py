"""DuckDB reference queries for reports with exact results."""

from postpulse.plans.common_sql import (
    ACCOUNTS,
    LABELLED_POSTS,
    SENTIMENT_COUNTS,
    extract_handle_mentions,
    json_number,
    json_object_or_null,
    most_frequent_label,
    filter_valid_event_time,
)

SENTIMENT_TIMELINE = f"""
SELECT *,
    (positive - negative) / (positive + negative + neutral) AS net_sentiment,
    sum(positive - negative) OVER span / sum(positive + negative + neutral) OVER span AS net_sentiment_15m
FROM (
    SELECT date_trunc('minute', created_ts) AS minute_start, {SENTIMENT_COUNTS}
    FROM {filter_valid_event_time("labeled_posts")}
    WHERE sentiment_analysis IN ('POS', 'NEG', 'NEU')
    GROUP BY ALL)
WINDOW span AS (ORDER BY minute_start RANGE BETWEEN INTERVAL 14 MINUTE PRECEDING AND CURRENT ROW)"""

HOURLY_TOP_TOPICS = f"""
WITH counts AS (
    SELECT date_trunc('hour', created_ts) AS hour_start, tag, topic_detector, count(*) AS posts
    FROM {filter_valid_event_time("labeled_posts")}
    WHERE sentiment_analysis IS NOT NULL AND topic_detector IS NOT NULL
    GROUP BY ALL)
SELECT c.hour_start, c.tag,
    (row_number() OVER leaders)::INTEGER AS topic_rank,
    c.topic_detector, c.posts, coalesce(p.posts, 0) AS previous_posts
FROM counts c LEFT JOIN counts p ON p.hour_start = c.hour_start - INTERVAL 1 HOUR
    AND p.tag IS NOT DISTINCT FROM c.tag AND p.topic_detector = c.topic_detector
WINDOW leaders AS (PARTITION BY c.hour_start, c.tag ORDER BY c.posts DESC, c.topic_detector)
QUALIFY topic_rank <= 3"""

VOLUME_SPIKES = f"""
WITH dated AS (SELECT *, date_trunc('minute', created_ts) AS minute_start FROM {filter_valid_event_time("labeled_posts")}),
minutes AS (
    SELECT minute_start, count(*) AS posts, coalesce(sum(count(*)) OVER earlier, 0)::BIGINT AS previous_posts
    FROM dated
    GROUP BY minute_start
    WINDOW earlier AS (
        ORDER BY minute_start RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING))
SELECT minute_start, posts, previous_posts, topic.leader AS top_topic, emotion.leader AS top_emotion
FROM minutes
LEFT JOIN {most_frequent_label("dated", "minute_start", "topic_detector")} topic USING (minute_start)
LEFT JOIN {most_frequent_label("dated", "minute_start", "emotion_analysis")} emotion USING (minute_start)
WHERE posts >= 5 AND 10 * posts >= previous_posts"""

SENTIMENT_BREAKDOWN = f"""
SELECT CASE grouping(lang, source) WHEN 0 THEN 'source' WHEN 1 THEN 'lang' ELSE 'all' END AS grain,
    lang, source, count(*) AS posts, count(DISTINCT author_id) AS authors, {SENTIMENT_COUNTS}
FROM labeled_posts
GROUP BY ROLLUP (lang, source)"""

PLACE_SENTIMENT = f"""
SELECT place_id, count(*) AS posts, {SENTIMENT_COUNTS},
    avg(x) FILTER (y IS NOT NULL) AS longitude, avg(y) FILTER (x IS NOT NULL) AS latitude
FROM (
    SELECT sentiment_analysis, json_extract_string(place, 'place_id') AS place_id,
        {json_number("place", "$.coordinates.coordinates[0]")} AS x,
        {json_number("place", "$.coordinates.coordinates[1]")} AS y
    FROM (SELECT *, {json_object_or_null("geo")} AS place FROM labeled_posts))
WHERE place_id IS NOT NULL
GROUP BY place_id"""

SENTIMENT_TOWARD_ACCOUNTS = f"""
SELECT target_id AS account_id, username, {SENTIMENT_COUNTS}
FROM (
    SELECT DISTINCT target_id, username, id, sentiment_analysis
    FROM {extract_handle_mentions("labeled_posts")}
    WHERE id IS NOT NULL AND sentiment_analysis IN ('POS', 'NEG', 'NEU') AND author_id IS DISTINCT FROM target_id)
GROUP BY ALL"""

AUTHOR_SCORECARD = f"""
SELECT author_id, name, username, posts, (positive - negative) / posts AS net_sentiment,
    emotion.leader AS top_emotion, topic.leader AS top_topic,
    (SELECT count(DISTINCT m.author_id) FROM mention_log m
     WHERE m.target_id = s.author_id AND m.author_id <> m.target_id) AS mentioned_by
FROM (SELECT author_id, count(*) AS posts, {SENTIMENT_COUNTS} FROM {LABELLED_POSTS} GROUP BY author_id) s
LEFT JOIN {most_frequent_label(LABELLED_POSTS, "author_id", "emotion_analysis")} emotion USING (author_id)
LEFT JOIN {most_frequent_label(LABELLED_POSTS, "author_id", "topic_detector")} topic USING (author_id)
LEFT JOIN {ACCOUNTS} a ON a.id = s.author_id"""
