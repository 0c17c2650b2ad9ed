"""DuckDB reference queries for the subscription jobs."""

from postpulse.plans.common_sql import ACCOUNTS, data_fields, parse_messages
from postpulse.plans.ingest_sql import REPAIRED_TEXT

_MATCHES = f"""
    bronze_posts p
    JOIN {ACCOUNTS} a ON a.id = p.author_id
    JOIN stream_rules r ON lower(r.username) = lower(a.username)"""

SUBSCRIBED_POSTS = f"""
SELECT message_id, p.id, author_id,
    string_agg(DISTINCT rule_id, ',' ORDER BY rule_id) AS rule_ids,
    coalesce(string_agg(DISTINCT r.tag, ',' ORDER BY r.tag) FILTER (r.tag <> ''), '') AS tags
FROM {_MATCHES}
WHERE deleted_at IS NULL
GROUP BY ALL"""

SUBSCRIBED_ON_ARRIVAL = f"""
SELECT message_id, p.id, author_id, string_agg(DISTINCT rule_id, ',' ORDER BY rule_id) AS rule_ids
FROM {_MATCHES}
WHERE added_at <= received_at AND (deleted_at IS NULL OR deleted_at > received_at)
GROUP BY ALL"""

RULE_VOLUMES = f"""
SELECT rule_id, string_agg(DISTINCT term, ' OR ' ORDER BY term) AS rule_text,
    count(DISTINCT a.id) AS accounts, count(DISTINCT p.id) AS posts
FROM (SELECT *, 'from:' || lower(username) AS term FROM stream_rules WHERE deleted_at IS NULL) r
LEFT JOIN {ACCOUNTS} a ON lower(a.username) = lower(r.username)
LEFT JOIN bronze_posts p ON p.author_id = a.id
GROUP BY rule_id"""

PUBLISHED_WITH_RULE_EDITS = f"""
SELECT message_id, p.id, author_id, {REPAIRED_TEXT} AS text, rule_ids
FROM (
    SELECT message_id, p.id, author_id, text, string_agg(DISTINCT rule_id, ',' ORDER BY rule_id) AS rule_ids
    FROM (SELECT message_id, enqueued_at, {data_fields("id", "author_id", "text")} FROM {parse_messages(True)}) p
    JOIN {ACCOUNTS} a ON a.id = p.author_id
    JOIN (
        SELECT rule_id, username, min(added_at) OVER rule AS added_at, min(deleted_at) OVER rule AS deleted_at
        FROM stream_rules WINDOW rule AS (PARTITION BY rule_id)) r ON lower(r.username) = lower(a.username)
    WHERE added_at <= enqueued_at AND (deleted_at IS NULL OR deleted_at > enqueued_at)
    GROUP BY ALL) p"""
