"""DuckDB reference queries for network jobs with exact results. Iterative algorithms are tested by brute force."""

from postpulse.plans.common_sql import (
    ACCOUNTS,
    data_fields,
    extract_handle_mentions,
    linked_id,
    parse_messages,
    filter_valid_event_time,
    to_utc,
)

_REPLY_LINKS = f"""(
    SELECT message_id, {data_fields("id", "created_at")}, {linked_id("replied_to")} AS parent_id FROM {parse_messages()})"""

DEGREES = f"""
WITH mentions AS (SELECT DISTINCT id, author_id, target_id FROM mention_log),
made AS (
    SELECT author_id AS account_id, count(*) AS n, count(DISTINCT target_id) AS partners
    FROM mentions WHERE author_id IS NOT NULL GROUP BY author_id),
received AS (
    SELECT target_id AS account_id, count(*) AS n, count(DISTINCT author_id) AS partners
    FROM mentions GROUP BY target_id)
SELECT account_id, username, coalesce(made.n, 0) AS mentions_made, coalesce(received.n, 0) AS mentions_received,
    coalesce(made.partners, 0) AS out_degree, coalesce(received.partners, 0) AS in_degree
FROM made FULL JOIN received USING (account_id)
LEFT JOIN {ACCOUNTS} a ON a.id = account_id"""

NAMED_NETWORK = f"""
WITH edges AS (
    SELECT author_id, target_id, count(DISTINCT id) AS weight, max({to_utc("created_ts")}) AS last_ts
    FROM mention_log WHERE author_id <> target_id GROUP BY ALL)
SELECT e.author_id, e.target_id, a.username AS author_username, t.username AS target_username,
    e.weight, coalesce(back.weight, 0) AS reverse_weight, e.last_ts
FROM edges e
LEFT JOIN edges back ON back.author_id = e.target_id AND back.target_id = e.author_id
LEFT JOIN {ACCOUNTS} a ON a.id = e.author_id
LEFT JOIN {ACCOUNTS} t ON t.id = e.target_id"""

QUICK_REPLIES = f"""
WITH posts AS (SELECT * FROM {filter_valid_event_time(_REPLY_LINKS)})
SELECT p.id, p.created_ts, count(DISTINCT r.id) AS replies, min(r.created_ts) AS first_reply_ts
FROM posts p JOIN posts r ON r.parent_id = p.id AND r.id <> p.id
WHERE r.created_ts BETWEEN p.created_ts AND p.created_ts + INTERVAL 600 SECOND
GROUP BY ALL"""

EDGES_FROM_HANDLES = f"""
SELECT author_id, target_id, count(DISTINCT id) AS weight
FROM {extract_handle_mentions("bronze_posts")}
WHERE id IS NOT NULL AND author_id IS NOT NULL
GROUP BY ALL"""
