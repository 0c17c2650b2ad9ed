"""DuckDB reference queries for the crawl jobs."""

from postpulse.plans.common_sql import (
    ACCOUNTS,
    WATCHED_ACCOUNTS,
    json_object_or_null,
    to_utc,
)

_RESPONSES = f"""(
    SELECT * REPLACE ({to_utc("fetched_at")} AS fetched_at),
        CASE WHEN http_status = 200 THEN {json_object_or_null("body")} END AS answer
    FROM api_responses)"""


def _extract_records(responses: str, endpoint: str, *fields: str) -> str:
    columns = ", ".join(
        f"json_extract_string(element, '$.{name}') AS {name}" for name in fields
    )
    return f"""(
        SELECT response_id, user_id, fetched_at, record_no::INTEGER AS record_no, {columns}
        FROM (
            SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1) AS record_no
            FROM (SELECT *, json_extract(answer, '$.data[*]') AS elements FROM {responses})
            WHERE endpoint = '{endpoint}'))"""


def _two_hop_edges(roots: str, mentions: str) -> str:
    return f"""(
        WITH found AS (SELECT * FROM {mentions}),
        first_hop AS (SELECT author_id, target_id FROM found WHERE target_id IN (SELECT id FROM {roots}))
        SELECT 1 AS hop, * FROM first_hop
        UNION ALL
        SELECT 2, f.author_id, f.target_id FROM first_hop h JOIN found f ON f.target_id = h.author_id)"""


def _endpoint_profiles(edges: str) -> str:
    return f"SELECT id, name, username FROM {ACCOUNTS} WHERE id IN (SELECT unnest([author_id, target_id]) FROM {edges})"


_USER_RECORDS = _extract_records(_RESPONSES, "users", "id", "name", "username")
_LATEST_PROFILES = f"""(
    SELECT * FROM {_USER_RECORDS} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, record_no DESC) = 1)"""
_LATEST_RESPONSES = f"""(
    SELECT * FROM {_RESPONSES} WHERE endpoint = 'mentions' AND answer IS NOT NULL AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC, response_id DESC) = 1)"""
_RESOLVED_ROOTS = "(SELECT id FROM known WHERE lower(username) IN (SELECT lower(username) FROM watchlist))"

LATEST_RESPONSE_EDGES = f"""
SELECT author_id, user_id AS target_id FROM {_extract_records(_LATEST_RESPONSES, "mentions", "author_id")}"""

NAMED_CRAWL_EDGES = f"""
WITH known AS (SELECT * FROM {_LATEST_PROFILES})
SELECT e.*, a.username AS author_username, t.username AS target_username
FROM {_two_hop_edges(_RESOLVED_ROOTS, f"({LATEST_RESPONSE_EDGES})")} e
LEFT JOIN known a ON a.id = e.author_id
LEFT JOIN known t ON t.id = e.target_id"""

LATEST_MENTIONS = """
SELECT target_id, (row_number() OVER newest)::INTEGER AS recency_rank, id, author_id,
    make_timestamp(epoch_us(m.created_ts)) AS created_ts
FROM (SELECT DISTINCT * FROM mention_log) m
WINDOW newest AS (PARTITION BY target_id ORDER BY m.created_ts DESC NULLS LAST, id DESC, author_id DESC NULLS LAST)
QUALIFY recency_rank <= 10"""

WATCHED_MENTIONS = f"SELECT target_id, id, author_id FROM ({LATEST_MENTIONS}) WHERE target_id IN {WATCHED_ACCOUNTS}"

TWO_HOP_EDGES = (
    f"SELECT * FROM {_two_hop_edges(WATCHED_ACCOUNTS, f'({LATEST_MENTIONS})')}"
)

CRAWLED_USERS = _endpoint_profiles(f"({TWO_HOP_EDGES})")

UPSERTED_USERS = f"""
SELECT id,
    CASE WHEN taken THEN n.name ELSE o.name END AS name,
    CASE WHEN taken THEN n.username ELSE o.username END AS username,
    CASE WHEN taken THEN n.fetched_at ELSE o.fetched_at END AS fetched_at,
    CASE
        WHEN o.id IS NULL THEN 'inserted'
        WHEN taken AND (n.name IS DISTINCT FROM o.name OR n.username IS DISTINCT FROM o.username) THEN 'updated'
        WHEN taken THEN 'confirmed'
        ELSE 'kept' END AS outcome
FROM (
    SELECT coalesce(o.id, n.id) AS id, o, n, o.id IS NULL OR n.fetched_at > o.fetched_at AS taken
    FROM (SELECT * REPLACE ({to_utc("fetched_at")} AS fetched_at) FROM {ACCOUNTS}) o
    FULL JOIN {_LATEST_PROFILES} n ON n.id = o.id)"""

FAILING_LOOKUPS = f"""
WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY fetched_at, response_id) AS turn,
        json_type(answer, '$.data') = 'ARRAY' OR NOT list_contains(json_keys(answer), 'errors') AS succeeded
    FROM {_RESPONSES}
    WHERE endpoint = 'mentions' AND user_id IS NOT NULL)
SELECT user_id, max(turn) - coalesce(max(turn) FILTER (succeeded), 0) AS failures,
    last(http_status ORDER BY turn) AS last_status,
    max(fetched_at) AS last_fetched_at, max(fetched_at) FILTER (succeeded) AS last_success_at
FROM attempts
GROUP BY user_id
HAVING failures > 0"""

MENTION_RECORDS = f"""
SELECT response_id, record_no, id, author_id, user_id AS target_id
FROM {_extract_records(_RESPONSES, "mentions", "id", "author_id")}"""

PROFILE_RECORDS = f"SELECT * EXCLUDE (user_id) FROM {_USER_RECORDS}"

RESOLVED_NAMES = f"""
SELECT asked, id, name, username
FROM (SELECT DISTINCT lower(username) AS asked FROM watchlist WHERE username IS NOT NULL)
LEFT JOIN {ACCOUNTS} ON lower(username) = asked"""

MENTIONING_USERS = f"SELECT id, name, username FROM {ACCOUNTS} WHERE id IN (SELECT author_id FROM mention_log)"

EDGE_ENDPOINTS = """
SELECT 'author' AS role, author_id AS id FROM mention_log WHERE author_id IS NOT NULL
UNION
SELECT 'target', target_id FROM mention_log"""

ALL_EDGES = f"""
SELECT author_id, target_id FROM mention_log UNION ALL SELECT author_id, target_id FROM ({MENTION_RECORDS})"""

ENDPOINT_PROFILES = _endpoint_profiles(f"({ALL_EDGES})")
