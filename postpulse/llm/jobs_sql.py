"""DuckDB reference queries for the corpus job results that can be expressed in SQL."""

_BASE32_DIGIT = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substring(bits, 5 * n + 1, 5))::INTEGER + 1]"

ARCHIVED_PAGES_SQL = f"""
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda n: {_BASE32_DIGIT}), '') AS payload_digest,
    CASE WHEN page_id = response THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(response, page_id) AS refers_to
FROM (
    SELECT *, unhex(sha1(payload))::BIT::VARCHAR AS bits, max(page_id) OVER (PARTITION BY payload) AS response
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))"""

# DuckDB has no CRC-32, so this expects a `training` table with the `doc_id` of each training document.
WORD_COUNT_SCORES_SQL = r"""
WITH lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), ' end ')) AS token FROM lowered),
counts AS (SELECT token, count(*) AS c FROM tokens SEMI JOIN training USING (doc_id) GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, n"""
