"""Brute-force DuckDB reference query for glossary learning, the only learning job with an exact result."""

from postpulse.plans.common_sql import words

GLOSSARY_ENTRIES = f"""
WITH pairs AS MATERIALIZED (
    SELECT row_number() OVER () AS pair, *
    FROM (
        SELECT DISTINCT lang, text, text_en FROM labeled_posts
        WHERE lang IN (SELECT lang FROM glossary) AND text IS NOT NULL AND text_en IS NOT NULL)),
terms AS (
    SELECT *, count(*) OVER (PARTITION BY lang, term) AS support
    FROM (SELECT pair, lang, unnest(list_distinct({words("text")})) AS term FROM pairs)
    ANTI JOIN glossary USING (lang, term)),
translations AS (
    SELECT *, count(*) OVER (PARTITION BY lang, english) AS frequency
    FROM (SELECT pair, lang, unnest(list_distinct({words("text_en")})) AS english FROM pairs))
SELECT lang, term, english, support, 2 * count(*) / (support + frequency) AS score
FROM terms JOIN translations USING (pair, lang)
WHERE support >= 3
GROUP BY lang, term, english, support, frequency
QUALIFY row_number() OVER (PARTITION BY lang, term ORDER BY score DESC, english) = 1"""
