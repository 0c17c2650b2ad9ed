"""DuckDB SQL reference queries for the translation and labelling jobs."""

from postpulse.plans.common_sql import (
    LABELS,
    SENTIMENT_COUNTS,
    classify_posts,
    deduplicate_posts,
    score_labels,
    translate_posts,
)
from postpulse.plans.ingest_sql import BRONZE_ROWS

_SILVER = translate_posts("bronze_posts")

AUTHOR_SENTIMENT = f"""
SELECT author_id, {SENTIMENT_COUNTS}
FROM {classify_posts(translate_posts(deduplicate_posts(BRONZE_ROWS)), "sentiment_analysis")}
WHERE author_id IS NOT NULL
GROUP BY author_id"""

TRANSLATIONS = f"SELECT message_id, lang, text, text_en FROM {_SILVER}"

TRANSLATION_COVERAGE = """
WITH pieces AS (
    SELECT message_id, p.lang, nullif(piece, '') AS piece, piece <> '' AND g.term IS NOT NULL AS known
    FROM (
        SELECT message_id, lang, unnest(string_split(lower(text), ' ')) AS piece
        FROM bronze_posts WHERE lang IS DISTINCT FROM 'en') p
    LEFT JOIN glossary g ON g.lang = p.lang AND g.term = piece),
gaps AS (
    SELECT lang, first(piece ORDER BY n DESC, piece) AS top_unknown
    FROM (SELECT lang, piece, count(*) AS n FROM pieces WHERE piece IS NOT NULL AND NOT known GROUP BY ALL)
    GROUP BY lang)
SELECT p.lang, count(DISTINCT message_id) AS posts,
    count(DISTINCT message_id) - count(DISTINCT message_id) FILTER (known) AS untranslated_posts,
    count(piece) AS pieces, count(*) FILTER (known) AS known_pieces, min(top_unknown) AS top_unknown
FROM pieces p LEFT JOIN gaps ON gaps.lang IS NOT DISTINCT FROM p.lang
GROUP BY p.lang"""

SENTIMENT_SCORES = f"""
WITH posts AS (SELECT * FROM {classify_posts(_SILVER, "sentiment_analysis")})
SELECT message_id,
    coalesce(max(score) FILTER (label = 'POS'), zero) AS pos_score,
    coalesce(max(score) FILTER (label = 'NEG'), zero) AS neg_score,
    coalesce(max(score) FILTER (label = 'NEU'), zero) AS neu_score,
    sentiment_analysis
FROM (SELECT *, CASE WHEN text IS NOT NULL THEN 0 END AS zero FROM posts) p
LEFT JOIN {score_labels("posts")} s ON s.text_en = p.text_en AND model_name = 'sentiment_analysis'
GROUP BY message_id, zero, sentiment_analysis"""

EMOTIONS = f"SELECT message_id, id, emotion_analysis FROM {classify_posts(_SILVER, 'emotion_analysis')}"

TOPICS = f"SELECT message_id, id, topic_detector FROM {classify_posts(_SILVER, 'topic_detector')}"

EMOTIONS_AND_TOPICS = f"SELECT message_id, id, emotion_analysis, topic_detector FROM {classify_posts(_SILVER)}"

ALL_LABELS = f"SELECT message_id, id, text_en, {LABELS} FROM {classify_posts(_SILVER)}"

EXTRA_LABELS = f"""
SELECT message_id, id, mental_health_analysis, hate_speech
FROM {classify_posts(_SILVER, "mental_health_analysis", "hate_speech")}"""

RANKED_LABELS = f"""
WITH posts AS (SELECT * FROM {_SILVER})
SELECT message_id, model_name, label, score,
    score / sum(score) OVER (PARTITION BY message_id, model_name) AS score_share,
    (row_number() OVER (PARTITION BY message_id, model_name ORDER BY score DESC, label))::INTEGER AS label_rank
FROM posts JOIN {score_labels("posts")} USING (text_en)
WHERE model_name IN ('emotion_analysis', 'topic_detector')"""
