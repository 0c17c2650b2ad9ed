"""Shared SQL fragments for the DuckDB queries. Table-valued fragments are parenthesised subqueries.

Output timestamps are timezone-naive UTC.
"""

from __future__ import annotations

from postpulse.plans.common import DEFAULT_NOW

NOW = f"TIMESTAMP '{DEFAULT_NOW:%Y-%m-%d %H:%M:%S}'"
POST_FIELDS = "author_id, created_at, edit_history_tweet_ids, geo, lang, source, text, matching_rules, tag"
LABELS = "sentiment_analysis, emotion_analysis, topic_detector"
GOLD_COLUMNS = f"id, author_id, created_at, lang, source, text, text_en, {LABELS}"
SENTIMENT_COUNTS = """
    count(*) FILTER (sentiment_analysis = 'POS') AS positive,
    count(*) FILTER (sentiment_analysis = 'NEG') AS negative,
    count(*) FILTER (sentiment_analysis = 'NEU') AS neutral"""

_DEFAULT_LABELS = {
    "sentiment_analysis": "NEU",
    "emotion_analysis": "neutral",
    "topic_detector": "other",
}


def to_utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def parse_timestamp(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {to_utc(f'try_cast({text} AS TIMESTAMPTZ)')} END"


def words(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '\pL+')"


def json_object_or_null(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


def json_number(document: str, path: str) -> str:
    is_number = f"json_type({document}, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_number} THEN json_extract_string({document}, '{path}')::DOUBLE END"


def data_fields(*names: str) -> str:
    return ", ".join(
        f"json_extract_string(post, '$.data.{name}') AS {name}" for name in names
    )


def linked_id(ref_type: str) -> str:
    references = "json_extract(post, '$.data.referenced_tweets[*]')"
    return f"json_extract_string(list_filter({references}, lambda link: (link ->> 'type') = '{ref_type}')[1], 'id')"


def parse_messages(raw_controls: bool = False) -> str:
    """Parse messages, adding `frame` (the body, if a JSON object) and `post` (the frame, if it has a data object)."""
    text = "raw"
    if raw_controls:
        tokens = r"""regexp_extract_all(raw, '(?s)"(?:[^"\\]|\\.)*"|[^"]+|"')"""
        escape_control_char = r"lambda c: CASE WHEN unicode(c) < 32 THEN printf('\u%04x', unicode(c)) ELSE c END"
        escaped = f"array_to_string(list_transform(string_split(token, ''), {escape_control_char}), '')"
        text = f"""array_to_string(list_transform({tokens},
            lambda token: CASE WHEN starts_with(token, '"') THEN {escaped} ELSE token END), '')"""
    return f"""(
        SELECT *, CASE WHEN json_type(frame, '$.data') = 'OBJECT' THEN frame END AS post
        FROM (
            SELECT *, {json_object_or_null("strict")} AS frame
            FROM (
                SELECT *, {text} AS strict, {to_utc("enqueued_at")}::DATE AS ingest_date
                FROM (SELECT *, try(decode(body)) AS raw FROM broker_messages))))"""


def with_event_time(posts: str) -> str:
    return f"(SELECT *, {parse_timestamp('created_at')} AS created_ts FROM {posts})"


def filter_valid_event_time(posts: str) -> str:
    return f"(SELECT * FROM {with_event_time(posts)} WHERE created_ts IS NOT NULL)"


def filter_recent(posts: str, lookback_seconds: int) -> str:
    return f"(SELECT * FROM {with_event_time(posts)} WHERE created_ts > {NOW} - INTERVAL {lookback_seconds} SECOND)"


def deduplicate_posts(posts: str) -> str:
    return f"(SELECT * FROM {posts} WHERE id IS NOT NULL QUALIFY message_id = min(message_id) OVER (PARTITION BY id))"


def translate_posts(posts: str) -> str:
    return f"""(
        WITH originals AS (SELECT * FROM {posts}),
        pieces AS (
            SELECT lang, text, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
            FROM (SELECT DISTINCT lang, text, string_split(text, ' ') AS parts FROM originals WHERE lang <> 'en')),
        rejoined AS (
            SELECT p.lang, text, string_agg(coalesce(english, piece), ' ' ORDER BY place) AS english
            FROM pieces p LEFT JOIN glossary g ON g.lang = p.lang AND g.term = lower(piece)
            GROUP BY p.lang, text)
        SELECT o.*, coalesce(english, o.text) AS text_en
        FROM originals o LEFT JOIN rejoined r ON r.lang = o.lang AND r.text = o.text)"""


def score_labels(posts: str) -> str:
    """Count lexicon matches per text and label, returning `text_en, model_name, label, score`."""
    return f"""(
        SELECT text_en, model_name, label, count(*) AS score
        FROM (SELECT text_en, unnest({words("text_en")}) AS term FROM (SELECT DISTINCT text_en FROM {posts}))
        JOIN lexicon USING (term)
        GROUP BY ALL)"""


def classify_posts(posts: str, *models: str) -> str:
    models = models or tuple(_DEFAULT_LABELS)
    top_labels = ", ".join(
        f"first(label ORDER BY score DESC, label) FILTER (model_name = '{m}') AS {m}"
        for m in models
    )
    label_exprs = ", ".join(
        f"CASE WHEN t.text_en IS NOT NULL THEN coalesce(b.{m}, '{_DEFAULT_LABELS.get(m, 'none')}') END AS {m}"
        for m in models
    )
    return f"""(
        WITH texts AS (SELECT * FROM {posts})
        SELECT t.*, {label_exprs}
        FROM texts t
        LEFT JOIN (SELECT text_en, {top_labels} FROM {score_labels("texts")} GROUP BY text_en) b ON b.text_en = t.text_en)"""


def most_frequent_label(relation: str, key: str, label_col: str) -> str:
    """Select the most frequent non-null label for each key, returning `<key>, leader`."""
    return f"""(
        SELECT {key}, first({label_col} ORDER BY n DESC, {label_col}) AS leader
        FROM (SELECT {key}, {label_col}, count(*) AS n FROM {relation} WHERE {label_col} IS NOT NULL GROUP BY ALL)
        GROUP BY {key})"""


ACCOUNTS = "(SELECT DISTINCT * FROM user_profiles QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY id))"
WATCHED_ACCOUNTS = f"(SELECT id FROM {ACCOUNTS} WHERE lower(username) IN (SELECT lower(username) FROM watchlist))"
LABELLED_POSTS = "(SELECT * FROM labeled_posts WHERE author_id IS NOT NULL AND sentiment_analysis IS NOT NULL)"


def extract_handle_mentions(posts: str) -> str:
    """Explode posts to one row per @mention, with the mentioned account's `target_id` and `username`."""
    # Match a chain like `a@b@c` as one token; only tokens that start with '@' begin with a handle.
    tokens = r"regexp_extract_all(text, '@?\w+(@\w+)*')"
    return rf"""(
        SELECT p.*, a.id AS target_id, a.username
        FROM (SELECT *, unnest({tokens}) AS run FROM {posts}) p
        JOIN {ACCOUNTS} a ON lower(a.username) = lower(nullif(regexp_extract(run, '^@(\w+)', 1), '')))"""
