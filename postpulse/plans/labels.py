"""Jobs that translate and label posts."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, lit, posexplode, when

from postpulse.models.classify import (
    PluginModel,
    add_labels,
    add_scores,
    best_label,
    build_lexicon_models,
    load_lexicon,
    label_score,
)
from postpulse.models.pretrained import load_pretrained_models
from postpulse.models.service import (
    HttpService,
    RequestPolicy,
    Service,
    ServiceTranslator,
    needs_translation,
)
from postpulse.operators import audits, metrics
from postpulse.operators.joins import is_broadcastable
from postpulse.operators.messages import extract_posts
from postpulse.operators.posts import first_deliveries
from postpulse.plans.common import create_default_enricher, create_default_translator
from postpulse.schemas import EMOTION, LABELS, SENTIMENT, SENTIMENTS, TOPIC
from postpulse.sources.folders import Folder
from postpulse.sources.landed import landed_path, read_landed
from postpulse.sources.tables import Warehouse


def author_sentiment_from_messages(spark: SparkSession, data: str) -> DataFrame:
    """Count positive, negative and neutral posts per author from raw messages in a single batch query."""
    posts_df = extract_posts(
        read_landed(spark, data, "broker_messages", spread=True),
        "id",
        "author_id",
        "lang",
        "text",
    )
    # Labelling the few duplicates is cheaper than shuffling all the text to deduplicate first.
    labelled_df = create_default_enricher(spark, data, [SENTIMENT])(posts_df).select(
        "message_id", "id", "author_id", SENTIMENT
    )
    return metrics.summarize_sentiment(first_deliveries(labelled_df))


def _load_translated_posts(spark: SparkSession, data: str) -> DataFrame:
    return create_default_translator(spark, data)(
        read_landed(spark, data, "bronze_posts", spread=True)
    )


def _load_labelled_posts(spark: SparkSession, data: str, *labels: str) -> DataFrame:
    return add_labels(
        _load_translated_posts(spark, data),
        build_lexicon_models(read_landed(spark, data, "lexicon"), labels),
    )


def text_translate(spark: SparkSession, data: str) -> DataFrame:
    """Translate each post into English using the glossary."""
    return _load_translated_posts(spark, data).select(
        "message_id", "lang", "text", "text_en"
    )


def translation_coverage(spark: SparkSession, data: str) -> DataFrame:
    """Report glossary coverage and the most frequent out-of-vocabulary token per language."""
    posts_df = read_landed(spark, data, "bronze_posts", spread=True)
    return audits.translation_coverage(posts_df, read_landed(spark, data, "glossary"))


def text_sentiment(spark: SparkSession, data: str) -> DataFrame:
    """Return each post's sentiment label with its positive, negative and neutral scores."""
    models = build_lexicon_models(read_landed(spark, data, "lexicon"), [SENTIMENT])
    ranked_scores = col(SENTIMENT)
    return add_scores(_load_translated_posts(spark, data), models).select(
        "message_id",
        *(
            label_score(ranked_scores, label).alias(f"{label.lower()}_score")
            for label in SENTIMENTS.values()
        ),
        best_label(ranked_scores, models[SENTIMENT].default).alias(SENTIMENT),
    )


def text_emotion(spark: SparkSession, data: str) -> DataFrame:
    """Return the highest-scoring emotion for each post."""
    return _load_labelled_posts(spark, data, EMOTION).select(
        "message_id", "id", EMOTION
    )


def text_topic(spark: SparkSession, data: str) -> DataFrame:
    """Return the highest-scoring topic for each post."""
    return _load_labelled_posts(spark, data, TOPIC).select("message_id", "id", TOPIC)


def text_enrich_all(spark: SparkSession, data: str) -> DataFrame:
    """Enrich each post with English text, sentiment, emotion and topic in a single pass without joins."""
    return _load_labelled_posts(spark, data, *LABELS).select(
        "message_id", "id", "text_en", *LABELS
    )


def text_extra_classifiers(
    spark: SparkSession,
    data: str,
    *,
    labels: tuple[str, ...] = ("mental_health_analysis", "hate_speech"),
) -> DataFrame:
    """Label each post with additional lexicon models, returning one column per model."""
    return _load_labelled_posts(spark, data, *labels).select(
        "message_id", "id", *labels
    )


def text_label_scores(
    spark: SparkSession, data: str, *, labels: tuple[str, ...] = (EMOTION, TOPIC)
) -> DataFrame:
    """Return each post's matched labels (emotions and topics by default) with score, score share and rank."""
    scored_df = add_scores(
        _load_translated_posts(spark, data),
        build_lexicon_models(read_landed(spark, data, "lexicon"), labels),
    )
    total_score = aggregate(
        "ranked.score", lit(0).cast("bigint"), lambda acc, score: acc + score
    )
    return (
        scored_df.unpivot("message_id", list(labels), "model_name", "ranked")
        .withColumn("total", total_score)
        .select(
            "message_id",
            "model_name",
            "total",
            posexplode("ranked").alias("place", "entry"),
        )
        .select(
            "message_id",
            "model_name",
            "entry.*",
            (col("entry.score") / col("total")).alias("score_share"),
            (col("place") + 1).alias("label_rank"),
        )
    )


def plugin_model_labels(
    spark: SparkSession, data: str, *, models: Mapping[str, Callable] | None = None
) -> DataFrame:
    """Label all posts with custom models. `models` maps each output column to a model loader.

    A loaded model takes a list of texts and returns one label per text. By default, the lexicon's emotion
    and topic models run as plugins, falling back to a join if the lexicon is too large to broadcast.
    """
    if models is not None:
        classifiers = {column: PluginModel(loader) for column, loader in models.items()}
    elif is_broadcastable(lexicon_df := read_landed(spark, data, "lexicon")):
        lexicon_path = Folder(spark, landed_path(data, "lexicon")).path
        classifiers = {
            name: PluginModel(partial(load_lexicon, lexicon_path, name))
            for name in (EMOTION, TOPIC)
        }
    else:
        classifiers = build_lexicon_models(lexicon_df, (EMOTION, TOPIC))
    return add_labels(_load_translated_posts(spark, data), classifiers).select(
        "message_id", "id", *classifiers
    )


def pretrained_model_labels(
    spark: SparkSession, data: str, *, models: str
) -> DataFrame:
    """Label every post's English text with the three ONNX models in `<models>/<label column>`."""
    classifiers = load_pretrained_models(spark, models)
    return add_labels(_load_translated_posts(spark, data), classifiers).select(
        "message_id", "id", "text_en", *classifiers
    )


def service_translation(
    spark: SparkSession,
    data: str,
    *,
    service: str | Callable[[], Service],
    output: str | None = None,
    policy: RequestPolicy = RequestPolicy(),
) -> DataFrame:
    """Translate all non-English posts using a service, specified as a URL or a client factory.

    A post's `status` is 'translated', 'set_aside' if the service rejected it, or 'not_needed'.
    """
    client_factory = (
        partial(HttpService, service) if isinstance(service, str) else service
    )
    translator = ServiceTranslator(client_factory, Warehouse.at(spark, output), policy)
    outcome = when(col("text_en").isNull(), "set_aside").otherwise("translated")
    status = when(needs_translation(), outcome).otherwise("not_needed")
    translated_df = translator(read_landed(spark, data, "bronze_posts"))
    return translated_df.select(
        "message_id", "id", "lang", "text", "text_en", status.alias("status")
    )
