"""Jobs that train models on stored posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postpulse.models import alignment, learned
from postpulse.models.enrich import Enricher
from postpulse.operators.joins import salted_join
from postpulse.plans.common import create_default_translator
from postpulse.schemas import EMOTION, GOLD_SCHEMA, LABELS, SENTIMENT, SENTIMENTS, TOPIC
from postpulse.sources.landed import read_landed, stream_landed
from postpulse.sources.tables import Warehouse
from postpulse.streaming.control import run_available_now
from postpulse.streaming.layers import build_enriched_writer


def _evaluate(gold: DataFrame, label: str, output: str | None) -> DataFrame:
    return learned.evaluate(
        gold, label, learned.model_table(Warehouse.at(gold.sparkSession, output), label)
    )


def learn_sentiment(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Train and save a sentiment model on gold's labels, and return its predictions for held-out posts."""
    gold = read_landed(spark, data, "labeled_posts")
    return _evaluate(
        gold.where(col(SENTIMENT).isin(*SENTIMENTS.values())), SENTIMENT, output
    )


def learn_emotion(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Train and save an emotion model on gold's labels, and return its predictions for held-out posts."""
    return _evaluate(read_landed(spark, data, "labeled_posts"), EMOTION, output)


def learn_topic(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Train and save a topic model on gold's labels, and return its predictions for held-out posts."""
    return _evaluate(read_landed(spark, data, "labeled_posts"), TOPIC, output)


def learn_language(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Train and save a language detector, and apply it to held-out posts and posts with an unknown language."""
    model_table = learned.model_table(Warehouse.at(spark, output), "language")
    posts = read_landed(spark, data, "bronze_posts", spread=True).dropna(subset="text")
    is_training_row = (
        learned.has_known_language() & col("id").isNotNull() & ~learned.held_out()
    )
    detector = learned.train_language(posts.where(is_training_row), model_table)
    return learned.detect_language(posts.where(~is_training_row), detector).select(
        "message_id", "lang", "predicted"
    )


def translate_detected_language(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Train a language detector and translate all posts, detecting the source language where it is unknown."""
    posts = read_landed(spark, data, "bronze_posts", spread=True)
    detector = learned.train_language(
        posts, learned.model_table(Warehouse.at(spark, output), "language")
    )
    translator = learned.DetectingTranslator(
        create_default_translator(spark, data), detector
    )
    return translator(posts).select(
        "message_id", "lang", "source_lang", "text", "text_en"
    )


def learn_glossary_entries(
    spark: SparkSession, data: str, *, min_support: int = 3
) -> DataFrame:
    """Suggest translations for terms missing from the glossary, using the English text stored in gold."""
    gold = read_landed(spark, data, "labeled_posts")
    glossary = read_landed(spark, data, "glossary")
    return alignment.learn_entries(gold, glossary, min_support)


def stream_learned_labels(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Train the three classifiers on the gold posts that are not in the stream, then label the stream with them.

    Saved models are reused on restart, so the same text gets the same labels in every micro-batch.
    """
    warehouse = Warehouse.at(spark, output)
    model_table = learned.model_table(warehouse, "post_labels")
    if model_table.read().isEmpty():
        streamed_ids = read_landed(spark, data, "bronze_posts").select("id").distinct()
        gold = read_landed(spark, data, "labeled_posts", spread=True)
        training_posts = salted_join(gold, streamed_ids, ["id"], "left_anti")
        learned.train(training_posts, LABELS, model_table)
    enricher = Enricher(
        create_default_translator(spark, data), learned.load(model_table, LABELS)
    )
    table = warehouse.table("gold.predicted_posts", GOLD_SCHEMA, ["created_date"])
    run_available_now(
        build_enriched_writer(
            stream_landed(spark, data, "bronze_posts", spread=True), table, enricher
        )
    )
    return table.read().select("message_id", "id", "text_en", *LABELS)
