"""Jobs that run each corpus operator on its full input table and report per-row results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    inline,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
)

from postpulse.llm.batches import encode_utf8
from postpulse.llm.context_mixing import ContextMixer
from postpulse.llm.corpus import (
    is_classifier_holdout,
    is_language_model_holdout,
    read_corpus,
)
from postpulse.llm.decontamination import with_matches
from postpulse.llm.language import LanguageIdentifier
from postpulse.llm.repeats import with_repeats
from postpulse.llm.sharding import assign_shards, shard_for_key
from postpulse.llm.simhash import near_duplicate_groups
from postpulse.llm.tokenization import Tokenizer
from postpulse.llm.toxicity import ToxicityModel
from postpulse.llm.warc import Archive
from postpulse.llm.word_counts import WordCounts
from postpulse.sources.folders import resolve_output_folder


def toxicity_scores(
    spark: SparkSession, data: str, threshold: float = 0.3
) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on the non-holdout labels."""
    docs = _read_texts(spark, data)
    is_holdout = is_classifier_holdout()
    scored = ToxicityModel.fit(
        docs, read_corpus(spark, data, "labels").where(~is_holdout)
    ).score(docs)
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_leaks(
    spark: SparkSession, data: str, error_rate: float = 0.1
) -> DataFrame:
    """Return one row per benchmark item found in each document, with the actual and maximum allowed edit distance."""
    docs_with_matches = with_matches(
        _read_texts(spark, data),
        read_corpus(spark, data, "benchmark"),
        error_rate=error_rate,
    )
    return docs_with_matches.select("doc_id", inline("matches"))


def piece_encodings(
    spark: SparkSession, data: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece IDs and whether they decode back to the original text."""
    return Tokenizer(spark, model_path).with_ids(_read_texts(spark, data)).drop("text")


def document_shards(spark: SparkSession, data: str, shards: int = 16) -> DataFrame:
    """Return each document's shard and slot, plus the shard it would get with `shards + 1` shards."""
    size = octet_length(encode_utf8("text")).cast("long") + 1
    digests = _read_texts(spark, data).select(
        "doc_id", size.alias("size"), crc32(encode_utf8("text")).alias("text_crc32")
    )
    grown_shard = shard_for_key("doc_id", shards + 1).alias("grown_shard")
    sharded = assign_shards(digests, "doc_id", shards)
    return sharded.select(
        *digests.columns, lit("key").alias("law"), "shard", "slot", grown_shard
    )


def repeated_passages(spark: SparkSession, data: str, length: int = 200) -> DataFrame:
    """Report how much of each document is covered by duplicate passages, with a digest of the remaining bytes."""
    n_bytes = octet_length(encode_utf8("text")).cast("long")
    return with_repeats(_read_texts(spark, data), length=length).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data: str) -> DataFrame:
    """Predict each document's language with a model trained on the non-holdout documents."""
    docs = read_corpus(spark, data, "documents")
    is_holdout = is_classifier_holdout()
    predictions = LanguageIdentifier.fit(docs.where(~is_holdout)).identify(docs)
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's log10 probability under a context-mixing model and under a unigram baseline."""
    docs = _read_texts(spark, data)
    is_holdout = is_language_model_holdout()
    train_docs = docs.where(~is_holdout)
    scored = WordCounts.fit(train_docs).score(
        docs, beside=ContextMixer.fit(train_docs).score
    )
    metric_cols = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    ]
    return scored.select("doc_id", is_holdout.alias("held_out"), *metric_cols)


def near_duplicates(
    spark: SparkSession, data: str, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest ID in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_texts(spark, data), shingle_words=shingle_words, max_distance=max_distance
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def archived_pages(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write all pages to a new WARC archive in `output`, then read it back and return the record metadata."""
    archive = Archive(resolve_output_folder(spark, output))
    archive.write(read_corpus(spark, data, "pages"))
    return archive.records().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _read_texts(spark: SparkSession, data: str) -> DataFrame:
    return read_corpus(spark, data, "documents").select("doc_id", "text")
