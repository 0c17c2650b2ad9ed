"""From raw documents to training tokens: five stages of `postpulse.llm`, each stored before the next begins.

A stage takes a session, the documents that the stage before kept, and the folder of input tables. All
accept empty tables, nulls in any column, texts of any length and repeated rows, and they pass further
columns through whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from postpulse.llm.corpus import is_classifier_holdout, read_corpus
from postpulse.llm.decontamination import decontaminate
from postpulse.llm.language import LanguageIdentifier
from postpulse.llm.repeats import remove_repeats
from postpulse.llm.simhash import drop_near_duplicates
from postpulse.llm.tokenization import Tokenizer
from postpulse.sources.scratch import Scratch, cleaning_up


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the documents' labels and drop texts that most likely match no known language.

    Drops null texts, texts with no letters, and texts unlike any trained language. Unlabeled documents are
    kept if their language is recognized. If there are no training labels, every text with a letter is kept.
    """
    return LanguageIdentifier.fit(docs.where(~is_classifier_holdout())).accepted(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (3-word shingles, Hamming distance <= 3), keeping one lowest-id row per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated 200-byte substrings, drop documents left blank, and recompute `n_chars`."""
    return remove_repeats(docs, length=200).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table, allowing edits to up to 10% of the item."""
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece `ids`, `n_tokens`, and `round_trip` (from decoding the ids). All are null for null text."""
    return Tokenizer(spark).with_ids(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each stage's Parquet output is deleted once the next is written."""
    scratch = Scratch(spark)
    docs = read_corpus(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        with cleaning_up():
            previous_docs, docs = docs, scratch.save(stage(spark, docs, sf_dir))
        if stage_index:
            scratch.release(previous_docs)
    return docs
