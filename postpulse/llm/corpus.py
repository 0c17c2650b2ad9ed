"""Input tables for the corpus jobs and the train/holdout split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from postpulse.sources.landed import landed_path, repartition_small_file

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def read_corpus(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read `<input_dir>/<table_name>.parquet`, repartitioning across cores if it is a single small file."""
    path = landed_path(input_dir, table_name)
    return repartition_small_file(
        spark.read.schema(TABLES[table_name]).parquet(path), path
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. False for a null ID."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def is_classifier_holdout() -> Column:
    """Return a predicate for the 25% of documents held out from classifier training for evaluation."""
    return in_fold(2, 4)


def is_language_model_holdout() -> Column:
    """Return a predicate for the 20% of documents held out from language model training."""
    return in_fold(1, 5)
