"""A full-vocabulary unigram language model, used as the baseline for stronger scoring models.

Texts are split on ASCII whitespace with A-Z lowercased, and each text gets one end token.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import DataType

from postpulse.llm.batches import (
    TextColumn,
    as_strings,
    to_list_array,
    sizes_to_offsets,
    map_texts,
    to_struct_array,
    text_slices,
    encode_utf8,
)
from postpulse.operators.joins import salted_join
from postpulse.operators.rows import unique_column_name
from postpulse.sources.scratch import releasing_shuffles, saved

_SMOOTHING = 0.5
# Tokenizing uses several times the input size in memory, which Arrow then retains in the worker.
_SLICE_BYTES = 1 << 20
_LOOKUP_BYTES = 8 << 20
_MAX_COMMON_WORD_LENGTH = 64
_WORD_STATS_SCHEMA = "words long, known long, weight double, rare array<string>"


@dataclass(frozen=True)
class WordCounts:
    """A unigram model. `counts` holds `word, count` rows and `texts` is the number of training texts."""

    counts: DataFrame
    texts: int

    @classmethod
    def fit(cls, docs_df: DataFrame, text: str = "text") -> WordCounts:
        """Count word occurrences across all texts. Nulls are treated as empty and rows are not deduplicated."""

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in text_slices(batch[0], _LOOKUP_BYTES):
                    yield pa.record_batch(
                        _words(batch[0][row_slice])[0].value_counts().flatten(),
                        ["word", "count"],
                    )
            pa.default_memory_pool().release_unused()

        partial_counts_df = (
            docs_df.select(encode_utf8(text))
            .mapInArrow(count_words, "word string, count long")
            .where("word != ''")
        )
        with releasing_shuffles(docs_df.sparkSession):
            return cls(
                saved(
                    partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
                ),
                docs_df.count(),
            )

    def score(
        self,
        docs_df: DataFrame,
        text: str = "text",
        common_words: int = 400_000,
        *,
        beside: (
            Callable[[DataFrame, str, Sequence[TextColumn]], DataFrame] | None
        ) = None,
    ) -> DataFrame:
        """Replace the text column with `n_tokens`, `n_known`, `train_tokens` and `base_score`.

        Existing columns with those names are overwritten. `base_score` is the sum over tokens of
        log10((c + 0.5) / (N + 0.5 * (V + 1))), where c is the token's training count, N is the total
        number of training tokens and V is the vocabulary size. Null texts are treated as empty.

        Up to `common_words` short, frequent words are broadcast for a map-side lookup. The rest are
        joined to the vocabulary, so it can be any size and the limit does not affect the results.

        `beside` is an optional second scorer, such as `ContextMixer.score`, whose columns are also added.
        The word lookup runs in the same pass, which uses less memory than running the scorers sequentially.
        """
        train_tokens, vocab_size, common_counts = self._summary(common_words)
        broadcast_counts = docs_df.sparkSession.sparkContext.broadcast(common_counts)
        row_id_col, stats_col, rare_col = (
            unique_column_name(docs_df, name) for name in ("row", "tally", "rare")
        )
        stats_spec = TextColumn(
            stats_col,
            lambda texts: _compute_word_stats(texts, broadcast_counts.value),
            DataType.fromDDL(_WORD_STATS_SCHEMA),
        )
        if beside:
            stats_df = beside(docs_df, text, [stats_spec])
        else:
            stats_df = docs_df.withColumn(
                stats_col,
                map_texts(
                    stats_spec.kernel,
                    stats_spec.result,
                    text,
                    slice_bytes=_LOOKUP_BYTES,
                ),
            )
        with releasing_shuffles(docs_df.sparkSession):
            materialized_df = saved(
                stats_df.drop(text).withColumn(
                    row_id_col, monotonically_increasing_id()
                )
            )
        rare_words_df = materialized_df.select(
            col(row_id_col).alias("row"), explode(col(stats_col)["rare"]).alias("word")
        )
        rare_agg = struct(
            count("*").alias("known"),
            F.sum(log10(col("count") / _SMOOTHING + 1)).alias("weight"),
        )
        rare_stats_df = (
            salted_join(rare_words_df, self.counts, ["word"])
            .groupBy("row")
            .agg(rare_agg)
            .toDF(row_id_col, rare_col)
        )
        n_known, weight = (
            col(stats_col)[name] + zeroifnull(col(rare_col)[name])
            for name in ("known", "weight")
        )
        n_tokens = col(stats_col)["words"] + 1
        oov_log_prob = math.log10(
            _SMOOTHING / (train_tokens + _SMOOTHING * (vocab_size + 1))
        )
        output_columns = {
            "n_tokens": n_tokens,
            "n_known": n_known + int(self.texts > 0),
            "train_tokens": lit(train_tokens).cast("long"),
            "base_score": n_tokens * oov_log_prob
            + weight
            + math.log10(self.texts / _SMOOTHING + 1),
        }
        return (
            materialized_df.join(rare_stats_df, row_id_col, "left")
            .withColumns(output_columns)
            .drop(row_id_col, stats_col, rare_col)
        )

    def _summary(self, common_words: int) -> tuple[int, int, pa.Table]:
        """Return the training token count and vocabulary size, including end tokens, and the most frequent words."""
        frequency_bucket = floor(log2("count"))
        histogram = (
            self.counts.groupBy(frequency_bucket)
            .agg(count("*"), F.sum("count"))
            .collect()
        )
        train_tokens = self.texts
        vocab_size = 0
        min_bucket = math.inf
        for bucket, bucket_words, bucket_tokens in sorted(histogram, reverse=True):
            train_tokens = train_tokens + bucket_tokens
            vocab_size = vocab_size + bucket_words
            min_bucket = bucket if vocab_size <= common_words else min_bucket
        common_df = self.counts.where(
            (frequency_bucket >= min_bucket)
            & (octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
        )
        return (
            train_tokens,
            vocab_size + (self.texts > 0),
            common_df.toArrow().combine_chunks(),
        )


def _words(texts: pa.Array) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Return the flattened words and per-text word counts. Leading or trailing whitespace yields an empty word."""
    # Cast before slicing, because Arrow corrupts sliced large binary arrays when casting them.
    strings = as_strings(texts)
    chunks = (strings[row_slice] for row_slice in text_slices(strings, _SLICE_BYTES))
    word_lists = pa.chunked_array(
        [pc.ascii_split_whitespace(pc.ascii_lower(chunk)) for chunk in chunks]
    )
    return pc.list_flatten(word_lists), pc.list_value_length(word_lists).to_numpy()


def _compute_word_stats(texts: pa.Array, common_counts: pa.Table) -> pa.Array:
    """Return each text's word count, common word count, common word weight and list of rare words.

    The weight is the sum of log10 probabilities relative to an out-of-vocabulary word.
    """
    words, words_per_text = _words(texts)
    row_indices = np.repeat(np.arange(len(texts), dtype=np.int32), words_per_text)
    vocab_indices = pc.index_in(words, common_counts["word"]).fill_null(-1).to_numpy()
    is_common = vocab_indices >= 0
    is_rare = (vocab_indices < 0) & (pc.binary_length(words).to_numpy() > 0)
    rare_words = words.filter(is_rare).combine_chunks()
    del words
    pa.default_memory_pool().release_unused()
    n_common, n_rare = (
        np.bincount(row_indices[mask], minlength=len(texts))
        for mask in (is_common, is_rare)
    )
    weights = np.log10(common_counts["count"].to_numpy() / _SMOOTHING + 1)
    return to_struct_array(
        words=n_common + n_rare,
        known=n_common,
        weight=np.bincount(
            row_indices[is_common], weights[vocab_indices[is_common]], len(texts)
        ).astype(np.float64),
        rare=to_list_array(sizes_to_offsets(n_rare), rare_words),
    )
