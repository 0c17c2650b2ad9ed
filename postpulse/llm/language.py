"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from postpulse.llm.batches import (
    as_strings,
    sizes_to_offsets,
    map_texts,
    to_struct_array,
    text_slices,
    encode_utf8,
    with_struct_fields,
)
from postpulse.llm.counting import MAX_CELLS, aggregate_counts
from postpulse.llm.hashing import GOLDEN_RATIO_64
from postpulse.operators.rows import unique_column_name, with_column_computed_once

UNDETERMINED = "und"
_STRETCH_CHARS = 1 << 15
# The prior odds that a text is in an unknown language, and the maximum likelihood ratio one n-gram can contribute.
_FOREIGN_ODDS = 0.01
_MOST_FOREIGN_EVIDENCE = 100.0


@dataclass(frozen=True)
class Ngrams:
    """Feature extractor that hashes lowercased n-grams of 1 to `longest` characters into `2 ** bits` buckets.

    All non-letter characters map to the same separator. N-grams made up only of separators go to bucket 0.
    """

    longest: int = 4
    bits: int = 18

    def of(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the sparse text-by-bucket matrix in chunks that fit in the CPU cache.

        Each chunk consists of the slice of texts it overlaps, their start and end offsets within
        the chunk, and, for each n, the bucket of the n-gram starting at every character.
        """
        padding = " " * max(1, self.longest - 1)
        padded = [padding + text for text in pc.utf8_lower(texts).to_pylist()]
        offsets = sizes_to_offsets([len(text) for text in padded])
        joined = "".join(padded) + padding
        for start in range(0, offsets[-1], _STRETCH_CHARS):
            size = min(_STRETCH_CHARS, offsets[-1] - start)
            start_row = np.searchsorted(offsets, start, "right") - 1
            end_row = np.searchsorted(offsets, start + size)
            bounds = np.clip(offsets[start_row : end_row + 1] - start, 0, size)
            yield slice(start_row, end_row), bounds, self._buckets(
                joined[start : start + size + len(padding)], size
            )

    def _buckets(self, chunk: str, size: int) -> np.ndarray:
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        code_points = (code_points * np.char.isalpha(code_points.view("U1"))).astype(
            np.uint64
        )
        hashes = np.zeros(size, np.uint64)
        buckets = np.empty((self.longest, size), np.uint64)
        for n in range(self.longest):
            hashes += code_points[n : n + size]
            hashes *= np.uint64(pow(GOLDEN_RATIO_64, 1 << n, 1 << 64))
            np.right_shift(hashes, np.uint64(64 - self.bits), out=buckets[n])
        return buckets.view(np.int64)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier. `log_likelihoods` has one row per bucket and one column per class.

    The classes are the training languages followed by an unknown-language class with uniform bucket likelihoods.
    Without that class, naive Bayes would confidently predict a language even for an unseen script.
    """

    ngrams: Ngrams
    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        lang: str = "lang",
        ngrams: Ngrams = Ngrams(),
        smoothing: float = 0.1,
    ) -> LanguageIdentifier:
        """Fit the model on the n-gram counts of each full text, ignoring rows with a null text or language.

        Duplicate rows are counted each time. The matrix size is limited by `counting.MAX_CELLS`, which
        allows 256 languages at the default size; more raise an error.
        """
        examples = docs.where(col(text).isNotNull() & col(lang).isNotNull())
        examples = examples.select(
            col(lang).alias("lang"), encode_utf8(text).alias("text")
        )
        doc_counts = dict(
            examples.groupBy("lang")
            .count()
            .orderBy("lang")
            .take((MAX_CELLS >> ngrams.bits) + 1)
        )
        languages = list(doc_counts)

        def count_ngrams(batch: pa.RecordBatch, counters: np.ndarray) -> None:
            lang_offsets = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
                << ngrams.bits
            )
            for batch_slice in text_slices(batch["text"]):
                for rows, bounds, buckets in ngrams.of(
                    as_strings(batch["text"][batch_slice])
                ):
                    np.add.at(
                        counters,
                        (
                            buckets
                            + np.repeat(
                                lang_offsets[batch_slice][rows], np.diff(bounds)
                            )
                        ).ravel(),
                        1,
                    )

        counts = (
            aggregate_counts(examples, len(languages) << ngrams.bits, count_ngrams)
            .reshape(-1, 1 << ngrams.bits)
            .T
        )
        counts[0] = 0
        # A bucket unseen in training favours no language, so its row stays zero.
        is_seen = counts.any(axis=1)
        smoothed = counts[is_seen] + smoothing
        log_likelihoods = np.zeros(counts.shape, np.float32)
        log_likelihoods[is_seen] = np.log(smoothed / smoothed.sum(axis=0))
        unknown_log_likelihoods = log_likelihoods.max(
            axis=1, initial=-np.inf
        ) + np.float32(np.log(_MOST_FOREIGN_EVIDENCE))
        unknown_log_likelihoods[is_seen] = np.minimum(
            unknown_log_likelihoods[is_seen], -np.log(len(counts))
        )
        # Bucket 0 holds digits and punctuation, which are language-neutral.
        unknown_log_likelihoods[0] = 0
        priors = np.array(list(doc_counts.values())) / max(1, sum(doc_counts.values()))
        return cls(
            ngrams,
            languages,
            np.log([*priors, _FOREIGN_ODDS]),
            np.column_stack([log_likelihoods, unknown_log_likelihoods]),
        )

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add `lang_pred` and its posterior probability `score` to `docs`, replacing any columns with those names.

        Texts are never truncated. Null texts and texts without letters get `und` with a score of 0, as do
        all texts if the model had no training data. A text unlike any training language gets the closest
        one with a score near 0. Ties are broken alphabetically by language.
        """
        return with_struct_fields(docs, self._prediction(docs, text))

    def accepted(
        self, docs: DataFrame, text: str = "text", min_score: float = 0.5
    ) -> DataFrame:
        """Filter `docs` to the rows whose language is identified with at least `min_score`, leaving them unchanged.

        A model with no training data has no basis for rejecting a text, so it keeps every text containing a letter.
        """
        if not self.languages:
            return docs.where(col(text).rlike(r"\p{L}"))
        prediction_col = unique_column_name(docs, "language")
        is_confident = (col(prediction_col)["lang_pred"] != UNDETERMINED) & (
            col(prediction_col)["score"] >= min_score
        )
        return (
            with_column_computed_once(
                docs, prediction_col, self._prediction(docs, text)
            )
            .where(is_confident)
            .drop(prediction_col)
        )

    def _prediction(self, docs: DataFrame, text: str) -> Column:
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        log_likelihoods_bc = docs.sparkSession.sparkContext.broadcast(
            self.log_likelihoods
        )
        ngrams = self.ngrams
        languages = self.languages
        log_priors = self.log_priors

        def predict(texts: pa.Array) -> pa.Array:
            texts = as_strings(texts)
            log_joint = np.tile(log_priors, (len(texts), 1))
            for rows, bounds, buckets in ngrams.of(texts):
                char_log_likelihoods = sum(
                    log_likelihoods_bc.value.take(ngram_buckets, axis=0)
                    for ngram_buckets in buckets
                )
                log_joint[rows] += np.add.reduceat(
                    char_log_likelihoods, bounds[:-1], dtype=np.float64
                )
            known_log_joint = log_joint[:, :-1]
            odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
            posterior = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
            has_letter = pc.match_substring_regex(texts, r"\pL")
            return to_struct_array(
                lang_pred=pc.if_else(
                    has_letter,
                    pa.array(languages).take(known_log_joint.argmax(axis=1)),
                    UNDETERMINED,
                ),
                score=pc.if_else(has_letter, posterior, 0.0),
            )

        return map_texts(predict, "lang_pred string, score double", text)
