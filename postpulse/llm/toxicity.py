"""Toxicity scoring with gradient-boosted trees over dense text features, calibrated by isotonic regression.

The feature lexicon is mined from the labelled texts, so it covers their languages and slang. Examples
are split into folds, and each example's features use an out-of-fold lexicon, so the trees learn how
well a lexicon generalises to unseen text. One fold is held out from tree training for calibration.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    greatest,
    left,
    lit,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from postpulse.llm.batches import to_list_array, map_texts, text_slices, encode_utf8
from postpulse.llm.toxicity_features import (
    STEM_LENGTHS,
    TIERS,
    Tokens,
    extract_features,
)
from postpulse.operators.joins import lookup_join, estimate_num_partitions
from postpulse.operators.rows import unique_column_name
from postpulse.sources.scratch import Scratch

_FOLDS = 5
_CALIBRATION_FOLD = 0
# Sentinel for a text outside all folds. It selects the lexicon mined from all examples.
_NO_FOLD = _FOLDS
_MAX_TERM_LENGTH = 40
# Z-score for the Wilson lower bound on a term's toxic rate.
_WILSON_Z = 2.0
_EXAMPLES_PER_TASK = 10_000
_GBT_PARAMS = {"stepSize": 0.2, "minInstancesPerNode": 3, "maxBins": 64, "seed": 0}


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. `lexicon` holds each `term`, its out-of-fold weight per fold, then its weight over all folds."""

    lexicon: pa.Table
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    toxic_share: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        text: str = "text",
        key: str = "doc_id",
        label: str = "toxic",
        *,
        max_examples: int = 30_000,
        max_terms: int = 50_000,
        trees: int = 12,
        depth: int = 3,
    ) -> ToxicityModel:
        """Fit the model on at most `max_examples` rows of `labels`, sampled by the hash of `key`.

        Labels other than 0 and 1, null keys and keys without a matching document are ignored. Examples are
        deduplicated by text and label. The lexicon keeps the `max_terms` highest-weighted terms. If the
        training folds lack either class, the model always predicts the toxic base rate, or 0 with no examples.
        """
        valid_labels_df = (
            labels.select(key, col(label).cast("int"))
            .toDF("key", "label")
            .where("label IN (0, 1)")
        )
        sample_df = (
            valid_labels_df.dropna()
            .orderBy(xxhash64("key"), "label")
            .limit(max_examples)
            .distinct()
        )
        with Scratch(docs.sparkSession) as scratch:
            texts_df = lookup_join(
                docs.select(key, encode_utf8(text)).toDF("key", "text"),
                scratch.save(sample_df),
                ["key"],
            )
            texts_df = texts_df.select("text", "label").distinct()
            examples_df = scratch.save(
                texts_df.withColumn("fold", pmod(F.hash("text"), _FOLDS))
            )
            label_counts = examples_df.groupBy("fold", "label").count().collect()
            num_examples = sum(count for _, _, count in label_counts)
            toxic_share = sum(
                count for _, is_toxic, count in label_counts if is_toxic
            ) / max(1, num_examples)
            if (
                len(
                    {
                        is_toxic
                        for fold, is_toxic, _ in label_counts
                        if fold != _CALIBRATION_FOLD
                    }
                )
                < 2
            ):
                return cls(pa.table({}), None, None, toxic_share)
            examples_df = examples_df.repartition(estimate_num_partitions(examples_df))
            lexicon = _mine_lexicon(examples_df, max_terms, scratch)
            features = _features(docs, lexicon, "text", col("fold")).alias("features")
            features_df = scratch.save(
                examples_df.select("label", "fold", features)
            ).coalesce(1 + num_examples // _EXAMPLES_PER_TASK)
            classifier = GBTClassifier(maxIter=trees, maxDepth=depth, **_GBT_PARAMS)
            gbt_model = classifier.fit(
                features_df.where(col("fold") != _CALIBRATION_FOLD)
            )
            calibration = _fit_calibrator(
                gbt_model, features_df.where(col("fold") == _CALIBRATION_FOLD)
            )
            return cls(lexicon, gbt_model, calibration, toxic_share)

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace the `score` column, the probability that the text as a whole is toxic.

        The score depends only on the text, so identical texts score the same. Null text is scored as empty.
        """
        if self.trees is None:
            return docs.withColumn("score", lit(self.toxic_share))
        features_col, raw_col, calibrated_col = (
            unique_column_name(docs, name) for name in ("features", "raw", "calibrated")
        )
        features_df = docs.withColumn(
            features_col, _features(docs, self.lexicon, text, lit(_NO_FOLD))
        )
        params = {
            self.calibration.featuresCol: raw_col,
            self.calibration.predictionCol: calibrated_col,
        }
        scored_df = self.calibration.transform(
            _with_raw_score(self.trees, features_df, features_col, raw_col), params
        )
        return scored_df.withColumn(
            "score", col(calibrated_col).alias("score", metadata={})
        ).drop(features_col, raw_col, calibrated_col)


def _features(docs: DataFrame, lexicon: pa.Table, text: str, fold: Column) -> Column:
    """Build a text's feature vector using the lexicon weights that exclude its `fold`."""
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(lexicon)

    def compute_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        folds, terms = folds.to_numpy(), lexicon_bc.value["term"]
        features_by_fold = [
            np.column_stack(
                list(
                    extract_features(
                        texts.filter(folds == n),
                        terms,
                        lexicon_bc.value[str(n)].to_numpy(),
                    ).values()
                )
            )
            for n in np.unique(folds)
        ]
        matrix = np.empty((len(texts), features_by_fold[0].shape[1]))
        matrix[np.argsort(folds, kind="stable")] = np.concatenate(features_by_fold)
        return to_list_array(
            np.arange(len(texts) + 1) * matrix.shape[1], matrix.ravel()
        )

    return array_to_vector(map_texts(compute_features, "array<double>", text, fold))


def _with_raw_score(
    trees: GBTClassificationModel, df: DataFrame, features_col: str, output_col: str
) -> DataFrame:
    params = {
        trees.featuresCol: features_col,
        trees.probabilityCol: output_col,
        trees.rawPredictionCol: "",
        trees.predictionCol: "",
    }
    return trees.transform(df, params).withColumn(
        output_col, vector_to_array(col(output_col))[1]
    )


def _fit_calibrator(
    trees: GBTClassificationModel, holdout_df: DataFrame
) -> IsotonicRegressionModel:
    """Fit an isotonic map from raw scores to probabilities, adding (0, 0) and (1, 1) in case the holdout is small."""
    endpoints_df = holdout_df.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double"), "id"
    )
    points_df = (
        _with_raw_score(trees, holdout_df, "features", "raw")
        .select("raw", "label")
        .union(endpoints_df)
    )
    return IsotonicRegression(featuresCol="raw").fit(points_df)


def _mine_lexicon(examples_df: DataFrame, max_terms: int, scratch: Scratch) -> pa.Table:
    """Find words and stems used mostly in toxic texts, weighted from 0 (base rate) to 1 (toxic texts only)."""
    count_cols = [f"cell_{cell}" for cell in range(2 * _FOLDS)]
    doc_freqs = examples_df.mapInArrow(
        _count_document_frequencies, "word string, cell long, texts long"
    ).groupBy("word")
    cell_counts = (
        when(col("cell") == cell, col("texts")).otherwise(0)
        for cell in range(len(count_cols))
    )
    doc_freqs = doc_freqs.agg(*map(F.sum, cell_counts)).toDF("word", *count_cols)
    toxic_count, total_count = (
        sum(map(col, cols)) for cols in (count_cols[1::2], count_cols)
    )
    doc_freqs, base_rate = scratch.save_measured(
        doc_freqs, F.sum(toxic_count) / (F.sum(total_count) + 1)
    )
    base_rate = base_rate or 0.0
    stems = (
        when(F.length("word") >= length, left("word", lit(length)))
        for length in STEM_LENGTHS
    )
    terms_df = doc_freqs.select(
        explode(array(concat("word", lit(" ")), *stems)).alias("term"), *count_cols
    ).dropna()
    terms_df = terms_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    holdout_counts = [
        (col(clean), col(toxic))
        for clean, toxic in zip(count_cols[::2], count_cols[1::2])
    ] + [(0, 0)]
    weights = [
        (
            _wilson_lower_bound(toxic_count - toxic, total_count - clean - toxic)
            - base_rate
        )
        / (1 - base_rate)
        for clean, toxic in holdout_counts
    ]
    weighted_df = terms_df.where(toxic_count > 1).select(
        "term", *(weight.alias(str(n)) for n, weight in enumerate(weights))
    )
    max_weight = greatest(*weighted_df.columns[1:])
    return (
        weighted_df.where(max_weight >= TIERS[0])
        .orderBy(max_weight.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )


def _wilson_lower_bound(positives: Column, total: Column) -> Column:
    """Return the lower bound of the Wilson score interval for the proportion `positives / total`."""
    margin = _WILSON_Z * sqrt(
        positives * (total - positives) / greatest(total, lit(1)) + _WILSON_Z**2 / 4
    )
    return (positives + _WILSON_Z**2 / 2 - margin) / (total + _WILSON_Z**2)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies (`texts`) per `word` and `cell`, where `cell` is `2 * fold + label`."""
    for batch in batches:
        cells = (
            2 * batch["fold"].to_numpy().astype(np.int64) + batch["label"].to_numpy()
        )
        for chunk in text_slices(batch["text"]):
            tokens = Tokens(batch["text"][chunk])
            words = pc.utf8_slice_codeunits(
                tokens.words, 0, _MAX_TERM_LENGTH
            ).dictionary_encode()
            token_word_ids = words.indices.to_numpy().astype(np.int64)[tokens.kinds]
            word_ids, row_ids = np.divmod(
                pc.unique(token_word_ids * tokens.texts + tokens.rows).to_numpy(),
                tokens.texts,
            )
            pair_keys, doc_freqs = np.unique(
                word_ids * 2 * _FOLDS + cells[chunk][row_ids], return_counts=True
            )
            word_ids, cell_ids = np.divmod(pair_keys, 2 * _FOLDS)
            yield pa.record_batch(
                {
                    "word": words.dictionary.take(word_ids),
                    "cell": cell_ids,
                    "texts": doc_freqs,
                }
            )
