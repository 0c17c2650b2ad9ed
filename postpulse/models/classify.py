"""Single-label text classifiers. `add_labels` applies any combination of them to a DataFrame.

There are two types. A `TaskModel` fits in worker memory and labels Arrow batches; all such models
run in a single pass without a shuffle. A `JoinedWordModel` is backed by a weights table of any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    map_from_entries,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from postpulse.functions.arrow_text import TextBatch
from postpulse.functions.text import digest, words
from postpulse.operators.joins import collect_if_small, salted_join
from postpulse.schemas import (
    EMOTION,
    LABELS,
    LONG,
    SENTIMENT,
    STRING,
    TOPIC,
    build_schema,
)
from postpulse.sources.folders import open_file_system

# Fallback labels for texts that match no lexicon term. Models not listed here use 'none'.
DEFAULT_LABELS = {SENTIMENT: "NEU", EMOTION: "neutral", TOPIC: "other"}
# Sentinel term whose weights are added once per text. It cannot collide with a real word.
PRIOR_TERM = "<prior>"

_SCORES_TYPE = ArrayType(build_schema("label", score=LONG))

BatchFunction = Callable[[TextBatch], pa.Array]


class TaskModel(Protocol):
    """A classifier that runs inside each task."""

    def load(self) -> BatchFunction:
        """Return a function that labels each text, with null for null texts. Called once per task."""


@dataclass(frozen=True)
class PluginModel:
    """Adapter for any model that takes a list of texts and returns one label per text.

    The model is loaded once per task. The non-null texts in each Arrow batch are deduplicated,
    sorted by length and passed to it untruncated, in lists of up to `batch_size`.
    """

    load_model: Callable[[], Callable[[list[str]], Sequence[str]]]
    batch_size: int = 2_000

    def load(self) -> BatchFunction:
        predict = self.load_model()

        def predict_batch(batch: TextBatch) -> pa.Array:
            unique_texts = pc.unique(batch.texts.drop_null())
            unique_texts = unique_texts.take(
                pc.sort_indices(pc.binary_length(unique_texts))
            )
            labels: list[str] = []
            for start in range(0, len(unique_texts), self.batch_size):
                texts = unique_texts[start : start + self.batch_size].to_pylist()
                predictions = list(predict(texts))
                if len(predictions) != len(texts):
                    raise ValueError(
                        f"The model returned {len(predictions)} labels for {len(texts)} texts"
                    )
                labels += predictions
            return pa.array(labels, pa.string()).take(
                pc.index_in(batch.texts, unique_texts)
            )

        return predict_batch


class WordModel:
    """A bag-of-words classifier that scores each label by summing its integer word weights.

    Predicts the highest-scoring label, breaking ties by ascending label. Texts with no positive score get `default`.
    """

    def __init__(self, weights: pa.Table, default: str | None):
        self._terms = pc.unique(weights["term"])
        self._labels = pc.unique(weights["label"]).sort().cast(pa.string())
        self.default = default
        # Use one row per label so that scoring reads each label's weights contiguously.
        self._weights = np.zeros((len(self._labels), len(self._terms)), np.int32)
        indices = (
            pc.index_in(weights["label"], self._labels),
            pc.index_in(weights["term"], self._terms),
        )
        np.add.at(
            self._weights,
            tuple(index.to_numpy() for index in indices),
            weights["weight"].to_numpy(),
        )
        self._priors = self._weights[
            :, pc.equal(self._terms, PRIOR_TERM).to_numpy(zero_copy_only=False)
        ].sum(axis=1)

    def load(self) -> BatchFunction:
        return self.labels

    def load_scorer(self) -> BatchFunction:
        return self.ranked_scores

    def labels(self, batch: TextBatch) -> pa.Array:
        # Prepend the default with a score of 0, so argmax selects it exactly when no score is positive.
        candidates = pa.concat_arrays(
            [pa.array([self.default], pa.string()), self._labels]
        )
        best_indices = np.pad(self._scores(batch), ((0, 0), (1, 0))).argmax(axis=1)
        return candidates.take(
            pa.array(
                best_indices, mask=batch.texts.is_null().to_numpy(zero_copy_only=False)
            )
        )

    def ranked_scores(self, batch: TextBatch) -> pa.Array:
        """Return each text's labels with positive scores, in descending score order."""
        scores = self._scores(batch)
        order = np.argsort(-scores, axis=1, kind="stable")
        sorted_scores = np.take_along_axis(scores, order, axis=1)
        fields = [
            self._labels.take(order[sorted_scores > 0]),
            sorted_scores[sorted_scores > 0],
        ]
        entries = pa.StructArray.from_arrays(fields, ["label", "score"])
        offsets = np.concatenate([[0], (sorted_scores > 0).sum(axis=1).cumsum()])
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), entries, mask=batch.texts.is_null()
        )

    def _scores(self, batch: TextBatch) -> np.ndarray:
        row_indices, term_indices = batch.find(self._terms)
        scores = np.outer(
            batch.texts.is_valid().to_numpy(zero_copy_only=False), self._priors
        )
        for label_index, weights in enumerate(self._weights):
            scores[:, label_index] += np.bincount(
                row_indices, weights[term_indices], len(batch)
            ).astype(np.int64)
        return scores


@dataclass(frozen=True)
class JoinedWordModel:
    """A `WordModel` too large to broadcast, applied by joining the words of each distinct text to its weights."""

    weights: DataFrame
    default: str | None


Classifiers = Mapping[str, TaskModel | JoinedWordModel]
WordModels = dict[str, WordModel | JoinedWordModel]


def build_word_models(
    weights_df: DataFrame, defaults: Mapping[str, str | None]
) -> WordModels:
    """Build the models named in `defaults` from a table of `model_name, label, term, weight`."""
    selected_df = weights_df.where(col("model_name").isin(*defaults)).select(
        "model_name", "label", "term", "weight"
    )
    local_weights = collect_if_small(selected_df)
    if local_weights is None:
        model_name = col("model_name")
        return {
            name: JoinedWordModel(selected_df.where(model_name == name), label)
            for name, label in defaults.items()
        }
    return {
        name: WordModel(local_weights.filter(pc.field("model_name") == name), label)
        for name, label in defaults.items()
    }


def build_lexicon_models(
    lexicon_df: DataFrame, names: Sequence[str] = LABELS
) -> WordModels:
    """Build models that count matching words per label from a table of `model_name, label, term`."""
    return build_word_models(
        lexicon_df.withColumn("weight", lit(1)),
        {name: _default_label(name) for name in names},
    )


def load_lexicon(path: str, name: str) -> Callable[[list[str]], list[str]]:
    """Load a lexicon model from Parquet inside a task. This is an example loader for `PluginModel`."""
    fs, fs_path = open_file_system(path)
    terms = pq.read_table(
        fs_path, filesystem=fs, filters=pc.field("model_name") == name
    )
    model = WordModel(
        terms.append_column("weight", pa.repeat(1, len(terms))), _default_label(name)
    )
    return lambda texts: model.labels(
        TextBatch(pa.array(texts, pa.string()))
    ).to_pylist()


def _default_label(name: str) -> str:
    return DEFAULT_LABELS.get(name, "none")


def row_wise(classifiers: Classifiers) -> bool:
    """Return whether the classifiers can be applied directly to a streaming DataFrame."""
    return not _filter_joined_models(classifiers)


def add_labels(
    posts_df: DataFrame, classifiers: Classifiers, text_col: str = "text_en"
) -> DataFrame:
    """Classify `text_col` and add one label column per classifier, named after its key."""
    joined_models = _filter_joined_models(classifiers)
    best_labels = {
        column: best_label(col(column), model.default)
        for column, model in joined_models.items()
    }
    loaders = {
        column: model.load
        for column, model in classifiers.items()
        if column not in joined_models
    }
    return _run_in_tasks(
        _score_by_join(posts_df, text_col, joined_models).withColumns(best_labels),
        text_col,
        loaders,
        STRING,
    )


def add_scores(
    posts_df: DataFrame, models: WordModels, text_col: str = "text_en"
) -> DataFrame:
    """Add a `label, score` array column per word model, holding the positive scores in descending order."""
    joined_models = _filter_joined_models(models)
    loaders = {
        column: model.load_scorer
        for column, model in models.items()
        if column not in joined_models
    }
    return _run_in_tasks(
        _score_by_join(posts_df, text_col, joined_models),
        text_col,
        loaders,
        _SCORES_TYPE,
    )


def best_label(scores: Column, default: str | None) -> Column:
    """Return the top label in an `add_scores` column, `default` if the array is empty, or null for a null text."""
    return when(scores.isNotNull(), coalesce(get(scores, 0)["label"], lit(default)))


def label_score(scores: Column, label: str) -> Column:
    """Return the score for `label` in an `add_scores` column, 0 if it is absent, or null for a null text."""
    return when(scores.isNotNull(), coalesce(map_from_entries(scores)[label], lit(0)))


def _filter_joined_models(classifiers: Classifiers) -> dict[str, JoinedWordModel]:
    return {
        column: model
        for column, model in classifiers.items()
        if isinstance(model, JoinedWordModel)
    }


def _score_by_join(
    posts_df: DataFrame, text_col: str, models: Mapping[str, JoinedWordModel]
) -> DataFrame:
    """Add ranked scores for all `models` using a single join of their weights to the words of each distinct text."""
    if not models:
        return posts_df
    weights_df = reduce(
        DataFrame.union,
        (m.weights.withColumn("output", lit(column)) for column, m in models.items()),
    )
    texts_df = (
        posts_df.select(text_col)
        .dropna()
        .distinct()
        .withColumn("text_key", digest(text_col))
    )
    terms_df = texts_df.select(
        "text_key", explode(array_append(words(text_col), PRIOR_TERM)).alias("term")
    )
    matches_df = salted_join(terms_df, weights_df, ["term"])
    scores_df = (
        matches_df.groupBy("text_key", "output", "label")
        .agg(F.sum("weight").alias("score"))
        .where("score > 0")
    )

    def rank_scores(column: str) -> Column:
        sortable_entry = struct(-col("score"), struct("label", "score").alias("entry"))
        return sort_array(collect_list(when(col("output") == column, sortable_entry)))[
            "entry"
        ].alias(column)

    ranked_df = scores_df.groupBy("text_key").agg(
        struct(*map(rank_scores, models)).alias("_ranked")
    )
    scored_df = salted_join(
        posts_df.withColumn("text_key", digest(text_col)),
        ranked_df,
        ["text_key"],
        "left",
    )
    has_text = col(text_col).isNotNull()
    output_columns = {
        column: when(has_text, coalesce(col("_ranked")[column], array()))
        for column in models
    }
    return scored_df.withColumns(output_columns).drop("text_key", "_ranked")


def _run_in_tasks(
    posts_df: DataFrame,
    text_col: str,
    loaders: Mapping[str, Callable[[], BatchFunction]],
    output_type: DataType,
) -> DataFrame:
    if not loaders:
        return posts_df

    @arrow_udf(build_schema(**dict.fromkeys(loaders, output_type)))
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        models = None
        for texts in batches:
            models = models or [load() for load in loaders.values()]
            batch = TextBatch(texts)
            yield pa.StructArray.from_arrays(
                [model(batch) for model in models], list(loaders)
            )

    labelled_df = posts_df.withColumn("_outputs", classify(text_col))
    return labelled_df.withColumns(
        {column: col("_outputs")[column] for column in loaders}
    ).drop("_outputs")
