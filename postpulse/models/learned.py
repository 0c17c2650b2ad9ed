"""Classifiers learned from labelled posts: naive Bayes over words, trained by aggregation.

A trained model is a table of `model_name, label, term, weight`, a lexicon with weights. It is
saved as Parquet, can be inspected with SQL, and runs wherever a lexicon model does.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    lit,
    log,
    log1p,
    regexp_replace,
    rint,
    size,
    split,
    sqrt,
    when,
)

from postpulse.functions.text import words
from postpulse.models.classify import (
    PRIOR_TERM,
    JoinedWordModel,
    WordModel,
    WordModels,
    add_labels,
    build_word_models,
)
from postpulse.models.translate import UNKNOWN_LANGUAGE, Translator
from postpulse.operators.joins import lookup_join
from postpulse.operators.rows import with_column_computed_once
from postpulse.schemas import LONG, build_schema
from postpulse.sources.scratch import Scratch
from postpulse.sources.tables import Table, Warehouse

LANGUAGE = "lang"

# Every word counts as if it had been seen this often with labels in their overall proportions.
_SMOOTHING = 10.0
# A text with more distinct words than this gives each a smaller vote, so a long one cannot dominate.
_FULL_VOTE_WORDS = 30
# Log-odds are stored as whole thousandths, so that sums do not depend on the order of adding.
_WEIGHT_SCALE = 1_000


def model_table(warehouse: Warehouse, name: str) -> Table:
    """A table for the weights of one or more trained models."""
    return warehouse.table(
        f"models.{name}", build_schema("model_name", "label", "term", weight=LONG)
    )


def train(
    examples: DataFrame, labels: Sequence[str], store: Table, text: str = "text_en"
) -> None:
    """Learn one model per label column in a single pass, and save them all in `store`.

    Rows with a null text or label teach that model nothing. A word is kept only if a G-test puts
    its tie to the labels two standard deviations above chance, which removes most of the noise
    and most of the vocabulary.
    """
    with Scratch(examples.sparkSession) as scratch:
        counts = scratch.save(_aggregate_votes(examples, labels, text))
        is_prior = col("term") == PRIOR_TERM
        votes = col("votes")
        # Adding 1 to every prior changes no choice, and gives each text a positive score and so a label.
        priors = counts.where(is_prior).withColumn("log_odds", 1 + log(votes))
        weights = (
            _word_log_odds(counts.where(~is_prior))
            .select(*priors.columns)
            .union(priors)
        )
        store.replace(
            weights.withColumn("weight", rint(col("log_odds") * _WEIGHT_SCALE))
        )


def load(store: Table, labels: Sequence[str]) -> WordModels:
    """Saved models, by the label column they predict."""
    return build_word_models(store.read(), dict.fromkeys(labels))


def _aggregate_votes(
    examples: DataFrame, labels: Sequence[str], text: str
) -> DataFrame:
    worded = with_column_computed_once(
        examples.dropna(subset=text), "_words", array_distinct(words(text))
    )
    vote = _FULL_VOTE_WORDS / greatest(size("_words"), lit(_FULL_VOTE_WORDS))
    term = explode(array_append("_words", PRIOR_TERM)).alias("term")
    terms = worded.withColumn("vote", vote).select(*labels, "vote", term)
    return (
        terms.unpivot(["term", "vote"], list(labels), "model_name", "label")
        .dropna(subset="label")
        .groupBy("model_name", "label", "term")
        .agg(
            F.sum(when(col("term") == PRIOR_TERM, 1.0).otherwise(col("vote"))).alias(
                "votes"
            )
        )
    )


def _word_log_odds(counts: DataFrame) -> DataFrame:
    # Both windows hold one row per label.
    per_model = Window.partitionBy("model_name")
    per_word = Window.partitionBy("model_name", "term")
    votes = col("votes")
    share = col("share")
    freedom = col("freedom")
    shares = (
        counts.groupBy("model_name", "label")
        .agg(F.sum(votes).alias("votes"))
        .withColumns(
            {
                "all_votes": F.sum(votes).over(per_model),
                "freedom": count("*").over(per_model) - 1,
            }
        )
        .withColumn("share", votes / col("all_votes"))
        .drop("votes")
    )
    word_votes = col("word_votes")
    return (
        lookup_join(counts, shares, ["model_name", "label"])
        .withColumn("word_votes", F.sum(votes).over(per_word))
        .withColumn(
            "g", 2 * F.sum(votes * log(votes / (word_votes * share))).over(per_word)
        )
        .where(col("g") > freedom + 2 * sqrt(2 * freedom))
        .withColumn("log_odds", log1p(votes / (_SMOOTHING * share)))
    )


def held_out() -> Column:
    """Whether a post is kept out of training for evaluation: about a fifth, by the end of its id."""
    return col("id").endswith("0") | col("id").endswith("1")


def evaluate(gold: DataFrame, label: str, store: Table) -> DataFrame:
    """Train on gold's `label` column, then return `id, text_en, label, predicted` for held-out posts."""
    examples = gold.select("id", "text_en", label).dropna().distinct()
    train(examples.where(~held_out()), [label], store)
    unseen = examples.where(held_out()).withColumnRenamed(label, "label")
    return add_labels(unseen, {"predicted": load(store, [label])[label]})


def has_known_language() -> Column:
    """Whether a post states its language."""
    return col(LANGUAGE).isNotNull() & (col(LANGUAGE) != UNKNOWN_LANGUAGE)


def train_language(posts: DataFrame, store: Table) -> WordModel | JoinedWordModel:
    """Learn to tell a text's language from the posts that state theirs. Returns the model as saved in `store`."""
    train(
        posts.where(has_known_language()).withColumn("_clues", _language_features()),
        [LANGUAGE],
        store,
        "_clues",
    )
    return load(store, [LANGUAGE])[LANGUAGE]


def detect_language(
    posts: DataFrame, detector: WordModel | JoinedWordModel
) -> DataFrame:
    """Add `predicted`, the language that a `train_language` model reads from each `text`."""
    return add_labels(
        posts.withColumn("_clues", _language_features()),
        {"predicted": detector},
        "_clues",
    ).drop("_clues")


@dataclass(frozen=True)
class DetectingTranslator:
    """Gives another translator a detected language for the posts that state none.

    The language used is added as `source_lang`; `lang` stays as it was.
    """

    translator: Translator
    detector: WordModel | JoinedWordModel

    @property
    def row_wise(self) -> bool:
        return self.translator.row_wise and isinstance(self.detector, WordModel)

    def __call__(self, posts: DataFrame) -> DataFrame:
        clued = posts.withColumn(
            "_clues", when(~has_known_language(), _language_features())
        )
        detected = add_labels(clued, {"source_lang": self.detector}, "_clues")
        resolved = detected.withColumns(
            {"_stated": col(LANGUAGE), LANGUAGE: coalesce("source_lang", LANGUAGE)}
        )
        restored = self.translator(resolved).withColumns(
            {"source_lang": col(LANGUAGE), LANGUAGE: col("_stated")}
        )
        return restored.drop("_clues", "_stated")


def _language_features() -> Column:
    """The text without links and handles, then each of its non-ASCII characters as a word.

    Single characters give away scripts that are written without spaces, and words never seen.
    """
    prose = regexp_replace("text", r"https?://\S+|@\w+", " ")
    characters = array_distinct(split(regexp_replace("text", r"\p{ASCII}+", ""), ""))
    return concat(prose, lit(" "), array_join(characters, " "))
