"""Learn glossary entries from stored translations using word alignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    least,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
)

from postpulse.functions.text import words
from postpulse.operators.joins import detect_hot_keys, lookup_join, salted_join
from postpulse.sources.scratch import Scratch, saved

_TERM = ["lang", "term"]
_WORD = ["lang", "english"]
_CANDIDATE = ["lang", "term", "english"]


def learn_entries(
    gold_df: DataFrame,
    glossary_df: DataFrame,
    min_support: int = 3,
    short_words: int = 64,
) -> DataFrame:
    """Return the English word with the highest Dice score for each frequent term missing from the glossary.

    Counting co-occurrences of every unknown term with every translated word is quadratic in text
    length, so the first pass only covers text pairs with up to `short_words` English words. Those
    counts give lower and upper bounds on each candidate's final score, and longer pairs are only
    searched for candidates that could still rank first. The result is exact.
    """
    with Scratch(gold_df.sparkSession) as scratch:
        pairs_df = scratch.save(
            _text_pairs(gold_df, glossary_df).withColumn(
                "long", size("words") > short_words
            )
        )
        source_terms_df = pairs_df.select(
            "lang", "pair", "long", explode("terms").alias("term")
        )
        unknown_terms_df = scratch.save(
            lookup_join(source_terms_df, glossary_df.select(_TERM), _TERM, "left_anti")
        )
        term_counts_df = unknown_terms_df.groupBy(_TERM).agg(
            count("*").alias("support"), count_if("long").alias("long_pairs")
        )
        term_counts_df = scratch.save(
            term_counts_df.where(col("support") >= min_support)
        )
        english_words_df = pairs_df.select(
            "lang", "pair", "long", explode("words").alias("english")
        )
        word_counts_df = scratch.save(
            english_words_df.groupBy(_WORD).agg(count("*").alias("frequency"))
        )

        def count_cooccurrences(terms_df: DataFrame, length_filter: str) -> DataFrame:
            occurrences_df = salted_join(
                unknown_terms_df.where(length_filter), terms_df.select(_TERM), _TERM
            )
            joined_df = occurrences_df.join(
                pairs_df.where(length_filter).select("pair", "words"), "pair"
            )
            return _counted(joined_df.withColumn("english", explode("words")))

        def with_totals(counts_df: DataFrame) -> DataFrame:
            return salted_join(
                salted_join(counts_df, term_counts_df, _TERM),
                word_counts_df,
                _WORD,
                hot=detect_hot_keys(counts_df, _WORD),
            )

        short_counts_df = scratch.save(
            with_totals(scratch.save(count_cooccurrences(term_counts_df, "NOT long")))
        )
        candidates_df = scratch.save(_prune_candidates(short_counts_df))
        settled_df = candidates_df.where("settled")
        probes_df = salted_join(
            unknown_terms_df.where("long"), settled_df.select(_CANDIDATE), _TERM
        )
        probe_counts_df = _counted(
            probes_df.join(english_words_df.where("long"), ["pair", *_WORD])
        )
        exhaustive_counts_df = count_cooccurrences(
            term_counts_df.join(
                settled_df.select(_TERM).distinct(), _TERM, "left_anti"
            ),
            "long",
        )
        partial_counts_df = (
            candidates_df.select(probe_counts_df.columns)
            .union(probe_counts_df)
            .union(exhaustive_counts_df)
        )
        total_counts_df = with_totals(
            scratch.save(
                partial_counts_df.groupBy(_CANDIDATE).agg(
                    F.sum("together").alias("together")
                )
            )
        )
        score = _dice(col("together"))
        best_matches_df = total_counts_df.groupBy(*_TERM, "support").agg(
            min_by("english", struct(-score, "english")).alias("english"),
            F.max(score).alias("score"),
        )
        return saved(best_matches_df.select(*_CANDIDATE, "support", "score"))


def _text_pairs(gold_df: DataFrame, glossary_df: DataFrame) -> DataFrame:
    """Tokenize the distinct translation pairs in the glossary's languages into source `terms` and English `words`."""
    languages_df = glossary_df.select("lang").distinct()
    texts_df = lookup_join(
        gold_df.select("lang", "text", "text_en").dropna(), languages_df, ["lang"]
    ).distinct()
    return texts_df.select(
        "lang",
        monotonically_increasing_id().alias("pair"),
        array_distinct(words("text")).alias("terms"),
        array_distinct(words("text_en")).alias("words"),
    )


def _prune_candidates(short_counts_df: DataFrame) -> DataFrame:
    """Keep the candidates that could still rank first for their term once long pairs are counted.

    A term is `settled` if no word that co-occurs with it only in long pairs could match its best score.
    """
    lower_bounds_df = short_counts_df.groupBy(_TERM).agg(
        F.max(_dice(col("together"))).alias("floor")
    )
    long_pairs = col("long_pairs")
    lower_bound = col("floor")
    return (
        salted_join(short_counts_df, lower_bounds_df, _TERM)
        .where(_dice(least(col("together") + long_pairs, "frequency")) >= lower_bound)
        .withColumn(
            "settled", 2 * long_pairs / (col("support") + long_pairs) < lower_bound
        )
    )


def _counted(cooccurrences_df: DataFrame) -> DataFrame:
    return cooccurrences_df.groupBy(_CANDIDATE).agg(count("*").alias("together"))


def _dice(cooccurrence_count: Column) -> Column:
    return 2 * cooccurrence_count / (col("support") + col("frequency"))
