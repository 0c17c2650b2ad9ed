"""The translator interface and its glossary implementations. Translators add `text_en` to posts."""

from __future__ import annotations

from typing import Protocol

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    posexplode,
    sort_array,
    split,
    struct,
)

from postpulse.functions.arrow_text import lower
from postpulse.functions.text import digest
from postpulse.operators.joins import collect_if_small, salted_join

ENGLISH, UNKNOWN_LANGUAGE = "en", "und"


class Translator(Protocol):
    """Interface for adding English translations to posts."""

    # True if rows are translated independently, so it can be applied directly to a streaming DataFrame.
    row_wise: bool

    def __call__(self, posts: DataFrame) -> DataFrame:
        """Add `text_en`, derived from `text` and `lang`. English and null texts pass through unchanged."""


def glossary_translator(glossary: DataFrame) -> Translator:
    """Build a translator that replaces each space-delimited token with its `english` entry for the post's `lang`.

    Matching is case-insensitive. A glossary within the broadcast limits is looked up in each task; a larger one is joined.
    """
    entries = glossary.where(col("lang") != ENGLISH).select("lang", "term", "english")
    collected_entries = collect_if_small(entries)
    return (
        JoinedGlossary(entries)
        if collected_entries is None
        else BroadcastGlossary(collected_entries)
    )


def with_translations(posts: DataFrame, translations: DataFrame) -> DataFrame:
    """Left-join `translations`, which must be unique on `text_key`, the digest of `lang` and `text`."""
    keyed_posts = posts.withColumn("text_key", digest("lang", "text"))
    return salted_join(keyed_posts, translations, ["text_key"], "left").drop("text_key")


class BroadcastGlossary:
    """Translates Arrow batches with hash lookups, avoiding a shuffle and per-row Python code.

    Spark's built-in map lookup is a linear search, which is far slower for thousands of entries.
    """

    row_wise = True

    def __init__(self, entries: pa.Table):
        languages = pc.unique(entries["lang"]).to_pylist()
        self._entries = {
            lang: entries.filter(pc.field("lang") == lang).drop_columns("lang")
            for lang in languages
        }

    def __call__(self, posts: DataFrame) -> DataFrame:
        entries_by_lang = self._entries

        @arrow_udf("string")
        def translate(texts: pa.Array, languages: pa.Array) -> pa.Array:
            for lang in entries_by_lang.keys() & set(pc.unique(languages).to_pylist()):
                terms, english = (
                    column.combine_chunks().cast(texts.type)
                    for column in entries_by_lang[lang].columns
                )
                mask = pc.and_(
                    pc.fill_null(pc.equal(languages, lang), False), texts.is_valid()
                )
                token_lists = pc.split_pattern(texts.filter(mask), " ")
                tokens = token_lists.flatten()
                replaced = pc.coalesce(
                    english.take(pc.index_in(lower(tokens), terms)), tokens
                )
                joined = pc.binary_join(
                    pa.ListArray.from_arrays(token_lists.offsets, replaced),
                    pa.scalar(" ", texts.type),
                )
                texts = pc.replace_with_mask(texts, mask, joined)
            return texts

        return posts.withColumn("text_en", translate("text", "lang"))


class JoinedGlossary:
    """Translates by joining the tokens of each distinct text to a glossary of any size."""

    row_wise = False

    def __init__(self, entries: DataFrame):
        self._entries = entries

    def __call__(self, posts: DataFrame) -> DataFrame:
        texts = posts.where(col("lang") != ENGLISH).select("lang", "text").distinct()
        tokens = texts.withColumn("text_key", digest("lang", "text")).select(
            "text_key", "lang", posexplode(split("text", " ")).alias("place", "piece")
        )
        joined = salted_join(
            tokens.withColumn("term", F.lower("piece")),
            self._entries,
            ["lang", "term"],
            "left",
        )
        sorted_tokens = sort_array(
            collect_list(struct("place", coalesce("english", "piece").alias("piece")))
        )
        translations = joined.groupBy("text_key").agg(
            array_join(sorted_tokens["piece"], " ").alias("_english")
        )
        translated = with_translations(posts, translations)
        return translated.withColumn("text_en", coalesce("_english", "text")).drop(
            "_english"
        )
