import zlib

import numpy as np
import pyarrow as pa

from postpulse.llm import jobs, language
from postpulse.llm.language import LanguageIdentifier, Ngrams
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import (
    collect_columns,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_parquet_table,
)

CYRILLIC_SYLLABLES = "да не ко ми ст ов ра".split()


def compute_bucket_counts(texts):
    counts = np.zeros((len(texts), 1 << 12), int)
    for rows, offsets, buckets in Ngrams(bits=12).of(pa.array(texts)):
        np.add.at(
            counts,
            (np.repeat(np.arange(len(texts))[rows], np.diff(offsets)), buckets),
            1,
        )
    return counts[:, 1:]


def test_ngrams_are_independent_of_batching_and_chunk_size(monkeypatch):
    texts = [
        "Abc",
        "",
        generate_text(1, 30),
        "1 2 3",
        generate_text(2, 9, CYRILLIC_SYLLABLES),
    ]
    unbatched_counts = np.concatenate(
        [compute_bucket_counts([text.lower()]) for text in texts]
    )
    monkeypatch.setattr(language, "_STRETCH_CHARS", 7)
    assert (compute_bucket_counts(texts) == unbatched_counts).all()
    assert unbatched_counts[0].sum() == 3 + 4 + 5 + 6 and unbatched_counts[3].sum() == 0


def test_predicts_from_full_text_and_marks_texts_without_letters_undetermined(spark):
    train_rows = [
        (1, generate_text(1, 900), "aa"),
        (2, generate_text(2, 900, CYRILLIC_SYLLABLES), "bb"),
        (3, None, "cc"),
        (4, "zzz", None),
    ]
    model = LanguageIdentifier.fit(make_documents_df(spark, train_rows))
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(3, 9_000) + generate_text(4, 20_000, CYRILLIC_SYLLABLES)),
    ]
    predictions = collect_columns(
        model.identify(make_documents_df(spark, rows)), "doc_id", "lang_pred", "score"
    )
    assert model.languages == ["aa", "bb"] and len(predictions) == len(rows)
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0.0) for doc_id in (900, 901, 902, 903, None)
    ]
    assert {
        (1, "bb", 1.0),
        (905, "aa", 1.0),
        (907, "aa", 1.0),
        (None, "aa", 1.0),
    } <= set(predictions)
    rows_with_letters = [row for row in rows if any(map(str.isalpha, row[1] or ""))]
    known_language_rows = [row for row in rows_with_letters if row[0] not in (904, 906)]
    assert collect_columns(
        model.accepted(make_documents_df(spark, rows)), "doc_id", "text"
    ) == sort_rows(known_language_rows)


def test_rejects_unknown_languages_but_tolerates_numbers_and_foreign_quotes(spark):
    model = LanguageIdentifier.fit(
        make_documents_df(spark, [(1, generate_text(1, 900), "aa")])
    )
    foreign_text = generate_text(2, 30, CYRILLIC_SYLLABLES)
    known_language_texts = [
        generate_text(3, 5) + " 12.5% (+3)" * 100,
        generate_text(4, 2),
        f"{generate_text(5, 100)} {foreign_text}",
    ]
    docs_df = make_documents_df(
        spark, enumerate([*known_language_texts, foreign_text, "x" * 500])
    )
    predictions = collect_columns(
        model.identify(docs_df), "doc_id", "lang_pred", "score"
    )
    assert [(lang, round(score, 3)) for _, lang, score in predictions] == [
        ("aa", 1)
    ] * 3 + [("aa", 0)] * 2
    assert collect_columns(model.accepted(docs_df), "doc_id") == [(0,), (1,), (2,)]


def test_untrained_model_accepts_any_text_containing_a_letter(spark):
    docs_df = make_documents_df(
        spark, [(1, "words"), (2, "東京"), (3, "12 !"), (4, ""), (5, None)]
    )
    assert collect_columns(
        LanguageIdentifier.fit(docs_df).accepted(docs_df), "doc_id"
    ) == [(1,), (2,)]


def test_ties_break_alphabetically_and_untrained_model_returns_undetermined(spark):
    docs_df = make_documents_df(
        spark, [(1, "same words", "yy"), (2, "same words", "xx")]
    )
    assert (
        collect_columns(
            LanguageIdentifier.fit(docs_df).identify(docs_df), "lang_pred", "score"
        )
        == [("xx", 0.5)] * 2
    )
    assert (
        collect_columns(
            LanguageIdentifier.fit(docs_df.limit(0)).identify(docs_df),
            "lang_pred",
            "score",
        )
        == [("und", 0.0)] * 2
    )


def test_document_languages_job_is_accurate_on_holdout_set(spark, sample_data):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_parquet_table(sample_data, "documents").to_pylist()
    }
    predictions = collect_sorted_tuples(jobs.document_languages(spark, sample_data))
    assert [row[:2] for row in predictions] == sort_rows(
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in labels
    )
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, is_holdout, lang, _ in predictions
                if is_holdout
            ]
        )
        >= 0.98
    )
    assert min(score for *_, score in predictions) >= 0.5
