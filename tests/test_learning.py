"""Test trained models for holdout accuracy, data leakage and handling of edge-case texts."""

import pytest

from postpulse.models import alignment, learned
from postpulse.models.classify import add_labels
from postpulse.plans import labels_sql, learning, learning_sql
from postpulse.schemas import EMOTION, LABELS, SENTIMENT, TOPIC
from postpulse.sources.landed import read_landed
from tests.helpers import (
    assert_same_rows,
    frame,
    append_input_rows,
    read_input_rows,
    records,
    run_sql,
    collect_sorted_tuples,
)


def compute_agreement_rate(pairs):
    pairs = list(pairs)
    return sum(first == second for first, second in pairs) / len(pairs)


@pytest.mark.parametrize(
    ("job", "column", "least_accuracy"),
    [
        (learning.learn_sentiment, SENTIMENT, 0.78),
        (learning.learn_emotion, EMOTION, 0.6),
        (learning.learn_topic, TOPIC, 0.6),
    ],
)
def test_classifiers_predict_holdout_labels(
    spark, sample_data, job, column, least_accuracy
):
    examples = {
        (row["id"], row["text_en"], row[column])
        for row in read_input_rows(sample_data, "labeled_posts")
    }
    examples = {
        row
        for row in examples
        if None not in row and (column != SENTIMENT or row[2] in ("POS", "NEG", "NEU"))
    }
    holdout = {row for row in examples if row[0][-1] in "01"}
    predictions = collect_sorted_tuples(job(spark, sample_data))
    assert sorted(row[:3] for row in predictions) == sorted(holdout)
    assert {row[3] for row in predictions} <= {row[2] for row in examples - holdout}
    assert compute_agreement_rate(row[2:] for row in predictions) >= least_accuracy


def test_holdout_posts_do_not_leak_into_training(spark, warehouse):
    examples = [("sunny day", "POS")] * 9 + [("awful day", "NEG")] * 8
    training_rows = [
        {"id": f"{n}5", "text_en": text, SENTIMENT: label}
        for n, (text, label) in enumerate(examples)
    ]
    holdout_rows = [
        {"id": f"{n}1", "text_en": "sunny novelty", SENTIMENT: "NEU"} for n in range(40)
    ]
    baseline_table = learned.model_table(warehouse, "plain")
    with_holdout_table = learned.model_table(warehouse, "exposed")
    learned.evaluate(
        frame(spark, "labeled_posts", training_rows), SENTIMENT, baseline_table
    )
    predictions_df = learned.evaluate(
        frame(spark, "labeled_posts", training_rows + holdout_rows),
        SENTIMENT,
        with_holdout_table,
    )
    assert collect_sorted_tuples(baseline_table.read()) == collect_sorted_tuples(
        with_holdout_table.read()
    )
    assert {row["predicted"] for row in records(predictions_df)} == {"POS"}


def test_text_without_known_tokens_falls_back_to_majority_class(spark, warehouse):
    training_rows = (
        [("sunny", "POS")] * 9
        + [("awful", "NEG")] * 8
        + [("", "NEU"), (None, "NEU"), ("sunny", None)]
    )
    model_table = learned.model_table(warehouse, "mood")
    learned.train(
        spark.createDataFrame(training_rows, "text_en string, mood string"),
        ["mood"],
        model_table,
    )
    expected = {"AWFUL!": "NEG", "": "POS", "never seen 😀": "POS", None: None}
    texts_df = spark.createDataFrame([(text,) for text in expected], "text_en string")
    assert (
        dict(
            collect_sorted_tuples(
                add_labels(texts_df, learned.load(model_table, ["mood"]))
            )
        )
        == expected
    )


def test_predictions_match_when_model_is_too_large_to_broadcast(
    spark, awkward_data, request
):
    broadcast_result = collect_sorted_tuples(learning.learn_topic(spark, awkward_data))
    request.getfixturevalue("nothing_is_small")
    assert (
        collect_sorted_tuples(learning.learn_topic(spark, awkward_data))
        == broadcast_result
    )


def test_language_detection_covers_all_non_training_rows(spark, data):
    def is_training_row(row):
        return (
            row["lang"] not in (None, "und")
            and row["id"] is not None
            and row["id"][-1] not in "01"
        )

    rows = [
        row for row in read_input_rows(data, "bronze_posts") if row["text"] is not None
    ]
    predictions = collect_sorted_tuples(learning.learn_language(spark, data))
    non_training_rows = [
        (row["message_id"], row["lang"]) for row in rows if not is_training_row(row)
    ]
    assert sorted(row[:2] for row in predictions) == sorted(non_training_rows)
    assert {row[2] for row in predictions} <= {
        row["lang"] for row in rows if is_training_row(row)
    }


def test_language_detection_is_accurate(spark, sample_data):
    predictions = collect_sorted_tuples(learning.learn_language(spark, sample_data))
    assert (
        compute_agreement_rate(
            row[1:] for row in predictions if row[1] not in (None, "und")
        )
        >= 0.92
    )


def test_posts_with_undetermined_language_are_translated(spark, sample_data, tmp_path):
    posts = read_input_rows(sample_data, "bronze_posts")
    masked_ids = {
        row["message_id"] for row in posts[::7] if row["lang"] not in (None, "und")
    }
    append_input_rows(
        tmp_path,
        "bronze_posts",
        [
            {**row, "lang": "und"} if row["message_id"] in masked_ids else row
            for row in posts
        ],
    )
    append_input_rows(tmp_path, "glossary", read_input_rows(sample_data, "glossary"))
    expected = {
        row["message_id"]: row
        for row in run_sql(sample_data, labels_sql.TRANSLATIONS).to_pylist()
    }
    actual = {
        row["message_id"]: row
        for row in records(learning.translate_detected_language(spark, str(tmp_path)))
    }
    known_lang_ids = [
        key for key, row in actual.items() if row["lang"] not in (None, "und")
    ]
    assert actual.keys() == expected.keys() and not masked_ids & set(known_lang_ids)
    assert all(
        actual[key] == {**expected[key], "source_lang": expected[key]["lang"]}
        for key in known_lang_ids
    )
    assert (
        compute_agreement_rate(
            (actual[key]["text_en"], expected[key]["text_en"]) for key in masked_ids
        )
        >= 0.92
    )


def test_streaming_predictions_agree_with_gold_labels(spark, sample_data):
    result_df = learning.stream_learned_labels(spark, sample_data)
    expected_translations = run_sql(
        sample_data, f"SELECT message_id, text_en FROM ({labels_sql.TRANSLATIONS})"
    )
    assert_same_rows(result_df.select("message_id", "text_en"), expected_translations)
    gold_by_id = {
        row["id"]: row
        for row in read_input_rows(sample_data, "labeled_posts")
        if row["id"]
    }
    predictions = records(result_df)
    for column, min_accuracy in zip(LABELS, (0.75, 0.55, 0.55)):
        assert all(
            (row[column] is None) == (row["text_en"] is None) for row in predictions
        )
        assert len({(row["text_en"], row[column]) for row in predictions}) == len(
            {row["text_en"] for row in predictions}
        )
        pairs = [
            (row[column], gold_by_id[row["id"]][column])
            for row in predictions
            if row["id"] in gold_by_id
        ]
        assert (
            compute_agreement_rate(pair for pair in pairs if pair[1] is not None)
            >= min_accuracy
        )


@pytest.mark.parametrize("short_words", [0, 8, 16])
def test_glossary_learning_is_exact_regardless_of_length_threshold(
    spark, sample_data, short_words
):
    gold_df = read_landed(spark, sample_data, "labeled_posts")
    glossary_df = read_landed(spark, sample_data, "glossary")
    entries_df = alignment.learn_entries(gold_df, glossary_df, short_words=short_words)
    assert_same_rows(entries_df, run_sql(sample_data, learning_sql.GLOSSARY_ENTRIES))


def test_rare_language_is_detected_despite_class_imbalance(spark, warehouse):
    common_text = "the quick brown fox jumps over a lazy dog while many other common words fill this very long post"
    rare_text = "zorblat quimbo"
    lang_expr = "CASE WHEN id < 50 THEN 'xx' ELSE 'en' END AS lang"
    posts_df = spark.range(400_050).selectExpr(
        lang_expr,
        f"CASE WHEN id < 50 THEN '{rare_text}' ELSE '{common_text}' END AS text",
    )
    detector = learned.train_language(
        posts_df, learned.model_table(warehouse, "language")
    )
    unlabeled_df = frame(
        spark, "bronze_posts", [{"text": rare_text}, {"text": common_text}]
    )
    predictions_df = learned.detect_language(unlabeled_df, detector)
    assert collect_sorted_tuples(predictions_df.select("text", "predicted")) == [
        (common_text, "en"),
        (rare_text, "xx"),
    ]
