"""All insults in these tests are synthetic."""

import numpy as np
import pyarrow as pa

from postpulse.llm import jobs
from postpulse.llm.toxicity import ToxicityModel
from postpulse.llm.toxicity_features import extract_features
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import (
    collect_columns,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_parquet_table,
)


def extract_text_features(*texts):
    features = extract_features(
        pa.array(texts, pa.binary()), pa.array(["grux", "wib "]), np.array([0.9, 0.6])
    )
    return {name: values.tolist() for name, values in features.items()}


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int").coalesce(1)


def test_lexicon_matches_stems_whole_words_and_obfuscated_terms():
    features = extract_text_features(
        "Gruxish, wib wibble calm", "1d10t i.d.i.o.t idiooot 1010", ""
    )
    assert features["tier_0.85_density"] == [0.25, 0, 0]
    assert features["tier_0.55_count"] == [2, 0, 0]
    assert (
        features["insult_count"] == features["obfuscated_offensive_count"] == [0, 3, 0]
    )
    assert features["obfuscation_rate"] == [0, 0.75, 0]
    assert (
        {values[2] for values in features.values()}
        == {value for (value,) in extract_text_features(" ").values()}
        == {0}
    )


def test_proximity_and_style_features_are_computed_per_text():
    features = extract_text_features(
        "you utter idiot",
        "idiot one two three four five six seven you",
        "idiot",
        "STOP that!!",
    )
    assert features["second_person_closeness"] == [1 / 2, 1 / 8, 0, 0]
    assert features["aimed_count"] == [1, 0, 0, 0]
    assert [
        features[name][3]
        for name in ("capital_rate", "shouted_word_rate", "punctuation_rate")
    ] == [0.4, 0.5, 0.2]


def test_model_flags_unseen_slang_variants_but_not_edge_case_rows(spark):
    examples = [
        (n, generate_text(n, 40) + f" grux{generate_text(n, 1)}" * (n % 4 == 0))
        for n in range(200)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (None, 1),
        (900, 0),
        (901, None),
        (902, 7),
        (777, 1),
        (0, 1),
    ]
    model = ToxicityModel.fit(
        make_documents_df(spark, examples + make_edge_case_rows()),
        labels(spark, label_rows),
        trees=2,
    )
    rows = [
        *make_edge_case_rows(),
        (1, "Gruxxle, indeed"),
        (2, generate_text("calm", 50_000) + " gruxo"),
    ]
    scores = collect_columns(
        model.score(make_documents_df(spark, rows)), "doc_id", "score"
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert [doc_id for doc_id, score in scores if score >= 0.3] == [1, 2]
    assert dict(scores)[900] == dict(scores)[901]


def test_score_falls_back_to_base_rate_when_a_class_is_missing(spark):
    docs_df = make_documents_df(spark, [(1, "one"), (2, None)])
    for label_rows, base_rate in (([], 0.0), ([(1, 1)], 1.0)):
        assert (
            collect_columns(
                ToxicityModel.fit(docs_df, labels(spark, label_rows)).score(docs_df),
                "score",
            )
            == [(base_rate,)] * 2
        )


def test_toxicity_job_detects_toxic_holdout_documents(spark, sample_data):
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in read_parquet_table(sample_data, "labels").to_pylist()
    }
    predictions = collect_sorted_tuples(jobs.toxicity_scores(spark, sample_data))
    assert len(predictions) == len(read_parquet_table(sample_data, "documents"))
    assert all(predicted == (score >= 0.3) for _, _, score, predicted in predictions)
    pairs = [
        (true_labels[doc_id], predicted)
        for doc_id, is_holdout, _, predicted in predictions
        if is_holdout and doc_id in true_labels
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) >= 0.75
