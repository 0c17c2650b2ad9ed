"""Tests for translators, classifiers and custom model plugins."""

import io
import json
import urllib.error
import urllib.request
import uuid
from types import SimpleNamespace

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from postpulse.models.classify import (
    PluginModel,
    add_labels,
    add_scores,
    build_lexicon_models,
)
from postpulse.models.pretrained import WindowedClassifier
from postpulse.models.service import (
    HttpService,
    RequestRejectedError,
    RequestPolicy,
    ServiceTranslator,
)
from postpulse.models.translate import glossary_translator
from postpulse.plans import labels, layers
from tests.helpers import (
    frame,
    append_input_rows,
    read_input_rows,
    records,
    collect_sorted_tuples,
)

FAST_REQUEST_POLICY = RequestPolicy(
    concurrency=2, texts_per_request=4, max_characters=20, attempts=2, backoff_seconds=0
)


@pytest.fixture(params=["broadcast", "joined"])
def either_backend(request):
    if request.param == "joined":
        request.getfixturevalue("nothing_is_small")


@pytest.fixture
def journal(tmp_path):
    """Provide a file-backed log that Spark tasks can write to and the test can read."""
    log_dir = tmp_path / "journal"
    log_dir.mkdir()
    return SimpleNamespace(
        write=lambda entry: (log_dir / uuid.uuid4().hex).write_text(json.dumps(entry)),
        read=lambda: [json.loads(file.read_text()) for file in log_dir.iterdir()],
    )


def make_flaky_uppercase_service(log_request):
    """Return a factory for a stub service that uppercases texts, times out on every other request and rejects 'poison'."""

    def connect():
        requests = []

        def service(texts, lang):
            requests.append(texts)
            if len(requests) % 2:
                raise TimeoutError
            if any("poison" in text for text in texts):
                raise RequestRejectedError("poisoned")
            log_request([lang, texts])
            return [text.upper() for text in texts]

        return service

    return connect


def test_glossary_translation(spark, either_backend):
    entries = [
        ("es", "gol", "goal"),
        ("es", "sí", "gol"),
        ("el", "οδος", "main road"),
        ("tr", "i̇yi", "good"),
    ]
    glossary_df = spark.createDataFrame(
        entries, "lang string, term string, english string"
    )
    expected = {
        ("es", " GOL  Sí Nube gol, gol\ngol "): " goal  gol Nube gol, gol\ngol ",
        ("el", "ΟΔΟΣ"): "main road",
        ("tr", "İyi"): "good",
        ("es", ""): "",
        ("es", None): None,
        ("en", "gol"): "gol",
        (None, "gol"): "gol",
    }
    posts_df = spark.createDataFrame(list(expected), "lang string, text string")
    assert {
        row[:2]: row[2]
        for row in collect_sorted_tuples(glossary_translator(glossary_df)(posts_df))
    } == expected


def test_lexicon_scores_ties_and_defaults(spark, either_backend):
    entries = [
        ("m", "b", "sun"),
        ("m", "a", "rain"),
        ("m", "b", "both"),
        ("m", "a", "both"),
        ("other", "z", "sun"),
    ]
    lexicon_models = build_lexicon_models(
        spark.createDataFrame(entries, "model_name string, label string, term string"),
        ["m"],
    )
    expected = {
        "SUN_sun2rain": ("b", [("b", 2), ("a", 1)]),
        "both😀": ("a", [("a", 1), ("b", 1)]),
        "x " * 50_000 + "sun": ("b", [("b", 1)]),
        "sunny <prior>": ("none", []),
        None: (None, None),
    }
    texts_df = spark.createDataFrame([(text,) for text in expected], "text_en string")
    actual = add_scores(
        add_labels(texts_df, {"label": lexicon_models["m"]}), lexicon_models
    ).collect()
    assert {row.text_en: (row.label, row.m) for row in actual} == expected


def test_plugin_loads_once_per_task_and_receives_batches_of_untruncated_texts(
    spark, journal
):
    log = journal.write

    def load_model():
        log("loaded")
        return lambda texts: log(len(texts)) and [str(len(text)) for text in texts]

    texts = [None, "y" * 100_000, *("x" * (n % 40) for n in range(200))]
    posts_df = spark.createDataFrame(
        [(text,) for text in texts], "text_en string"
    ).repartition(2)
    actual = collect_sorted_tuples(
        add_labels(posts_df, {"length": PluginModel(load_model, batch_size=16)})
    )
    assert actual == sorted(
        ((text, None if text is None else str(len(text))) for text in texts), key=repr
    )
    assert journal.read().count("loaded") == 2
    assert max(entry for entry in journal.read() if entry != "loaded") == 16


def test_windowed_classifier_does_not_truncate_long_text():
    tokenizer = Tokenizer(models.WordLevel({"[UNK]": 0, "sun": 1, "rain": 2}, "[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()

    def fake_run(outputs, inputs):
        assert inputs["input_ids"].shape[1] <= 8
        masked_ids = inputs["input_ids"] * inputs["attention_mask"]
        return [
            np.stack(
                [
                    np.full(len(masked_ids), 0.001),
                    (masked_ids == 1).sum(axis=1),
                    (masked_ids == 2).sum(axis=1),
                ],
                axis=1,
            )
        ]

    input_specs = [
        SimpleNamespace(name="input_ids"),
        SimpleNamespace(name="attention_mask"),
    ]
    session = SimpleNamespace(run=fake_run, get_inputs=lambda: input_specs)
    classify = WindowedClassifier(
        session, tokenizer, ["NEU", "POS", "NEG"], pad_id=1, window=8
    )
    assert classify(["sun", "", "sun " + "x " * 700 + "rain " * 9, "rain"]) == [
        "POS",
        "NEU",
        "NEG",
        "NEG",
    ]


def test_service_translator_caches_results_retries_timeouts_and_quarantines_rejections(
    spark, warehouse, journal
):
    long_text = "uno dos tres " * 5 + "fin"
    expected = {
        ("es", "hola"): "HOLA",
        ("es", long_text): long_text.upper(),
        ("es", "poison"): None,
        ("und", "que"): "QUE",
        (None, "was"): "WAS",
        ("en", "stays"): "stays",
        ("es", " "): " ",
        ("es", None): None,
    }
    posts_df = frame(
        spark,
        "bronze_posts",
        [{"lang": lang, "text": text} for lang, text in expected] * 3,
    )
    translator = ServiceTranslator(
        make_flaky_uppercase_service(journal.write), warehouse, FAST_REQUEST_POLICY
    )
    for _ in range(2):
        rows = records(translator(posts_df))
        assert len(rows) == 3 * len(expected)
        assert {(row["lang"], row["text"]): row["text_en"] for row in rows} == expected
    requested_texts = [(lang, text) for lang, texts in journal.read() for text in texts]
    assert (
        requested_texts.count(("es", "hola"))
        == requested_texts.count((None, "que"))
        == 1
    )
    assert (
        max(len(text) for _, text in requested_texts)
        <= FAST_REQUEST_POLICY.max_characters
    )
    assert collect_sorted_tuples(translator.rejected()) == [
        ("es", "poison", "Rejected('poisoned')")
    ]


def test_persistent_outage_fails_job_instead_of_quarantining_texts(spark, tmp_path):
    def unavailable_service(texts, lang):
        raise ConnectionError("service is down")

    append_input_rows(tmp_path, "bronze_posts", [{"lang": "es", "text": "hola"}])
    with pytest.raises(Exception, match="service is down"):
        labels.service_translation(
            spark,
            str(tmp_path),
            service=lambda: unavailable_service,
            policy=FAST_REQUEST_POLICY,
        )


def test_segmentation_preserves_text_without_spaces():
    assert "".join(FAST_REQUEST_POLICY.segments("語" * 45)) == "語" * 45


def test_silver_stream_accepts_service_translator(spark, awkward_data, warehouse):
    translator = ServiceTranslator(
        lambda: lambda texts, lang: [f"<{text}>" for text in texts], warehouse
    )
    silver_rows = records(
        layers.stream_silver(spark, awkward_data, translator=translator)
    )
    assert len(silver_rows) == len(read_input_rows(awkward_data, "bronze_posts"))
    spanish_rows = [
        row
        for row in silver_rows
        if row["lang"] == "es" and "gol" in (row["text"] or "")
    ]
    assert spanish_rows and all(
        row["text_en"] == f"<{row['text']}>" for row in spanish_rows
    )


def test_http_service_distinguishes_rejections_from_transient_errors(monkeypatch):
    def fake_urlopen(request, timeout):
        payload = json.loads(request.data)
        if payload["q"][0].isdigit():
            raise urllib.error.HTTPError(
                request.full_url, int(payload["q"][0]), "refused", {}, None
            )
        return io.BytesIO(
            json.dumps(
                {"translatedText": [payload["source"], payload["target"]]}
            ).encode()
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    service = HttpService("https://translate.example/")
    assert service(["a", "b"], None) == ["auto", "en"]
    with pytest.raises(RequestRejectedError):
        service(["400"], "es")
    with pytest.raises(urllib.error.HTTPError):
        service(["429"], "es")
