"""Test message parsing, normalisation and publishing. The malformed bodies and mis-encoded texts are synthetic."""

import json

import pytest
from pyspark.sql.functions import col, lit

from postpulse.functions.text import handles, repair_encoding
from postpulse.functions.times import (
    millis_between,
    format_minute,
    parse_instant,
    utc_date,
)
from postpulse.operators.messages import frames_to_posts, to_bronze
from postpulse.plans import ingest
from postpulse.sources.tables import Warehouse
from postpulse.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
    open_topic,
)
from postpulse.streaming.ingest import raw_table
from tests.helpers import (
    at,
    frame,
    append_input_rows,
    read_input_rows,
    records,
    collect_sorted_tuples,
)


def evaluate_expression(spark, expression, values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return {
        row["value"]: row["result"]
        for row in records(df.withColumn("result", expression(col("value"))))
    }


def make_bronze_row(spark, body):
    message = {"message_id": 1, "enqueued_at": at("2024-01-01"), "body": body.encode()}
    return records(to_bronze(frame(spark, "broker_messages", [message])))[0]


def try_parse_json_object(body):
    try:
        value = json.loads(body.decode(), strict=False)
    except (AttributeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def test_bronze_preserves_numeric_literals(spark):
    literals = {
        "id": "1234567890" * 3,
        "author_id": "1.50",
        "lang": "false",
        "source": "-0",
        "geo": "[0.0005,-1E+2,7]",
    }
    fields = ", ".join(f'"{name}": {value}' for name, value in literals.items())
    row = make_bronze_row(spark, '{"data": {"text": "[1.50, 2e3]", ' + fields + "}}")
    assert {name: row[name] for name in literals} == literals
    assert row["text"] == "[1.50, 2e3]"


@pytest.mark.parametrize("escaped", [True, False])
def test_bronze_writes_nested_unicode_unescaped_and_preserves_key_order(spark, escaped):
    text = "😀 é 1.0, and a spelled-out escape: " + json.dumps("😀").upper().replace(
        "U", "u"
    )
    geo = {"z": text, "a": 2.5}
    row = make_bronze_row(
        spark, json.dumps({"data": {"text": text, "geo": geo}}, ensure_ascii=escaped)
    )
    assert (row["text"], row["geo"]) == (
        text,
        json.dumps(geo, ensure_ascii=False, separators=(",", ":")),
    )


@pytest.mark.parametrize(
    ("data", "rules", "tag"),
    [
        ({}, '[{"id":"r1","tag":"outer"}]', "outer"),
        ({"tag": ""}, '[{"id":"r1","tag":"outer"}]', ""),
        ({"matching_rules": [{"tag": "inner"}]}, '[{"tag":"inner"}]', "outer"),
        (None, None, None),
    ],
)
def test_nested_rules_take_precedence_over_top_level_rules(spark, data, rules, tag):
    row = make_bronze_row(
        spark,
        json.dumps({"data": data, "matching_rules": [{"id": "r1", "tag": "outer"}]}),
    )
    assert (row["matching_rules"], row["tag"]) == (rules, tag)


def test_long_text_with_many_escapes_is_parsed_without_truncation(spark):
    text = 'é "\\\n😀' * 60_000
    row = make_bronze_row(
        spark, json.dumps({"data": {"text": text, "geo": {"x": 0.5, "note": text}}})
    )
    assert row["text"] == json.loads(row["geo"])["note"] == text


def test_normalization_preserves_values_and_quarantines_malformed_messages(
    spark, data, tmp_path
):
    bodies = {
        row["message_id"]: row["body"]
        for row in read_input_rows(data, "broker_messages")
    }
    rows = records(ingest.json_normalize(spark, data, output=str(tmp_path)))
    assert sorted(row["message_id"] for row in rows) == sorted(bodies)
    for row in rows:
        original = try_parse_json_object(bodies[row["message_id"]])
        assert row["accepted"] == (original is not None)
        compact_json = json.dumps(original, ensure_ascii=False, separators=(",", ":"))
        assert row["normalized"] == (compact_json if row["accepted"] else None)
        post = (
            original["data"] if isinstance((original or {}).get("data"), dict) else {}
        )
        assert (row["id"], row["text"]) == (post.get("id"), post.get("text"))
    rejected_df = (
        raw_table(Warehouse.at(spark, str(tmp_path)), "rejected")
        .read()
        .select("message_id", "body")
    )
    assert dict(collect_sorted_tuples(rejected_df)) == {
        message_id: body
        for message_id, body in bodies.items()
        if try_parse_json_object(body) is None
    }


def test_normalization_is_idempotent(spark, awkward_data, tmp_path):
    normalized_df = ingest.json_normalize(spark, awkward_data).where("accepted")
    replayed_messages = [
        {**row, "enqueued_at": at("2024-01-01"), "body": row["normalized"].encode()}
        for row in records(normalized_df)
    ]
    append_input_rows(tmp_path, "broker_messages", replayed_messages)
    assert collect_sorted_tuples(
        ingest.json_normalize(spark, str(tmp_path))
    ) == collect_sorted_tuples(normalized_df)


def test_validation_routes_every_body_unchanged_to_clean_or_quarantine(
    spark, awkward_data, tmp_path
):
    ingest.validate_messages(spark, awkward_data, output=str(tmp_path))
    prefix = Warehouse.at(spark, str(tmp_path)).prefix
    stored_rows = records(spark.table(f"{prefix}raw.clean")) + records(
        spark.table(f"{prefix}raw.quarantine")
    )
    expected = [
        (row["message_id"], row["body"])
        for row in read_input_rows(awkward_data, "broker_messages")
    ]
    assert sorted((row["message_id"], row["body"]) for row in stored_rows) == expected


def test_producer_publishes_strict_json_with_unescaped_unicode_and_nested_fields(
    spark, awkward_data, tmp_path
):
    ingest.publish_subscribed_posts(spark, awkward_data, output=str(tmp_path))
    envelopes = {
        row["message_id"]: try_parse_json_object(row["body"])
        for row in read_input_rows(awkward_data, "broker_messages")
    }
    published = records(FolderTopic(str(tmp_path / "topics/posts")).read(spark))
    assert any("😀".encode() in message["body"] for message in published)
    for message in published:
        payload = json.loads(message["body"])
        original = envelopes[message["message_id"]]["data"]
        assert b"\n" not in message["body"] and b"\\ud8" not in message["body"].lower()
        assert payload["matching_rules"]
        for field in ("geo", "referenced_tweets", "edit_history_tweet_ids"):
            assert payload["data"].get(field) == original.get(field)
        assert ("in_reply_to_user_id" in payload["data"]) == (
            "in_reply_to_user_id" in original
        )


def test_repair_encoding_reverses_one_level_of_mojibake(spark):
    expected = {
        "EspaÃ±a": "España",
        "EspaÃ\x83Â±a": "EspaÃ±a",
        "España": "España",
        "⚽ Ã±": "⚽ Ã±",
        "": "",
        None: None,
    }
    assert evaluate_expression(spark, repair_encoding, expected) == expected


def test_extracts_mentioned_handles(spark):
    expected = {
        "@Ab_1, @ab_1 @c@d": ["Ab_1", "ab_1", "c"],
        "me@mail.example é@x @@y @": ["x", "y"],
        "none": None,
    }
    assert evaluate_expression(spark, handles, expected) == expected


def test_minutes_and_dates_use_utc_before_and_after_epoch(spark):
    expected = {
        "2024-01-01T01:00:05.123456789+02:00": "2023-12-31T23:00:00.000Z",
        "2023-03-12T02:30:59Z": "2023-03-12T02:30:00.000Z",
        "1969-12-31T23:59:59.5Z": "1969-12-31T23:59:00.000Z",
        "2024-01-01T00:00:00": None,
    }
    assert (
        evaluate_expression(
            spark, lambda text: format_minute(parse_instant(text)), expected
        )
        == expected
    )
    dates = evaluate_expression(
        spark, lambda text: utc_date(parse_instant(text)).cast("string"), expected
    )
    assert dates == {text: minute and minute[:10] for text, minute in expected.items()}


def test_millis_between_floors_the_result(spark):
    expected = {"2023-12-31T23:59:59.9985Z": 1, "2024-01-01T00:00:00.0005Z": -1}
    midnight = lit(at("2024-01-01"))
    assert (
        evaluate_expression(
            spark, lambda text: millis_between(parse_instant(text), midnight), expected
        )
        == expected
    )


def test_kafka_records_round_trip_through_messages(spark):
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    rows = [
        (0, 1, at("2024-01-01"), b"a"),
        (1, 0, at("2024-01-01"), b"\xff"),
        (1, 1, at("2024-01-01"), None),
    ]
    kafka_records = records(
        to_kafka_records(from_kafka_records(spark.createDataFrame(rows, schema)))
    )
    assert [record["value"] for record in kafka_records] == [b"a", b"\xff", None]
    assert len({record["key"] for record in kafka_records}) == 3
    assert open_topic("kafka://a.example:1,b.example:2/posts") == KafkaTopic(
        "a.example:1,b.example:2", "posts"
    )


def test_all_parsers_reject_trailing_json_injection_and_preserve_numeric_literals(
    spark, tmp_path
):
    valid_body = '{"data":{"id":"1","author_id":1e3,"text":"a","source":{"a":"😀"}},"matching_rules":[{"tag":1.50}]}'
    bodies = [
        valid_body,
        valid_body + '],"x":[1',
        valid_body + '],"_closed":true} junk',
        f"{valid_body},{valid_body}",
        valid_body + "]}",
    ]
    enqueued_at = at("2024-01-01")
    rows = [
        {"message_id": n, "enqueued_at": enqueued_at, "body": body.encode()}
        for n, body in enumerate(bodies)
    ]
    append_input_rows(tmp_path, "broker_messages", rows)
    data_dir = str(tmp_path)
    columns = ("message_id", "author_id", "source")
    expected = (0, "1e3", '{"a":"😀"}')
    flattened_df = ingest.project_flatten_payload(spark, data_dir).dropna(thresh=2)
    assert collect_sorted_tuples(flattened_df.select(*columns, "tag")) == [
        (*expected, "1.50")
    ]
    assert collect_sorted_tuples(
        ingest.project_post_fields(spark, data_dir).select(*columns)
    ) == [expected]
    assert collect_sorted_tuples(
        frames_to_posts(frame(spark, "broker_messages", rows)).select(*columns)
    ) == [expected]
    assert collect_sorted_tuples(
        ingest.json_normalize(spark, data_dir).where("accepted").select("normalized")
    ) == [(valid_body,)]
    assert collect_sorted_tuples(
        ingest.validate_messages(spark, data_dir).drop("ingest_date")
    ) == [("bad_time", 1), ("malformed", 4)]
