"""Tests for batching and delivering dashboard payloads. No real network requests are made."""

import io
import json
import urllib.error
import urllib.request
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, when

from postpulse.operators.payloads import push
from postpulse.plans import dashboards, dashboards_sql
from postpulse.sources.senders import FolderSender, HttpSender
from tests.helpers import assert_same_rows, at, run_sql, collect_sorted_tuples


def read_received_payloads(folder):
    return {file.stem: json.loads(file.read_text()) for file in folder.rglob("*.json")}


@pytest.fixture
def endpoint(monkeypatch):
    """Mock an HTTP endpoint that responds with queued status codes and records requests."""
    statuses, requests = [], []

    def fake_urlopen(request, timeout):
        requests.append(request)
        status = statuses.pop(0)
        if status != 200:
            raise urllib.error.HTTPError(request.full_url, status, "refused", {}, None)
        return io.BytesIO()

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    return statuses, requests


def test_label_counts_are_delivered_once_in_size_limited_payloads(spark, data):
    pushed_df = dashboards.sink_dashboard_push(spark, data)
    assert_same_rows(
        pushed_df.select("json_row"), run_sql(data, dashboards_sql.LABEL_COUNT_OBJECTS)
    )
    assert (
        max(
            Counter(payload for _, payload in collect_sorted_tuples(pushed_df)).values()
        )
        <= 1_000
    )


def test_payloads_and_ids_are_deterministic_regardless_of_partitioning(spark, tmp_path):
    df = spark.range(900).select(when(col("id") % 3 > 0, col("id")).alias("n"))
    push(
        df.repartition(7),
        FolderSender(str(tmp_path / "first")),
        "feed",
        "p",
        max_rows=5,
    )
    push(
        df.orderBy(desc("n")),
        FolderSender(str(tmp_path / "again")),
        "feed",
        "p",
        max_rows=5,
    )
    payloads = read_received_payloads(tmp_path / "first")
    assert read_received_payloads(tmp_path / "again") == payloads
    assert {len(rows) for rows in payloads.values()} <= {1, 2, 3, 4, 5}
    assert Counter(
        (row.get("n"),) for rows in payloads.values() for row in rows
    ) == Counter(collect_sorted_tuples(df))
    assert (
        len(
            {
                payload_id.split("-")[1]
                for payload_id, rows in payloads.items()
                if {} in rows
            }
        )
        > 5
    )


def test_push_propagates_sender_errors(spark):
    def failing_sender(feed, payload_id, body):
        raise ConnectionError("dashboard is down")

    with pytest.raises(Exception, match="dashboard is down"):
        push(spark.range(3), failing_sender, "feed", "p")


def test_job_delivers_through_custom_sender(spark, awkward_data, tmp_path):
    sender = FolderSender(str(tmp_path / "remote"))
    dashboards.recent_gold_feed(
        spark, awkward_data, output=str(tmp_path / "own"), sender=sender
    )
    assert (
        read_received_payloads(tmp_path / "remote")
        == read_received_payloads(tmp_path / "own")
        != {}
    )
    assert all(
        None not in row.values()
        for rows in read_received_payloads(tmp_path / "remote").values()
        for row in rows
    )


def test_feed_sends_nothing_without_recent_posts(spark, awkward_data, tmp_path):
    assert (
        collect_sorted_tuples(
            dashboards.latest_minute_feed(
                spark, awkward_data, output=str(tmp_path), now=at("2030-01-01")
            )
        )
        == []
    )
    assert read_received_payloads(tmp_path) == {}


def test_http_sender_retries_with_same_idempotency_key(endpoint):
    statuses, requests = endpoint
    statuses += [503, 429, 200]
    HttpSender({"volume": "https://dashboard.example/rows"}, backoff_seconds=0)(
        "volume", "p-1", '[{"a":"ñ"}]'
    )
    distinct_requests = {
        (request.method, request.get_header("Idempotency-key"), request.data.decode())
        for request in requests
    }
    assert len(requests) == 3
    assert distinct_requests == {("POST", "p-1", '[{"a":"ñ"}]')}


@pytest.mark.parametrize("answers", [[403], [500, 500]])
def test_http_sender_raises_on_non_retryable_error_or_exhausted_retries(
    endpoint, answers
):
    statuses, requests = endpoint
    statuses += answers
    with pytest.raises(urllib.error.HTTPError):
        HttpSender(
            {"volume": "https://dashboard.example/rows"}, attempts=2, backoff_seconds=0
        )("volume", "p-1", "[]")
    assert len(requests) == len(answers)
