"""Triggers and lifecycle management for streaming queries that start, fail and stop as a group."""

from __future__ import annotations

import threading
from collections.abc import Mapping

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

Trigger = Mapping[str, object]
Settings = Mapping[str, str]

# Process all available data, then stop. The next run resumes from the checkpoint.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

_STATE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# State store settings are fixed when a query first starts. Every micro-batch commits every state partition,
# so small aggregations (counts per label or minute) should not inherit thousands of them from the session.
SMALL_STATE_SETTINGS: Settings = {_STATE_PARTITIONS_KEY: "8"}
# Use the disk-backed RocksDB store for state that grows with the data.
LARGE_STATE_SETTINGS: Settings = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}

_settings_lock = threading.Lock()


def processing_time_trigger(seconds: float) -> Trigger:
    """Return a fixed-interval trigger. An interval of 0 starts a micro-batch as soon as input is available."""
    return {"processingTime": f"{int(seconds * 1000)} milliseconds"}


def state_partition_settings(num_partitions: int) -> Settings:
    """Return the settings for a query with the given number of state partitions."""
    return {_STATE_PARTITIONS_KEY: str(num_partitions)}


class Streams:
    """A group of running queries, ordered upstream to downstream. As a context manager, stops them on exit.

    If `trigger` is omitted, each writer uses its own trigger.
    """

    def __init__(
        self,
        *writers: DataStreamWriter,
        trigger: Trigger | None = None,
        state: Settings | None = None,
    ):
        self.queries: list[StreamingQuery] = []
        self.add(*writers, trigger=trigger, state=state)

    def add(
        self,
        *writers: DataStreamWriter,
        trigger: Trigger | None = None,
        state: Settings | None = None,
    ) -> None:
        """Start additional downstream queries. If any fails to start, stop the whole group."""
        try:
            for writer in writers:
                self.queries.append(
                    _start_query(
                        writer.trigger(**trigger) if trigger else writer, state or {}
                    )
                )
        except BaseException:
            self.stop()
            raise

    def __enter__(self) -> Streams:
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def drain(self) -> None:
        """Block until every query has processed all available data, propagating any failure."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(self) -> None:
        """Block until all queries terminate, propagating the first failure."""
        while not all([query.awaitTermination(1) for query in self.queries]):
            pass

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def run_available_now(
    *writers: DataStreamWriter, state: Settings | None = None
) -> None:
    """Run independent queries concurrently until all available data is processed."""
    with Streams(*writers, trigger=AVAILABLE_NOW_TRIGGER, state=state) as streams:
        streams.wait()


def _start_query(writer: DataStreamWriter, settings: Settings) -> StreamingQuery:
    """Start a query with temporary session config overrides, which the query copies at startup."""
    conf = writer._spark.conf
    with _settings_lock:
        previous_settings = {name: conf.get(name) for name in settings}
        try:
            for name, value in settings.items():
                conf.set(name, value)
            return writer.start()
        finally:
            for name, value in previous_settings.items():
                conf.set(name, value)
