"""Subscription rules that can be updated while streams are running."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    lit,
    sort_array,
    struct,
    timestamp_seconds,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from postpulse.operators import rules
from postpulse.operators.joins import estimate_input_bytes
from postpulse.schemas import LANDED_SCHEMAS
from postpulse.sources.scratch import Scratch
from postpulse.sources.tables import Warehouse


class RuleSet:
    """A warehouse's rules, stored as an append-only log so that edits never disrupt concurrent readers.

    An edit applies to messages enqueued at or after its timestamp `at`, which defaults to now.
    Edits are idempotent.
    """

    def __init__(self, warehouse: Warehouse):
        self._edits = warehouse.table("raw.rule_edits", LANDED_SCHEMAS["stream_rules"])

    def add(
        self,
        rule_id: str,
        usernames: Iterable[str],
        tag: str | None = None,
        at: datetime | None = None,
    ) -> None:
        """Add a rule that follows the given usernames."""
        terms = [
            (rule_id, tag, username, at or datetime.now(UTC), None)
            for username in usernames
        ]
        self._store(terms)

    def delete(self, rule_id: str, at: datetime | None = None) -> None:
        """Permanently deactivate a rule by appending a tombstone."""
        self._store([(rule_id, None, None, None, at or datetime.now(UTC))])

    def history(self, initial_terms: DataFrame | None = None) -> DataFrame:
        """Return every term ever added, with its validity interval. `initial_terms` are valid from the Unix epoch."""
        edits = self._edits.snapshot()
        deletion_times = edits.groupBy("rule_id").agg(
            F.min("deleted_at").alias("deleted_at")
        )
        terms = edits.dropna(subset="username")
        if initial_terms is not None:
            terms = terms.unionByName(
                initial_terms.withColumn("added_at", timestamp_seconds(lit(0)))
            )
        return (
            terms.drop("deleted_at").distinct().join(deletion_times, "rule_id", "left")
        )

    def in_force(self, initial_terms: DataFrame | None = None) -> DataFrame:
        """Return `rule_id, usernames` for the rules that have not been deleted."""
        terms = rules.in_force(self.history(initial_terms))
        return terms.groupBy("rule_id").agg(
            sort_array(collect_set("username")).alias("usernames")
        )

    def _store(self, rows: list[tuple]) -> None:
        schema = self._edits.schema
        arrow_table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
        )
        self._edits.append(
            self._edits.spark.createDataFrame(arrow_table, schema).coalesce(1)
        )


class FollowedAccounts:
    """Cached lookup of the accounts referenced by a set of rules, meant to be called in every micro-batch.

    Usernames are resolved again only when the rules have changed or more profiles have landed.
    """

    def __init__(
        self,
        load_rules: Callable[[], DataFrame],
        load_profiles: Callable[[], DataFrame],
    ):
        self._load_rules = load_rules
        self._load_profiles = load_profiles
        self._version: tuple | None = None
        self._scratch: Scratch | None = None
        self._accounts: DataFrame | None = None

    def __call__(self) -> DataFrame:
        """Return the current `author_id, rules` mapping, refreshing the cache if it is stale."""
        terms = self._load_rules()
        profiles = self._load_profiles()
        checksum = F.sum(xxhash64(struct("*").cast("string")).cast("decimal(38)"))
        version = terms.agg(checksum).first()[0], estimate_input_bytes(profiles)
        if version != self._version:
            self._scratch = self._scratch or Scratch(terms.sparkSession)
            stale_accounts, self._accounts = self._accounts, self._scratch.save(
                rules.resolve_subscriptions(terms, profiles)
            )
            self._version = version
            if stale_accounts is not None:
                self._scratch.release(stale_accounts)
        return self._accounts
