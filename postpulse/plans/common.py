"""Default parameters and inputs shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from postpulse.models.classify import build_lexicon_models
from postpulse.models.enrich import Enricher
from postpulse.models.translate import Translator, glossary_translator
from postpulse.operators.posts import with_layer_columns
from postpulse.operators.profiles import (
    filter_accounts_by_username,
    get_current_profiles,
    get_candidate_profiles,
    with_handle,
)
from postpulse.operators.rules import in_force
from postpulse.schemas import LABELS
from postpulse.sources.landed import read_landed
from postpulse.sources.layers import gold_table
from postpulse.sources.senders import FolderSender, HttpSender, Sender
from postpulse.sources.tables import Table, Warehouse
from postpulse.sources.topics import FolderTopic, open_folder_topic
from postpulse.streaming.subscriptions import FollowedAccounts, RuleSet

# Input tables are a static export, so their lookback windows are relative to the export time by
# default. Lookback windows on warehouse tables are relative to the current time.
DEFAULT_NOW = datetime(2024, 1, 1, 0, 30, 15, tzinfo=UTC)
# Default author ID for the dashboard.
DEFAULT_AUTHOR = "40117"

# Gold columns included in job output.
GOLD_COLUMNS = (
    "id",
    "author_id",
    "created_at",
    "lang",
    "source",
    "text",
    "text_en",
    *LABELS,
)


def load_accounts(spark: SparkSession, data: str) -> DataFrame:
    """Load the current profile of every account."""
    return get_current_profiles(read_landed(spark, data, "user_profiles"))


def load_watched_accounts(spark: SparkSession, data: str) -> DataFrame:
    """Load the accounts whose current username is on the watchlist."""
    watchlist = read_landed(spark, data, "watchlist")
    profiles = read_landed(spark, data, "user_profiles")
    return filter_accounts_by_username(
        watchlist, get_candidate_profiles(profiles, with_handle(watchlist))
    )


def load_active_rules(spark: SparkSession, data: str) -> DataFrame:
    """Load the landed rule terms that have not been deleted."""
    return in_force(read_landed(spark, data, "stream_rules"))


def load_followed_accounts(warehouse: Warehouse, data: str) -> FollowedAccounts:
    """Load the accounts the producer follows, from the landed rules and later edits in the warehouse's `RuleSet`."""
    spark = warehouse.spark
    rule_set = RuleSet(warehouse)
    load_profiles = partial(read_landed, spark, data, "user_profiles")
    return FollowedAccounts(
        lambda: rule_set.history(load_active_rules(spark, data)), load_profiles
    )


def get_post_topic(warehouse: Warehouse) -> FolderTopic:
    """Open the warehouse's topic for producer messages."""
    return open_folder_topic(warehouse.root / "topics/posts")


def create_recording_sender(
    warehouse: Warehouse, sender: Sender | str | None, *feed_names: str
) -> FolderSender:
    """Wrap `sender` (a callable or comma-separated feed URLs) to record delivered payloads under `dashboard`."""
    if isinstance(sender, str):
        sender = HttpSender(dict(zip(feed_names, sender.split(","), strict=True)))
    return FolderSender((warehouse.root / "dashboard").path, sender)


def create_default_translator(spark: SparkSession, data: str) -> Translator:
    """Create a translator backed by the glossary table."""
    return glossary_translator(read_landed(spark, data, "glossary"))


def create_default_enricher(
    spark: SparkSession, data: str, labels: Sequence[str] = LABELS
) -> Enricher:
    """Create an enricher from the glossary translator and the lexicon classifiers named in `labels`."""
    return Enricher(
        create_default_translator(spark, data),
        build_lexicon_models(read_landed(spark, data, "lexicon"), labels),
    )


def get_or_seed_gold(
    spark: SparkSession, data: str, output: str | None, labels: Iterable[str] = ()
) -> Table:
    """Return the gold table in `output`, seeding it with the landed labelled posts if it is empty."""
    gold = gold_table(Warehouse.at(spark, output), labels)
    if not gold.partitions():
        gold.replace(
            with_layer_columns(read_landed(spark, data, "labeled_posts", spread=True))
        )
    return gold
