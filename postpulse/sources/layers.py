"""The five standard tables: bronze, silver and gold posts, mention edges and the user dimension."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from postpulse import schemas
from postpulse.sources.tables import Table, Warehouse


def bronze_table(warehouse: Warehouse) -> Table:
    """Return the bronze table: one parsed row per message, partitioned by ingest date."""
    return warehouse.table("bronze.posts", schemas.BRONZE_SCHEMA, ["ingest_date"])


def silver_table(warehouse: Warehouse) -> Table:
    """Return the silver table: bronze posts enriched with English text, partitioned by ingest date."""
    return warehouse.table("silver.posts", schemas.SILVER_SCHEMA, ["ingest_date"])


def gold_table(warehouse: Warehouse, labels: Iterable[str] = ()) -> Table:
    """Return the gold table: labelled posts, partitioned by creation date.

    `labels` may add label columns beyond the standard three. Their names are persisted in the warehouse
    so that a later job that is unaware of them cannot drop them when rewriting the table.
    """
    label_registry = warehouse.root / "gold/_labels"
    for label in set(labels) - {*schemas.LABELS, *label_registry.names()}:
        label_registry.mark(label)
    return warehouse.table(
        "gold.posts",
        schemas.build_gold_schema(*label_registry.names()),
        ["created_date"],
        sort_by=["id"],
    )


def user_mentions_table(warehouse: Warehouse) -> Table:
    """Return the table of edges found by the mention crawl."""
    return warehouse.table("silver.user_mentions", schemas.USER_MENTIONS_SCHEMA)


def dim_users_table(warehouse: Warehouse) -> Table:
    """Return the user dimension: one profile per account that is the source or target of a crawled edge."""
    return warehouse.table("silver.dim_users", schemas.USER_RECORD_SCHEMA)


STANDARD_TABLES = {
    "bronze.posts": bronze_table,
    "silver.posts": silver_table,
    "gold.posts": gold_table,
    "silver.user_mentions": user_mentions_table,
    "silver.dim_users": dim_users_table,
}


def read_standard_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the current version of a standard table by name, regardless of which session created it."""
    if name not in STANDARD_TABLES:
        raise ValueError(
            f"There is no table {name!r}; a warehouse has: {', '.join(STANDARD_TABLES)}"
        )
    if not (warehouse.root / name.replace(".", "/")).exists():
        raise FileNotFoundError(f"No job has built {name} in {warehouse.root}")
    return STANDARD_TABLES[name](warehouse).read()


class Layers(NamedTuple):
    """The bronze, silver and gold post tables of a warehouse."""

    bronze: Table
    silver: Table
    gold: Table

    @classmethod
    def create(cls, warehouse: Warehouse, labels: Iterable[str] = ()) -> Layers:
        """Create any missing databases and tables, preserving existing data."""
        return cls(
            bronze_table(warehouse),
            silver_table(warehouse),
            gold_table(warehouse, labels),
        )

    def reset(self) -> list[str]:
        """Truncate all three layers and reset their checkpoints. Stop their streams before calling this.

        Returns the orphaned folders left by earlier runs.
        """
        return [folder for table in reversed(self) for folder in table.reset()]
