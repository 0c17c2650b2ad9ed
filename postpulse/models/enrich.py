"""Post enrichment (translation and classification) and batch operations that write the results to the gold table."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, map_from_arrays

from postpulse.models.classify import Classifiers, add_labels, row_wise
from postpulse.models.translate import Translator
from postpulse.operators.merge import AUTHOR_TIME_KEYS, insert_if_absent
from postpulse.operators.posts import (
    GOLD_LOOKBACK,
    first_deliveries,
    recent,
    with_layer_columns,
)
from postpulse.sources.tables import Table


@dataclass(frozen=True)
class Enricher:
    """Adds `text_en` if it is missing, then one label column per classifier."""

    translator: Translator
    classifiers: Classifiers = field(default_factory=dict)

    @property
    def row_wise(self) -> bool:
        """Whether this enricher can be applied directly to a streaming DataFrame."""
        return self.translator.row_wise and row_wise(self.classifiers)

    def __call__(self, posts_df: DataFrame) -> DataFrame:
        translated_df = (
            posts_df if "text_en" in posts_df.columns else self.translator(posts_df)
        )
        return add_labels(translated_df, self.classifiers)


def backfill(gold_table: Table, posts_df: DataFrame, enricher: Enricher) -> None:
    """Overwrite the gold table with enriched posts, deduplicated to the first delivery of each."""
    gold_table.replace(enricher(with_layer_columns(first_deliveries(posts_df))))


def refresh_recent(
    gold_table: Table,
    posts_df: DataFrame,
    enricher: Enricher,
    now: datetime | None = None,
    lookback: timedelta = GOLD_LOOKBACK,
) -> None:
    """Enrich and insert recent posts missing from the gold table, matching on author and creation time."""
    recent_df = with_layer_columns(recent(posts_df, now, lookback))
    insert_if_absent(
        gold_table, recent_df, AUTHOR_TIME_KEYS, enricher, implied=["created_date"]
    )


def relabel(gold_table: Table, classifiers: Classifiers) -> None:
    """Recompute label columns from the stored English text, keeping the old values in `previous_labels`."""
    label_cols = list(classifiers)
    previous_labels = map_from_arrays(lit(label_cols), array(*label_cols))
    gold_table.replace(
        add_labels(
            gold_table.snapshot().withColumn("previous_labels", previous_labels),
            classifiers,
        )
    )
