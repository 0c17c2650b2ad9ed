"""Small synthetic test corpora and helpers for collecting results."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.helpers import records

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "lang_pred",
        "fingerprint",
        "shard",
        "slot",
        "spans",
        "kept",
        "matches",
        "ids",
        "n_tokens",
        "features",
    ),
    *("label", "key", "word", "anchor", "group", "content", "payload", "count", "a.b"),
    *(
        "_record",
        "_salt",
        "_runs",
        "_owner",
        "_group",
        "_rank",
        "_row",
        "_order",
        "_number",
        "_features",
        "_matches",
    ),
)
_SYLLABLES = "ba be bi ko ku la le mi mo na ne pa ri ro sa su ta ti va zo".split()


def generate_text(
    seed: object, num_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate `num_words` synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return `(doc_id, text)` rows covering nulls, blanks, non-Latin and very long text, and duplicate rows and IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "12345 !!! 678"),
        (904, "Ünï çödé ΣΊΣΥΦΟΣ 東京 😀 \x00 a b"),
        (905, generate_text("long", 60_000)),
        (906, "x" * 70_000),
        *[(907, generate_text("repeated", 60))] * 2,
        (908, generate_text("one id", 50)),
        (908, generate_text("two texts", 50)),
        (None, generate_text("no id", 50)),
        (None, None),
        (-(2**63), "One"),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], add_conflicting_cols: bool = True
) -> DataFrame:
    """Build a documents DataFrame from `(doc_id, text[, lang])` tuples.

    By default, each column in `CONFLICTING_COLUMNS` is added with the sentinel value 'mine'.
    """
    schema = pa.schema(
        {
            "doc_id": "int64",
            "text": "string",
            "lang": "string",
            "source": "string",
            "n_chars": "int64",
        }
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    sentinel_exprs = (
        f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS if add_conflicting_cols
    )
    return spark.createDataFrame(table).repartition(2).selectExpr("*", *sentinel_exprs)


def collect_columns(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` in a deterministic row order, asserting that all other conflicting columns are unchanged."""
    rows = records(df)
    assert all(
        row[name] == "mine"
        for row in rows
        for name in set(CONFLICTING_COLUMNS) - set(columns)
    )
    return sort_rows(tuple(row[name] for name in columns) for row in rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def read_parquet_table(data_dir: str | Path, table_name: str) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet")
