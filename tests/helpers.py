"""Test helpers for building input tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from postpulse.operators import joins
from postpulse.schemas import LANDED_SCHEMAS


def at(timestamp: str) -> datetime:
    """Parse a `yyyy-MM-dd HH:mm:ss` string as a UTC datetime."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with an input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(LANDED_SCHEMAS[table_name]))


def frame(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), LANDED_SCHEMAS[table_name]
    )


def append_input_rows(
    data_dir: Path | str, table_name: str, rows: Iterable[dict]
) -> None:
    """Append rows to an input table as a single Parquet file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_file = table_dir / ".incoming"
    pq.write_table(make_arrow_table(table_name, rows), temp_file)
    temp_file.rename(table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet")


def read_input_rows(data_dir: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def records(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted((tuple(row.values()) for row in records(df)), key=repr)


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table_name in LANDED_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                conn.execute(
                    f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, order and types match, and that rows match in any order, including duplicates."""
    actual_table = actual.toArrow()
    assert _get_column_types(actual_table) == _get_column_types(expected)
    actual_rows = _to_row_multiset(actual_table)
    expected_rows = _to_row_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}; missing: {list(expected_rows - actual_rows)[:3]}"


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Force small tables through the large-input code paths: no broadcasts, and salted joins."""
    with patch.multiple(joins, BROADCAST_ROWS=0, LARGE_INPUT_BYTES=0):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            yield
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _to_row_multiset(table: pa.Table) -> Counter:
    def normalize_value(value: object) -> object:
        if isinstance(value, datetime):
            return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
        return float(f"{value:.9f}") if isinstance(value, float) else value

    return Counter(
        tuple(map(normalize_value, row.values())) for row in table.to_pylist()
    )
