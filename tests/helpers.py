"""Test helpers for writing small source datasets and comparing results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.operators.key_set import BROADCAST_BYTES_SETTING
from tallyloom.operators.ordered import GROUP_ROWS_SETTING
from tallyloom.sources.folders import Location
from tallyloom.sources.schemas import FEEDS

DEFAULT_LOADED_AT = datetime(2025, 6, 1)
# Low thresholds force small inputs to use the query plans meant for skewed keys and very large key sets.
LARGE_DATA_SETTINGS = {
    GROUP_ROWS_SETTING: "6",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def parse_ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def write_feeds(folder: Path, **feeds: list[dict]) -> str:
    """Write a Parquet table for every feed.

    Omitted feeds are empty. Omitted columns are null, except ``loaded_at``, which defaults to ``DEFAULT_LOADED_AT``.
    """
    folder.mkdir(parents=True, exist_ok=True)
    assert set(feeds) <= set(FEEDS)
    for name, feed in FEEDS.items():
        rows = feeds.get(name, [])
        assert all(set(row) <= set(feed.schema.names) for row in rows)
        table = pa.Table.from_pylist(
            [{"loaded_at": DEFAULT_LOADED_AT, **row} for row in rows],
            to_arrow_schema(feed.schema),
        )
        pq.write_table(table, folder / f"{feed.table}.parquet")
    return str(folder)


def table(columns: str, *rows: tuple) -> list[dict]:
    """Convert row tuples to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def create_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    values = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(values, schema)


def read_feed(folder: str, feed: str) -> list[dict]:
    """Read a feed's rows, deduplicated by key."""
    rows = pq.read_table(f"{folder}/{FEEDS[feed].table}.parquet").to_pylist()
    return list({row[FEEDS[feed].key]: row for row in rows}.values())


def run_sql(folder: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for feed in FEEDS.values():
            conn.read_parquet(f"{folder}/{feed.table}.parquet").create_view(feed.table)
        return conn.sql(query).to_arrow_table()


def rows_of(df: DataFrame, columns: str | None = None) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the space-separated ``columns``."""
    return ordered(
        map(tuple, df.select(columns.split() if columns else df.columns).collect())
    )


def ordered(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(actual: DataFrame, folder: str, query: str) -> int:
    """Assert that column names, types and rows match the DuckDB query result, and return the row count.

    Floats are compared with a small relative tolerance.
    """
    expected = run_sql(folder, query)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert dict(actual.dtypes) == {
        field.name: field.dataType.simpleString() for field in expected_schema
    }
    columns = sorted(
        actual.columns, key=lambda name: dict(actual.dtypes)[name] == "double"
    )
    actual_rows, expected_rows = (
        ordered(zip(*(result[name].to_pylist() for name in columns)))
        for result in (actual.toArrow(), expected)
    )
    for got, wanted in zip(actual_rows, expected_rows):
        assert got == wanted or all(map(_approx_equal, got, wanted)), (
            columns,
            got,
            wanted,
        )
    assert len(actual_rows) == len(expected_rows)
    return len(actual_rows)


@contextmanager
def changed_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def crash_on_commit(number: int = 1, just_after: bool = False) -> Iterator[None]:
    """Inject a failure at the ``number``-th commit and assert that the block raises it.

    The failure occurs once that run's data is written: before the commit, or after it if ``just_after`` is set.
    """
    original_commit = Location.create
    commit_counter = count(1)

    def failing_commit(location: Location, content: bytes) -> None:
        should_fail = next(commit_counter) == number
        if just_after or not should_fail:
            original_commit(location, content)
        if should_fail:
            raise OSError("power cut")

    with patch.object(Location, "create", failing_commit), pytest.raises(
        Exception, match="power cut"
    ):
        yield


def _approx_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted
