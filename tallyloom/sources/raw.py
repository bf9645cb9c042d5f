"""Read raw feeds and validate them against their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce
from os import PathLike, fspath
from typing import Union

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.functions.times import EPOCH, moment
from tallyloom.session import run_concurrently
from tallyloom.sources.schemas import FEEDS
from tallyloom.sources.store import TableStore

Source = Union[str, PathLike, Mapping[str, DataFrame], "RawTables"]


class SourceError(Exception):
    """A required source or column is missing."""


class RawTables:
    """Provides access to raw feeds by name, opening each lazily on first use."""

    def __init__(
        self, spark: SparkSession, open_feed: Callable[[str], DataFrame | None]
    ):
        self.spark = spark
        self._open_feed = open_feed
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> RawTables:
        """Build from a folder of ``<table>.parquet`` datasets, a CSV load's target, or a mapping of DataFrames."""
        if isinstance(source, RawTables):
            return source
        if isinstance(source, Mapping):
            return cls(spark, source.get)
        store = TableStore(spark, fspath(source))
        return cls(spark, lambda feed: _read_table(store, FEEDS[feed].table))

    def as_loaded(self, feed: str) -> DataFrame:
        """Return the feed conformed to its declared schema, including duplicates from the loader."""
        if feed not in self._opened:
            self._opened[feed] = _conform_to_schema(feed, self._open_feed(feed))
        return self._opened[feed]

    def unique(
        self, feed: str, where: Column | None = None, by: Sequence[str] = ()
    ) -> DataFrame:
        """Deduplicate the feed by key. The ``where`` filter is applied at the scan, before the shuffle.

        The result is partitioned by the key, ready for a join on it. Callers that then group by other string
        columns should pass those as ``by``: the result is the same, but Spark uses hash instead of sort aggregation.
        """
        df = self.as_loaded(feed)
        return (df if where is None else df.filter(where)).dropDuplicates(
            [FEEDS[feed].key, *by]
        )

    def require(self, feeds: Iterable[str]) -> RawTables:
        """Validate that the feeds and their columns exist, raising one ``SourceError`` that lists all that are missing."""

        def get_validation_error(feed: str) -> str | None:
            try:
                self.as_loaded(feed)
            except SourceError as error:
                return str(error)
            return None

        errors = [
            message
            for message in run_concurrently(self.spark, get_validation_error, feeds)
            if message
        ]
        if errors:
            raise SourceError("; ".join(errors))
        return self

    def replacing(self, **overrides: DataFrame) -> RawTables:
        """Return a copy with the named feeds overridden by the given DataFrames."""
        return RawTables(
            self.spark,
            lambda feed: overrides[feed] if feed in overrides else self.as_loaded(feed),
        )

    def loaded_between(self, start: datetime | None, end: datetime | None) -> RawTables:
        """Filter to rows loaded from ``start`` (inclusive) to ``end`` (exclusive). Catalogue feeds are not filtered."""

        def open_feed(feed: str) -> DataFrame:
            df = self.as_loaded(feed)
            if FEEDS[feed].has_load_time and start:
                df = df.filter(F.col("loaded_at") >= moment(start))
            if FEEDS[feed].has_load_time and end:
                df = df.filter(F.col("loaded_at") < moment(end))
            return df

        return RawTables(self.spark, open_feed)

    def loaded_before(self, end: datetime | None) -> RawTables:
        """Return a point-in-time view of the rows loaded before ``end``."""
        return self.loaded_between(None, end)

    def load_periods(
        self, feeds: Iterable[str], num_periods: int
    ) -> list[tuple[datetime, datetime]]:
        """Split the feeds' full load time range into ``num_periods`` half-open intervals of equal length."""
        load_times = reduce(
            DataFrame.union,
            (self.as_loaded(feed).select("loaded_at") for feed in feeds),
        )
        min_loaded_at, max_loaded_at = load_times.agg(
            F.min("loaded_at"), F.max("loaded_at")
        ).first()
        start = min_loaded_at or EPOCH
        end = (max_loaded_at or EPOCH) + timedelta(microseconds=1)
        boundaries = [
            start + (end - start) * i // num_periods for i in range(num_periods + 1)
        ]
        return list(zip(boundaries, boundaries[1:]))


def build_source_sql(store: TableStore, feed: str) -> str:
    """Build a SQL query that reads a feed as stored in a source folder, for use in catalog views."""
    table = FEEDS[feed].table
    if store.has(table):
        return store.as_sql(table)
    return f"SELECT * FROM parquet.`{store.root.uri}/{table}.parquet`"


def _read_table(store: TableStore, table: str) -> DataFrame | None:
    if store.has(table):
        return store.read(table)
    try:
        return store.spark.read.parquet(f"{store.root.uri}/{table}.parquet")
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _conform_to_schema(feed: str, df: DataFrame | None) -> DataFrame:
    """Validate column names, then cast. Reading Parquet with an explicit schema would fill missing columns with nulls."""
    feed_spec = FEEDS[feed]
    if df is None:
        raise SourceError(f"source {feed_spec.table} is missing")
    if df.schema == feed_spec.schema:
        return df
    missing_columns = [
        name for name in feed_spec.schema.names if name not in df.columns
    ]
    if missing_columns:
        raise SourceError(
            f"source {feed_spec.table} lacks {', '.join(missing_columns)}"
        )
    scalar_fields = [
        field
        for field in feed_spec.schema
        if not isinstance(field.dataType, StructType)
    ]
    typed_df = df.withColumns(
        {field.name: F.col(field.name).cast(field.dataType) for field in scalar_fields}
    )
    return typed_df.to(feed_spec.schema)
