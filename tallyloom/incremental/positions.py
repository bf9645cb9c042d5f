"""Per-feed watermarks for incremental reads.

Feeds become visible independently, so each has its own watermark (stored under ``positions``): the latest load time the
job has read from it. More rows may arrive with that same timestamp, so it is re-read, excluding keys already processed.
The loader only has to make rows visible in load-time order within each feed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.times import moment
from tallyloom.operators.joins import lookup, union_all
from tallyloom.sources.raw import RawTables
from tallyloom.sources.schemas import FEEDS
from tallyloom.sources.store import Transaction

BOUNDARY_KEYS_TABLE = "keys_at_position"
ROW_KEY_COLUMNS = ["_feed", "_row_key"]


@dataclass(frozen=True)
class IncrementalRead:
    """The rows read for the first time in this run (``new``) and all rows read so far, including those (``seen``)."""

    new: RawTables
    seen: RawTables
    has_news: bool


def read_incremental(
    txn: Transaction,
    raw: RawTables,
    feeds: Sequence[str],
    cutoff: datetime | None = None,
) -> IncrementalRead:
    """Read the unprocessed rows loaded before ``cutoff`` (default: all available) and advance the watermarks.

    Watermarks never move backwards. If there are no new rows, the transaction is left unchanged.
    """
    watermarks = _load_positions(txn, feeds)
    loaded_at = F.col("loaded_at")

    def exclude_processed(df: DataFrame) -> DataFrame:
        if not txn.has(BOUNDARY_KEYS_TABLE):
            return df
        return lookup(df, txn.read(BOUNDARY_KEYS_TABLE), ROW_KEY_COLUMNS, "left_anti")

    candidates = {
        feed: _with_row_keys(raw.loaded_between(watermarks.get(feed), cutoff), feed)
        for feed in feeds
    }
    unprocessed = exclude_processed(
        union_all(df.select(*ROW_KEY_COLUMNS, loaded_at) for df in candidates.values())
    )
    load_ranges = (
        unprocessed.groupBy("_feed")
        .agg(F.min(loaded_at), F.max(loaded_at))
        .dropna()
        .collect()
    )
    start_times = {feed: start for feed, start, _ in load_ranges}
    new_watermarks = watermarks | {feed: end for feed, _, end in load_ranges}

    def get_new_rows(feed: str) -> DataFrame:
        df = candidates[feed].filter(loaded_at >= moment(start_times.get(feed)))
        return (
            exclude_processed(df)
            if start_times.get(feed) == watermarks.get(feed)
            else df
        ).drop(*ROW_KEY_COLUMNS)

    new = {feed: get_new_rows(feed) for feed in feeds}
    seen = {
        feed: raw.as_loaded(feed).filter(loaded_at <= moment(new_watermarks.get(feed)))
        for feed in feeds
    }
    if load_ranges:
        txn.progress["positions"] = {
            feed: timestamp.isoformat() for feed, timestamp in new_watermarks.items()
        }
        boundary_dfs = (
            _with_row_keys(raw, feed).filter(loaded_at == moment(timestamp))
            for feed, timestamp in new_watermarks.items()
        )
        txn.replace(
            BOUNDARY_KEYS_TABLE,
            union_all(df.select(ROW_KEY_COLUMNS) for df in boundary_dfs).distinct(),
        )
    return IncrementalRead(
        raw.replacing(**new), raw.replacing(**seen), bool(load_ranges)
    )


def _load_positions(txn: Transaction, feeds: Sequence[str]) -> dict[str, datetime]:
    """Load each feed's watermark, falling back to ``read_until``, the shared exclusive cutoff stored by version 0.1."""
    stored = txn.progress.get("positions") or dict.fromkeys(
        feeds, txn.progress.get("read_until")
    )
    return {
        feed: datetime.fromisoformat(timestamp)
        for feed, timestamp in stored.items()
        if timestamp
    }


def _with_row_keys(raw: RawTables, feed: str) -> DataFrame:
    return raw.as_loaded(feed).withColumns(
        {"_feed": F.lit(feed), "_row_key": F.col(FEEDS[feed].key).cast("string")}
    )
