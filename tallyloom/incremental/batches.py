"""Helpers for incremental jobs: batching by load time and filtering feeds to the affected rows."""

from pyspark.sql import DataFrame

from tallyloom.operators.joins import get_distinct_keys, lookup
from tallyloom.operators.key_set import KeySet
from tallyloom.sources.raw import RawTables
from tallyloom.sources.schemas import FEEDS
from tallyloom.sources.store import Transaction

DEFAULT_BATCHES = 3


def split_by_load_time(raw: RawTables, feed: str, num_batches: int) -> list[DataFrame]:
    """Split all rows of a feed into ``num_batches`` consecutive batches by load time."""
    return [
        raw.loaded_between(*period).as_loaded(feed)
        for period in raw.load_periods([feed], num_batches)
    ]


def filter_to_orders(raw: RawTables, order_keys: KeySet) -> RawTables:
    """Filter the feeds to exactly the rows for the given orders. Feeds unrelated to orders are unchanged."""

    def read_feed(feed: str) -> DataFrame:
        df = raw.as_loaded(feed)
        if feed == "shipment_line_items":
            return KeySet.of("shipment_id", read_feed("shipments")).rows_of(df)
        return order_keys.rows_of(df) if "order_id" in FEEDS[feed].columns else df

    return RawTables(raw.spark, read_feed)


def prefilter_for_order_totals(raw: RawTables, order_keys: KeySet) -> RawTables:
    """Filter orders to exactly the given keys, and related feeds to a superset of the matching rows.

    Totals joined to the orders match ``filter_to_orders``, but lines and shipments are filtered without a shuffle.
    """

    def read_feed(feed: str) -> DataFrame:
        df = raw.as_loaded(feed)
        if feed == "orders":
            return order_keys.rows_of(df)
        if feed == "shipment_line_items":
            return KeySet.of("shipment_id", read_feed("shipments")).candidates_of(df)
        return order_keys.candidates_of(df) if "order_id" in FEEDS[feed].columns else df

    return RawTables(raw.spark, read_feed)


def filter_new_rows(
    batch_df: DataFrame, run: Transaction, table: str, key: str
) -> DataFrame:
    """Return the distinct rows of a batch whose key is not already in the stored table.

    The table is first filtered to the batch's keys to avoid shuffling it for a small batch.
    """
    if not run.has(table):
        return batch_df.distinct()
    existing_keys = KeySet(get_distinct_keys(key, batch_df)).rows_of(
        run.read(table).select(key)
    )
    return lookup(batch_df.distinct(), existing_keys.distinct(), key, "left_anti")
