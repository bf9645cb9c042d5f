"""Merge corrections into order-level tables. Results match a full rebuild however the change log is batched."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.money import cents_to_dollars
from tallyloom.incremental.batches import (
    DEFAULT_BATCHES,
    prefilter_for_order_totals,
    split_by_load_time,
    filter_to_orders,
)
from tallyloom.incremental.corrections import (
    APPLIED_CHANGES_TABLE,
    record_newer_changes,
    get_changed_ids,
    apply_corrections,
    extract_change_rows,
    get_latest_changes,
)
from tallyloom.incremental.daily_totals import DAILY_TOTALS, revalue_orders
from tallyloom.operators.key_set import KeySet
from tallyloom.plans.lookups import with_merchant
from tallyloom.plans.order_values import get_orders_with_totals
from tallyloom.reporting.daily import format_daily_report
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.schemas import ORDER_VALUE_TYPES
from tallyloom.sources.scratch import materialize
from tallyloom.sources.store import TableStore, Transaction

CORRECTED_FACT_TABLE = "corrected_order_fact"

# Writes a table from the current feeds for the affected orders, or for all orders if the key set is None.
OrderWriter = Callable[[Transaction, RawTables, KeySet | None], None]


def merge_corrections(
    store: TableStore, raw: RawTables, changes: DataFrame, writer: OrderWriter
) -> None:
    """Record a change log batch and call ``writer`` to recompute only the affected orders."""
    with store.transaction() as run:
        previous_feeds = (
            apply_corrections(raw, run.read(APPLIED_CHANGES_TABLE))
            if run.has(APPLIED_CHANGES_TABLE)
            else raw
        )
        affected_orders = _get_affected_orders(
            previous_feeds, record_newer_changes(run, changes)
        )
        writer(
            run,
            apply_corrections(raw, run.read(APPLIED_CHANGES_TABLE)),
            affected_orders,
        )


def write_corrected_fact(
    run: Transaction, current: RawTables, touched: KeySet | None
) -> None:
    """Insert, update and delete the affected orders in the fact table."""
    orders = get_orders_with_totals(
        filter_to_orders(current, touched) if touched else current
    )
    fact = with_merchant(orders, current, "merchant_name").select(
        "order_id",
        "merchant_id",
        "merchant_name",
        "order_status",
        "is_test",
        "ordered_at",
        "line_count",
        cents_to_dollars("revenue_cents").alias("revenue"),
    )
    run.upsert(
        CORRECTED_FACT_TABLE,
        fact,
        "order_id",
        replacing=touched.ids if touched else None,
    )


def order_fact_change_merge(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Initialize the order fact table, then merge the change log into it in batches."""
    return _apply_change_batches(
        RawTables.of(spark, source),
        target,
        batches,
        CORRECTED_FACT_TABLE,
        write_corrected_fact,
    )


def daily_revenue_change_merge(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Initialize daily revenue, then incrementally apply order date, price and test flag changes and deletes."""
    return format_daily_report(
        _apply_change_batches(
            RawTables.of(spark, source), target, batches, DAILY_TOTALS, revalue_orders
        )
    )


def diff_snapshots(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Return the orders ``inserted``, ``deleted`` or ``updated`` between two snapshots of orders with totals."""
    compare_cols = {
        **{name: name for name in ORDER_VALUE_TYPES},
        "revenue": "revenue_cents",
    }
    old_df = old_snapshot.select(
        "order_id", F.struct(*compare_cols.values()).alias("old")
    )
    new_df = new_snapshot.select(
        "order_id", F.struct(*compare_cols.values()).alias("new")
    )
    old_row, new_row = F.col("old"), F.col("new")
    change_type = (
        F.when(old_row.isNull(), "inserted")
        .when(new_row.isNull(), "deleted")
        .otherwise("updated")
    )
    changed_cols = [
        F.when(~old_row[column].eqNullSafe(new_row[column]), label)
        for label, column in compare_cols.items()
    ]
    return (
        old_df.join(new_df, "order_id", "full")
        .filter(~old_row.eqNullSafe(new_row))
        .select(
            "order_id",
            change_type.alias("change_type"),
            F.when(change_type == "updated", F.concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
            old_row["revenue_cents"].alias("old_cents"),
            new_row["revenue_cents"].alias("new_cents"),
        )
    )


def order_fact_snapshot_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return the orders inserted, deleted or updated by corrections, comparing only potentially affected orders."""
    raw = RawTables.of(spark, source)
    latest_changes = materialize(get_latest_changes(raw.as_loaded("order_changes")))
    affected_orders = _get_affected_orders(raw, latest_changes)
    old_snapshot, new_snapshot = (
        get_orders_with_totals(prefilter_for_order_totals(feeds, affected_orders))
        for feeds in (raw, apply_corrections(raw, latest_changes))
    )
    return diff_snapshots(old_snapshot, new_snapshot)


def _get_affected_orders(
    previous_feeds: RawTables, latest_changes: DataFrame
) -> KeySet:
    """Return the keys of corrected orders and of the old and new parent orders of corrected lines."""
    previous_lines = KeySet(get_changed_ids(latest_changes, "line")).rows_of(
        previous_feeds.as_loaded("line_items")
    )
    return KeySet.of(
        "order_id",
        get_changed_ids(latest_changes, "order"),
        previous_lines,
        extract_change_rows(latest_changes, "line"),
    )


def _apply_change_batches(
    raw: RawTables, target: str | None, batches: int, table: str, writer: OrderWriter
) -> DataFrame:
    store = TableStore(raw.spark, target)
    if not store.has(table):
        with store.transaction() as run:
            writer(run, raw, None)
    for changes in split_by_load_time(raw, "order_changes", batches):
        merge_corrections(store, raw, changes, writer)
    return store.read(table)
