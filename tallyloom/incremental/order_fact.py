"""Incremental refresh of the documented order fact, recomputing only the orders affected by newly loaded rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyloom.incremental.batches import prefilter_for_order_totals
from tallyloom.incremental.positions import read_incremental
from tallyloom.incremental.schedule import ROUTINE_RUNS, with_load_cutoffs
from tallyloom.operators.key_set import KeySet
from tallyloom.plans.audit_columns import (
    AUDIT_COLUMNS,
    update_audit_columns,
    add_audit_columns,
)
from tallyloom.plans.order_fact import ORDER_FACT, build_order_measures
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.schemas import ORDER_FEEDS
from tallyloom.sources.store import TableStore

MEASURES = ("shipped_at", "shipment_count", "line_count", "quantity_shipped", "revenue")


def get_affected_orders(new: RawTables, seen: RawTables) -> KeySet:
    """Return the keys of the orders affected by the new rows.

    A shipment line whose shipment has not arrived affects no order yet; the order is picked up with the shipment.
    """
    shipment_keys = KeySet.of("shipment_id", new.as_loaded("shipment_line_items"))
    return KeySet.of(
        "order_id",
        *(new.as_loaded(feed) for feed in ("orders", "line_items", "shipments")),
        shipment_keys.rows_of(
            seen.as_loaded("shipments").select("shipment_id", "order_id")
        ),
    )


def refresh_order_fact(
    store: TableStore,
    raw: RawTables,
    run_at: datetime,
    loaded_before: datetime | None = None,
) -> None:
    """Refresh the stored fact with the rows loaded before ``loaded_before`` (default: all available rows).

    Watermarks track load time rather than order time, so late-arriving rows are not missed. They are committed
    atomically with the fact, so a failed run changes nothing and a repeated run is a no-op.
    """
    with store.transaction() as txn:
        batch = read_incremental(txn, raw, ORDER_FEEDS, loaded_before)
        if not txn.has(ORDER_FACT):
            txn.replace(
                ORDER_FACT, add_audit_columns(build_order_measures(batch.seen), run_at)
            )
        elif batch.has_news:
            affected_orders = get_affected_orders(batch.new, batch.seen)
            existing = affected_orders.candidates_of(txn.read(ORDER_FACT))
            recomputed = build_order_measures(
                prefilter_for_order_totals(batch.seen, affected_orders)
            )
            txn.upsert(
                ORDER_FACT,
                update_audit_columns(recomputed, existing, "order_id", run_at),
                "order_id",
            )


def order_fact_incremental(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_times: Sequence[datetime] = ROUTINE_RUNS,
) -> DataFrame:
    """Recompute only the orders affected by new rows at each run time. The result matches a full rebuild."""
    raw = RawTables.of(spark, source).require(ORDER_FEEDS)
    store = TableStore(spark, target)
    for run_at, cutoff in with_load_cutoffs(run_times):
        refresh_order_fact(store, raw, run_at, cutoff)
    return store.read(ORDER_FACT).select(
        "order_id", "merchant_id", "ordered_at", *MEASURES, *AUDIT_COLUMNS
    )
