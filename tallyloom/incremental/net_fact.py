"""Incremental refresh of line refunds and net revenue as refunds, duplicate refunds, lines and corrections arrive."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.incremental.batches import filter_to_orders
from tallyloom.incremental.corrections import (
    get_changed_ids,
    apply_corrections,
    extract_change_rows,
    get_latest_changes,
)
from tallyloom.incremental.positions import read_incremental
from tallyloom.incremental.schedule import ROUTINE_RUNS, with_load_cutoffs
from tallyloom.operators.key_set import KeySet
from tallyloom.refunds.allocation import (
    ALLOCATION_TABLE,
    NET_FACT,
    allocate_refunds,
    compute_net_line_revenue,
)
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.schemas import REFUND_FEEDS
from tallyloom.sources.scratch import materialize
from tallyloom.sources.store import TableStore, Transaction

INPUT_FEEDS = ("line_items", "order_changes", *REFUND_FEEDS)


def refresh_net_fact(
    store: TableStore, raw: RawTables, loaded_before: datetime | None = None
) -> None:
    """Atomically refresh the allocations and the net line fact with the rows loaded before ``loaded_before``."""
    with store.transaction() as txn:
        batch = read_incremental(txn, raw, INPUT_FEEDS, loaded_before)
        if txn.has(NET_FACT) and not batch.has_news:
            return
        line_changes = batch.seen.as_loaded("order_changes").filter(
            F.col("entity") == "line"
        )
        current = apply_corrections(
            batch.seen, materialize(get_latest_changes(line_changes))
        )
        if not txn.has(NET_FACT):
            allocations = txn.replace(ALLOCATION_TABLE, allocate_refunds(current))
            txn.replace(
                NET_FACT,
                compute_net_line_revenue(current.unique("line_items"), allocations),
            )
        else:
            _reallocate_refunds(txn, current, batch.new)


def order_line_net_fact_incremental(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_times: Sequence[datetime] = ROUTINE_RUNS,
) -> DataFrame:
    """Refresh the net line fact at each run time. The result matches ``order_line_net_fact`` on corrected lines."""
    raw = RawTables.of(spark, source).require(INPUT_FEEDS)
    store = TableStore(spark, target)
    for _, cutoff in with_load_cutoffs(run_times):
        refresh_net_fact(store, raw, cutoff)
    return store.read(NET_FACT)


def _reallocate_refunds(txn: Transaction, current: RawTables, new: RawTables) -> None:
    """Reallocate refunds for the affected orders, then recompute lines that changed or lost or gained an allocation.

    A storefront refund may reference a line of another order, so affected lines are derived from the old and
    new allocations rather than from the affected orders.
    """
    changes = new.as_loaded("order_changes")
    new_lines = new.as_loaded("line_items")
    changed_lines = KeySet.of("line_item_id", get_changed_ids(changes, "line"))
    affected_orders = KeySet.of(
        "order_id",
        *(new.as_loaded(feed) for feed in REFUND_FEEDS),
        new_lines,
        extract_change_rows(changes, "line"),
        changed_lines.rows_of(txn.read(NET_FACT)),
    )
    old_allocations = affected_orders.rows_of(txn.read(ALLOCATION_TABLE))
    new_allocations = txn.upsert(
        ALLOCATION_TABLE,
        allocate_refunds(filter_to_orders(current, affected_orders)),
        "order_id",
        replacing=affected_orders.ids,
    )

    affected_lines = KeySet.of(
        "line_item_id", new_lines, changed_lines.ids, old_allocations, new_allocations
    )
    current_lines = affected_lines.rows_of(
        current.as_loaded("line_items")
    ).dropDuplicates(["line_item_id"])
    net_lines = compute_net_line_revenue(
        current_lines, affected_lines.rows_of(txn.read(ALLOCATION_TABLE))
    )
    txn.upsert(NET_FACT, net_lines, "line_item_id", replacing=affected_lines.ids)
