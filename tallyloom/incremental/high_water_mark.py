"""Legacy incremental refresh of the order fact table, and an audit of the rows it misses.

The high-water mark is the last write time, but it is compared with ``ordered_at``. As a result, late-arriving
orders are never loaded, and existing orders are not updated with later line items or shipments.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.money import total
from tallyloom.functions.times import moment
from tallyloom.incremental.schedule import LEGACY_RUNS, with_load_cutoffs
from tallyloom.operators.joins import large, union_all
from tallyloom.operators.key_set import KeySet
from tallyloom.plans.audit_columns import AUDIT_COLUMNS, add_audit_columns
from tallyloom.plans.legacy_order_fact import legacy_fact_rows
from tallyloom.plans.order_fact import ORDER_FACT
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.schemas import ORDER_FEEDS
from tallyloom.sources.store import Snapshot, TableStore, Transaction

DEFAULT_HIGH_WATER_MARK = datetime(1900, 1, 1)


def get_high_water_mark(
    snapshot: Snapshot, table: str = ORDER_FACT, column: str = "updated_at_dwh"
) -> datetime | None:
    """Return the maximum timestamp in a stored table's column, or None if the table does not exist."""
    if not snapshot.has(table):
        return None
    return snapshot.read(table).agg(F.max(column)).first()[0] or DEFAULT_HIGH_WATER_MARK


def write_legacy_fact(
    run: Transaction, raw: RawTables, run_at: datetime, high_water_mark: datetime | None
) -> DataFrame:
    """Upsert orders placed at or after the high-water mark, or rebuild if it is None. Return the rows written."""
    if high_water_mark is None:
        return run.replace(ORDER_FACT, add_audit_columns(legacy_fact_rows(raw), run_at))
    orders = raw.as_loaded("orders").filter(
        F.col("ordered_at") >= moment(high_water_mark)
    )
    shipments = KeySet.of("order_id", orders).rows_of(raw.as_loaded("shipments"))
    shipment_lines = KeySet.of("shipment_id", shipments).rows_of(
        raw.as_loaded("shipment_line_items")
    )
    # Shipments are priced from the line items they reference, even if those belong to older orders.
    lines = KeySet.of("line_item_id", shipment_lines).rows_of(
        raw.as_loaded("line_items")
    )
    recent_feeds = raw.replacing(
        orders=orders,
        shipments=shipments,
        shipment_line_items=shipment_lines,
        line_items=lines,
    )
    return run.upsert(
        ORDER_FACT,
        add_audit_columns(legacy_fact_rows(recent_feeds), run_at),
        "order_id",
    )


def order_fact_incremental_as_is(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_times: Sequence[datetime] = LEGACY_RUNS,
) -> DataFrame:
    """Run the legacy high-water mark refresh of the order fact table at each run time. Late rows are missed."""
    raw = RawTables.of(spark, source).require([*ORDER_FEEDS, "merchants"])
    store = TableStore(spark, target)
    for run_at, load_cutoff in with_load_cutoffs(run_times):
        with store.transaction() as run:
            write_legacy_fact(
                run, raw.loaded_before(load_cutoff), run_at, get_high_water_mark(run)
            )
    return store.read(ORDER_FACT).select(
        "order_id",
        "merchant_name",
        "ordered_at",
        "shipped_at",
        "shipment_count",
        "revenue",
        *AUDIT_COLUMNS
    )


def incremental_mark_misses(
    spark: SparkSession, source: Source, mark: datetime = LEGACY_RUNS[0]
) -> DataFrame:
    """Return the orders left ``missing`` or ``stale`` by a legacy refresh from ``mark``, with their new row counts."""
    raw = RawTables.of(spark, source)
    is_new = F.col("loaded_at") >= moment(mark)
    grouped_shipment_lines = raw.unique(
        "shipment_line_items", is_new, by=["shipment_id"]
    ).groupBy("shipment_id")
    shipment_updates = (
        raw.unique("shipments")
        .join(
            large(grouped_shipment_lines.agg(F.count("*").alias("new_shipment_lines"))),
            "shipment_id",
            "left",
        )
        .filter(is_new | F.col("new_shipment_lines").isNotNull())
        .select(
            "order_id", is_new.cast("long").alias("new_shipments"), "new_shipment_lines"
        )
    )
    new_lines = raw.unique("line_items", is_new, by=["order_id"]).select(
        "order_id", F.lit(1).alias("new_lines")
    )
    count_cols = ["new_lines", "new_shipments", "new_shipment_lines"]
    new_row_counts = (
        union_all([new_lines, shipment_updates])
        .groupBy("order_id")
        .agg(*(total(name).alias(name) for name in count_cols))
    )
    skipped_orders = raw.unique(
        "orders", F.col("ordered_at").isNull() | (F.col("ordered_at") < moment(mark))
    )
    return (
        skipped_orders.join(large(new_row_counts), "order_id", "left")
        .filter(is_new | F.col("new_lines").isNotNull())
        .select(
            "order_id",
            F.when(is_new, "missing").otherwise("stale").alias("problem"),
            *count_cols
        )
        .fillna(0, count_cols)
    )
