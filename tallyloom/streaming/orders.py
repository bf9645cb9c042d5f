"""Streaming tables at order grain. Each matches its batch equivalent regardless of batching or arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.money import cents_to_dollars, line_cents, total
from tallyloom.incremental.batches import DEFAULT_BATCHES
from tallyloom.incremental.daily_totals import DAILY_TOTALS, apply_daily_deltas
from tallyloom.incremental.order_fact import MEASURES
from tallyloom.plans.lookups import with_merchant
from tallyloom.plans.order_fact import ORDER_FACT
from tallyloom.reporting.daily import format_daily_report
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.schemas import ORDER_FEEDS, ORDER_VALUE_TYPES
from tallyloom.sources.store import TableStore, Transaction
from tallyloom.streaming.memory import adjust_totals, deduplicate_batch
from tallyloom.streaming.runner import StreamJob

ORDER_STATE = "order_state"
ORDER_TOTALS = "order_totals"
PARCEL_TOTALS = "parcel_totals"
CHANGE_TOTALS = "change_totals"
ORDER_SUMS = (
    "line_count",
    "total_quantity",
    "revenue_cents",
    "shipment_count",
    "quantity_shipped",
)


def build_order_fact_job(catalogue: Source) -> StreamJob:
    """Build the job that upserts the documented order fact. Merchants are read from ``catalogue`` on each batch."""

    def upsert_order_fact(run: Transaction, batch: DataFrame) -> None:
        new_rows = deduplicate_batch(run, batch, ORDER_FEEDS)
        shipments = new_rows.as_loaded("shipments").withColumn(
            "shipment_count", F.lit(1)
        )
        deltas = [
            *_build_order_and_line_deltas(new_rows),
            shipments,
            *_build_shipped_unit_deltas(run, new_rows),
        ]
        agg_funcs = dict.fromkeys([*ORDER_VALUE_TYPES, "known"], F.max) | dict.fromkeys(
            ORDER_SUMS, total
        )
        orders = adjust_totals(
            run, ORDER_TOTALS, "order_id", deltas, agg_funcs | {"shipped_at": F.min}
        ).after
        fact_rows = (
            orders.filter("known")
            .drop("known")
            .withColumn("revenue", cents_to_dollars("revenue_cents"))
        )
        run.upsert(
            ORDER_FACT,
            with_merchant(
                fact_rows, RawTables.of(run.spark, catalogue), "merchant_name"
            ),
            "order_id",
        )

    return StreamJob(ORDER_FEEDS, upsert_order_fact)


def _build_order_and_line_deltas(new_rows: RawTables) -> list[DataFrame]:
    """Build deltas for the order totals. Line items accumulate even before their order arrives and sets ``known``."""
    line_measures = {
        "line_count": F.lit(1),
        "total_quantity": F.col("quantity"),
        "revenue_cents": line_cents(),
    }
    return [
        new_rows.as_loaded("orders").withColumn("known", F.lit(True)),
        new_rows.as_loaded("line_items").withColumns(line_measures),
    ]


def _build_shipped_unit_deltas(
    run: Transaction, new_rows: RawTables
) -> list[DataFrame]:
    """Build signed shipped-unit deltas for orders. Units are buffered per shipment until its order ID arrives."""
    deltas = [
        new_rows.as_loaded("shipments"),
        new_rows.as_loaded("shipment_line_items"),
    ]
    shipments = adjust_totals(
        run,
        PARCEL_TOTALS,
        "shipment_id",
        deltas,
        {"order_id": F.max, "quantity_shipped": total},
    )
    return [
        shipments.after,
        shipments.before.withColumn("quantity_shipped", -F.col("quantity_shipped")),
    ]


def _update_daily_revenue(run: Transaction, batch: DataFrame) -> None:
    """Merge the batch into the order totals and apply the resulting deltas to the daily totals."""
    deltas = _build_order_and_line_deltas(
        deduplicate_batch(run, batch, ("orders", "line_items"))
    )
    agg_funcs = dict.fromkeys(["is_test", "ordered_at", "known"], F.max) | {
        "revenue_cents": total
    }
    orders = adjust_totals(run, ORDER_TOTALS, "order_id", deltas, agg_funcs)
    apply_daily_deltas(run, orders.before.filter("known"), orders.after.filter("known"))


def _update_order_state(run: Transaction, batch: DataFrame) -> None:
    """Apply order changes, retaining the latest per order so that a stale change cannot restore a deleted order."""
    changes = deduplicate_batch(
        run, batch.filter(F.col("entity") == "order"), ["order_changes"]
    ).as_loaded("order_changes")
    latest = F.struct("change_id", "op", "order_row").alias("latest")
    deltas = changes.select(
        F.col("row_id").alias("order_id"), F.lit(1).alias("change_count"), latest
    )
    orders = adjust_totals(
        run,
        CHANGE_TOTALS,
        "order_id",
        [deltas],
        {"change_count": total, "latest": F.max},
    ).after
    is_deleted = F.col("latest.op") == "delete"
    last_change_id = F.col("latest.change_id").alias("last_change_id")
    current_orders = orders.filter(~is_deleted).select(
        "order_id", "latest.order_row.*", "change_count", last_change_id
    )
    run.upsert(
        ORDER_STATE, current_orders, "order_id", replacing=orders.filter(is_deleted)
    )


DAILY_REVENUE_JOB = StreamJob(("orders", "line_items"), _update_daily_revenue)
ORDER_STATE_JOB = StreamJob(("order_changes",), _update_order_state)


def order_fact_stream(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream orders, lines, shipments and shipment lines into the documented order fact."""
    raw = RawTables.of(spark, source)
    store = build_order_fact_job(raw).replay(raw, TableStore(spark, target), batches)
    return store.read(ORDER_FACT).select(
        "order_id", "merchant_id", "merchant_name", "ordered_at", *MEASURES
    )


def daily_revenue_stream(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream orders and line items into the daily revenue table, regardless of arrival order."""
    store = DAILY_REVENUE_JOB.replay(
        RawTables.of(spark, source), TableStore(spark, target), batches
    )
    return format_daily_report(store.read(DAILY_TOTALS))


def order_state_stream(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain the current state of each order by applying the change stream to a snapshot of the raw orders."""
    raw = RawTables.of(spark, source)
    store = TableStore(spark, target)
    if not store.has(ORDER_STATE):
        change_defaults = {
            "change_count": F.lit(0).cast("long"),
            "last_change_id": F.lit(None).cast("long"),
        }
        store.publish(
            ORDER_STATE,
            raw.unique("orders").drop("loaded_at").withColumns(change_defaults),
        )
    return ORDER_STATE_JOB.replay(raw, store, batches).read(ORDER_STATE)
