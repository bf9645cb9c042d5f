"""Streaming jobs for hourly shipment counts and late shipment alerts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.flags import is_not_cancelled, is_real_order
from tallyloom.functions.money import total
from tallyloom.functions.times import (
    SECONDS_PER_HOUR,
    truncate_to_hour,
    moment,
    seconds_between,
)
from tallyloom.incremental.batches import DEFAULT_BATCHES, filter_new_rows
from tallyloom.plans.shipments import SHIP_WITHIN_DAYS
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.store import TableStore, Transaction
from tallyloom.streaming.memory import adjust_totals
from tallyloom.streaming.runner import StreamJob

LATE_AFTER_HOURS = 48
COUNTED_TABLE = "counted_shipments"
LATE_OR_UNDATED_TABLE = "late_or_undated_shipments"
HOURLY_TABLE = "hourly_shipments"
SHIPPING_PROGRESS_TABLE = "shipping_progress"
WATCHLIST_TABLE = "orders_without_timely_shipment"
ALERTS_TABLE = "late_shipment_alerts"


def _count_shipments(run: Transaction, batch: DataFrame) -> None:
    """Add new shipments to the hourly counts. Lateness depends on each row's load delay, not on stream progress."""
    new_shipments = run.append(
        COUNTED_TABLE,
        filter_new_rows(batch.drop("stream"), run, COUNTED_TABLE, "shipment_id"),
    )
    is_late = (
        seconds_between("shipped_at", "loaded_at") > LATE_AFTER_HOURS * SECONDS_PER_HOUR
    )
    run.append(
        LATE_OR_UNDATED_TABLE,
        new_shipments.filter(is_late | F.col("shipped_at").isNull()),
    )
    counts = new_shipments.filter(F.col("shipped_at").isNotNull()).select(
        truncate_to_hour("shipped_at").alias("hour_start"),
        (~is_late).cast("long").alias("on_time"),
        is_late.cast("long").alias("late"),
    )
    if run.has(HOURLY_TABLE):
        counts = counts.unionByName(run.read(HOURLY_TABLE))
    run.replace(
        HOURLY_TABLE,
        counts.groupBy("hour_start").agg(
            *(total(name).alias(name) for name in ("on_time", "late"))
        ),
    )


def _update_alerts(run: Transaction, batch: DataFrame) -> None:
    """Re-evaluate the batch's orders and alert on watchlist orders that are overdue as of the latest load time.

    Only known, non-test, non-cancelled orders have a due time. Min and max are unaffected by duplicate rows.
    """
    previous_load_time = datetime.fromisoformat(
        run.progress.get("clock", datetime.min.isoformat())
    )
    latest_load_time = max(
        previous_load_time,
        batch.agg(F.max("loaded_at")).first()[0] or previous_load_time,
    )
    run.progress["clock"] = latest_load_time.isoformat()

    deadline = F.col("ordered_at") + F.make_dt_interval(days=F.lit(SHIP_WITHIN_DAYS))
    updates = batch.withColumn(
        "due_at", F.when(is_real_order() & is_not_cancelled("order_status"), deadline)
    )
    agg_funcs = {"merchant_id": F.max, "due_at": F.max, "shipped_at": F.min}
    orders = adjust_totals(
        run, SHIPPING_PROGRESS_TABLE, "order_id", [updates], agg_funcs
    )

    due_at = F.col("due_at")
    shipped_at = F.col("shipped_at")
    is_at_risk = due_at.isNotNull() & (shipped_at.isNull() | (shipped_at > due_at))
    previously_at_risk = orders.before.filter(is_at_risk)
    at_risk = orders.after.filter(is_at_risk)
    run.upsert(WATCHLIST_TABLE, at_risk, "order_id", replacing=previously_at_risk)
    was_due = due_at < moment(previous_load_time)
    overdue = at_risk.filter(was_due).unionByName(
        run.read(WATCHLIST_TABLE).filter(~was_due & (due_at < moment(latest_load_time)))
    )
    alerts = overdue.withColumn(
        "alert", F.when(shipped_at.isNull(), "unshipped").otherwise("shipped_late")
    )
    run.upsert(
        ALERTS_TABLE, alerts, "order_id", replacing=previously_at_risk.filter(was_due)
    )


HOURLY_SHIPMENTS_JOB = StreamJob(("shipments",), _count_shipments)
LATE_SHIPMENT_ALERTS_JOB = StreamJob(("orders", "shipments"), _update_alerts)


def hourly_shipments_stream(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream shipments into hourly counts, split into on-time (loaded within 48 hours) and late arrivals."""
    return HOURLY_SHIPMENTS_JOB.replay(
        RawTables.of(spark, source), TableStore(spark, target), batches
    ).read(HOURLY_TABLE)


def late_shipment_alerts_stream(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream orders and shipments, and return an alert for each order that did not ship within 14 days.

    An alert is either ``unshipped`` or ``shipped_late``. It is retracted if an on-time shipment is loaded later.
    """
    store = LATE_SHIPMENT_ALERTS_JOB.replay(
        RawTables.of(spark, source), TableStore(spark, target), batches
    )
    return store.read(ALERTS_TABLE)
