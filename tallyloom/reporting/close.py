"""The month-end close and supporting reports. Only non-test orders present in the orders table are included."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.flags import is_not_cancelled, is_real_order
from tallyloom.functions.money import floor_div, line_cents, zero_if_null, total
from tallyloom.functions.times import (
    SECONDS_PER_DAY,
    moment,
    truncate_to_month,
    whole_seconds_between,
)
from tallyloom.operators.joins import large, lookup, union_all
from tallyloom.plans.order_values import get_non_test_orders
from tallyloom.plans.shipments import (
    get_dated_shipment_lines,
    get_shipments_with_totals,
)
from tallyloom.refunds.fact import deduplicate_refunds
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.store import TableStore

CLOSE_TABLE = "month_end_close"
MOVEMENTS = ("booked_cents", "shipped_cents", "refunded_cents")
CLOSE_MEASURES = (*MOVEMENTS, "net_cents", "unshipped_cents")


def roll_forward(
    entries: DataFrame, account_keys: Sequence[str], prefixes: Sequence[str] = ("",)
) -> DataFrame:
    """Aggregate ledger entries by account and ``close_month``, adding net revenue and the running unshipped balance.

    Each of ``prefixes`` identifies a set of movement columns to roll forward. Entries with a null month are
    excluded. The window runs after aggregation, on one row per account and month.
    """
    movement_cols = [prefix + name for prefix in prefixes for name in MOVEMENTS]
    dated_entries = entries.filter(F.col("close_month").isNotNull())
    close = dated_entries.groupBy(*account_keys, "close_month").agg(
        *(total(name).alias(name) for name in movement_cols)
    )
    cumulative_window = Window.partitionBy(*account_keys).orderBy("close_month")
    for prefix in prefixes:
        booked, shipped, refunded = (F.col(prefix + name) for name in MOVEMENTS)
        close = close.withColumns(
            {
                f"{prefix}net_cents": booked - refunded,
                f"{prefix}unshipped_cents": F.sum(booked - shipped).over(
                    cumulative_window
                ),
            }
        )
    return close


def build_ledger_entries(raw: RawTables) -> DataFrame:
    """Build ledger entries for bookings, shipments and refunds, with ``merchant_id`` and ``close_month``.

    All three are pre-aggregated by order and month (null for line items), so only one join to orders is needed.
    Each joined row explodes into two entries: bookings in the order month, and shipments and refunds in their own.
    """
    lines = raw.unique("line_items", by=["order_id"]).select(
        "order_id", line_cents().alias("booked_cents")
    )
    shipments = get_shipments_with_totals(raw).select(
        "order_id",
        truncate_to_month("shipped_at").alias("close_month"),
        F.col("revenue_cents").alias("shipped_cents"),
    )
    refunds = deduplicate_refunds(raw).select(
        "order_id",
        truncate_to_month("refunded_at").alias("close_month"),
        F.col("amount_in_cents").alias("refunded_cents"),
    )
    by_month = union_all([lines, shipments, refunds]).groupBy("order_id", "close_month")
    movements = by_month.agg(*(F.sum(name).alias(name) for name in MOVEMENTS))
    is_booking = F.col("is_booking")
    return (
        get_non_test_orders(raw)
        .join(large(movements), "order_id", "left")
        .withColumn("is_booking", F.explode(F.lit([True, False])))
        .select(
            "merchant_id",
            F.when(is_booking, truncate_to_month("ordered_at"))
            .otherwise(F.col("close_month"))
            .alias("close_month"),
            *(
                F.when(is_booking == (name == "booked_cents"), F.col(name)).alias(name)
                for name in MOVEMENTS
            ),
        )
    )


def month_end_close(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Write each merchant's booked, shipped, refunded and net revenue per month, and return the table.

    Bookings, shipments and refunds are assigned to months by their own event timestamps. A run overwrites the
    partitions for ``months`` (all by default) and leaves the other partitions unchanged.
    """
    close = roll_forward(
        build_ledger_entries(RawTables.of(spark, source)), ["merchant_id"]
    )
    partition_col = F.col("close_month").cast("string")
    partitions = (
        None
        if months is None
        else [month.replace(day=1).isoformat() for month in months]
    )
    with TableStore(spark, target).transaction() as txn:
        txn.replace_partitions(
            CLOSE_TABLE,
            (
                close
                if partitions is None
                else close.filter(partition_col.isin(partitions))
            ),
            partition_col,
            partitions,
        )
        return txn.read(CLOSE_TABLE)


def revenue_cutoff_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Return shipment count, units and value by order month and ship month, excluding shipments with no lines."""
    raw = RawTables.of(spark, source)
    orders = get_non_test_orders(raw).select(
        "order_id", truncate_to_month("ordered_at").alias("order_month")
    )
    return (
        lookup(
            get_shipments_with_totals(raw, keep_empty=False),
            large(orders),
            "order_id",
            "inner",
        )
        .groupBy("order_month", truncate_to_month("shipped_at").alias("ship_month"))
        .agg(
            F.count("*").alias("shipments"),
            F.sum("total_quantity").alias("units"),
            F.sum("revenue_cents").alias("shipped_cents"),
        )
    )


def open_backlog_aging(
    spark: SparkSession, source: Source, as_of: datetime = datetime(2026, 5, 1)
) -> DataFrame:
    """Return each merchant's unshipped, non-cancelled backlog at ``as_of`` (exclusive), bucketed by age in full days.

    Shipments with a null ``shipped_at`` are treated as already shipped.
    """
    raw = RawTables.of(spark, source)
    cutoff = moment(as_of)
    age_days = floor_div(whole_seconds_between("ordered_at", cutoff), SECONDS_PER_DAY)
    bucket = (
        F.when(age_days <= 14, "0-14")
        .when(age_days <= 30, "15-30")
        .when(age_days <= 60, "31-60")
    )
    orders = raw.unique(
        "orders",
        is_real_order()
        & is_not_cancelled("order_status")
        & (F.col("ordered_at") < cutoff),
    ).select("order_id", "merchant_id", bucket.otherwise("61+").alias("age_bucket"))
    shipped_by_line = (
        get_dated_shipment_lines(raw)
        .filter(F.col("shipped_at").isNull() | (F.col("shipped_at") < cutoff))
        .groupBy("line_item_id")
        .agg(F.sum("quantity_shipped").alias("units_shipped"))
    )
    open_units = F.col("quantity") - zero_if_null("units_shipped")
    backlog = (
        raw.unique("line_items", is_not_cancelled("line_status"))
        .join(large(shipped_by_line), "line_item_id", "left")
        .filter(open_units > 0)
        .groupBy("order_id")
        .agg(
            F.sum(open_units).alias("units"),
            total(open_units * F.col("unit_price_in_cents")).alias("cents"),
        )
    )
    return (
        backlog.join(large(orders), "order_id")
        .groupBy("merchant_id", "age_bucket")
        .agg(
            F.count("*").alias("orders"),
            F.sum("units").alias("open_units"),
            F.sum("cents").alias("open_cents"),
        )
    )
