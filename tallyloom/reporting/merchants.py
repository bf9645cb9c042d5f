"""Merchant reports, excluding test orders. Each pre-aggregates to limit data skew from high-volume merchants."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.times import (
    SECONDS_PER_DAY,
    truncate_to_date,
    truncate_to_month,
    whole_seconds_between,
)
from tallyloom.operators.joins import large
from tallyloom.operators.percentiles import compute_exact_percentiles
from tallyloom.plans.lookups import with_merchant
from tallyloom.plans.order_values import (
    get_non_test_orders,
    get_non_test_orders_with_totals,
)
from tallyloom.plans.shipments import SHIP_WITHIN_DAYS, aggregate_shipments_by_order
from tallyloom.sources.raw import RawTables, Source


def aggregate_merchant_daily_revenue(raw: RawTables) -> DataFrame:
    """Sum ``revenue_cents`` of non-test orders by ``merchant_id`` and ``order_date``, excluding null keys."""
    orders = get_non_test_orders_with_totals(raw).dropna(
        subset=["merchant_id", "ordered_at"]
    )
    by_day = orders.groupBy(
        "merchant_id", truncate_to_date("ordered_at").alias("order_date")
    )
    return by_day.agg(F.sum("revenue_cents").alias("revenue_cents"))


def merchant_rolling_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return each merchant's daily revenue with rolling 7- and 28-calendar-day totals and a cumulative total."""
    window = Window.partitionBy("merchant_id").orderBy("day_number")
    frame_starts = {
        "last_7_days_cents": -6,
        "last_28_days_cents": -27,
        "lifetime_cents": Window.unboundedPreceding,
    }
    return (
        aggregate_merchant_daily_revenue(RawTables.of(spark, source))
        .withColumn("day_number", F.unix_date("order_date"))
        .withColumns(
            {
                name: F.sum("revenue_cents").over(window.rangeBetween(start, 0))
                for name, start in frame_starts.items()
            }
        )
        .drop("day_number")
    )


def revenue_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Return order count, merchant count and revenue by month, merchant type and current tier, with all subtotals.

    ``grouping_level`` is a bitmask of rolled-up dimensions (month = 4, type = 2, tier = 1) that distinguishes
    subtotals from null values. Orders are pre-aggregated by merchant and month so the cube expands fewer rows.
    """
    raw = RawTables.of(spark, source)
    merchant_months = (
        get_non_test_orders_with_totals(raw)
        .groupBy("merchant_id", truncate_to_month("ordered_at").alias("order_month"))
        .agg(
            F.count("*").alias("orders"), F.sum("revenue_cents").alias("revenue_cents")
        )
    )
    dimensions = ["order_month", "customer_type", "tier"]
    return (
        with_merchant(merchant_months, raw, "customer_type", "tier")
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("grouping_level"),
            F.sum("orders").alias("orders"),
            F.count_distinct("merchant_id").alias("merchants"),
            F.sum("revenue_cents").alias("revenue_cents"),
        )
        .select("grouping_level", *dimensions, "orders", "merchants", "revenue_cents")
    )


def fulfilment_lead_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return each merchant's exact p50 and p90 lead time to first shipment, with split and late order counts.

    Orders with no dated shipment or a negative lead time are excluded.
    """
    raw = RawTables.of(spark, source)
    lead_times = (
        get_non_test_orders(raw)
        .join(large(aggregate_shipments_by_order(raw)), "order_id")
        .withColumn("wait", whole_seconds_between("ordered_at", "first_shipped_at"))
        .filter(F.col("wait") >= 0)
    )
    return compute_exact_percentiles(
        lead_times,
        ["merchant_id"],
        "wait",
        percents={"p50_seconds": 50, "p90_seconds": 90},
        counts={
            "orders": F.lit(True),
            "split_orders": F.col("shipment_count") > 1,
            "late_orders": F.col("wait") > SHIP_WITHIN_DAYS * SECONDS_PER_DAY,
        },
    )
