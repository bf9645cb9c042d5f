"""Daily revenue reports. Test orders are always excluded, and undated orders are grouped under a null date."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.flags import is_real_order
from tallyloom.functions.money import cents_to_dollars, line_cents, total
from tallyloom.functions.times import truncate_to_date, moment, truncate_to_month
from tallyloom.operators.joins import filter_by_keys, large, union_all
from tallyloom.plans.legacy_order_fact import build_orders_with_first_shipment
from tallyloom.plans.order_values import (
    get_non_test_orders,
    get_non_test_orders_with_totals,
    with_line_totals,
)
from tallyloom.refunds.fact import deduplicate_refunds
from tallyloom.sources.raw import RawTables, Source


def daily_totals(orders: DataFrame) -> DataFrame:
    """Sum ``revenue_cents`` and count non-test orders per ``order_date``. Expects one input row per order."""
    by_day = orders.filter(is_real_order()).groupBy(
        truncate_to_date("ordered_at").alias("order_date")
    )
    return by_day.agg(
        F.sum("revenue_cents").alias("revenue_cents"), F.count("*").alias("orders")
    )


def format_daily_report(totals: DataFrame) -> DataFrame:
    """Convert daily totals to dollars and sort by date, nulls last."""
    report = totals.select(
        "order_date", cents_to_dollars("revenue_cents").alias("daily_revenue"), "orders"
    )
    return report.orderBy(F.col("order_date").asc_nulls_last())


def daily_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily gross revenue and order count using the documented revenue definition."""
    return format_daily_report(
        daily_totals(get_non_test_orders_with_totals(RawTables.of(spark, source)))
    )


def daily_revenue_as_is(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily revenue and order count from the legacy order fact, as currently reported to finance."""
    orders = build_orders_with_first_shipment(
        RawTables.of(spark, source), "is_test", "ordered_at"
    )
    return format_daily_report(daily_totals(orders))


def daily_revenue_restatement(
    spark: SparkSession, source: Source, closed_at: datetime = datetime(2026, 1, 1)
) -> DataFrame:
    """Return the dates before ``closed_at`` whose order count or revenue changed because of late-arriving rows."""
    raw = RawTables.of(spark, source)
    loaded_before_close = F.col("loaded_at") < moment(closed_at)
    orders = raw.unique(
        "orders", is_real_order() & (F.col("ordered_at") < moment(closed_at))
    )
    return (
        with_line_totals(
            orders, raw, cents_in_time=total(line_cents(), where=loaded_before_close)
        )
        .groupBy(truncate_to_date("ordered_at").alias("order_date"))
        .agg(
            F.count_if(loaded_before_close).alias("closed_orders"),
            F.count("*").alias("final_orders"),
            total("cents_in_time", where=loaded_before_close).alias("closed_cents"),
            total("revenue_cents").alias("final_cents"),
        )
        .withColumn("delta_cents", F.col("final_cents") - F.col("closed_cents"))
        .filter(
            (F.col("closed_orders") != F.col("final_orders"))
            | (F.col("delta_cents") != 0)
        )
    )


def daily_net_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return gross revenue by order date and refunds by refund date, with daily and month-to-date net revenue."""
    raw = RawTables.of(spark, source)
    sales = get_non_test_orders_with_totals(raw).select(
        truncate_to_date("ordered_at").alias("report_date"), "revenue_cents"
    )
    refunds = filter_by_keys(
        deduplicate_refunds(raw), large(get_non_test_orders(raw)), "order_id"
    ).select(truncate_to_date("refunded_at").alias("report_date"), "amount_in_cents")
    month_to_date_window = Window.partitionBy(truncate_to_month("report_date")).orderBy(
        "report_date"
    )
    return (
        union_all([sales, refunds])
        .filter(F.col("report_date").isNotNull())
        .groupBy("report_date")
        .agg(
            total("revenue_cents").alias("gross_cents"),
            total("amount_in_cents").alias("refunded_cents"),
        )
        .withColumn("net_cents", F.col("gross_cents") - F.col("refunded_cents"))
        .withColumn(
            "month_to_date_cents", F.sum("net_cents").over(month_to_date_window)
        )
    )
