"""Retention analysis for monthly customer cohorts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.times import truncate_to_month
from tallyloom.plans.order_values import get_non_test_orders_with_totals
from tallyloom.sources.raw import RawTables, Source


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return retention, order count and revenue by cohort (month of first non-test order) and month offset.

    Guest and undated orders are excluded, and ``customer_id`` identifies a customer across merchants. Both windows
    run on monthly aggregates, so each partition has one row per month regardless of order volume.
    """
    orders = get_non_test_orders_with_totals(RawTables.of(spark, source)).dropna(
        subset=["customer_id", "ordered_at"]
    )
    customer_months = orders.groupBy(
        "customer_id", truncate_to_month("ordered_at").alias("month")
    )
    customer_months = customer_months.agg(
        F.count("*").alias("orders"), F.sum("revenue_cents").alias("revenue_cents")
    )
    month_offset = (
        12 * (F.year("month") - F.year("cohort_month"))
        + F.month("month")
        - F.month("cohort_month")
    )
    cohort_totals = (
        customer_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", month_offset.alias("month_offset"))
        .agg(
            F.count("*").alias("active_customers"),
            *(F.sum(name).alias(name) for name in ("orders", "revenue_cents"))
        )
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("month_offset")
    cohort_size = F.first("active_customers").over(cumulative_window)
    return cohort_totals.select(
        "cohort_month",
        "month_offset",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        "orders",
        "revenue_cents",
        F.sum("revenue_cents").over(cumulative_window).alias("cumulative_cents"),
    )
