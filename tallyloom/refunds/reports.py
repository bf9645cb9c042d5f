"""Refund reports by order and merchant. Revenue in the order fact itself remains gross of refunds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.flags import is_not_cancelled, is_refund_eligible
from tallyloom.functions.money import line_cents, zero_if_null, total
from tallyloom.operators.joins import large
from tallyloom.plans.order_values import get_orders_with_totals, with_line_totals
from tallyloom.refunds.fact import (
    PAYMENTS,
    SOURCES,
    STOREFRONT,
    POS,
    deduplicate_refunds,
)
from tallyloom.sources.raw import RawTables, Source


def aggregate_refunds_by_order(raw: RawTables) -> DataFrame:
    """Return refund totals per refunded order, with one flag per feed indicating whether it reported a refund."""
    has_duplicate = F.col("twin_refund_id").isNotNull()
    return (
        deduplicate_refunds(raw)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("refund_count"),
            F.sum("amount_in_cents").alias("refunded_cents"),
            total("amount_in_cents", where=has_duplicate).alias("double_counted_cents"),
            F.max("refunded_at").alias("last_refunded_at"),
            F.bool_or(F.col("source") == STOREFRONT).alias(STOREFRONT),
            F.bool_or((F.col("source") == PAYMENTS) | has_duplicate).alias(PAYMENTS),
            F.bool_or(F.col("source") == POS).alias(POS),
        )
    )


def order_net_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return gross revenue, refunds and net revenue for every order, including test orders."""
    raw = RawTables.of(spark, source)
    orders = get_orders_with_totals(raw).join(
        large(aggregate_refunds_by_order(raw)), "order_id", "left"
    )
    return orders.select(
        "order_id",
        "merchant_id",
        F.col("revenue_cents").alias("gross_cents"),
        zero_if_null("refund_count").alias("refund_count"),
        zero_if_null("refunded_cents").alias("refunded_cents"),
        (F.col("revenue_cents") - zero_if_null("refunded_cents")).alias("net_cents"),
        "last_refunded_at",
    )


def refund_ceiling_check(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose refunds exceed their non-cancelled line total, including ids not in the orders table."""
    raw = RawTables.of(spark, source)
    return (
        with_line_totals(
            aggregate_refunds_by_order(raw), raw, refundable_cents=_refundable_total()
        )
        .withColumn("excess_cents", F.col("refunded_cents") - F.col("refundable_cents"))
        .filter(F.col("excess_cents") > 0)
        .select("order_id", "refunded_cents", "refundable_cents", "excess_cents")
    )


def refund_eligible_merchants(
    spark: SparkSession, source: Source, min_orders: int = 2
) -> DataFrame:
    """Return merchants with at least ``min_orders`` shipped non-test orders, and their total refundable amount."""
    raw = RawTables.of(spark, source)
    orders = raw.unique(
        "orders", is_refund_eligible() & F.col("merchant_id").isNotNull()
    )
    return (
        with_line_totals(orders, raw, refundable_cents=_refundable_total())
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("eligible_orders"),
            F.sum("refundable_cents").alias("refundable_cents"),
        )
        .filter(F.col("eligible_orders") >= min_orders)
    )


def merchant_refund_patterns(spark: SparkSession, source: Source) -> DataFrame:
    """Return each merchant's refund feeds and the amount a union without deduplication would double-count."""
    raw = RawTables.of(spark, source)
    feeds = F.concat_ws("+", *(F.when(F.bool_or(feed), feed) for feed in SOURCES))
    return (
        raw.unique("orders")
        .join(large(aggregate_refunds_by_order(raw)), "order_id", "left")
        .groupBy("merchant_id")
        .agg(
            F.when(feeds == "", "none").otherwise(feeds).alias("feeds"),
            F.count("*").alias("orders"),
            F.count("refund_count").alias("refunded_orders"),
            total("refunded_cents").alias("refunded_cents"),
            total("double_counted_cents").alias("double_counted_cents"),
        )
    )


def _refundable_total() -> Column:
    return total(line_cents(), where=is_not_cancelled("line_status"))
