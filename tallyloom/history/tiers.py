"""Point-in-time attribution of orders to the merchant's tier at order time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.times import truncate_to_month
from tallyloom.operators.as_of import as_of_join
from tallyloom.operators.joins import union_all
from tallyloom.operators.ordered import has_large_group
from tallyloom.plans.lookups import with_merchant
from tallyloom.plans.order_values import get_non_test_orders_with_totals
from tallyloom.sources.raw import RawTables, Source


def with_tier_at_order(orders: DataFrame, raw: RawTables) -> DataFrame:
    """Add ``version_id`` and ``tier_at_order`` from the merchant version effective at ``ordered_at``."""
    versions = raw.unique("merchant_versions", by=["merchant_id", "tier"])
    merchant_ids = union_all(
        raw.as_loaded(feed).select("merchant_id")
        for feed in ("orders", "merchant_versions")
    )
    return as_of_join(
        orders,
        versions.select(
            "merchant_id",
            "changed_at",
            "version_id",
            F.col("tier").alias("tier_at_order"),
        ),
        "merchant_id",
        event_order=("ordered_at", "order_id"),
        state_order=("changed_at", "version_id"),
        split=has_large_group(merchant_ids),
    )


def merchant_tier_at_order(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's order-time and current merchant tiers, flagging a change only if both are non-null."""
    raw = RawTables.of(spark, source)
    orders = _with_order_and_current_tiers(
        raw.unique("orders").select("order_id", "merchant_id", "ordered_at"), raw
    )
    tier_changed = F.col("tier_at_order") != F.col("current_tier")
    return orders.withColumn("tier_changed", F.coalesce(tier_changed, F.lit(False)))


def revenue_by_tier_at_order(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate non-test order counts and revenue by month, order-time tier and current tier."""
    raw = RawTables.of(spark, source)
    orders = get_non_test_orders_with_totals(raw).select(
        "order_id", "merchant_id", "ordered_at", "revenue_cents"
    )
    return (
        _with_order_and_current_tiers(orders, raw)
        .groupBy(
            truncate_to_month("ordered_at").alias("order_month"),
            "tier_at_order",
            "current_tier",
        )
        .agg(
            F.count("*").alias("orders"), F.sum("revenue_cents").alias("revenue_cents")
        )
    )


def _with_order_and_current_tiers(orders: DataFrame, raw: RawTables) -> DataFrame:
    return with_merchant(
        with_tier_at_order(orders, raw), raw, "tier"
    ).withColumnRenamed("tier", "current_tier")
