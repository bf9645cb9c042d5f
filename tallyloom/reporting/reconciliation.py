"""Finance revenue totals and their reconciliation against the legacy order fact."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.flags import is_real_order
from tallyloom.functions.money import (
    WIDE_INTEGER,
    cents_to_dollars,
    line_cents,
    zero_if_null,
    shipped_cents,
    total,
)
from tallyloom.functions.times import truncate_to_month
from tallyloom.operators.joins import large, lookup, union_all
from tallyloom.operators.task_size import compute_in_small_tasks
from tallyloom.plans.legacy_order_fact import (
    deduplicate_with_count,
    build_orders_with_first_shipment,
)
from tallyloom.plans.order_values import get_non_test_orders, with_line_totals
from tallyloom.plans.shipments import first_shipment_agg
from tallyloom.quality.checks import WARN, Check
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.schemas import ORDER_FEEDS

TOLERANCE_CENTS = 100


def aggregate_raw_order_values(
    orders: DataFrame, line_items: DataFrame, keys: Sequence[str] = ("order_id",)
) -> DataFrame:
    """Sum line item values per order into ``all_cents`` and ``non_test_cents``, including duplicates.

    ``non_test_cents`` counts each line row once per matching non-test order row, and is null if none match.
    """
    line_value = F.col("quantity").cast(WIDE_INTEGER) * F.col("unit_price_in_cents")
    order_values = line_items.groupBy(*keys).agg(F.sum(line_value).alias("all_cents"))
    non_test_counts = (
        orders.filter(is_real_order()).groupBy(*keys).agg(F.count("*").alias("copies"))
    )
    return order_values.join(large(non_test_counts), list(keys), "left").select(
        *keys,
        "all_cents",
        (F.col("all_cents") * F.col("copies")).alias("non_test_cents"),
    )


def finance_revenue_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return total and non-test gross revenue, with duplicates (``as_loaded``) and without (``distinct``)."""
    raw = RawTables.of(spark, source)
    order_values = (
        raw.as_loaded("line_items")
        .groupBy("line_item_id", "order_id", line_cents().alias("cents"))
        .agg(F.count("*").alias("copies"))
        .groupBy("order_id")
        .agg(
            F.sum("cents").alias("once"),
            F.sum(F.col("cents") * F.col("copies")).alias("repeated"),
        )
    )
    non_test_counts = (
        raw.as_loaded("orders").filter(is_real_order()).groupBy("order_id").count()
    )
    totals = order_values.join(large(non_test_counts), "order_id", "left").agg(
        F.array(F.sum("repeated"), F.sum(F.col("repeated") * F.col("count"))).alias(
            "as_loaded"
        ),
        F.array(F.sum("once"), F.sum(F.when(F.col("count") > 0, F.col("once")))).alias(
            "distinct"
        ),
    )
    return totals.unpivot([], None, "basis", "cents").select(
        "basis",
        cents_to_dollars(F.col("cents")[0]).alias("total_revenue"),
        cents_to_dollars(F.col("cents")[1]).alias("non_test_revenue"),
    )


def revenue_reconciliation(
    fact: DataFrame, orders: DataFrame, line_items: DataFrame
) -> Check:
    """Build a check that warns if the fact's non-test revenue differs from the raw line total by over a dollar.

    Like the legacy check it reproduces, it passes when either side has no values to sum.
    """
    revenue_dfs = [
        fact.filter(is_real_order()).select("revenue_cents"),
        aggregate_raw_order_values(orders, line_items),
    ]
    totals = union_all(revenue_dfs).agg(
        F.sum("revenue_cents").alias("stated"),
        F.sum("non_test_cents").alias("expected"),
    )
    discrepancy = F.col("expected") - F.col("stated")
    mismatch = totals.filter(F.abs(discrepancy) > TOLERANCE_CENTS).select(
        cents_to_dollars("stated").alias("total_revenue"),
        cents_to_dollars("expected").alias("expected_revenue"),
        cents_to_dollars(discrepancy).alias("discrepancy"),
    )
    return Check("revenue_reconciliation", mismatch, WARN)


def revenue_reconciliation_as_is(spark: SparkSession, source: Source) -> DataFrame:
    """Compare legacy fact revenue with the line item total, returning one warning row on a mismatch."""
    raw = RawTables.of(spark, source)
    fact = build_orders_with_first_shipment(raw, "is_test")
    check = revenue_reconciliation(
        fact, raw.as_loaded("orders"), raw.as_loaded("line_items")
    )
    return compute_in_small_tasks(check.violations, map(raw.as_loaded, ORDER_FEEDS))


def revenue_reconciliation_by_order(spark: SparkSession, source: Source) -> DataFrame:
    """Return non-test orders whose legacy fact revenue differs from their line item total."""
    raw = RawTables.of(spark, source)
    fact = build_orders_with_first_shipment(raw, "merchant_id", "is_test").filter(
        is_real_order()
    )
    return (
        with_line_totals(
            fact.select(
                "order_id", "merchant_id", F.col("revenue_cents").alias("fact_cents")
            ),
            raw,
        )
        .withColumnRenamed("revenue_cents", "expected_cents")
        .withColumn(
            "discrepancy_cents", F.col("expected_cents") - zero_if_null("fact_cents")
        )
        .filter(F.col("discrepancy_cents") != 0)
        .select(
            "order_id",
            "merchant_id",
            "expected_cents",
            "fact_cents",
            "discrepancy_cents",
        )
    )


def revenue_gap_by_order(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each order's gap between documented and legacy revenue by cause.

    The amounts reconcile exactly: ordered - as_is + repeated = later_shipments + no_shipment + unshipped.
    """
    raw = RawTables.of(spark, source)
    grouped_lines = raw.as_loaded("line_items").groupBy(
        "line_item_id", "order_id", "quantity", "unit_price_in_cents"
    )
    line_items = grouped_lines.agg(F.count("*").alias("line_copies"))
    orders = (
        raw.as_loaded("orders")
        .groupBy("order_id")
        .agg(F.count("*").alias("copies"))
        .join(
            large(
                line_items.groupBy("order_id").agg(F.sum(line_cents()).alias("ordered"))
            ),
            "order_id",
            "left",
        )
        .join(large(_aggregate_shipped_values(raw, line_items)), "order_id", "left")
    )
    ordered_value = zero_if_null("ordered")
    shipped_value = F.col("shipped")
    first_shipment_value = zero_if_null("first.once")
    legacy_revenue = zero_if_null(
        F.col("first.repeated") * F.col("first.copies") * F.col("copies")
    )
    return orders.select(
        "order_id",
        ordered_value.alias("ordered_cents"),
        legacy_revenue.alias("as_is_cents"),
        (legacy_revenue - first_shipment_value).alias("repeated_cents"),
        zero_if_null(shipped_value - first_shipment_value).alias(
            "later_shipments_cents"
        ),
        F.when(shipped_value.isNull(), ordered_value)
        .otherwise(0)
        .alias("no_shipment_cents"),
        zero_if_null(ordered_value - shipped_value).alias("unshipped_cents"),
    )


def revenue_bridge_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Build the bridge from legacy to documented revenue for non-test orders, by order month and cause.

    This shows how migrating to the documented fact adjusts each previously published month.
    """
    raw = RawTables.of(spark, source)
    gaps = revenue_gap_by_order(spark, raw)
    return (
        gaps.join(large(get_non_test_orders(raw)), "order_id")
        .groupBy(truncate_to_month("ordered_at").alias("order_month"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.col("ordered_cents") != F.col("as_is_cents")).alias(
                "misstated_orders"
            ),
            *(F.sum(name).alias(name) for name in gaps.columns if name != "order_id"),
        )
    )


def _aggregate_shipped_values(raw: RawTables, line_items: DataFrame) -> DataFrame:
    """Return each shipped order's total shipped value, plus its first shipment's value with and without duplicate lines."""
    raw_shipment_lines = raw.as_loaded("shipment_line_items").drop("loaded_at")
    shipment_lines = raw_shipment_lines.groupBy(raw_shipment_lines.columns).agg(
        F.count("*").alias("copies")
    )
    shipment_values = (
        lookup(shipment_lines, large(line_items), "line_item_id", "inner")
        .groupBy("shipment_id")
        .agg(
            F.sum(shipped_cents()).alias("once"),
            F.sum(shipped_cents() * F.col("copies") * F.col("line_copies")).alias(
                "repeated"
            ),
        )
    )
    return (
        deduplicate_with_count(
            raw.as_loaded("shipments"),
            "shipment_id",
            ["order_id", "shipped_at"],
            "copies",
        )
        .join(large(shipment_values), "shipment_id", "left")
        .groupBy("order_id")
        .agg(
            total("once").alias("shipped"),
            first_shipment_agg("copies", "once", "repeated").alias("first"),
        )
    )
