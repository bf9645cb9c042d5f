"""Business rule consistency checks. Each query returns the violating rows, including test orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.flags import is_not_cancelled, is_unshippable
from tallyloom.functions.money import shipped_cents
from tallyloom.operators.joins import large, lookup
from tallyloom.operators.key_set import KeySet
from tallyloom.plans.order_values import with_line_totals
from tallyloom.plans.shipments import aggregate_shipments_by_order
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.scratch import materialize


def dq_over_shipment(spark: SparkSession, source: Source) -> DataFrame:
    """Return order lines whose shipped quantity exceeds the ordered quantity."""
    raw = RawTables.of(spark, source)
    shipments_by_line = raw.unique("shipment_line_items", by=["line_item_id"]).groupBy(
        "line_item_id"
    )
    return (
        raw.unique("line_items")
        .select("line_item_id", "order_id", "quantity")
        .join(
            large(
                shipments_by_line.agg(
                    F.sum("quantity_shipped").alias("quantity_shipped")
                )
            ),
            "line_item_id",
        )
        .withColumn("excess", F.col("quantity_shipped") - F.col("quantity"))
        .filter(F.col("excess") > 0)
    )


def dq_unshippable_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return pending or cancelled orders that have shipments."""
    raw = RawTables.of(spark, source)
    orders = raw.unique("orders", is_unshippable()).select("order_id", "order_status")
    shipments = KeySet.of("order_id", orders).candidates_of(raw.as_loaded("shipments"))
    return orders.join(
        large(aggregate_shipments_by_order(raw.replacing(shipments=shipments))),
        "order_id",
    )


def dq_status_consistency(spark: SparkSession, source: Source) -> DataFrame:
    """Return shipped orders with a cancelled line, and partially cancelled orders without one."""
    raw = RawTables.of(spark, source)
    status = F.col("order_status")
    cancelled_counts = (
        raw.unique("line_items", ~is_not_cancelled("line_status"), by=["order_id"])
        .groupBy("order_id")
        .count()
    )
    orders = (
        raw.as_loaded("orders")
        .filter(status.isin("shipped", "partially_cancelled"))
        .select("order_id", status)
    )
    orders_with_counts = lookup(
        orders, large(cancelled_counts.toDF("order_id", "cancelled_lines")), "order_id"
    ).fillna(0)
    has_cancelled_line = F.col("cancelled_lines") > 0
    violations = materialize(
        orders_with_counts.filter(
            has_cancelled_line == (status == "shipped")
        ).distinct()
    )
    lines = KeySet.of("order_id", violations).candidates_of(raw.as_loaded("line_items"))
    problem = F.when(has_cancelled_line, "shipped_with_cancelled_line").otherwise(
        "no_cancelled_line"
    )
    return with_line_totals(violations, raw.replacing(line_items=lines)).select(
        "order_id",
        "order_status",
        problem.alias("problem"),
        "line_count",
        "cancelled_lines",
    )


def dq_paid_at(spark: SparkSession, source: Source) -> DataFrame:
    """Return pending or cancelled orders that have a payment timestamp.

    The source authorizes payment early for many pending orders, so the source check suite only warns.
    """
    orders = RawTables.of(spark, source).unique(
        "orders", is_unshippable() & F.col("paid_at").isNotNull()
    )
    return orders.select("order_id", "merchant_id", "order_status", "paid_at")


def dq_cross_order_shipment_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return shipment lines whose order line and shipment belong to different orders, with misattributed revenue."""
    raw = RawTables.of(spark, source)
    shipments = raw.unique("shipments", by=["order_id"]).selectExpr(
        "shipment_id", "order_id AS shipment_order_id"
    )
    shipment_lines = lookup(
        raw.as_loaded("shipment_line_items").drop("loaded_at"),
        large(shipments),
        "shipment_id",
        "inner",
    )
    order_lines = raw.unique("line_items", by=["order_id"]).withColumnRenamed(
        "order_id", "line_order_id"
    )
    return (
        lookup(shipment_lines, large(order_lines), "line_item_id", "inner")
        .filter(F.col("shipment_order_id") != F.col("line_order_id"))
        .withColumn("misplaced_cents", shipped_cents())
        .select(
            "shipment_line_item_id",
            "shipment_order_id",
            "line_order_id",
            "misplaced_cents",
        )
        .dropDuplicates(["shipment_line_item_id", "shipment_order_id", "line_order_id"])
    )


def dq_refund_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return Shopify refunds that are inconsistent with their order line, one row per refund and problem."""
    raw = RawTables.of(spark, source)
    refunds = raw.unique("refunds_shopify")
    refunded_quantities = refunds.groupBy("line_item_id").agg(
        F.sum("qty_refunded").alias("units_returned")
    )
    lines = KeySet.of("line_item_id", raw.as_loaded("refunds_shopify")).candidates_of(
        raw.as_loaded("line_items")
    )
    refunded_lines = (
        lines.dropDuplicates(["line_item_id"])
        .select(
            "line_item_id",
            F.struct("order_id", "quantity", "unit_price_in_cents").alias("line"),
        )
        .join(large(refunded_quantities), "line_item_id")
    )
    problem_conditions = {
        "unknown_line": F.col("line").isNull(),
        "other_order": F.col("line.order_id") != F.col("order_id"),
        "over_quantity": F.col("units_returned") > F.col("line.quantity"),
        "amount_mismatch": F.col("amount_in_cents")
        != F.col("qty_refunded") * F.col("line.unit_price_in_cents"),
    }
    problems = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in problem_conditions.items())
        )
    )
    return lookup(refunds, refunded_lines, "line_item_id").select(
        "refund_id", F.explode(problems).alias("problem"), "order_id", "line_item_id"
    )
