"""Shipment and fulfilment models at shipment and order line grain."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.money import shipped_cents, total
from tallyloom.operators.joins import large, lookup, union_all
from tallyloom.operators.ordered import (
    has_large_group,
    add_preceding_aggregates,
    add_row_number,
)
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.store import TableStore

SHIP_WITHIN_DAYS = 14


def aggregate_shipments_by_order(raw: RawTables) -> DataFrame:
    """Return ``shipment_count`` and ``first_shipped_at`` for each order that has shipments."""
    by_order = raw.unique("shipments", by=["order_id"]).groupBy("order_id")
    return by_order.agg(
        F.count("*").alias("shipment_count"),
        F.min("shipped_at").alias("first_shipped_at"),
    )


def first_shipment_agg(*columns: str) -> Column:
    """Aggregate to the earliest shipment's ``shipped_at`` and ``columns``, with nulls last and ties broken by ID."""
    return F.min(
        F.struct(
            F.col("shipped_at").isNull().alias("undated"),
            "shipped_at",
            "shipment_id",
            *columns
        )
    )


def get_priced_shipment_lines(raw: RawTables) -> DataFrame:
    """Return shipment lines that match an order line, even from another order, with product and shipped value."""
    lines = raw.unique("line_items").select(
        "line_item_id", "product_id", "unit_price_in_cents"
    )
    priced_lines = lookup(
        _deduplicate_shipment_lines(raw), large(lines), "line_item_id", "inner"
    )
    return priced_lines.withColumn("shipped_cents", shipped_cents())


def get_dated_shipment_lines(raw: RawTables) -> DataFrame:
    """Return shipment lines that match a shipment, with that shipment's ``order_id`` and ``shipped_at``."""
    shipments = raw.unique("shipments").drop("loaded_at")
    return lookup(
        _deduplicate_shipment_lines(raw), large(shipments), "shipment_id", "inner"
    )


def get_shipments_with_totals(raw: RawTables, keep_empty: bool = True) -> DataFrame:
    """Return shipments with the ``line_count``, ``total_quantity`` and ``revenue_cents`` of their matched lines."""
    line_totals = (
        get_priced_shipment_lines(raw)
        .groupBy("shipment_id")
        .agg(
            F.count_distinct("line_item_id").alias("line_count"),
            F.sum("quantity_shipped").alias("total_quantity"),
            F.sum("shipped_cents").alias("revenue_cents"),
        )
    )
    shipments = raw.unique("shipments").join(
        large(line_totals), "shipment_id", "left" if keep_empty else "inner"
    )
    return shipments.drop("loaded_at").fillna(
        0, ["line_count", "total_quantity", "revenue_cents"]
    )


def shipment_fact(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild the shipment fact: one row per shipment of a known order, with totals and its sequence in the order."""
    raw = RawTables.of(spark, source)
    orders = raw.unique("orders").select("order_id", "merchant_id")
    shipments = lookup(
        get_shipments_with_totals(raw), large(orders), "order_id", "inner"
    )
    numbered = add_row_number(
        shipments.withColumn("undated", F.isnull("shipped_at")),
        ["order_id"],
        ["undated", "shipped_at", "shipment_id"],
        "shipment_no",
        split=has_large_group(raw.as_loaded("shipments").select("order_id").dropna()),
    )
    fact = numbered.select(
        "shipment_id",
        "order_id",
        "merchant_id",
        "shipped_at",
        "shipment_no",
        "line_count",
        "total_quantity",
        "revenue_cents",
    )
    return TableStore(spark, target).publish("shipment_fact", fact)


def order_line_fulfilment(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order line's shipped and open quantities, and when dated shipments first fulfilled it.

    Each line is unioned with its shipment events and sorted ahead of them, so one pass replaces the joins and window.
    """
    raw = RawTables.of(spark, source)
    lines = raw.unique("line_items", by=["order_id"]).select(
        "line_item_id", "order_id", "quantity"
    )
    shipment_events = (
        get_dated_shipment_lines(raw)
        .filter(F.col("line_item_id").isNotNull())
        .groupBy("line_item_id", "shipped_at")
        .agg(
            F.count_distinct("shipment_id").alias("shipments"),
            total("quantity_shipped").alias("units"),
        )
    )
    timeline = add_preceding_aggregates(
        union_all([lines, shipment_events]).withColumn(
            "is_delivery", F.col("shipments").isNotNull()
        ),
        ["line_item_id"],
        ["is_delivery", "shipped_at"],
        sums={"units_before": F.when(F.col("shipped_at").isNotNull(), F.col("units"))},
        latest={"ordered": F.col("quantity")},
        split=has_large_group(
            raw.as_loaded("shipment_line_items").select("line_item_id").dropna()
        ),
    )
    is_complete = (F.col("ordered") > 0) & (
        F.col("units_before") + F.col("units") >= F.col("ordered")
    )
    remaining_quantity = F.max("quantity") - total("units")
    return (
        timeline.groupBy("line_item_id")
        .agg(
            F.max("order_id").alias("order_id"),
            F.max("quantity").alias("quantity"),
            total("shipments").alias("shipment_count"),
            total("units").alias("quantity_shipped"),
            F.when(remaining_quantity < 0, 0)
            .otherwise(remaining_quantity)
            .alias("open_quantity"),
            F.min(F.when(is_complete, F.col("shipped_at"))).alias("completed_at"),
            F.bool_and("is_delivery").alias("unknown_line"),
        )
        .filter(~F.col("unknown_line"))
        .drop("unknown_line")
    )


def _deduplicate_shipment_lines(raw: RawTables) -> DataFrame:
    return raw.unique("shipment_line_items", by=["shipment_id", "line_item_id"]).drop(
        "loaded_at"
    )
