"""The legacy order fact currently in use, retained to reproduce and explain published numbers.

It understates revenue by counting only each order's first shipment, and overstates it because duplicate rows from
the loader fan out in its joins. Both defects are reproduced deliberately; ``order_fact`` has neither. Measures are
multiplied by duplicate counts instead of joining the duplicates, which avoids a join explosion.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.money import cents_to_dollars, zero_if_null
from tallyloom.operators.joins import large, lookup
from tallyloom.plans.audit_columns import AUDIT_COLUMNS, add_audit_columns
from tallyloom.plans.lookups import with_merchant
from tallyloom.plans.order_fact import ORDER_FACT_COLUMNS
from tallyloom.plans.shipments import first_shipment_agg
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.schemas import ORDER_FEEDS, ORDER_VALUE_TYPES
from tallyloom.sources.store import TableStore

LEGACY_FACT_COLUMNS = tuple(
    name for name in ORDER_FACT_COLUMNS if name != "quantity_shipped"
)


def deduplicate_with_count(
    df: DataFrame, key: str, columns: Iterable[str], count_column: str
) -> DataFrame:
    """Return one row per key with the given columns and the key's original row count in ``count_column``."""
    deduplicated = df.groupBy(key).agg(
        F.min(F.struct(*columns)).alias("row"), F.count("*").alias(count_column)
    )
    return deduplicated.select(key, "row.*", count_column)


def build_orders_with_first_shipment(raw: RawTables, *columns: str) -> DataFrame:
    """Return one row per order with the given order columns and the totals of its first shipment."""
    orders = deduplicate_with_count(
        raw.as_loaded("orders"), "order_id", columns, "copies"
    )
    return orders.join(
        large(_aggregate_first_shipments(raw)), "order_id", "left"
    ).select(
        "order_id",
        *columns,
        "first.shipped_at",
        zero_if_null("shipment_count").alias("shipment_count"),
        zero_if_null("first.line_count").alias("line_count"),
        (F.col("first.units") * F.col("first.copies") * F.col("copies")).alias(
            "total_quantity"
        ),
        (F.col("first.cents") * F.col("first.copies") * F.col("copies")).alias(
            "revenue_cents"
        ),
    )


def legacy_fact_rows(raw: RawTables) -> DataFrame:
    """Build one row per order; quantity and revenue are null when there are no first-shipment values to sum."""
    orders = with_merchant(
        build_orders_with_first_shipment(raw, *ORDER_VALUE_TYPES),
        raw,
        "merchant_name",
        "customer_type",
    )
    fact = orders.withColumn("revenue", cents_to_dollars("revenue_cents")).select(
        *LEGACY_FACT_COLUMNS
    )
    return fact.sortWithinPartitions("order_id")


def order_fact_as_is(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild the legacy order fact: one row per order, with first-shipment revenue including duplicates."""
    raw = RawTables.of(spark, source).require([*ORDER_FEEDS, "merchants"])
    fact = TableStore(spark, target).publish(
        "order_fact_as_is", add_audit_columns(legacy_fact_rows(raw))
    )
    return fact.drop("revenue_cents", *AUDIT_COLUMNS)


def _aggregate_first_shipments(raw: RawTables) -> DataFrame:
    shipments = deduplicate_with_count(
        raw.as_loaded("shipments"), "shipment_id", ["order_id", "shipped_at"], "copies"
    )
    return (
        shipments.join(large(_aggregate_raw_shipment_lines(raw)), "shipment_id", "left")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("shipment_count"),
            first_shipment_agg("copies", "line_count", "units", "cents").alias("first"),
        )
    )


def _aggregate_raw_shipment_lines(raw: RawTables) -> DataFrame:
    """Count distinct matched order lines per shipment, and sum units and cents including duplicates."""
    grouped_lines = raw.as_loaded("line_items").groupBy("line_item_id")
    prices = grouped_lines.agg(
        F.count("*").alias("copies"),
        F.sum("unit_price_in_cents").alias("price_of_copies"),
    )
    grouped_shipment_lines = raw.as_loaded("shipment_line_items").groupBy(
        "shipment_id", "line_item_id"
    )
    return (
        lookup(
            grouped_shipment_lines.agg(F.sum("quantity_shipped").alias("units")),
            large(prices),
            "line_item_id",
            "inner",
        )
        .groupBy("shipment_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum(F.col("units") * F.col("copies")).alias("units"),
            F.sum(F.col("units") * F.col("price_of_copies")).alias("cents"),
        )
    )
