"""The order fact as documented: revenue covers all order lines, regardless of what has shipped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.flags import is_not_cancelled
from tallyloom.functions.money import cents_to_dollars, line_cents, zero_if_null, total
from tallyloom.operators.joins import large, union_all
from tallyloom.plans.audit_columns import AUDIT_COLUMNS, add_audit_columns
from tallyloom.plans.lookups import with_merchant
from tallyloom.plans.order_values import get_orders_with_totals
from tallyloom.quality.checks import Check, enforce_checks, build_primary_key_checks
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.schemas import ORDER_FEEDS
from tallyloom.sources.store import TableStore

ORDER_FACT = "order_fact"
ORDER_FACT_COLUMNS = (
    "order_id",
    "merchant_id",
    "merchant_name",
    "customer_id",
    "customer_type",
    "order_status",
    "is_test",
    "ordered_at",
    "paid_at",
    "shipped_at",
    "shipment_count",
    "line_count",
    "total_quantity",
    "quantity_shipped",
    "revenue",
    "revenue_cents",
)


def build_order_measures(raw: RawTables) -> DataFrame:
    """Return one row per order with line and shipment totals: the order fact without merchant attributes.

    Lines and shipments are aggregated to order grain separately to avoid join fan-out, and each join
    reuses the partitioning of the preceding aggregation.
    """
    lines_by_shipment = raw.unique("shipment_line_items", by=["shipment_id"]).groupBy(
        "shipment_id"
    )
    shipment_totals = (
        raw.unique("shipments")
        .join(
            large(lines_by_shipment.agg(F.sum("quantity_shipped").alias("units"))),
            "shipment_id",
            "left",
        )
        .groupBy("order_id")
        .agg(
            F.min("shipped_at").alias("shipped_at"),
            F.count("*").alias("shipment_count"),
            F.sum("units").alias("quantity_shipped"),
        )
    )
    orders = (
        get_orders_with_totals(raw)
        .drop("loaded_at")
        .join(large(shipment_totals), "order_id", "left")
    )
    return orders.withColumns(
        {
            "shipment_count": zero_if_null("shipment_count"),
            "quantity_shipped": zero_if_null("quantity_shipped"),
            "revenue": cents_to_dollars("revenue_cents"),
        }
    )


def order_fact_rows(raw: RawTables) -> DataFrame:
    """Build one row per order, including test and cancelled orders; sort partitions by ID for data skipping."""
    orders = with_merchant(
        build_order_measures(raw), raw, "merchant_name", "customer_type"
    )
    return orders.select(*ORDER_FACT_COLUMNS).sortWithinPartitions("order_id")


def build_order_fact_checks(fact: DataFrame, raw: RawTables) -> list[Check]:
    """Build checks that the fact has a valid primary key, is not empty, and reconciles with known orders' lines."""
    line_totals = (
        raw.unique("line_items", by=["order_id"])
        .groupBy("order_id")
        .agg(F.sum(line_cents()).alias("line_cents"))
    )
    matched_line_totals = line_totals.join(
        large(raw.unique("orders")), "order_id", "left_semi"
    )
    totals = union_all([fact.select("revenue_cents"), matched_line_totals]).agg(
        F.count("revenue_cents").alias("orders"),
        total("revenue_cents").alias("fact_cents"),
        total("line_cents").alias("line_cents"),
    )
    unreconciled = totals.filter(
        (F.col("orders") == 0) | (F.col("fact_cents") != F.col("line_cents"))
    )
    return [
        *build_primary_key_checks(ORDER_FACT, fact, "order_id"),
        Check("order_fact_reconciles_with_lines", unreconciled),
    ]


def order_fact(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    exclude_cancelled: bool = False,
) -> DataFrame:
    """Rebuild the documented order fact: one row per order, with revenue from all its lines.

    The new table is published only if its checks pass. Finance reports gross revenue, so cancelled lines are
    included unless ``exclude_cancelled`` is set.
    """
    raw = RawTables.of(spark, source).require([*ORDER_FEEDS, "merchants"])
    if exclude_cancelled:
        raw = raw.replacing(
            line_items=raw.as_loaded("line_items").filter(
                is_not_cancelled("line_status")
            )
        )
    with TableStore(spark, target).transaction() as transaction:
        fact = transaction.replace(ORDER_FACT, add_audit_columns(order_fact_rows(raw)))
        enforce_checks(build_order_fact_checks(fact, raw))
    return fact.drop("revenue_cents", *AUDIT_COLUMNS)
