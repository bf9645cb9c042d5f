"""Allocate refunds to order lines in exact cents and build the line fact net of refunds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.flags import is_not_cancelled
from tallyloom.functions.money import line_cents, zero_if_null
from tallyloom.operators.apportion import apportion
from tallyloom.operators.fan_out import fan_out_join
from tallyloom.operators.joins import get_distinct_keys, large, lookup, union_all
from tallyloom.operators.key_set import KeySet
from tallyloom.operators.ordered import has_large_group
from tallyloom.refunds.fact import (
    STOREFRONT,
    deduplicate_refunds,
    get_valid_refund_rows,
)
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.scratch import materialize
from tallyloom.sources.store import TableStore

ALLOCATION_TABLE = "refund_allocation"
NET_FACT = "order_line_net_fact"


def get_refundable_lines(raw: RawTables, refunds: DataFrame) -> DataFrame:
    """Return the lines of the refunded orders that are not cancelled and have positive ``line_cents``."""
    lines = raw.as_loaded("line_items").filter(
        is_not_cancelled("line_status") & (line_cents() > 0)
    )
    line_amounts = lines.select(
        "line_item_id", "order_id", line_cents().alias("line_cents")
    )
    return (
        KeySet(get_distinct_keys("order_id", refunds)).rows_of(line_amounts).distinct()
    )


def get_line_level_refunds(raw: RawTables, refunds: DataFrame) -> DataFrame:
    """Return storefront refund amounts per refund and line item."""
    join_keys = ["order_id", "refunded_at"]
    by_line = get_valid_refund_rows(raw, [STOREFRONT]).groupBy(
        *join_keys, "line_item_id"
    )
    refund_ids = refunds.filter(F.col("source") == STOREFRONT).select(
        *join_keys, "source", "refund_id"
    )
    return lookup(
        by_line.agg(F.sum("amount_in_cents").alias("amount_in_cents")),
        refund_ids,
        join_keys,
    )


def allocate_refunds(raw: RawTables) -> DataFrame:
    """Return one allocation per refund and line, summing exactly to the refund amount.

    Storefront refunds go to the lines they reference, without validation. Other refunds are prorated by value
    across the order's refundable lines; if there are none, the full amount is kept with a null ``line_item_id``.
    """
    refunds = materialize(deduplicate_refunds(raw))
    order_level_refunds = refunds.filter(F.col("source") != STOREFRONT).select(
        "source",
        "refund_id",
        "order_id",
        "refunded_at",
        F.col("amount_in_cents").alias("amount"),
    )
    lines = materialize(
        get_refundable_lines(raw, order_level_refunds).withColumnRenamed(
            "line_cents", "weight"
        )
    )
    refunds_with_weight = lookup(
        order_level_refunds,
        lines.groupBy("order_id").agg(F.sum("weight").alias("total_weight")),
        "order_id",
    )
    split_groups = has_large_group(lines.select("order_id"))
    shares = apportion(
        fan_out_join(refunds_with_weight, lines, ["order_id"]),
        ["source", "refund_id"],
        "line_item_id",
        split_groups,
    )
    allocations = union_all(
        [
            get_line_level_refunds(raw, refunds).withColumnRenamed(
                "amount_in_cents", "allocated_cents"
            ),
            shares.withColumnRenamed("share", "allocated_cents"),
            refunds_with_weight.filter(
                F.col("total_weight").isNull()
            ).withColumnRenamed("amount", "allocated_cents"),
        ]
    )
    return allocations.select(
        "source",
        "refund_id",
        "line_item_id",
        "order_id",
        "allocated_cents",
        "refunded_at",
    )


def compute_net_line_revenue(lines: DataFrame, allocations: DataFrame) -> DataFrame:
    """Return each line's gross, refunded and net amounts. The net amount may be negative."""
    refunds_by_line = allocations.groupBy("line_item_id").agg(
        F.sum("allocated_cents").alias("refunded_cents")
    )
    gross = zero_if_null(line_cents())
    refunded = zero_if_null("refunded_cents")
    return lines.join(large(refunds_by_line), "line_item_id", "left").select(
        "line_item_id",
        "order_id",
        "product_id",
        gross.alias("gross_cents"),
        refunded.alias("refunded_cents"),
        (gross - refunded).alias("net_cents"),
    )


def refund_allocation(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild the table that allocates every refund to order lines, in cents that add up exactly."""
    with TableStore(spark, target).transaction() as txn:
        return txn.replace(
            ALLOCATION_TABLE, allocate_refunds(RawTables.of(spark, source))
        ).drop("refunded_at")


def order_line_net_fact(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild the net line fact table with each line's gross, refunded and net amounts."""
    raw = RawTables.of(spark, source)
    with TableStore(spark, target).transaction() as txn:
        return txn.replace(
            NET_FACT,
            compute_net_line_revenue(raw.unique("line_items"), allocate_refunds(raw)),
        )
