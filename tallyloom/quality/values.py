"""Accepted-value checks and profiling for status, flag, type and tier columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.joins import lookup, union_all
from tallyloom.sources.raw import RawTables, Source

# The documented statuses of an order line.
LINE_STATUSES = ("pending", "fulfilled", "cancelled", "refunded")

PROFILED_COLUMNS = {
    "orders": ["order_status", "is_test"],
    "line_items": ["line_status"],
    "merchants": ["customer_type", "tier"],
    "refunds_stripe": ["tender_type"],
}


def dq_accepted_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order lines whose non-null status does not exactly match a documented status."""
    invalid_lines = RawTables.of(spark, source).unique(
        "line_items", ~F.col("line_status").isin(*LINE_STATUSES)
    )
    return invalid_lines.select("line_item_id", "order_id", "line_status")


def dq_enum_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count and share of table rows for each value of each enum column, including null."""
    raw = RawTables.of(spark, source).require(PROFILED_COLUMNS)
    values = union_all(
        raw.unique(feed, by=columns).unpivot(
            [], columns, "column_name", "observed_value"
        )
        for feed, columns in PROFILED_COLUMNS.items()
    )
    counts = values.groupBy("column_name", "observed_value").agg(
        F.count("*").alias("row_count")
    )
    table_sizes = counts.groupBy("column_name").agg(
        F.sum("row_count").alias("table_rows")
    )
    share = F.col("row_count") / F.col("table_rows")
    return lookup(counts, table_sizes, "column_name").select(
        *counts.columns, share.alias("row_share")
    )
