"""The line fact: one row per order line, with its price and revenue in dollars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.dedupe import first_per_key
from tallyloom.plans.audit_columns import AUDIT_COLUMNS, add_audit_columns
from tallyloom.plans.staging import select_staging_columns
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.store import TableStore

LINE_FACT = "order_line_fact"


def select_line_fact_columns(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Project order lines to the line fact schema, followed by ``extra_columns``."""
    return select_staging_columns(lines, "line_items", *extra_columns).select(
        "line_item_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        (F.col("quantity") * F.col("unit_price")).alias("line_revenue"),
        *extra_columns,
    )


def line_fact_rows(raw: RawTables) -> DataFrame:
    """Build one row per order line, regardless of its status or whether it has a matching order."""
    # Derive dollar amounts after the shuffle. Drop non-fact columns first so they cannot affect deduplication.
    lines = raw.as_loaded("line_items").drop("line_status", "loaded_at")
    return select_line_fact_columns(
        first_per_key(lines, ["line_item_id"]).withColumn("line_status", F.lit(None))
    )


def order_line_fact(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild the line fact: one row per order line, with price and revenue in dollars, null where unknown."""
    fact = add_audit_columns(line_fact_rows(RawTables.of(spark, source)))
    return TableStore(spark, target).publish(LINE_FACT, fact).drop(*AUDIT_COLUMNS)
