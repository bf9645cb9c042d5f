"""Staging models: select each source's columns, cast their types and derive dollars from cents. No rows are dropped."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.schemas import FEEDS

CENTS_SUFFIX = "_in_cents"


def get_staging_expressions(feed: str) -> dict[str, str]:
    """Return the SQL expression for each column of a feed's staging model."""
    expressions = {}
    for name, data_type in FEEDS[feed].columns.items():
        expressions[name] = f"CAST({name} AS {data_type.simpleString()})"
        if name.endswith(CENTS_SUFFIX):
            expressions[name.removesuffix(CENTS_SUFFIX)] = (
                f"CAST({name} AS double) / 100"
            )
    return expressions


def select_staging_columns(df: DataFrame, feed: str, *extra_columns: str) -> DataFrame:
    """Project a feed's rows to its staging schema, followed by ``extra_columns``."""
    return df.selectExpr(
        *(f"{sql} AS {name}" for name, sql in get_staging_expressions(feed).items()),
        *extra_columns,
    )


def build_staging_model(raw: RawTables, feed: str) -> DataFrame:
    """Build the staging model for a feed."""
    return select_staging_columns(raw.as_loaded(feed), feed)


def stg_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return all raw order headers, cast to the staging schema."""
    return build_staging_model(RawTables.of(spark, source), "orders")


def stg_line_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return all raw order lines, with the unit price in both cents and dollars."""
    return build_staging_model(RawTables.of(spark, source), "line_items")


def stg_shipments(spark: SparkSession, source: Source) -> DataFrame:
    """Return all raw shipments, cast to the staging schema."""
    return build_staging_model(RawTables.of(spark, source), "shipments")


def stg_shipment_line_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return all raw shipment lines, cast to the staging schema."""
    return build_staging_model(RawTables.of(spark, source), "shipment_line_items")


def stg_merchants(spark: SparkSession, source: Source) -> DataFrame:
    """Return all raw merchant rows, cast to the staging schema."""
    return build_staging_model(RawTables.of(spark, source), "merchants")


def stg_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return all raw product rows, with the list price in both cents and dollars."""
    return build_staging_model(RawTables.of(spark, source), "products")
