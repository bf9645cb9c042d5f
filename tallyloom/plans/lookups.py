"""Current-state lookup tables for merchants and products."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.dedupe import first_per_key
from tallyloom.operators.joins import lookup
from tallyloom.plans.staging import build_staging_model
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.store import TableStore


def build_merchant_lookup(raw: RawTables) -> DataFrame:
    """Return one row per merchant."""
    return first_per_key(build_staging_model(raw, "merchants"), ["merchant_id"])


def build_product_lookup(raw: RawTables) -> DataFrame:
    """Return one row per product, with its list price in dollars."""
    return first_per_key(
        build_staging_model(raw, "products").drop("list_price_in_cents"), ["product_id"]
    )


def with_merchant(rows: DataFrame, raw: RawTables, *columns: str) -> DataFrame:
    """Join current merchant attributes on ``merchant_id``; unmatched rows get nulls."""
    merchants = first_per_key(
        raw.as_loaded("merchants").select("merchant_id", *columns), ["merchant_id"]
    )
    return lookup(rows, merchants, "merchant_id")


def with_product_attributes(
    rows: DataFrame, raw: RawTables, *columns: str
) -> DataFrame:
    """Join product catalogue attributes on ``product_id``; unmatched rows get nulls."""
    products = first_per_key(
        raw.as_loaded("products").select("product_id", *columns), ["product_id"]
    )
    return lookup(rows, products, "product_id")


def lkp_merchants(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the merchant lookup: one row per merchant, with its current attributes unmodified."""
    return TableStore(spark, target).publish(
        "lkp_merchants", build_merchant_lookup(RawTables.of(spark, source))
    )


def lkp_products(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the product lookup: one row per product, with its list price in dollars."""
    return TableStore(spark, target).publish(
        "lkp_products", build_product_lookup(RawTables.of(spark, source))
    )
