"""Market basket analysis: products that are frequently bought together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.itemsets import find_frequent_itemsets
from tallyloom.operators.joins import filter_by_keys, large
from tallyloom.plans.order_values import get_non_test_orders
from tallyloom.sources.raw import RawTables, Source


def frequent_product_bundles(
    spark: SparkSession,
    source: Source,
    min_orders: int = 10,
    one_order_in: int = 5000,
    max_size: int = 4,
) -> DataFrame:
    """Return the product sets in at least ``min_orders`` non-test orders, with minimum support ``1 / one_order_in``."""
    raw = RawTables.of(spark, source)
    order_products = (
        raw.as_loaded("line_items").select("order_id", "product_id").dropna().distinct()
    )
    lines = filter_by_keys(order_products, large(get_non_test_orders(raw)), "order_id")
    bundles = find_frequent_itemsets(
        lines.select(
            F.col("order_id").alias("basket"), F.col("product_id").alias("item")
        ),
        min_baskets=lambda basket_count: max(
            min_orders, -(-basket_count // one_order_in)
        ),
        max_size=max_size,
    )
    return bundles.select(
        F.array_join("items", ",").alias("products"),
        F.size("items").alias("bundle_size"),
        F.col("baskets").alias("orders"),
        "support",
    )
