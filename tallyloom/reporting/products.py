"""Product reports built from line items of non-test orders present in the orders table, regardless of status."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.money import line_cents, total
from tallyloom.functions.times import truncate_to_month
from tallyloom.plans.lookups import with_product_attributes
from tallyloom.plans.order_values import get_non_test_order_lines
from tallyloom.sources.raw import RawTables, Source


def top_products_per_merchant(
    spark: SparkSession, source: Source, top_n: int = 3
) -> DataFrame:
    """Return each merchant's ``top_n`` products by revenue, breaking ties by lowest product id.

    Spark applies the rank limit within each task before the shuffle, so even a merchant with a very large
    catalogue contributes only a few rows per task to its window partition.
    """
    raw = RawTables.of(spark, source)
    rank_window = Window.partitionBy("merchant_id").orderBy(
        F.desc("revenue_cents"), "product_id"
    )
    ranked = (
        get_non_test_order_lines(raw, "merchant_id")
        .dropna(subset=["merchant_id", "product_id"])
        .groupBy("merchant_id", "product_id")
        .agg(
            total("quantity").alias("units"), total(line_cents()).alias("revenue_cents")
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
    )
    enriched = with_product_attributes(ranked, raw, "product_name")
    return enriched.select(
        "merchant_id", "place", "product_id", "product_name", "units", "revenue_cents"
    )


def product_price_realization(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each product's monthly revenue with the value of the same units at list price."""
    raw = RawTables.of(spark, source)
    list_price = F.col("list_price_in_cents")
    sold_cents = F.sum(line_cents())
    list_cents = F.sum(F.col("quantity") * list_price)
    return (
        with_product_attributes(
            get_non_test_order_lines(raw, "ordered_at"), raw, "list_price_in_cents"
        )
        .dropna(subset=["quantity", "unit_price_in_cents", "list_price_in_cents"])
        .groupBy("product_id", truncate_to_month("ordered_at").alias("order_month"))
        .agg(
            F.sum("quantity").alias("units"),
            sold_cents.alias("sold_cents"),
            list_cents.alias("list_cents"),
            F.try_divide(sold_cents, list_cents).alias("realization"),
            F.count_if(F.col("unit_price_in_cents") > list_price).alias(
                "lines_above_list"
            ),
        )
    )
