"""Approximate aggregates from sketches that are built per task and keep their error bounds when merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.flags import is_real_order
from tallyloom.functions.times import truncate_to_month
from tallyloom.operators.joins import lookup, union_all
from tallyloom.plans.lookups import with_merchant
from tallyloom.plans.order_values import get_non_test_orders_with_totals
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.store import TableStore

SKETCH_LOG_BUCKETS = 14
QUANTILES = {"p50_cents": 0.5, "p90_cents": 0.9, "p99_cents": 0.99}
QUANTILE_ACCURACY = 2000
KEY_COLUMNS = {
    "merchant_id": "orders",
    "customer_id": "orders",
    "product_id": "line_items",
}


def approx_distinct_customers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Estimate distinct customers of non-test orders per merchant and month; null keys mark subtotals and the total.

    One HyperLogLog sketch is stored per merchant and month, and every estimate comes from merging these. The
    standard error is under 1 percent, and duplicate rows do not affect the result.
    """
    orders = RawTables.of(spark, source).as_loaded("orders").filter(is_real_order())
    # Hash the ids first because the sketch ignores empty strings.
    customer_sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), SKETCH_LOG_BUCKETS)
    sketches = (
        orders.dropna(subset=["merchant_id", "customer_id", "ordered_at"])
        .groupBy("merchant_id", truncate_to_month("ordered_at").alias("order_month"))
        .agg(customer_sketch.alias("buyers"))
    )
    stored = TableStore(spark, target).publish("customer_sketches", sketches)
    customer_count = F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customers")
    group_keys = ["merchant_id", "order_month"]
    # A cube emits no grand total row for empty input, whereas a global aggregate always does.
    subtotals = stored.groupingSets(
        [group_keys, ["merchant_id"], ["order_month"]], *group_keys
    ).agg(customer_count)
    return subtotals.unionByName(stored.agg(customer_count), allowMissingColumns=True)


def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper quantiles of non-test order values per month and current merchant tier.

    Each estimate is an actual order value, with a rank error of at most 1/2000 of the group size.
    """
    raw = RawTables.of(spark, source)
    quantiles = F.percentile_approx(
        "revenue_cents", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_merchant(get_non_test_orders_with_totals(raw), raw, "tier")
        .groupBy(truncate_to_month("ordered_at").alias("order_month"), "tier")
        .agg(
            F.count("*").alias("orders"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES))
        )
    )


def approx_heavy_keys(
    spark: SparkSession, source: Source, one_row_in: int = 200
) -> DataFrame:
    """Find the merchants, customers and products in at least ``1 / one_row_in`` of the raw rows that have that key."""
    raw = RawTables.of(spark, source)
    return union_all(
        _find_heavy_hitters(raw.as_loaded(feed), column, one_row_in)
        for column, feed in KEY_COLUMNS.items()
    )


def _find_heavy_hitters(df: DataFrame, column: str, one_row_in: int) -> DataFrame:
    """Find at most ``2 * one_row_in`` candidates with a Misra-Gries summary, then count only those."""
    values = df.select(F.col(column).alias("value")).filter(F.col("value").isNotNull())
    candidates = values.freqItems(["value"], support=0.5 / one_row_in).select(
        F.explode("value_freqItems").alias("key_value")
    )
    counts = (
        values.join(
            F.broadcast(candidates), F.col("value") == F.col("key_value"), "left"
        )
        .groupBy(F.lit(column).alias("column_name"), "key_value")
        .agg(F.count("*").alias("estimated_rows"))
    )
    totals = counts.groupBy("column_name").agg(
        F.sum("estimated_rows").alias("total_rows")
    )
    is_heavy_hitter = F.col("estimated_rows") * one_row_in >= F.col("total_rows")
    return lookup(counts, totals, "column_name").filter(
        F.col("key_value").isNotNull() & is_heavy_hitter
    )
