"""Order audits: duplicate submission detection and monetary-unit sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.flags import is_real_order
from tallyloom.functions.money import floor_div
from tallyloom.functions.times import seconds_between, whole_seconds_between
from tallyloom.operators.ordered import has_large_group, add_preceding_aggregates
from tallyloom.plans.order_values import (
    get_non_test_orders_with_totals,
    with_line_totals,
)
from tallyloom.sources.raw import RawTables, Source

BUYER_KEY = ["merchant_id", "customer_id"]
BASKET_COLUMNS = ("product_id", "quantity", "unit_price_in_cents")


def double_submitted_orders(
    spark: SparkSession, source: Source, within_seconds: int = 600
) -> DataFrame:
    """Find non-test orders placed within ``within_seconds`` after one with the same customer, merchant and basket.

    Baskets are compared by line count and a 128-bit fingerprint made of two sums of line hashes. The sums are
    independent of line order and support partial aggregation, so a basket's lines are never collected.
    """
    raw = RawTables.of(spark, source)
    orders = raw.unique("orders", is_real_order()).dropna(
        subset=[*BUYER_KEY, "ordered_at"]
    )
    fingerprint = {
        f"fingerprint_{seed}": F.sum(_line_hash(seed).cast("decimal(28,0)"))
        for seed in (1, 2)
    }
    baskets = with_line_totals(
        orders.select("order_id", *BUYER_KEY, "ordered_at"), raw, **fingerprint
    )
    with_previous = add_preceding_aggregates(
        baskets.filter(F.col("line_count") > 0),
        [*BUYER_KEY, "line_count", *fingerprint],
        ["ordered_at", "order_id"],
        latest={
            "previous_order_id": F.col("order_id"),
            "previous_at": F.col("ordered_at"),
        },
        split=has_large_group(raw.as_loaded("orders").select(BUYER_KEY).dropna()),
    )
    return with_previous.filter(
        seconds_between("previous_at", "ordered_at") <= within_seconds
    ).select(
        "order_id",
        "previous_order_id",
        whole_seconds_between("previous_at", "ordered_at").alias("gap_seconds"),
        "revenue_cents",
    )


def revenue_audit_sample(
    spark: SparkSession, source: Source, interval_cents: int = 1_000_000
) -> DataFrame:
    """Return a deterministic monetary-unit sample: the non-test orders that cover a sampling interval's midpoint.

    Positive order values are accumulated in id order, so selection probability is proportional to value and an order
    worth a full interval is always selected. The running total is computed per range to avoid a single-task window.
    """
    orders = get_non_test_orders_with_totals(RawTables.of(spark, source)).select(
        "order_id", "merchant_id", "revenue_cents"
    )
    revenue = F.col("revenue_cents")
    prior_total = F.col("cents_before")

    def count_sample_points(cumulative_cents: Column) -> Column:
        return floor_div(cumulative_cents + interval_cents // 2, interval_cents)

    return (
        add_preceding_aggregates(
            orders.filter(revenue > 0), [], ["order_id"], sums={"cents_before": revenue}
        )
        .withColumns(
            {
                "running_cents": prior_total + revenue,
                "hits": count_sample_points(prior_total + revenue)
                - count_sample_points(prior_total),
            }
        )
        .filter(F.col("hits") > 0)
        .drop("cents_before")
    )


def _line_hash(seed: int) -> Column:
    """Hash a line's basket columns together with their null flags, because Spark's hash skips nulls."""
    return F.xxhash64(F.lit(seed), *BASKET_COLUMNS, *map(F.isnull, BASKET_COLUMNS))
