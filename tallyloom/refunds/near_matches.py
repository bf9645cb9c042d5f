"""Find duplicate refunds that the refund fact misses because of clock drift between the two feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.money import floor_div
from tallyloom.functions.times import SECONDS_PER_DAY, MICROS_PER_SECOND, epoch_micros
from tallyloom.operators.matching import match_nearest
from tallyloom.refunds.fact import PAYMENTS, STOREFRONT, deduplicate_refunds
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.scratch import materialize


def refund_near_matches(
    spark: SparkSession, source: Source, max_drift_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Match storefront and payment refunds one-to-one on order and amount, nearest timestamps first.

    Every refund appears once, either matched (``exact`` or ``near``) or unmatched (``<source>_only``).
    """
    refunds = materialize(
        deduplicate_refunds(RawTables.of(spark, source), [STOREFRONT, PAYMENTS])
    )
    match_keys = ["order_id", "amount_in_cents"]
    has_exact_match = F.col("twin_refund_id").isNotNull()
    exact_matches = refunds.filter(has_exact_match).select(
        *match_keys,
        F.col("refund_id").alias("left_id"),
        F.col("twin_refund_id").alias("right_id"),
        F.lit(0).alias("gap"),
    )
    unmatched_refunds = refunds.filter(~has_exact_match).select(
        *match_keys,
        epoch_micros("refunded_at").alias("time"),
        (F.col("source") == STOREFRONT).alias("is_left"),
        F.col("refund_id").alias("id"),
    )
    outcome = (
        F.when(F.col("right_id").isNull(), f"{STOREFRONT}_only")
        .when(F.col("left_id").isNull(), f"{PAYMENTS}_only")
        .when(F.col("gap") == 0, "exact")
        .otherwise("near")
    )
    match_results = exact_matches.unionByName(
        match_nearest(
            unmatched_refunds, match_keys, max_drift_seconds * MICROS_PER_SECOND
        )
    )
    return match_results.select(
        F.col("left_id").alias("shopify_refund_id"),
        F.col("right_id").alias("stripe_refund_id"),
        *match_keys,
        floor_div(F.col("gap"), MICROS_PER_SECOND).alias("gap_seconds"),
        outcome.alias("outcome"),
    )
