"""Validate orders for the order fact and quarantine those that fail, recording every failure reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.money import line_cents
from tallyloom.operators.joins import lookup
from tallyloom.plans.order_values import with_line_totals
from tallyloom.quality.checks import enforce_checks, build_primary_key_checks
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.scratch import materialize
from tallyloom.sources.store import TableStore

PUBLISHED_TABLE = "published_orders"
QUARANTINE_TABLE = "quarantined_orders"


def flag_orders_for_quarantine(raw: RawTables) -> DataFrame:
    """Return each order with its value and comma-separated quarantine ``reasons``, empty for a valid order."""
    orders = with_line_totals(
        raw.unique("orders"), raw, unpriced_lines=F.count_if(line_cents().isNull())
    )
    merchants = raw.unique("merchants").select(
        "merchant_id", F.lit(True).alias("merchant_known")
    )
    rules = {
        "unknown_merchant": F.col("merchant_known").isNull(),
        "no_order_time": F.col("ordered_at").isNull(),
        "no_lines": F.col("line_count") == 0,
        "unpriced_line": F.col("unpriced_lines") > 0,
    }
    reasons = F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    flagged_orders = lookup(orders, merchants, "merchant_id").withColumn(
        "reasons", reasons
    )
    return flagged_orders.drop("merchant_known", "unpriced_lines")


def order_fact_quarantine(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the published and quarantined orders in one transaction and return each order's destination."""
    with TableStore(spark, target).transaction() as txn:
        flagged_orders = materialize(
            flag_orders_for_quarantine(RawTables.of(spark, source))
        )
        published = txn.replace(
            PUBLISHED_TABLE, flagged_orders.filter(F.col("reasons") == "")
        )
        quarantined = txn.replace(
            QUARANTINE_TABLE, flagged_orders.filter(F.col("reasons") != "")
        )
        enforce_checks(build_primary_key_checks(PUBLISHED_TABLE, published, "order_id"))
    return (
        published.withColumn("destination", F.lit("published"))
        .unionByName(quarantined.withColumn("destination", F.lit("quarantined")))
        .select("order_id", "revenue_cents", "reasons", "destination")
    )
