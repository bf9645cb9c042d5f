"""Build the refund fact table.

Refunds arrive as one row per line (storefront), per tender (payment feed) or per order (POS). Rows of a feed with
the same order and timestamp form one refund. The feeds share no id, so a payment refund that matches a storefront
refund on order, timestamp and amount is a cross-feed duplicate: it is counted once and recorded in ``twin_refund_id``.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.money import total
from tallyloom.operators.joins import union_all
from tallyloom.quality.checks import enforce_checks, build_primary_key_checks
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.schemas import FEEDS
from tallyloom.sources.store import TableStore

STOREFRONT = "shopify"
PAYMENTS = "stripe"
POS = "internal_pos"
SOURCES = (STOREFRONT, PAYMENTS, POS)

REFUND_FACT = "refund_fact"


def refund_rows(raw: RawTables, sources: Iterable[str] = SOURCES) -> DataFrame:
    """Union and deduplicate the refund feeds, adding ``source`` and renaming the event time to ``refunded_at``."""
    feeds = {source: f"refunds_{source}" for source in sources}
    raw.require(feeds.values())
    rows = union_all(
        raw.as_loaded(feed)
        .withColumnRenamed(FEEDS[feed].event_time, "refunded_at")
        .withColumn("source", F.lit(source))
        for source, feed in feeds.items()
    )
    return rows.dropDuplicates(["source", "refund_id"])


def get_valid_refund_rows(
    raw: RawTables, sources: Iterable[str] = SOURCES
) -> DataFrame:
    """Return the rows with a non-null order, amount and timestamp, all of which are needed to identify a refund."""
    return refund_rows(raw, sources).dropna(
        subset=["order_id", "amount_in_cents", "refunded_at"]
    )


def deduplicate_refunds(raw: RawTables, sources: Iterable[str] = SOURCES) -> DataFrame:
    """Return one row per refund, keyed by its smallest row id, merging payment duplicates into storefront refunds.

    Cross-feed duplicates share an order and timestamp, so one aggregation on those keys both rolls up rows
    and matches duplicates. No join is needed.
    """
    by_order_and_time = get_valid_refund_rows(raw, sources).groupBy(
        "order_id", "refunded_at"
    )
    refunds_by_source = by_order_and_time.agg(
        *(_source_refund_agg(source).alias(source) for source in SOURCES)
    )
    storefront, payment, pos = map(F.col, SOURCES)
    merged = storefront.withField("tender_count", payment["tender_count"]).withField(
        "twin_refund_id", payment["refund_id"]
    )
    is_duplicate = storefront["amount_in_cents"] == payment["amount_in_cents"]
    refunds = F.when(is_duplicate, F.array(merged, pos)).otherwise(
        F.array(storefront, payment, pos)
    )
    return (
        refunds_by_source.select("order_id", "refunded_at", F.inline(refunds))
        .filter(F.col("refund_id").isNotNull())
        .select(
            "source",
            "refund_id",
            "order_id",
            "refunded_at",
            "amount_in_cents",
            "tender_count",
            "twin_refund_id",
        )
    )


def refunds_unified(spark: SparkSession, source: Source) -> DataFrame:
    """Return the three refund feeds in one schema, removing only the duplicates introduced by the loader."""
    return refund_rows(RawTables.of(spark, source)).select(
        "source",
        "refund_id",
        "order_id",
        "line_item_id",
        "qty_refunded",
        "tender_type",
        "amount_in_cents",
        "refunded_at",
    )


def refund_tenders(spark: SparkSession, source: Source) -> DataFrame:
    """Return each payment refund broken down by tender type: card, store credit and other."""
    tender = F.col("tender_type")
    return (
        get_valid_refund_rows(RawTables.of(spark, source), [PAYMENTS])
        .groupBy("order_id", F.col("refunded_at").alias("processed_at"))
        .agg(
            F.min("refund_id").alias("refund_id"),
            F.count("*").alias("tender_count"),
            F.sum("amount_in_cents").alias("amount_in_cents"),
            total("amount_in_cents", where=tender == "card").alias("card_cents"),
            total("amount_in_cents", where=tender == "store_credit").alias(
                "store_credit_cents"
            ),
        )
        .withColumn(
            "other_cents",
            F.col("amount_in_cents")
            - F.col("card_cents")
            - F.col("store_credit_cents"),
        )
    )


def refund_fact(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild the refund fact table with one row per refund, deduplicated across feeds.

    The new table is committed only if its primary key checks pass.
    """
    with TableStore(spark, target).transaction() as txn:
        fact = txn.replace(
            REFUND_FACT, deduplicate_refunds(RawTables.of(spark, source))
        )
        enforce_checks(
            build_primary_key_checks(REFUND_FACT, fact, "source", "refund_id")
        )
    return fact


def _source_refund_agg(source: str) -> Column:
    """Aggregate one feed's rows for an order and timestamp into a refund struct, with a null id if there are none."""
    from_source = F.col("source") == source
    return F.struct(
        F.lit(source).alias("source"),
        F.min(F.when(from_source, F.col("refund_id"))).alias("refund_id"),
        F.sum(F.when(from_source, F.col("amount_in_cents"))).alias("amount_in_cents"),
        F.count_if(from_source & F.lit(source == PAYMENTS)).alias("tender_count"),
        F.lit(None).cast("string").alias("twin_refund_id"),
    )
