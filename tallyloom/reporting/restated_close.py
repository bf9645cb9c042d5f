"""Monthly close by product and tier, restated for corrections and late-arriving data."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.flags import is_real_order
from tallyloom.functions.money import line_cents, shipped_cents, total
from tallyloom.functions.times import moment, truncate_to_month
from tallyloom.history.tiers import with_tier_at_order
from tallyloom.incremental.corrections import (
    ENTITY_FEEDS,
    get_changed_ids,
    apply_corrections,
    extract_change_rows,
    get_latest_changes,
)
from tallyloom.operators.joins import large, lookup, union_all
from tallyloom.operators.key_set import KeySet
from tallyloom.plans.lookups import with_product_attributes
from tallyloom.refunds.allocation import allocate_refunds
from tallyloom.reporting.close import CLOSE_MEASURES, MOVEMENTS, roll_forward
from tallyloom.session import run_concurrently
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.schemas import FEEDS, ORDER_FEEDS, REFUND_FEEDS
from tallyloom.sources.scratch import materialize
from tallyloom.sources.store import TableStore

ACCOUNT_KEYS = ("product_id", "tier_at_order")
# The ``closes`` bitmask marks which closes include a row. Most rows are in both and only need to be joined once.
EARLIER, RESTATED = 1, 2
PREFIXES = {RESTATED: "", EARLIER: "earlier_"}


def restated_close_by_product_and_tier(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    closed_at: datetime | None = None,
) -> DataFrame:
    """Write a comparison of the restated and earlier closes by product, tier at order time and month.

    The earlier close excludes corrections and uses only rows loaded before ``closed_at``. By default there is
    no cutoff, so it reconciles to ``month_end_close``. The restated close includes all rows and corrections.
    Booked, shipped, refunded, net and unshipped cents each have a restated, ``earlier_...`` and ``delta_...`` column.
    Refunds are attributed to products through their line item allocation. Amounts with no matching line
    remain in the totals under a null product.
    """
    feeds = [
        *ORDER_FEEDS,
        *REFUND_FEEDS,
        "products",
        "merchant_versions",
        "order_changes",
    ]
    raw = RawTables.of(spark, source).require(feeds)
    with TableStore(spark, target).transaction() as txn:
        latest_changes = materialize(get_latest_changes(raw.as_loaded("order_changes")))
        movements = materialize(
            _aggregate_monthly_movements(raw, latest_changes, closed_at)
        )
        close_df = roll_forward(
            movements, ACCOUNT_KEYS, prefixes=tuple(PREFIXES.values())
        )
        report = with_product_attributes(close_df, raw, "product_name").select(
            "close_month",
            "product_id",
            "product_name",
            "tier_at_order",
            *CLOSE_MEASURES,
            *(f"earlier_{name}" for name in CLOSE_MEASURES),
            *(
                (F.col(name) - F.col(f"earlier_{name}")).alias(f"delta_{name}")
                for name in CLOSE_MEASURES
            ),
        )
        return txn.replace("restated_close", report)


def _aggregate_monthly_movements(
    raw: RawTables, latest_changes: DataFrame, closed_at: datetime | None
) -> DataFrame:
    """Sum booked, shipped and refunded cents by account and month into restated and ``earlier_...`` columns."""
    tables_by_close = {
        EARLIER: raw.loaded_before(closed_at),
        RESTATED: apply_corrections(raw, latest_changes),
    }
    is_before_cutoff = (
        F.col("loaded_at") < moment(closed_at) if closed_at else F.lit(True)
    )
    close_mask = (
        F.when(is_before_cutoff, EARLIER | RESTATED).otherwise(RESTATED).alias("closes")
    )

    bookings = _build_entity_versions(
        raw,
        latest_changes,
        "line",
        close_mask,
        "order_id",
        "product_id",
        line_cents().alias("booked_cents"),
    )
    prices = _build_entity_versions(
        raw, latest_changes, "line", close_mask, "product_id", "unit_price_in_cents"
    )
    shipment_headers = _deduplicate_feed(
        raw,
        "shipments",
        close_mask,
        "order_id",
        truncate_to_month("shipped_at").alias("close_month"),
    )
    shipment_lines = _deduplicate_feed(
        raw,
        "shipment_line_items",
        close_mask,
        "shipment_id",
        "line_item_id",
        "quantity_shipped",
    )
    shipments = _join_versions(
        _join_versions(shipment_lines, shipment_headers, "shipment_id"),
        prices,
        "line_item_id",
    )
    refunds = run_concurrently(
        raw.spark,
        lambda flag: _get_allocated_refunds(tables_by_close[flag]).withColumn(
            "closes", F.lit(flag)
        ),
        tables_by_close,
    )
    ledger_entries = [
        _to_ledger_entries(bookings, "booked_cents"),
        _to_ledger_entries(
            shipments.withColumn("shipped_cents", shipped_cents()),
            "shipped_cents",
            "close_month",
        ),
        _to_ledger_entries(
            union_all(refunds),
            "refunded_cents",
            truncate_to_month("refunded_at").alias("close_month"),
        ),
    ]

    orders = _build_entity_versions(
        raw,
        latest_changes,
        "order",
        close_mask,
        "merchant_id",
        "ordered_at",
        is_real_order().alias("is_real"),
    )
    orders = orders.filter("is_real").drop("is_real")
    # The earlier close may have assigned different tiers if merchant versions arrived after its cutoff.
    tier_sources = tables_by_close if closed_at else {EARLIER | RESTATED: raw}
    tiers = union_all(
        with_tier_at_order(_restrict_to_closes(orders, F.lit(mask)), tables)
        for mask, tables in tier_sources.items()
    )
    tiers = tiers.select(
        "order_id",
        "closes",
        "tier_at_order",
        truncate_to_month("ordered_at").alias("order_month"),
    )

    def sum_movement(name: str, flag: int) -> Column:
        is_included = (F.col("movement") == MOVEMENTS.index(name)) & (
            F.col("closes").bitwiseAND(flag) != 0
        )
        return total("cents", where=is_included).alias(PREFIXES[flag] + name)

    is_booking = F.col("movement") == MOVEMENTS.index("booked_cents")
    return (
        _join_versions(union_all(ledger_entries), tiers, "order_id")
        .withColumn(
            "close_month",
            F.when(is_booking, F.col("order_month")).otherwise(F.col("close_month")),
        )
        .groupBy(*ACCOUNT_KEYS, "close_month")
        .agg(*(sum_movement(name, flag) for flag in PREFIXES for name in MOVEMENTS))
    )


def _deduplicate_feed(raw: RawTables, feed: str, *columns: Column | str) -> DataFrame:
    """Deduplicate a feed, projecting to its key and the given columns before the shuffle."""
    return raw.as_loaded(feed).select(FEEDS[feed].key, *columns).distinct()


def _build_entity_versions(
    raw: RawTables,
    latest_changes: DataFrame,
    entity: str,
    close_mask: Column,
    *columns: Column | str,
) -> DataFrame:
    """Return an entity's rows, limiting superseded versions to the earlier close and corrections to the restated one."""
    feed = ENTITY_FEEDS[entity]
    key = FEEDS[feed].key
    df = raw.as_loaded(feed).select(key, close_mask, *columns)
    changed_keys = KeySet(get_changed_ids(latest_changes, entity))
    corrected_df = extract_change_rows(latest_changes, entity).select(
        key, F.lit(RESTATED).alias("closes"), *columns
    )
    superseded_df = _restrict_to_closes(changed_keys.rows_of(df), F.lit(EARLIER))
    return union_all(
        [changed_keys.other_rows_of(df), superseded_df, corrected_df]
    ).distinct()


def _restrict_to_closes(df: DataFrame, close_mask: Column) -> DataFrame:
    """Apply ``close_mask`` to the ``closes`` bitmask and drop rows with no flags left."""
    return df.withColumn("closes", F.col("closes").bitwiseAND(close_mask)).filter(
        F.col("closes") != 0
    )


def _join_versions(df: DataFrame, versions: DataFrame, join_key: str) -> DataFrame:
    """Join each row to its key's versions (at most one per close), keeping only closes common to both sides."""
    joined_df = lookup(
        df, large(versions.withColumnRenamed("closes", "known_in")), join_key, "inner"
    )
    return _restrict_to_closes(joined_df, F.col("known_in")).drop("known_in")


def _get_allocated_refunds(tables: RawTables) -> DataFrame:
    """Return refund allocations from the given tables, with each line item's product where known."""
    allocations = materialize(
        allocate_refunds(tables).select(
            "order_id", "line_item_id", "allocated_cents", "refunded_at"
        )
    )
    line_items = KeySet.of("line_item_id", allocations).rows_of(
        tables.as_loaded("line_items").select("line_item_id", "product_id")
    )
    refunds = lookup(allocations, large(line_items.distinct()), "line_item_id")
    return refunds.withColumnRenamed("allocated_cents", "refunded_cents")


def _to_ledger_entries(
    df: DataFrame, movement: str, *month_columns: Column | str
) -> DataFrame:
    """Project one movement's amounts to the long-format ledger schema shared by all movements."""
    movement_index = F.lit(MOVEMENTS.index(movement)).alias("movement")
    return df.select(
        "order_id",
        "product_id",
        "closes",
        movement_index,
        F.col(movement).alias("cents"),
        *month_columns,
    )
