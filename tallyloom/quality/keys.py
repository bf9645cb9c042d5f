"""Primary key and foreign key checks on the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.joins import union_all
from tallyloom.operators.key_set import KeySet
from tallyloom.operators.task_size import compute_in_small_tasks
from tallyloom.session import run_concurrently
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.schemas import FEEDS, RAW_FEEDS, REFUND_FEEDS
from tallyloom.sources.scratch import materialize

# Maps each parent feed to the feeds that reference it by foreign key.
CHILD_FEEDS = {
    "merchants": ("orders",),
    "products": ("line_items",),
    "orders": ("line_items", "shipments", *REFUND_FEEDS),
    "shipments": ("shipment_line_items",),
    "line_items": ("shipment_line_items", "refunds_shopify"),
}


def dq_duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return each duplicated primary key in the raw tables with its row count."""
    raw = RawTables.of(spark, source).require(RAW_FEEDS)
    keys = union_all(
        raw.as_loaded(feed).select(
            F.lit(feed).alias("feed"), F.col(FEEDS[feed].key).alias("key_value")
        )
        for feed in RAW_FEEDS
    )
    key_counts = (
        keys.dropna().groupBy("feed", "key_value").agg(F.count("*").alias("copies"))
    )
    return compute_in_small_tasks(
        key_counts.filter(F.col("copies") > 1), map(raw.as_loaded, RAW_FEEDS)
    )


def dq_orphans(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rows whose non-null foreign key has no matching parent, once per violated key.

    One aggregation per parent feed, over its primary keys and its children's foreign keys, finds the missing ids.
    Only ids are shuffled; the small set of missing ids is then used to filter the child rows.
    """
    raw = RawTables.of(spark, source).require(RAW_FEEDS)
    return union_all(
        run_concurrently(
            spark, lambda parent_feed: _find_orphans(raw, parent_feed), CHILD_FEEDS
        )
    ).distinct()


def _find_orphans(raw: RawTables, parent_feed: str) -> DataFrame:
    """Return the child rows that reference an id missing from the parent feed, including duplicates."""
    key_column = FEEDS[parent_feed].key
    child_rows = union_all(
        raw.as_loaded(feed).select(
            F.lit(feed).alias("feed"),
            F.col(FEEDS[feed].key).alias("row_id"),
            key_column,
        )
        for feed in CHILD_FEEDS[parent_feed]
    ).filter(F.col(key_column).isNotNull())
    ids = union_all(
        [
            raw.as_loaded(parent_feed).select(
                key_column, F.lit(True).alias("is_parent")
            ),
            child_rows.select(key_column),
        ]
    )
    parent_counts = ids.groupBy(key_column).agg(F.count("is_parent").alias("parents"))
    missing_keys = KeySet(
        materialize(parent_counts.filter(F.col("parents") == 0).select(key_column))
    )
    return missing_keys.rows_of(child_rows).select(
        "feed",
        "row_id",
        F.lit(key_column).alias("column_name"),
        F.col(key_column).alias("missing_id"),
    )
