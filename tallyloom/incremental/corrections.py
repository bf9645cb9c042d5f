"""Change log processing for manual corrections to orders and line items.

The highest ``change_id`` per row takes precedence, regardless of arrival order. A delete removes the row, and any
other change replaces it entirely. Order deletes do not cascade, so the lines count again if the order is reinserted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.dedupe import last_per_key
from tallyloom.operators.key_set import KeySet
from tallyloom.sources.raw import RawTables
from tallyloom.sources.schemas import FEEDS
from tallyloom.sources.store import Transaction

APPLIED_CHANGES_TABLE = "applied_changes"
ENTITY_FEEDS = {"order": "orders", "line": "line_items"}


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the change with the highest ``change_id`` for each corrected row."""
    return last_per_key(changes, ["entity", "row_id"], ["change_id"])


def get_changed_ids(changes: DataFrame, entity: str) -> DataFrame:
    """Return the changed row ids for an entity, aliased to its key column."""
    return changes.filter(F.col("entity") == entity).select(_entity_key(entity))


def extract_change_rows(changes: DataFrame, entity: str) -> DataFrame:
    """Extract an entity's upsert rows in the schema of its feed, plus ``change_id``."""
    upserts = changes.filter((F.col("entity") == entity) & (F.col("op") != "delete"))
    return upserts.select(
        _entity_key(entity), f"{entity}_row.*", "loaded_at", "change_id"
    )


def apply_corrections(raw: RawTables, latest_changes: DataFrame) -> RawTables:
    """Return the feeds with the latest changes applied to orders and line items."""
    entity_by_feed = {feed: entity for entity, feed in ENTITY_FEEDS.items()}

    def read_feed(feed: str) -> DataFrame:
        if feed not in entity_by_feed:
            return raw.as_loaded(feed)
        unchanged_df = KeySet(
            get_changed_ids(latest_changes, entity_by_feed[feed])
        ).other_rows_of(raw.as_loaded(feed))
        return unchanged_df.unionByName(
            extract_change_rows(latest_changes, entity_by_feed[feed]).drop("change_id")
        )

    return RawTables(raw.spark, read_feed)


def record_newer_changes(run: Transaction, changes: DataFrame) -> DataFrame:
    """Record and return the batch's latest change per row, if it is newer than the one already applied.

    Deletes are retained as tombstones, so a late-arriving older change cannot undo them. The operation is
    idempotent: replaying a batch returns no changes.
    """
    latest_changes = get_latest_changes(changes).withColumn(
        "address", F.concat_ws(":", "entity", "row_id")
    )
    if run.has(APPLIED_CHANGES_TABLE):
        applied_changes = run.read(APPLIED_CHANGES_TABLE).select(
            "address", F.col("change_id").alias("applied_id")
        )
        is_newer = F.col("applied_id").isNull() | (
            F.col("change_id") > F.col("applied_id")
        )
        latest_changes = (
            latest_changes.join(applied_changes, "address", "left")
            .filter(is_newer)
            .drop("applied_id")
        )
    return run.upsert(APPLIED_CHANGES_TABLE, latest_changes, "address")


def _entity_key(entity: str) -> Column:
    return F.col("row_id").alias(FEEDS[ENTITY_FEEDS[entity]].key)
