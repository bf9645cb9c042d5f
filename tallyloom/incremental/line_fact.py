"""Two load strategies for the line fact table: legacy append-only, and a merge that applies updates and deletes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.incremental.batches import (
    DEFAULT_BATCHES,
    split_by_load_time,
    filter_new_rows,
)
from tallyloom.incremental.corrections import (
    record_newer_changes,
    get_changed_ids,
    extract_change_rows,
)
from tallyloom.operators.dedupe import first_per_key
from tallyloom.operators.key_set import KeySet
from tallyloom.plans.audit_columns import (
    AUDIT_COLUMNS,
    update_audit_columns,
    add_audit_columns,
)
from tallyloom.plans.line_fact import (
    LINE_FACT,
    select_line_fact_columns,
    line_fact_rows,
)
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.store import TableStore


def append_new_lines(store: TableStore, changes: DataFrame) -> None:
    """Append the earliest row for each new line item id in a change log batch, ignoring later updates and deletes."""
    with store.transaction() as run:
        new_lines = filter_new_rows(
            extract_change_rows(changes, "line"), run, LINE_FACT, "line_item_id"
        )
        deduped_lines = first_per_key(
            new_lines, ["line_item_id"], ["loaded_at", "change_id"]
        )
        run.append(
            LINE_FACT,
            add_audit_columns(
                select_line_fact_columns(deduped_lines).withColumn(
                    "appended", F.lit(True)
                )
            ),
        )


def order_line_fact_append(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Initialize the line fact table, then append new lines from the change log without modifying existing rows."""
    raw = RawTables.of(spark, source)
    store = TableStore(spark, target)
    if not store.has(LINE_FACT):
        store.publish(
            LINE_FACT,
            add_audit_columns(line_fact_rows(raw).withColumn("appended", F.lit(False))),
        )
    for changes in split_by_load_time(raw, "order_changes", batches):
        append_new_lines(store, changes)
    return store.read(LINE_FACT).drop(*AUDIT_COLUMNS)


def merge_line_changes(
    store: TableStore, changes: DataFrame, run_at: datetime | None = None
) -> None:
    """Apply a batch of inserts, updates and deletes to the line fact table. Updates preserve ``created_at_dwh``."""
    with store.transaction() as run:
        new_changes = record_newer_changes(
            run, changes.filter(F.col("entity") == "line")
        )
        line_keys = KeySet(get_changed_ids(new_changes, "line"))
        upserts = select_line_fact_columns(
            extract_change_rows(new_changes, "line"), "change_id"
        ).withColumnRenamed("change_id", "last_change_id")
        existing_lines = line_keys.rows_of(run.read(LINE_FACT))
        run.upsert(
            LINE_FACT,
            update_audit_columns(upserts, existing_lines, "line_item_id", run_at),
            "line_item_id",
            replacing=line_keys.ids,
        )


def order_line_fact_upsert(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Initialize the line fact table, then merge inserts, updates and deletes from the change log."""
    raw = RawTables.of(spark, source)
    store = TableStore(spark, target)
    if not store.has(LINE_FACT):
        store.publish(
            LINE_FACT,
            add_audit_columns(
                line_fact_rows(raw).withColumn(
                    "last_change_id", F.lit(None).cast("long")
                )
            ),
        )
    for changes in split_by_load_time(raw, "order_changes", batches):
        merge_line_changes(store, changes)
    return store.read(LINE_FACT).drop(*AUDIT_COLUMNS)
