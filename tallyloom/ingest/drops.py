"""Ingestion of reseller file drops. A drop should contain one CSV file for each of the nine raw tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.money import total
from tallyloom.ingest.records import (
    get_valid_records,
    expected_header_names,
    header_names,
    read_records,
    get_rejected_records,
)
from tallyloom.operators.joins import filter_by_keys, union_all
from tallyloom.session import run_concurrently
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.schemas import FEEDS, RAW_FEEDS
from tallyloom.sources.store import Snapshot, TableStore

DROP_STATUS_TABLE = "drop_status"
MISSING_FILES_TABLE = "missing_files"
REJECTED_RECORDS_TABLE = "rejected_records"

log = logging.getLogger(__name__)


def drop_status(files: DataFrame) -> DataFrame:
    """Return a status per drop and required feed: ``missing``, ``skipped`` (another file is missing) or ``loaded``."""
    required_feeds = F.lit(list(RAW_FEEDS))
    present_feeds = F.collect_set(F.when(F.col("feed").isin(*RAW_FEEDS), F.col("feed")))
    status = (
        F.when(~F.array_contains("present", F.col("feed")), "missing")
        .when(F.size("present") < len(RAW_FEEDS), "skipped")
        .otherwise("loaded")
    )
    drops = files.groupBy("drop_id").agg(present_feeds.alias("present"))
    return drops.withColumn("feed", F.explode(required_feeds)).select(
        "drop_id", "feed", status.alias("status")
    )


def get_complete_drops(snapshot: Snapshot) -> DataFrame:
    """Return the ids of the drops that contain all required files."""
    status = snapshot.read(DROP_STATUS_TABLE)
    return status.filter(
        (F.col("status") == "loaded") & (F.col("feed") == "orders")
    ).select("drop_id")


def load_drops(store: TableStore, files: DataFrame) -> None:
    """Atomically replace the nine raw tables with the valid records of the complete drops.

    Missing files are published to ``missing_files`` before anything is loaded. Invalid records are written to
    ``rejected_records``. The store's folder can then be used as the warehouse source.
    """
    status = drop_status(files)
    missing_count = store.publish(
        MISSING_FILES_TABLE, status.filter(F.col("status") == "missing").drop("status")
    ).count()
    if missing_count:
        log.warning(
            "%d files are missing and their drops are refused; see table %s",
            missing_count,
            MISSING_FILES_TABLE,
        )
    with store.transaction() as txn:
        txn.replace(DROP_STATUS_TABLE, status)
        records = read_records(
            filter_by_keys(files, get_complete_drops(txn), "drop_id"), RAW_FEEDS
        )
        tables = {
            FEEDS[feed].table: get_valid_records(records, feed) for feed in RAW_FEEDS
        } | {REJECTED_RECORDS_TABLE: get_rejected_records(records)}
        run_concurrently(
            store.spark, lambda name: txn.replace(name, tables[name]), tables
        )


def raw_csv_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the complete CSV drops into the raw tables and count valid and rejected records per drop and feed."""
    store = TableStore(spark, target)
    load_drops(store, RawTables.of(spark, source).as_loaded("csv_drops"))
    valid_dfs = [
        store.read(FEEDS[feed].table).select("drop_id", "feed", F.lit(1).alias("good"))
        for feed in RAW_FEEDS
    ]
    rejected_df = store.read(REJECTED_RECORDS_TABLE).select(
        "drop_id", "feed", F.lit(1).alias("bad")
    )
    return (
        union_all([store.read(DROP_STATUS_TABLE), *valid_dfs, rejected_df])
        .groupBy("drop_id", "feed")
        .agg(
            F.max("status").alias("status"),
            total("good").alias("good_rows"),
            total("bad").alias("bad_rows"),
        )
    )


def stg_orders_from_csv(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stage all order files as typed rows, quarantine invalid records, and return the union of both tables."""
    files = RawTables.of(spark, source).as_loaded("csv_drops")
    with TableStore(spark, target).transaction() as txn:
        records = read_records(files, ["orders"], require_key=True)
        tables = {
            "stg_orders": get_valid_records(records, "orders"),
            "stg_orders_quarantine": get_rejected_records(records),
        }
        stored_dfs = run_concurrently(
            spark, lambda name: txn.replace(name, tables[name]), tables
        )
    return union_all(stored_dfs).select(
        "file_path", "line_no", *FEEDS["orders"].columns, "reject_reason"
    )


def source_schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Report missing, extra and reordered columns for each file whose header differs from its feed's schema."""
    files = (
        RawTables.of(spark, source)
        .as_loaded("csv_drops")
        .filter(F.col("feed").isin(*RAW_FEEDS))
    )
    actual = F.col("found")
    expected = F.col("declared")
    return (
        files.withColumns(
            {"found": header_names(), "declared": expected_header_names(RAW_FEEDS)}
        )
        .filter(actual != expected)
        .select(
            "file_path",
            "feed",
            F.array_join(F.sort_array(F.array_except(expected, actual)), ",").alias(
                "missing_columns"
            ),
            F.array_join(F.sort_array(F.array_except(actual, expected)), ",").alias(
                "extra_columns"
            ),
            (
                F.array_intersect(actual, expected)
                != F.array_intersect(expected, actual)
            ).alias("reordered"),
        )
    )
