"""Backfill the stored daily report from a historical extract. Live rows always take precedence over historical rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.quality.checks import enforce_checks, not_null, unique
from tallyloom.sources.store import TableStore

REPORT_TABLE = "daily_revenue_with_history"
HISTORY_SCHEMA = "order_date date, daily_revenue double, orders bigint"


def upsert_live_days(store: TableStore, live_report: DataFrame) -> None:
    """Upsert live rows into the stored daily report, keyed on ``order_date``."""
    with store.transaction() as txn:
        txn.upsert(
            REPORT_TABLE, live_report.withColumn("origin", F.lit("live")), "order_date"
        )


def backfill_history(store: TableStore, history_path: str) -> DataFrame:
    """Backfill dates missing from the stored report using a Parquet extract, and return the full report.

    Reloading an extract is idempotent. Extracts with duplicate dates or null measures fail validation.
    """
    history = store.spark.read.schema(HISTORY_SCHEMA).parquet(history_path)
    enforce_checks(
        [
            unique("history", history, "order_date"),
            not_null("history", history, "daily_revenue", "orders"),
        ]
    )
    with store.transaction() as txn:
        if txn.has(REPORT_TABLE):
            existing_dates = txn.read(REPORT_TABLE).select(
                F.col("order_date").alias("stored_date")
            )
            history = history.join(
                existing_dates,
                F.col("order_date").eqNullSafe(F.col("stored_date")),
                "left_anti",
            )
        txn.upsert(
            REPORT_TABLE, history.withColumn("origin", F.lit("history")), "order_date"
        )
    return store.read(REPORT_TABLE)
