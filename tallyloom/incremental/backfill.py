"""Resumable backfill of the order fact table, partitioned by month."""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.times import moment, truncate_to_month
from tallyloom.incremental.batches import filter_to_orders
from tallyloom.operators.key_set import KeySet
from tallyloom.plans.order_values import get_orders_with_totals
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.store import TableStore

MONTHLY_FACT_TABLE = "order_fact_by_month"
UNDATED = "undated"


def backfill_months(
    store: TableStore,
    raw: RawTables,
    start: date | None = None,
    end: date | None = None,
    resume: bool = False,
    months_per_commit: int = 12,
) -> None:
    """Overwrite the partitions from the month of ``start`` (inclusive) to the month of ``end`` (exclusive).

    Orders with a null ``ordered_at`` go in a final partition, included only when ``end`` is None. Partitions are
    written in batches, and each commit checkpoints the completed months. With ``resume``, months already completed
    by the current backfill are skipped. Each row records the ``attempt`` number that wrote it.
    """
    finished_months = (
        set(store.progress.get("finished_months", [])) if resume else set()
    )
    attempt = store.progress.get("attempt", 0) + 1 if resume else 1
    orders = raw.as_loaded("orders").filter(_order_date_filter(start, end))
    stored_months = [
        month
        for month in store.partitions(MONTHLY_FACT_TABLE)
        if _is_month_in_range(month, start, end)
    ]
    source_months = [
        row[0] for row in orders.select(_month_label()).distinct().collect()
    ]
    pending_months = sorted({*stored_months, *source_months} - finished_months)
    for offset in range(0, max(len(pending_months), 1), months_per_commit):
        batch_months = pending_months[offset : offset + months_per_commit]
        batch_orders = orders.filter(_month_label().isin(batch_months))
        fact = get_orders_with_totals(
            filter_to_orders(raw, KeySet.of("order_id", batch_orders)).replacing(
                orders=batch_orders
            )
        )
        output_df = fact.drop("loaded_at").withColumns(
            {"order_month": truncate_to_month("ordered_at"), "attempt": F.lit(attempt)}
        )
        finished_months.update(batch_months)
        with store.transaction() as run:
            run.replace_partitions(
                MONTHLY_FACT_TABLE, output_df, _month_label(), batch_months
            )
            run.progress.update(
                attempt=attempt, finished_months=sorted(finished_months)
            )


def compute_control_totals(store: TableStore) -> DataFrame:
    """Return the order count, line count, revenue and backfill attempt for each stored month."""
    return (
        store.read(MONTHLY_FACT_TABLE)
        .groupBy("order_month")
        .agg(
            F.count("*").alias("orders"),
            F.sum("line_count").alias("line_count"),
            F.sum("revenue_cents").alias("revenue_cents"),
            F.max("attempt").alias("attempt"),
        )
    )


def order_fact_month_backfill(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    pause_before: date = date(2025, 7, 1),
) -> DataFrame:
    """Backfill the order fact table by month, pausing and resuming once, and return monthly control totals."""
    raw = RawTables.of(spark, source)
    store = TableStore(spark, target)
    backfill_months(store, raw, end=pause_before)
    backfill_months(store, raw, resume=True)
    return compute_control_totals(store)


def _month_label() -> Column:
    """Return the partition value: the month's first day in ISO format, or ``UNDATED``, which sorts last."""
    return F.coalesce(truncate_to_month("ordered_at").cast("string"), F.lit(UNDATED))


def _is_month_in_range(month: str, start: date | None, end: date | None) -> bool:
    on_or_after_start = start is None or month >= start.replace(day=1).isoformat()
    return on_or_after_start and (end is None or month < end.replace(day=1).isoformat())


def _order_date_filter(start: date | None, end: date | None) -> Column:
    """Build the month range filter from simple comparisons to allow Parquet predicate pushdown."""
    condition = F.lit(True)
    if start:
        condition &= F.col("ordered_at") >= moment(
            datetime.combine(start.replace(day=1), time())
        )
    if end:
        condition &= F.col("ordered_at") < moment(
            datetime.combine(end.replace(day=1), time())
        )
    return condition
