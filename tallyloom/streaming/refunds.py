"""Streaming refund fact. A late-arriving tender can complete or invalidate a match between feeds."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.incremental.batches import DEFAULT_BATCHES, filter_to_orders
from tallyloom.operators.key_set import KeySet
from tallyloom.refunds.fact import REFUND_FACT, deduplicate_refunds
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.schemas import REFUND_FEEDS
from tallyloom.sources.store import TableStore, Transaction
from tallyloom.streaming.memory import deduplicate_batch, get_dedup_state_table
from tallyloom.streaming.runner import StreamJob


def _update_refunds(run: Transaction, batch: DataFrame) -> None:
    """Recompute and replace all stored refunds for the orders affected by the batch."""
    new_rows = deduplicate_batch(run, batch, REFUND_FEEDS, whole_rows=True)
    history = RawTables(run.spark, lambda feed: run.read(get_dedup_state_table(feed)))
    affected_orders = KeySet.of("order_id", *map(new_rows.as_loaded, REFUND_FEEDS))
    run.upsert(
        REFUND_FACT,
        deduplicate_refunds(filter_to_orders(history, affected_orders)),
        "order_id",
        replacing=affected_orders.ids,
    )


REFUND_FACT_JOB = StreamJob(REFUND_FEEDS, _update_refunds)


def refund_fact_stream(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the three refund feeds into the refund fact, merging tenders and duplicates across batches."""
    store = REFUND_FACT_JOB.replay(
        RawTables.of(spark, source), TableStore(spark, target), batches
    )
    return store.read(REFUND_FACT).drop("tender_count")
