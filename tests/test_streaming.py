"""Test that streaming jobs give exactly-once results regardless of arrival order or point of failure."""

import pytest
from pyspark.sql import functions as F

from tallyloom.incremental.daily_totals import DAILY_TOTALS
from tallyloom.incremental.order_fact import MEASURES
from tallyloom.plans.order_fact import ORDER_FACT
from tallyloom.refunds.fact import REFUND_FACT
from tallyloom.reporting.daily import format_daily_report
from tallyloom.reporting.plain_sql import DAILY_REVENUE
from tallyloom.sources.raw import RawTables
from tallyloom.sources.store import TableStore
from tallyloom.streaming import orders as order_streams
from tallyloom.streaming import plain_sql
from tallyloom.streaming.memory import adjust_totals
from tallyloom.streaming.orders import (
    DAILY_REVENUE_JOB,
    ORDER_TOTALS,
    build_order_fact_job,
)
from tallyloom.streaming.refunds import REFUND_FACT_JOB
from tallyloom.streaming.shipments import (
    ALERTS_TABLE,
    HOURLY_TABLE,
    HOURLY_SHIPMENTS_JOB,
    LATE_SHIPMENT_ALERTS_JOB,
    LATE_OR_UNDATED_TABLE,
    WATCHLIST_TABLE,
    hourly_shipments_stream,
    late_shipment_alerts_stream,
)
from tests.helpers import (
    assert_matches_sql,
    parse_ts,
    crash_on_commit,
    rows_of,
    table,
    write_feeds,
)


def day(day_of_month: int):
    return parse_ts(f"2025-06-{day_of_month:02}")


def process_daily_batches(spark, job, source, target, days):
    """Process the rows loaded on each day as one micro-batch, yielding the table store after each."""
    raw = RawTables.of(spark, source)
    store = TableStore(spark, target)
    landing_dir = f"{target}-landing"
    for day_of_month in days:
        job.land(
            raw.loaded_between(day(day_of_month), day(day_of_month + 1)), landing_dir
        )
        job.start(store, landing_dir).awaitTermination()
        yield store


def test_stream_resumes_after_crash(spark, messy, target):
    with crash_on_commit(4):
        hourly_shipments_stream(spark, messy, target)
    assert TableStore(spark, target).progress["batch_id"] == 0
    assert_matches_sql(
        hourly_shipments_stream(spark, messy, target),
        messy,
        plain_sql.HOURLY_SHIPMENTS_STREAM,
    )
    assert_matches_sql(
        TableStore(spark, target).read(LATE_OR_UNDATED_TABLE),
        messy,
        "SELECT DISTINCT * FROM raw_shipments WHERE shipped_at IS NULL OR loaded_at > shipped_at + INTERVAL 48 HOUR",
    )


def test_state_survives_crash_between_table_commit_and_checkpoint_commit(
    spark, messy, target
):
    with crash_on_commit(4, just_after=True):
        late_shipment_alerts_stream(spark, messy, target)
    assert TableStore(spark, target).progress["batch_id"] == 1
    assert_matches_sql(
        late_shipment_alerts_stream(spark, messy, target),
        messy,
        plain_sql.LATE_SHIPMENT_ALERTS_STREAM,
    )


def test_batch_replay_is_idempotent_with_same_or_new_batch_id(spark, messy, target):
    store = TableStore(spark, target)
    batch_df = HOURLY_SHIPMENTS_JOB.tagged(RawTables.of(spark, messy))
    for batch_id in (0, 0, 1):
        HOURLY_SHIPMENTS_JOB.process(store, batch_df, batch_id)
    assert store.version == 2
    assert_matches_sql(
        store.read(HOURLY_TABLE), messy, plain_sql.HOURLY_SHIPMENTS_STREAM
    )


def test_out_of_order_files_with_duplicates_match_batch_result(spark, messy, tmp_path):
    raw = RawTables.of(spark, messy)
    landing_dir = str(tmp_path / "landing")
    job = build_order_fact_job(raw)
    tagged_df = job.tagged(raw).coalesce(1)
    bucket = F.pmod(F.hash(*tagged_df.columns), F.lit(3))
    for batch_filter in (bucket != 0, bucket != 1):
        tagged_df.filter(batch_filter).write.parquet(
            landing_dir, mode="append", partitionBy="stream"
        )

    fact_store, daily_store = (
        TableStore(spark, str(tmp_path / name)) for name in ("facts", "days")
    )
    job.start(fact_store, landing_dir, max_files_per_batch=1).awaitTermination()
    DAILY_REVENUE_JOB.start(
        daily_store, landing_dir, max_files_per_batch=1
    ).awaitTermination()
    assert fact_store.progress["batch_id"] == daily_store.progress["batch_id"] == 1
    fact_df = fact_store.read(ORDER_FACT).select(
        "order_id", "merchant_id", "merchant_name", "ordered_at", *MEASURES
    )
    assert_matches_sql(fact_df, messy, plain_sql.ORDER_FACT_STREAM)
    assert_matches_sql(
        format_daily_report(daily_store.read(DAILY_TOTALS)), messy, DAILY_REVENUE
    )


def test_running_query_picks_up_new_files(spark, messy, tmp_path, target):
    store = TableStore(spark, target)
    landing_dir = str(tmp_path / "landing")
    query = HOURLY_SHIPMENTS_JOB.start(store, landing_dir, every="200 milliseconds")
    try:
        HOURLY_SHIPMENTS_JOB.land(RawTables.of(spark, messy), landing_dir)
        # The first call may return after a trigger that listed the directory before the files arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        store.read(HOURLY_TABLE), messy, plain_sql.HOURLY_SHIPMENTS_STREAM
    )


def test_alerts_are_raised_updated_and_retracted_as_time_advances(
    spark, tmp_path, target
):
    source = write_feeds(
        tmp_path / "raw",
        orders=table("order_id ordered_at loaded_at", ("O", day(1), day(1))),
        shipments=table(
            "shipment_id order_id shipped_at loaded_at",
            ("S1", "another", None, day(15)),
            ("S2", "another", None, day(16)),
            ("S3", "O", day(17), day(17)),
            ("S4", "O", day(15), day(18)),
        ),
    )
    states = process_daily_batches(
        spark, LATE_SHIPMENT_ALERTS_JOB, source, target, [1, 15, 16, 17, 18]
    )
    alerts = [rows_of(store.read(ALERTS_TABLE), "alert") for store in states]
    assert alerts == [[], [], [("unshipped",)], [("shipped_late",)], []]


def test_late_arriving_tenders_create_then_invalidate_refund_match(
    spark, tmp_path, target
):
    source = write_feeds(
        tmp_path / "raw",
        refunds_shopify=table(
            "refund_id order_id amount_in_cents refunded_at", ("A", "O", 20, day(1))
        ),
        refunds_stripe=table(
            "refund_id order_id amount_in_cents processed_at loaded_at",
            *((f"B{i}", "O", 10, day(1), day(i)) for i in (1, 2, 3)),
        ),
    )
    states = process_daily_batches(spark, REFUND_FACT_JOB, source, target, [1, 2, 3])
    assert [
        rows_of(store.read(REFUND_FACT), "refund_id amount_in_cents twin_refund_id")
        for store in states
    ] == [
        [("A", 20, None), ("B1", 10, None)],
        [("A", 20, "B1")],
        [("A", 20, None), ("B1", 30, None)],
    ]


def test_small_batch_does_not_reaggregate_history(spark, tmp_path, target, monkeypatch):
    history = [(f"L{i}", f"O{i % 50:02}", 1, 10, day(1)) for i in range(2000)]
    source = write_feeds(
        tmp_path / "raw",
        orders=table("order_id", *((f"O{i:02}",) for i in range(50))),
        line_items=table(
            "line_item_id order_id quantity unit_price_in_cents loaded_at",
            *history,
            ("A", "O00", 1, 5, day(2)),
            ("Z", "O49", 1, 5, day(2)),
        ),
    )
    aggregated_row_counts = []

    def adjust_totals_spy(run, name, key, entries, merges):
        change = adjust_totals(run, name, key, entries, merges)
        aggregated_row_counts.append(
            (name, sum(df.count() for df in (*entries, change.before)))
        )
        return change

    monkeypatch.setattr(order_streams, "adjust_totals", adjust_totals_spy)
    *_, store = process_daily_batches(
        spark, build_order_fact_job(source), source, target, [1, 2]
    )
    assert aggregated_row_counts[-1] == (ORDER_TOTALS, 4)
    assert rows_of(
        store.read(ORDER_FACT).filter("revenue_cents = 405"), "order_id"
    ) == [("O00",), ("O49",)]


def test_no_tombstone_is_written_for_orders_never_on_watchlist(spark, tmp_path, target):
    source = write_feeds(
        tmp_path / "raw",
        orders=table(
            "order_id ordered_at loaded_at",
            ("waits", day(1), day(1)),
            ("prompt", day(2), day(2)),
        ),
        shipments=table(
            "shipment_id order_id shipped_at loaded_at",
            *((order_id, order_id, day(2), day(2)) for order_id in ("waits", "prompt")),
        ),
    )
    list(process_daily_batches(spark, LATE_SHIPMENT_ALERTS_JOB, source, target, [1, 2]))
    written_df = spark.read.parquet(
        f"{target}/{WATCHLIST_TABLE}", recursiveFileLookup=True
    )
    assert rows_of(written_df, "order_id _deleted") == [
        ("waits", False),
        ("waits", True),
    ]


def test_rejects_target_with_outdated_state_format(spark, target):
    store = TableStore(spark, target)
    with store.transaction() as txn:
        txn.progress["batch_id"] = 0
    with pytest.raises(ValueError, match="new target"):
        DAILY_REVENUE_JOB.start(store, f"{target}-landing")
