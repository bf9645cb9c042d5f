"""Test that incremental jobs match a full rebuild after replays, out-of-order batches and interrupted runs."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from tallyloom.history.merchants import HISTORY_TABLE, merge_versions
from tallyloom.incremental import plain_sql
from tallyloom.incremental.backfill import (
    MONTHLY_FACT_TABLE,
    backfill_months,
    compute_control_totals,
)
from tallyloom.incremental.batches import split_by_load_time
from tallyloom.incremental.corrected_orders import (
    CORRECTED_FACT_TABLE,
    daily_revenue_change_merge,
    merge_corrections,
    order_fact_change_merge,
    write_corrected_fact,
)
from tallyloom.incremental.line_fact import (
    merge_line_changes,
    order_line_fact_append,
    order_line_fact_upsert,
)
from tallyloom.incremental.net_fact import refresh_net_fact
from tallyloom.incremental.order_fact import order_fact_incremental, refresh_order_fact
from tallyloom.plans.line_fact import LINE_FACT
from tallyloom.plans.order_fact import ORDER_FACT
from tallyloom.refunds.allocation import NET_FACT
from tallyloom.sources.raw import RawTables
from tallyloom.sources.store import TableStore
from tests.helpers import (
    assert_matches_sql,
    parse_ts,
    crash_on_commit,
    rows_of,
    table,
    write_feeds,
)

DAYS = [parse_ts(f"2025-06-0{day}") for day in range(1, 8)]


def test_interrupted_refresh_keeps_last_commit_and_can_be_retried(spark, messy, target):
    with crash_on_commit(2):
        order_fact_incremental(spark, messy, target)
    assert rows_of(
        TableStore(spark, target).read(ORDER_FACT).select("updated_at_dwh").distinct()
    ) == [(parse_ts("2026-01-01"),)]
    for _ in range(2):
        assert_matches_sql(
            order_fact_incremental(spark, messy, target),
            messy,
            plain_sql.ORDER_FACT_INCREMENTAL,
        )
        assert TableStore(spark, target).version == 3


def test_refresh_updates_only_affected_orders_and_handles_late_parent_rows(
    spark, tmp_path, target
):
    source = write_feeds(
        tmp_path / "raw",
        orders=table("order_id loaded_at", ("quiet", DAYS[0]), ("busy", DAYS[0])),
        shipment_line_items=table(
            "shipment_line_item_id shipment_id quantity_shipped loaded_at",
            ("X1", "S", 1, DAYS[1]),
            ("X2", "S", 2, DAYS[3]),
        ),
        shipments=table("shipment_id order_id loaded_at", ("S", "busy", DAYS[2])),
    )
    raw = RawTables.of(spark, source)
    store = TableStore(spark, target)
    for run_at, quantity_shipped, updated_at in zip(
        DAYS[1:], (0, 0, 1, 3), (DAYS[1], DAYS[1], DAYS[3], DAYS[4])
    ):
        refresh_order_fact(store, raw, run_at, loaded_before=run_at)
        assert rows_of(
            store.read(ORDER_FACT),
            "order_id quantity_shipped created_at_dwh updated_at_dwh",
        ) == [
            ("busy", quantity_shipped, DAYS[1], updated_at),
            ("quiet", 0, DAYS[1], DAYS[1]),
        ]


def test_corrections_handle_out_of_order_and_replayed_batches(spark, messy, tmp_path):
    raw = RawTables.of(spark, messy)
    uncorrected = raw.replacing(order_changes=raw.as_loaded("order_changes").limit(0))
    order_fact_change_merge(spark, uncorrected, str(tmp_path / "orders"), batches=1)
    order_line_fact_upsert(spark, uncorrected, str(tmp_path / "lines"), batches=1)
    order_store, line_store = (
        TableStore(spark, str(tmp_path / name)) for name in ("orders", "lines")
    )

    early_df, late_df = split_by_load_time(raw, "order_changes", 2)
    for changes_df in (late_df, early_df, late_df):
        merge_corrections(order_store, raw, changes_df, write_corrected_fact)
        merge_line_changes(line_store, changes_df)
    assert_matches_sql(
        order_store.read(CORRECTED_FACT_TABLE), messy, plain_sql.ORDER_FACT_CHANGE_MERGE
    )
    stored_lines_df = line_store.read(LINE_FACT).drop(
        "created_at_dwh", "updated_at_dwh"
    )
    assert_matches_sql(stored_lines_df, messy, plain_sql.ORDER_LINE_FACT_UPSERT)


@pytest.mark.parametrize("job", [daily_revenue_change_merge, order_line_fact_append])
def test_rerun_with_different_batch_count_is_idempotent(spark, messy, target, job):
    assert rows_of(job(spark, messy, target, batches=1)) == rows_of(
        job(spark, messy, target, batches=2)
    )


def test_daily_revenue_drops_days_with_no_remaining_orders(spark, tmp_path):
    source = write_feeds(
        tmp_path,
        orders=table("order_id ordered_at", ("O", DAYS[0])),
        line_items=table(
            "line_item_id order_id quantity unit_price_in_cents", ("L", "O", 1, 250)
        ),
        order_changes=table(
            "change_id entity row_id op order_row",
            (1, "order", "O", "upsert", {"ordered_at": DAYS[1]}),
        ),
    )
    assert rows_of(daily_revenue_change_merge(spark, source, batches=1)) == [
        (DAYS[1].date(), 2.5, 1)
    ]


def test_line_upsert_preserves_created_at_and_replay_preserves_updated_at(
    spark, tmp_path, target
):
    source = write_feeds(
        tmp_path / "raw",
        line_items=table("line_item_id quantity", ("L", 1)),
        order_changes=table(
            "change_id entity row_id op line_row",
            (1, "line", "L", "upsert", {"quantity": 2}),
        ),
    )
    raw = RawTables.of(spark, source)
    changes_df = raw.as_loaded("order_changes")
    order_line_fact_upsert(
        spark, raw.replacing(order_changes=changes_df.limit(0)), target, batches=1
    )
    store = TableStore(spark, target)
    created_at = store.read(LINE_FACT).first().created_at_dwh
    for run_at in DAYS[:2]:
        merge_line_changes(store, changes_df, run_at)
        assert rows_of(
            store.read(LINE_FACT), "quantity created_at_dwh updated_at_dwh"
        ) == [(2, created_at, DAYS[0])]


def test_late_versions_split_and_merge_validity_periods(spark, tmp_path, target):
    versions = [
        (1, "STD", DAYS[0]),
        (2, "STD", DAYS[4]),
        (3, "ENT", DAYS[2]),
        (4, "STD", DAYS[2]),
    ]
    rows = table(
        "version_id tier changed_at merchant_id",
        *((*version, "M") for version in versions),
    )
    df = RawTables.of(
        spark, write_feeds(tmp_path / "raw", merchant_versions=rows)
    ).as_loaded("merchant_versions")
    merged = [(DAYS[0], None, "STD")]
    split = [
        (DAYS[0], DAYS[2], "STD"),
        (DAYS[2], DAYS[4], "ENT"),
        (DAYS[4], None, "STD"),
    ]
    store = TableStore(spark, target)
    for version_ids, expected_periods in (
        ([1, 2], merged),
        ([3], split),
        ([4], merged),
        ([3], merged),
    ):
        merge_versions(store, df.filter(F.col("version_id").isin(version_ids)))
        assert (
            rows_of(store.read(HISTORY_TABLE), "valid_from valid_to tier")
            == expected_periods
        )


def test_correction_and_late_duplicate_reallocate_stored_refund(
    spark, tmp_path, target
):
    corrected_line = {"order_id": "O", "quantity": 3, "unit_price_in_cents": 100}
    source = write_feeds(
        tmp_path / "raw",
        line_items=table(
            "line_item_id order_id quantity unit_price_in_cents",
            ("A", "O", 1, 100),
            ("B", "O", 1, 100),
            ("C", "P", 1, 100),
        ),
        refunds_stripe=table(
            "refund_id order_id amount_in_cents processed_at", ("R", "O", 40, DAYS[0])
        ),
        order_changes=table(
            "change_id entity row_id op line_row loaded_at",
            (1, "line", "B", "upsert", corrected_line, DAYS[1]),
        ),
        refunds_shopify=table(
            "refund_id order_id line_item_id amount_in_cents refunded_at loaded_at",
            ("R", "O", "C", 40, DAYS[0], DAYS[2]),
        ),
    )
    raw = RawTables.of(spark, source)
    store = TableStore(spark, target)
    for load_cutoff, expected_cents in zip(
        DAYS[1:], ([20, 20, 0], [10, 30, 0], [0, 0, 40])
    ):
        refresh_net_fact(store, raw, load_cutoff)
        assert rows_of(store.read(NET_FACT), "line_item_id refunded_cents") == list(
            zip("ABC", expected_cents)
        )


def test_backfill_resumes_without_rewriting_completed_months(spark, messy, target):
    backfill = partial(
        backfill_months, raw=RawTables.of(spark, messy), months_per_commit=6
    )
    with crash_on_commit(2):
        backfill(TableStore(spark, target))
    store = TableStore(spark, target)
    committed_files = set(store.read(MONTHLY_FACT_TABLE).inputFiles())
    backfill(store, resume=True)
    assert committed_files < set(store.read(MONTHLY_FACT_TABLE).inputFiles())
    assert_matches_sql(
        compute_control_totals(store), messy, plain_sql.ORDER_FACT_MONTH_BACKFILL
    )


def test_backfill_with_empty_source_clears_only_its_date_range(spark, tmp_path, target):
    orders = table(
        "order_id ordered_at",
        ("A", parse_ts("2025-05-31")),
        ("B", parse_ts("2025-06-01")),
        ("C", None),
    )
    store = TableStore(spark, target)
    backfill_months(
        store, RawTables.of(spark, write_feeds(tmp_path / "before", orders=orders))
    )
    backfill_months(
        store,
        RawTables.of(spark, write_feeds(tmp_path / "after")),
        date(2025, 6, 1),
        date(2025, 7, 1),
    )
    assert rows_of(store.read(MONTHLY_FACT_TABLE), "order_id") == [("A",), ("C",)]
