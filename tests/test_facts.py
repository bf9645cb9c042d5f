"""Test the order fact tables and downstream reports on a dataset small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyloom.plans.legacy_order_fact import order_fact_as_is
from tallyloom.plans.order_fact import ORDER_FACT, order_fact, build_order_fact_checks
from tallyloom.quality.checks import ChecksFailed, enforce_checks
from tallyloom.quality.feed_health import source_freshness
from tallyloom.quality.quarantine import (
    PUBLISHED_TABLE,
    QUARANTINE_TABLE,
    order_fact_quarantine,
)
from tallyloom.quality.suite import build_source_checks
from tallyloom.reporting.close import month_end_close
from tallyloom.reporting.daily import daily_revenue
from tallyloom.reporting.history_backfill import backfill_history, upsert_live_days
from tallyloom.reporting.reconciliation import (
    revenue_gap_by_order,
    revenue_reconciliation_as_is,
)
from tallyloom.reporting.restated_close import restated_close_by_product_and_tier
from tallyloom.sources.raw import RawTables
from tallyloom.sources.store import TableStore
from tests.helpers import (
    parse_ts,
    crash_on_commit,
    create_df,
    rows_of,
    table,
    write_feeds,
)

JANUARY = parse_ts("2025-01-10")
FEBRUARY = parse_ts("2025-02-10")
MARCH = parse_ts("2025-03-10")
SHOP_TABLES = {
    "merchants": table("merchant_id merchant_name", ("M", "Shop"), ("M", "Shop")),
    "orders": table(
        "order_id merchant_id ordered_at",
        ("split", "M", JANUARY),
        ("short", "M", JANUARY),
        ("waiting", "M", FEBRUARY),
        ("repeated", "M", FEBRUARY),
        ("repeated", "M", FEBRUARY),
        ("empty", "nobody", None),
    ),
    "line_items": table(
        "line_item_id order_id quantity unit_price_in_cents",
        ("L1", "split", 1, 1000),
        ("L2", "split", 2, 200),
        ("L3", "short", 3, 100),
        ("L4", "waiting", 1, 700),
        *[("L5", "repeated", 1, 50)] * 3,
    ),
    "shipments": table(
        "shipment_id order_id shipped_at",
        ("S0", "split", None),
        ("S2", "split", FEBRUARY),
        ("S1", "split", FEBRUARY),
        ("S3", "short", JANUARY),
        ("S4", "repeated", MARCH),
    ),
    "shipment_line_items": table(
        "shipment_line_item_id shipment_id line_item_id quantity_shipped",
        ("X1", "S2", "L1", 1),
        ("X2", "S1", "L2", 2),
        ("X3", "S3", "L3", 2),
        ("X4", "S4", "L5", 1),
    ),
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("shop"), **SHOP_TABLES)


def test_documented_revenue_includes_all_ordered_items(spark, shop):
    assert rows_of(
        order_fact(spark, shop),
        "order_id merchant_name shipment_count quantity_shipped revenue",
    ) == [
        ("empty", None, 0, 0, 0.0),
        ("repeated", "Shop", 1, 1, 0.5),
        ("short", "Shop", 1, 2, 3.0),
        ("split", "Shop", 3, 3, 14.0),
        ("waiting", "Shop", 0, 0, 7.0),
    ]


def test_cancelled_lines_count_unless_excluded(spark, tmp_path):
    lines = [
        {**SHOP_TABLES["line_items"][0], "line_status": "cancelled"},
        SHOP_TABLES["line_items"][1],
    ]
    source = write_feeds(tmp_path, orders=SHOP_TABLES["orders"][:1], line_items=lines)
    assert [
        order_fact(spark, source, exclude_cancelled=flag).first().revenue
        for flag in (False, True)
    ] == [14.0, 4.0]


def test_legacy_revenue_uses_first_shipment_and_fans_out_on_duplicates(spark, shop):
    assert rows_of(
        order_fact_as_is(spark, shop),
        "order_id shipped_at line_count total_quantity revenue",
    ) == [
        ("empty", None, 0, None, None),
        ("repeated", MARCH, 1, 6, 3.0),
        ("short", JANUARY, 1, 2, 2.0),
        ("split", FEBRUARY, 1, 2, 4.0),
        ("waiting", None, 0, None, None),
    ]


def test_revenue_gap_is_broken_down_by_cause(spark, shop):
    columns = "order_id repeated_cents later_shipments_cents no_shipment_cents unshipped_cents"
    assert rows_of(revenue_gap_by_order(spark, shop), columns) == [
        ("empty", 0, 0, 0, 0),
        ("repeated", 250, 0, 0, 0),
        ("short", 0, 0, 0, 100),
        ("split", 0, 1000, 0, 0),
        ("waiting", 0, 0, 700, 0),
    ]


@pytest.mark.parametrize(
    ("cents", "shipped", "warnings"), [(100, 1, 0), (101, 1, 1), (101, None, 0)]
)
def test_legacy_reconciliation_warns_above_one_dollar_and_ignores_nulls(
    spark, tmp_path, cents, shipped, warnings
):
    lines = [{**SHOP_TABLES["line_items"][1], "unit_price_in_cents": cents}]
    shipment_lines = [
        {**SHOP_TABLES["shipment_line_items"][1], "quantity_shipped": shipped}
    ]
    source = write_feeds(
        tmp_path,
        **{**SHOP_TABLES, "line_items": lines, "shipment_line_items": shipment_lines},
    )
    assert revenue_reconciliation_as_is(spark, source).count() == warnings


def test_empty_fact_is_not_published(spark, shop, tmp_path, target):
    order_fact(spark, shop, target)
    with pytest.raises(ChecksFailed):
        order_fact(spark, write_feeds(tmp_path / "empty"), target)
    stored_df = TableStore(spark, target).read(ORDER_FACT)
    assert stored_df.filter("created_at_dwh = updated_at_dwh").count() == 5


def test_duplicate_fact_rows_fail_uniqueness_and_reconciliation_checks(
    spark, shop, target
):
    order_fact(spark, shop, target)
    fact_df = TableStore(spark, target).read(ORDER_FACT)
    with pytest.raises(ChecksFailed) as exc_info:
        enforce_checks(
            build_order_fact_checks(fact_df.union(fact_df), RawTables.of(spark, shop))
        )
    assert exc_info.value.failures == {
        "unique_order_fact_order_id": 5,
        "order_fact_reconciles_with_lines": 1,
    }


def test_published_and_quarantine_tables_commit_atomically(spark, shop, messy, target):
    order_fact_quarantine(spark, shop, target)
    with crash_on_commit():
        order_fact_quarantine(spark, messy, target)
    store = TableStore(spark, target)
    assert store.read(PUBLISHED_TABLE).count() == 4
    assert rows_of(store.read(QUARANTINE_TABLE), "reasons") == [
        ("unknown_merchant,no_order_time,no_lines",)
    ]


def test_paid_pending_order_only_warns(spark, tmp_path, caplog):
    source = write_feeds(
        tmp_path,
        orders=table("order_id order_status paid_at", ("O1", "pending", JANUARY)),
    )
    enforce_checks(build_source_checks(RawTables.of(spark, source)))
    assert "warn dq_paid_at: 1 violations" in caplog.text


def test_freshness_warns_after_one_day_and_errors_after_two(spark, tmp_path):
    source = write_feeds(
        tmp_path,
        orders=table("order_id loaded_at", ("O", parse_ts("2025-01-09"))),
        line_items=table("line_item_id loaded_at", ("L", parse_ts("2025-01-08"))),
        shipments=table("shipment_id loaded_at", ("S", parse_ts("2025-01-07 23:30"))),
    )
    report = {
        feed: rest
        for feed, *rest in rows_of(
            source_freshness(spark, source, JANUARY), "feed age_hours status"
        )
    }
    assert [
        report[feed] for feed in ("orders", "line_items", "shipments", "refunds_stripe")
    ] == [
        [24.0, "pass"],
        [48.0, "warn"],
        [48.5, "error"],
        [None, "error"],
    ]


def test_daily_revenue_is_sorted_by_date_with_nulls_last(spark, shop):
    assert list(map(tuple, daily_revenue(spark, shop).collect())) == [
        (JANUARY.date(), 17.0, 2),
        (FEBRUARY.date(), 7.5, 2),
        (None, 0.0, 1),
    ]


def test_history_backfill_does_not_overwrite_live_days(spark, tmp_path, target):
    def create_daily_df(*rows):
        return create_df(
            spark, "order_date date, daily_revenue double, orders long", rows
        )

    day1 = date(2022, 1, 1)
    day2 = date(2022, 1, 2)
    store = TableStore(spark, target)
    create_daily_df((day1, 1.0, 1), (day2, 2.0, 2), (None, 3.0, 3)).write.parquet(
        str(tmp_path / "drop")
    )
    upsert_live_days(store, create_daily_df((day2, 20.0, 20), (None, 30.0, 30)))
    for _ in range(2):
        report_df = backfill_history(store, str(tmp_path / "drop"))
        assert rows_of(report_df) == [
            (None, 30.0, 30, "live"),
            (day1, 1.0, 1, "history"),
            (day2, 20.0, 20, "live"),
        ]

    create_daily_df((day1, 1.0, 1), (day1, 2.0, 2)).write.parquet(
        str(tmp_path / "doubled")
    )
    with pytest.raises(ChecksFailed):
        backfill_history(store, str(tmp_path / "doubled"))


def test_rerunning_close_overwrites_only_the_requested_month(
    spark, shop, tmp_path, target
):
    month_end_close(spark, shop, target)
    updated_lines = [
        {**line, "quantity": 2 * line["quantity"]} for line in SHOP_TABLES["line_items"]
    ]
    source = write_feeds(
        tmp_path / "later", **{**SHOP_TABLES, "line_items": updated_lines}
    )
    close_df = month_end_close(spark, source, target, months=[FEBRUARY.date()])
    assert rows_of(close_df, "close_month booked_cents shipped_cents") == [
        (date(2025, 1, 1), 1700, 200),
        (date(2025, 2, 1), 1500, 1400),
        (date(2025, 3, 1), 0, 50),
    ]


def test_earlier_close_by_product_reconciles_with_close_by_merchant(spark, messy):
    def get_monthly_totals(close_df, prefix):
        measures = ("booked_cents", "shipped_cents", "refunded_cents")
        totals = rows_of(
            close_df.groupBy("close_month").agg(
                *(F.sum(prefix + name) for name in measures)
            )
        )
        return [row for row in totals if any(row[1:])]

    restated_df = restated_close_by_product_and_tier(spark, messy)
    assert get_monthly_totals(restated_df, "earlier_") == get_monthly_totals(
        month_end_close(spark, messy), ""
    )
