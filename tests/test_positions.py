"""Rows that become visible after a run count in the next, also if another feed had run ahead or they tie."""

from concurrent.futures import ThreadPoolExecutor

from tallyloom.incremental.net_fact import order_line_net_fact_incremental
from tallyloom.incremental.order_fact import order_fact_incremental
from tallyloom.incremental.positions import read_incremental
from tallyloom.sources.raw import RawTables
from tallyloom.sources.store import TableStore
from tallyloom.streaming.orders import daily_revenue_stream, order_fact_stream
from tallyloom.streaming.refunds import refund_fact_stream
from tallyloom.streaming.shipments import late_shipment_alerts_stream
from tests.helpers import assert_matches_sql, parse_ts, rows_of, table, write_feeds
from tests.test_plain_sql import get_sql_statement

MAY = parse_ts("2025-05-01")
BEFORE_TEN = parse_ts("2025-06-01 09:59")
TEN = parse_ts("2025-06-01 10:00")
ORDER_COLUMNS = "order_id ordered_at loaded_at"
LINE_ITEM_COLUMNS = "line_item_id order_id quantity unit_price_in_cents loaded_at"
REFUND_COLUMNS = "refund_id order_id amount_in_cents refunded_at loaded_at"
INITIAL_SNAPSHOT = {
    "orders": table(ORDER_COLUMNS, ("O1", MAY, TEN)),
    "line_items": table(LINE_ITEM_COLUMNS, ("L1", "O1", 1, 100, BEFORE_TEN)),
    "refunds_internal_pos": table(REFUND_COLUMNS, ("R1", "O1", 30, MAY, TEN)),
}
LATER_SNAPSHOT = {
    "orders": table(ORDER_COLUMNS, ("O2", MAY, TEN), ("O1", MAY, TEN)),
    "line_items": table(LINE_ITEM_COLUMNS, ("L2", "O1", 1, 500, BEFORE_TEN)),
    "shipments": table(
        "shipment_id order_id shipped_at loaded_at", ("S1", "O1", MAY, BEFORE_TEN)
    ),
    "refunds_internal_pos": table(REFUND_COLUMNS, ("R2", "O2", 7, MAY, TEN)),
    "refunds_shopify": table(REFUND_COLUMNS, ("R3", "O1", 11, MAY, BEFORE_TEN)),
}
JOBS = {
    order_fact_incremental: {},
    order_line_net_fact_incremental: {},
    order_fact_stream: {"batches": 1},
    daily_revenue_stream: {"batches": 1},
    refund_fact_stream: {"batches": 1},
    late_shipment_alerts_stream: {"batches": 1},
}


def test_a_second_run_equals_a_rebuild_and_a_third_changes_nothing(spark, tmp_path):
    first = write_feeds(tmp_path / "first", **INITIAL_SNAPSHOT)
    feeds = {
        feed: INITIAL_SNAPSHOT.get(feed, []) + rows
        for feed, rows in LATER_SNAPSHOT.items()
    }
    later = write_feeds(tmp_path / "later", **feeds)

    def run_thrice(job) -> None:
        target = str(tmp_path / job.__name__)
        job(spark, first, target, **JOBS[job])
        assert assert_matches_sql(
            job(spark, later, target, **JOBS[job]),
            later,
            get_sql_statement(job.__name__),
        ), job
        version = TableStore(spark, target).version
        job(spark, later, target, **JOBS[job])
        assert TableStore(spark, target).version == version, job

    with ThreadPoolExecutor(len(JOBS)) as pool:
        list(pool.map(run_thrice, JOBS))


def test_a_single_position_for_all_feeds_is_taken_over(spark, tmp_path):
    raw = RawTables.of(spark, write_feeds(tmp_path, **INITIAL_SNAPSHOT))
    with TableStore(spark).transaction() as run:
        run.progress["read_until"] = TEN.isoformat()
        new = read_incremental(run, raw, ["orders", "line_items"]).new
        assert rows_of(new.as_loaded("orders"), "order_id") == [("O1",)]
        assert new.as_loaded("line_items").isEmpty()
        assert not read_incremental(run, raw, ["orders", "line_items"]).has_news
