"""Test refund jobs against hand-calculated cases, and the sequential jobs against simulations."""

from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction

import pytest

from tallyloom.operators.ordered import GROUP_ROWS_SETTING
from tallyloom.refunds.allocation import refund_allocation
from tallyloom.refunds.capped import refund_allocation_capped
from tallyloom.refunds.fact import refund_fact
from tallyloom.refunds.near_matches import refund_near_matches
from tallyloom.refunds.plain_sql import REFUND_CTES
from tests.brute_force import match_pairs_greedily
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    parse_ts,
    changed_settings,
    ordered,
    rows_of,
    run_sql,
    table,
    write_feeds,
)

MONDAY = parse_ts("2025-05-05")
TUESDAY = parse_ts("2025-05-06")


@pytest.fixture
def shop(tmp_path):
    return write_feeds(
        tmp_path / "raw",
        line_items=table(
            "line_item_id order_id quantity unit_price_in_cents line_status",
            ("L1", "O1", 1, 60, None),
            ("L2", "O1", 2, 30, "fulfilled"),
            ("L3", "O1", 3, 20, "refunded"),
            ("L4", "O1", 1, 999, "cancelled"),
        ),
        refunds_shopify=table(
            "refund_id order_id line_item_id amount_in_cents refunded_at",
            *[("A1", "O1", "L2", 45, MONDAY)] * 2,
        ),
        refunds_stripe=table(
            "refund_id order_id tender_type amount_in_cents processed_at",
            ("B2", "O1", "card", 22, MONDAY),
            ("B1", "O1", "store_credit", 23, MONDAY),
            ("B3", "O1", "card", 45, TUESDAY),
        ),
        refunds_internal_pos=table(
            "refund_id order_id amount_in_cents refunded_at",
            ("C1", "O1", 100, MONDAY),
            ("C2", "O9", -5, MONDAY),
        ),
    )


def test_split_tender_refund_is_deduplicated_only_when_timestamps_match(spark, shop):
    assert rows_of(
        refund_fact(spark, shop),
        "refund_id amount_in_cents tender_count twin_refund_id",
    ) == [
        ("A1", 45, 2, "B1"),
        ("B3", 45, 1, None),
        ("C1", 100, 0, None),
        ("C2", -5, 0, None),
    ]


def test_order_level_refunds_are_allocated_to_non_cancelled_lines(spark, shop):
    assert rows_of(
        refund_allocation(spark, shop), "refund_id line_item_id allocated_cents"
    ) == [
        ("A1", "L2", 45),
        *(("B3", line_id, 15) for line_id in ("L1", "L2", "L3")),
        ("C1", "L1", 34),
        ("C1", "L2", 33),
        ("C1", "L3", 33),
        ("C2", None, -5),
    ]


def test_capped_allocation_exhausts_line_balances_and_reports_excess(spark, shop):
    columns = "refund_id line_item_id allocated_cents excess_cents reversed_cents"
    assert rows_of(refund_allocation_capped(spark, shop), columns) == [
        ("A1", "L2", 45, 0, 0),
        ("B3", None, 0, 10, 0),
        ("B3", "L1", 15, 0, 0),
        ("B3", "L2", 4, 0, 0),
        ("B3", "L3", 16, 0, 0),
        ("C1", "L1", 45, 0, 0),
        ("C1", "L2", 11, 0, 0),
        ("C1", "L3", 44, 0, 0),
        ("C2", None, 0, 0, -5),
    ]


def test_capped_allocation_matches_exact_sequential_simulation(spark, source):
    def fetch_rows(sql: str) -> list[tuple]:
        return [
            tuple(row.values())
            for row in run_sql(source, f"{REFUND_CTES} {sql}").to_pylist()
        ]

    actual_totals = defaultdict(Counter)
    actual_shares = Counter()
    allocated_by_line = Counter()
    for (
        feed,
        refund_id,
        line_id,
        _,
        _,
        allocated,
        excess,
        reversal,
    ) in refund_allocation_capped(spark, source).collect():
        actual_totals[feed, refund_id].update(
            allocated=allocated, excess=excess, reversed=reversal
        )
        actual_shares[feed, refund_id, line_id] = allocated
        allocated_by_line[line_id] += allocated

    balances = defaultdict(dict)
    line_values = {}
    expected_totals = defaultdict(Counter)
    exact_shares = Counter()
    for order_id, line_id, cents in fetch_rows(
        "SELECT order_id, line_item_id, cents FROM each_line"
        " WHERE cents > 0 AND line_status IS DISTINCT FROM 'cancelled' ORDER BY line_item_id"
    ):
        balances[order_id][line_id] = line_values[line_id] = cents
    for (
        _,
        is_order_level,
        feed,
        refund_id,
        order_id,
        target_line_id,
        amount,
    ) in fetch_rows(
        "SELECT refunded_at, false, source, first_id, order_id, line_item_id, sum(amount_in_cents)::BIGINT"
        " FROM refund_rows WHERE source = 'shopify' GROUP BY ALL UNION ALL"
        " SELECT refunded_at, true, source, refund_id, order_id, NULL, amount_in_cents"
        " FROM refunds WHERE source <> 'shopify' ORDER BY ALL"
    ):
        eligible_lines = {
            line_id: cents
            for line_id, cents in balances[order_id].items()
            if cents and (is_order_level or line_id == target_line_id)
        }
        available = sum(eligible_lines.values())
        capped_amount = min(max(amount, 0), available)
        expected_totals[feed, refund_id].update(
            allocated=capped_amount,
            excess=max(amount, 0) - capped_amount,
            reversed=min(amount, 0),
        )
        for line_id, cents in eligible_lines.items():
            exact_shares[feed, refund_id, line_id] = Fraction(
                capped_amount * cents, available
            )
            # Subtract the rounded share, since later refunds are allocated against whole-cent balances.
            balances[order_id][line_id] -= actual_shares[feed, refund_id, line_id]

    assert actual_totals == expected_totals
    assert all(
        0 <= cents <= line_values.get(line_id, 0)
        for line_id, cents in allocated_by_line.items()
    )
    # Rounding error is at most one cent per bisection level, and no order here has more than 512 lines.
    assert all(
        abs(actual_shares[key] - exact_shares[key]) <= 9
        for key in actual_shares.keys() | exact_shares.keys()
    )


def write_alternating_refunds(
    output_dir, line_values: list[int], refund_amounts: list[int]
) -> str:
    """Write feeds for one order with the given line values and monthly refunds alternating between POS and Shopify."""
    refunds = [
        {
            "refund_id": f"R{i}",
            "order_id": "O",
            "amount_in_cents": cents,
            "refunded_at": parse_ts(f"2025-0{i + 1}-01"),
        }
        for i, cents in enumerate(refund_amounts)
    ]
    lines = [(f"L{i}", "O", 1, cents) for i, cents in enumerate(line_values)]
    return write_feeds(
        output_dir,
        line_items=table("line_item_id order_id quantity unit_price_in_cents", *lines),
        refunds_internal_pos=refunds[::2],
        refunds_shopify=[refund | {"line_item_id": "L0"} for refund in refunds[1::2]],
    )


def test_excess_is_attributed_to_later_refund(spark, tmp_path):
    result_df = refund_allocation_capped(
        spark, write_alternating_refunds(tmp_path, [100], [100, 100])
    )
    assert rows_of(result_df, "refund_id allocated_cents excess_cents") == [
        ("R0", 100, 0),
        ("R1", 0, 100),
    ]


def test_allocations_are_unaffected_by_later_refunds_or_query_plan(spark, tmp_path):
    line_values = [10**11 + 1, 7, 3 * 10**11, 1, 999]
    refund_amounts = [10**11, 5 * 10**10, 10**11 + 3, 10**11, 10**12]
    initial_source, full_source = (
        write_alternating_refunds(
            tmp_path / str(count), line_values, refund_amounts[:count]
        )
        for count in (1, 5)
    )
    rows = rows_of(refund_allocation_capped(spark, full_source))
    assert rows_of(refund_allocation_capped(spark, initial_source)) == [
        row for row in rows if row[1] == "R0"
    ]
    assert [
        sum(row[5] for row in rows if row[2] == f"L{i}") for i in range(5)
    ] == line_values
    with changed_settings(spark, LARGE_DATA_SETTINGS):
        assert rows_of(refund_allocation_capped(spark, full_source)) == rows
    with changed_settings(spark, {GROUP_ROWS_SETTING: "10"}):
        assert rows_of(refund_allocation_capped(spark, full_source)) == rows


def test_near_matches_agree_with_brute_force(spark, source):
    groups = defaultdict(list)
    for refund in run_sql(
        source, f"{REFUND_CTES} FROM reported WHERE source <> 'internal_pos'"
    ).to_pylist():
        event = (
            refund["refunded_at"],
            refund["source"] == "shopify",
            refund["refund_id"],
        )
        groups[refund["order_id"], refund["amount_in_cents"]].append(event)
    expected = []
    for key, events in groups.items():
        for shopify_id, stripe_id, gap in match_pairs_greedily(
            events, timedelta(hours=24)
        ):
            if gap is None:
                expected.append(
                    (
                        shopify_id,
                        stripe_id,
                        *key,
                        None,
                        "stripe_only" if shopify_id is None else "shopify_only",
                    )
                )
            else:
                expected.append(
                    (
                        shopify_id,
                        stripe_id,
                        *key,
                        gap // timedelta(seconds=1),
                        "near" if gap else "exact",
                    )
                )
    assert rows_of(refund_near_matches(spark, source)) == ordered(expected)
    assert len({row[-1] for row in expected}) == 4
