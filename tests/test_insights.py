"""Test account clusters against a graph search, and approximate aggregates against exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter

from tallyloom.insights.account_clusters import clusters_of_test_accounts
from tallyloom.insights.estimates import (
    QUANTILES,
    approx_distinct_customers,
    approx_order_value_quantiles,
)
from tallyloom.plans.plain_sql import SHARED_CTES
from tests.brute_force import find_connected_components
from tests.helpers import (
    parse_ts,
    ordered,
    read_feed,
    rows_of,
    run_sql,
    table,
    write_feeds,
)


def test_clusters_match_graph_search(spark, source):
    test_edges, non_test_edges = [], []
    for order in read_feed(source, "orders"):
        if None not in (order["merchant_id"], order["customer_id"]):
            edge = (
                (0, "merchant", order["merchant_id"]),
                (1, "customer", order["customer_id"]),
            )
            (
                test_edges
                if (order["is_test"] or "").lower() == "true"
                else non_test_edges
            ).append(edge)
    roots = find_connected_components(test_edges)
    cluster_sizes = Counter(roots.values())
    suspect_counts = Counter(
        node
        for a, b in non_test_edges
        if a in roots and roots[a] == roots.get(b)
        for node in (a, b)
    )
    assert rows_of(clusters_of_test_accounts(spark, source)) == ordered(
        (*account[1:], root[2], cluster_sizes[root], suspect_counts[account])
        for account, root in roots.items()
    )


def assert_distinct_counts_are_close(spark, source: str) -> None:
    exact = run_sql(
        source,
        f"""{SHARED_CTES} SELECT merchant_id, order_month, count(DISTINCT customer_id) AS customers FROM real_valued
        WHERE merchant_id IS NOT NULL AND customer_id IS NOT NULL AND order_month IS NOT NULL
        GROUP BY CUBE (merchant_id, order_month)""",
    )
    expected_rows = ordered(tuple(row.values()) for row in exact.to_pylist())
    for estimate, expected in zip(
        rows_of(approx_distinct_customers(spark, source)), expected_rows, strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert abs(estimate[2] - expected[2]) <= max(1, 0.03 * expected[2])


def assert_quantiles_are_close(spark, source: str) -> None:
    exact = run_sql(
        source,
        f"""{SHARED_CTES} SELECT order_month, tier, list(cents ORDER BY cents) AS cents
        FROM real_valued LEFT JOIN each_merchant USING (merchant_id) GROUP BY ALL""",
    )
    groups = {
        (row["order_month"], row["tier"]): row["cents"] for row in exact.to_pylist()
    }
    for row in approx_order_value_quantiles(spark, source).collect():
        values = groups.pop((row.order_month, row.tier))
        assert row.orders == len(values)
        for name, quantile in QUANTILES.items():
            assert row[name] in values
            assert (
                bisect_left(values, row[name]) <= (quantile + 0.001) * len(values) + 1
            )
            assert (
                bisect_right(values, row[name]) >= (quantile - 0.001) * len(values) - 1
            )
    assert not groups


def test_estimates_are_within_error_bounds(spark, source):
    assert_distinct_counts_are_close(spark, source)
    assert_quantiles_are_close(spark, source)


def test_estimates_are_within_error_bounds_for_high_cardinality_group(spark, tmp_path):
    indices = range(60_000)
    source = write_feeds(
        tmp_path,
        orders=table(
            "order_id merchant_id customer_id ordered_at",
            *(
                (f"O{i}", "M", f"C{i % 45_000}", parse_ts("2025-01-05"))
                for i in indices
            ),
        ),
        line_items=table(
            "line_item_id order_id quantity unit_price_in_cents",
            *((f"L{i}", f"O{i}", 1, i * i % 100_003) for i in indices),
        ),
    )
    assert_distinct_counts_are_close(spark, source)
    assert_quantiles_are_close(spark, source)


def test_distinct_customers_returns_zero_grand_total_for_empty_input(spark, tmp_path):
    assert rows_of(approx_distinct_customers(spark, write_feeds(tmp_path))) == [
        (None, None, 0)
    ]
