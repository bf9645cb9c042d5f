"""Reference DuckDB SQL for the reports. Tests compare the Spark output with these queries on the raw tables."""

from tallyloom.history.plain_sql import DEDUPED_VERSIONS_CTE
from tallyloom.incremental.plain_sql import CORRECTIONS_CTES
from tallyloom.plans.plain_sql import NON_TEST_PREDICATE, SHARED_CTES
from tallyloom.refunds.plain_sql import ALLOCATION_CTES, REFUND_CTES

DAILY_REVENUE = f"""{SHARED_CTES}
SELECT order_date, sum(cents) / 100 AS daily_revenue, count(*) AS orders
FROM real_valued GROUP BY ALL ORDER BY order_date NULLS LAST
"""

DAILY_REVENUE_AS_IS = f"""{SHARED_CTES}
SELECT ordered_at::DATE AS order_date, sum(cents) / 100 AS daily_revenue, count(*) AS orders
FROM legacy WHERE {NON_TEST_PREDICATE} GROUP BY ALL ORDER BY order_date NULLS LAST
"""

DAILY_REVENUE_RESTATEMENT = f"""{SHARED_CTES},
closed AS (
    SELECT order_id, coalesce(sum(cents) FILTER (l.loaded_at < '2026-01-01'), 0) AS cents_then
    FROM each_order o LEFT JOIN each_line l USING (order_id)
    WHERE o.loaded_at < '2026-01-01'
    GROUP BY ALL
)
SELECT order_date, count(cents_then) AS closed_orders, count(*) AS final_orders,
    coalesce(sum(cents_then), 0)::BIGINT AS closed_cents, sum(cents)::BIGINT AS final_cents,
    final_cents - closed_cents AS delta_cents
FROM real_valued LEFT JOIN closed USING (order_id)
WHERE ordered_at < '2026-01-01'
GROUP BY order_date
HAVING closed_orders <> final_orders OR delta_cents <> 0
"""

DAILY_NET_REVENUE = f"""{REFUND_CTES},
sold AS (SELECT order_date AS report_date, sum(cents) AS gross FROM real_valued GROUP BY ALL),
returned AS (
    SELECT refunded_at::DATE AS report_date, sum(amount_in_cents) AS refunded
    FROM refunds JOIN real_valued USING (order_id) GROUP BY ALL
)
SELECT report_date, coalesce(gross, 0)::BIGINT AS gross_cents, coalesce(refunded, 0)::BIGINT AS refunded_cents,
    gross_cents - refunded_cents AS net_cents,
    sum(net_cents) OVER (PARTITION BY date_trunc('month', report_date) ORDER BY report_date)::BIGINT
        AS month_to_date_cents
FROM sold FULL JOIN returned USING (report_date)
WHERE report_date IS NOT NULL
"""

FINANCE_REVENUE_TOTALS = SHARED_CTES + " UNION ALL ".join(
    f"""
    SELECT '{basis}' AS basis,
        (SELECT sum(quantity * unit_price_in_cents) / 100 FROM {lines}) AS total_revenue,
        (SELECT sum(quantity * unit_price_in_cents) / 100 FROM {lines} JOIN {orders} USING (order_id) WHERE {NON_TEST_PREDICATE})
            AS non_test_revenue"""
    for basis, lines, orders in (
        ("as_loaded", "raw_line_items", "raw_orders"),
        ("distinct", "each_line", "each_order"),
    )
)

REVENUE_RECONCILIATION_AS_IS = f"""{SHARED_CTES},
totals AS (
    SELECT (SELECT sum(cents) FROM legacy WHERE {NON_TEST_PREDICATE}) AS stated, sum(quantity * unit_price_in_cents) AS expected
    FROM raw_line_items JOIN raw_orders USING (order_id) WHERE {NON_TEST_PREDICATE}
)
SELECT stated / 100 AS total_revenue, expected / 100 AS expected_revenue, (expected - stated) / 100 AS discrepancy
FROM totals WHERE abs(expected - stated) > 100
"""

REVENUE_RECONCILIATION_BY_ORDER = f"""{SHARED_CTES}
SELECT order_id, v.merchant_id, v.cents AS expected_cents, f.cents AS fact_cents,
    v.cents - coalesce(f.cents, 0) AS discrepancy_cents
FROM real_valued v JOIN legacy f USING (order_id)
WHERE discrepancy_cents <> 0
"""

REVENUE_GAP_BY_ORDER = f"""{SHARED_CTES}
SELECT order_id, v.cents AS ordered_cents, coalesce(f.cents, 0) AS as_is_cents,
    (as_is_cents - coalesce(sum(p.cents) FILTER (shipment_no = 1), 0))::BIGINT AS repeated_cents,
    coalesce(sum(p.cents) FILTER (shipment_no > 1), 0)::BIGINT AS later_shipments_cents,
    if(count(shipment_id) = 0, v.cents, 0) AS no_shipment_cents,
    if(count(shipment_id) = 0, 0, v.cents - sum(p.cents))::BIGINT AS unshipped_cents
FROM valued v JOIN legacy f USING (order_id) LEFT JOIN parcels p USING (order_id)
GROUP BY order_id, v.cents, f.cents
"""

REVENUE_BRIDGE_BY_MONTH = f"""
SELECT date_trunc('month', ordered_at)::DATE AS order_month, count(*) AS orders,
    count(*) FILTER (g.ordered_cents <> g.as_is_cents) AS misstated_orders, sum(COLUMNS('_cents$'))::BIGINT
FROM ({REVENUE_GAP_BY_ORDER}) g JOIN (SELECT DISTINCT * FROM raw_orders WHERE {NON_TEST_PREDICATE}) USING (order_id)
GROUP BY order_month
"""

MONTH_END_CLOSE = f"""{REFUND_CTES},
entries AS (
    SELECT order_id, ordered_at AS moved_at, cents AS booked, 0::BIGINT AS sent, 0::BIGINT AS refunded FROM valued
    UNION ALL SELECT order_id, shipped_at, 0, cents, 0 FROM parcels
    UNION ALL SELECT order_id, refunded_at, 0, 0, amount_in_cents FROM refunds
)
SELECT merchant_id, date_trunc('month', moved_at)::DATE AS close_month, sum(booked)::BIGINT AS booked_cents,
    sum(sent)::BIGINT AS shipped_cents, sum(refunded)::BIGINT AS refunded_cents,
    sum(booked - refunded)::BIGINT AS net_cents,
    sum(sum(booked - sent)) OVER (PARTITION BY merchant_id ORDER BY close_month)::BIGINT AS unshipped_cents
FROM entries JOIN real_valued USING (order_id)
WHERE moved_at IS NOT NULL
GROUP BY merchant_id, close_month
"""

# Requires the ``current_orders`` and ``current_lines`` relations.
PRODUCT_LEDGER_CTES = f"""{ALLOCATION_CTES}, {DEDUPED_VERSIONS_CTE},
entries AS (
    SELECT order_id, product_id, ordered_at AS moved_at, coalesce(cents, 0) AS booked,
        0::BIGINT AS sent, 0::BIGINT AS refunded
    FROM current_lines JOIN current_orders USING (order_id)
    UNION ALL
    SELECT s.order_id, product_id, shipped_at, 0, coalesce(quantity_shipped * unit_price_in_cents, 0), 0
    FROM each_shipment s JOIN each_shipment_line USING (shipment_id) JOIN current_lines USING (line_item_id)
    UNION ALL
    SELECT a.order_id, product_id, refunded_at, 0, 0, allocated_cents
    FROM allocations a LEFT JOIN current_lines USING (line_item_id)
),
tiers AS (
    SELECT order_id, tier AS tier_at_order
    FROM current_orders o LEFT JOIN saves v ON v.merchant_id = o.merchant_id AND v.changed_at <= o.ordered_at
    WHERE {NON_TEST_PREDICATE}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY v.changed_at DESC) = 1
)
SELECT * FROM entries JOIN tiers USING (order_id) WHERE moved_at IS NOT NULL
"""

RESTATED_MEASURES = ", ".join(
    f"""sum({weight} * booked)::BIGINT AS {prefix}booked_cents,
    sum({weight} * sent)::BIGINT AS {prefix}shipped_cents,
    sum({weight} * refunded)::BIGINT AS {prefix}refunded_cents,
    sum({weight} * (booked - refunded))::BIGINT AS {prefix}net_cents,
    sum(sum({weight} * (booked - sent))) OVER so_far::BIGINT AS {prefix}unshipped_cents"""
    for prefix, weight in (
        ("", "restated"),
        ("earlier_", "(1 - restated)"),
        ("delta_", "(2 * restated - 1)"),
    )
)

RESTATED_CLOSE_BY_PRODUCT_AND_TIER = f"""
SELECT date_trunc('month', moved_at)::DATE AS close_month, product_id, product_name, tier_at_order, {RESTATED_MEASURES}
FROM (
    SELECT *, 1 AS restated FROM ({REFUND_CTES}, {CORRECTIONS_CTES}, {PRODUCT_LEDGER_CTES})
    UNION ALL
    SELECT *, 0
    FROM ({REFUND_CTES}, current_orders AS (FROM each_order), current_lines AS (FROM each_line), {PRODUCT_LEDGER_CTES})
)
LEFT JOIN (SELECT DISTINCT * FROM raw_products) USING (product_id)
GROUP BY close_month, product_id, product_name, tier_at_order
WINDOW so_far AS (PARTITION BY product_id, tier_at_order ORDER BY close_month)
"""

REVENUE_CUTOFF_MATRIX = f"""{SHARED_CTES}
SELECT order_month, date_trunc('month', shipped_at)::DATE AS ship_month, count(*) AS shipments,
    sum(units)::BIGINT AS units, sum(p.cents)::BIGINT AS shipped_cents
FROM parcels p JOIN real_valued USING (order_id)
WHERE p.line_count > 0
GROUP BY ALL
"""

OPEN_BACKLOG_AGING = f"""{SHARED_CTES},
gone AS (
    SELECT line_item_id, sum(quantity_shipped) AS units
    FROM each_shipment_line JOIN each_shipment USING (shipment_id)
    WHERE shipped_at IS NULL OR shipped_at < '2026-05-01'
    GROUP BY ALL
),
backlog AS (
    SELECT order_id, merchant_id, unit_price_in_cents, quantity - coalesce(units, 0) AS open,
        (epoch_us(TIMESTAMP '2026-05-01') - epoch_us(ordered_at)) // 86400000000 AS age
    FROM each_line JOIN real_valued USING (order_id) LEFT JOIN gone USING (line_item_id)
    WHERE ordered_at < '2026-05-01'
        AND order_status IS DISTINCT FROM 'cancelled' AND line_status IS DISTINCT FROM 'cancelled'
)
SELECT merchant_id,
    CASE WHEN age > 60 THEN '61+' WHEN age > 30 THEN '31-60' WHEN age > 14 THEN '15-30' ELSE '0-14' END AS age_bucket,
    count(DISTINCT order_id) AS orders, sum(open)::BIGINT AS open_units,
    sum(open * coalesce(unit_price_in_cents, 0))::BIGINT AS open_cents
FROM backlog WHERE open > 0 GROUP BY ALL
"""

MERCHANT_ROLLING_REVENUE = f"""{SHARED_CTES},
days AS (
    SELECT merchant_id, order_date, sum(cents)::BIGINT AS revenue_cents FROM real_valued
    WHERE merchant_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
)
SELECT d.*,
    sum(e.revenue_cents) FILTER (d.order_date - e.order_date < 7)::BIGINT AS last_7_days_cents,
    sum(e.revenue_cents) FILTER (d.order_date - e.order_date < 28)::BIGINT AS last_28_days_cents,
    sum(e.revenue_cents)::BIGINT AS lifetime_cents
FROM days d JOIN days e ON e.merchant_id = d.merchant_id AND e.order_date <= d.order_date
GROUP BY ALL
"""

REVENUE_CUBE = f"""{SHARED_CTES}
SELECT grouping(order_month, customer_type, tier)::INT AS grouping_level, order_month, customer_type, tier,
    count(*) AS orders, count(DISTINCT merchant_id) AS merchants, sum(cents)::BIGINT AS revenue_cents
FROM real_valued LEFT JOIN each_merchant USING (merchant_id)
GROUP BY CUBE (order_month, customer_type, tier)
HAVING count(*) > 0
"""

FULFILMENT_LEAD_TIMES = f"""{SHARED_CTES},
waits AS (
    SELECT merchant_id, shipment_count, (epoch_us(shipped_at) - epoch_us(ordered_at)) // 1000000 AS wait
    FROM real_valued JOIN shipped USING (order_id) WHERE shipped_at >= ordered_at
)
SELECT merchant_id, count(*) AS orders, count(*) FILTER (shipment_count > 1) AS split_orders,
    count(*) FILTER (wait > 14 * 86400) AS late_orders,
    list(wait ORDER BY wait)[(50 * count(*) + 99) // 100] AS p50_seconds,
    list(wait ORDER BY wait)[(90 * count(*) + 99) // 100] AS p90_seconds
FROM waits GROUP BY merchant_id
"""

TOP_PRODUCTS_PER_MERCHANT = f"""{SHARED_CTES},
sales AS (
    SELECT merchant_id, product_id, coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(sum(l.cents), 0)::BIGINT AS revenue_cents
    FROM each_line l JOIN real_valued USING (order_id)
    WHERE merchant_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT sales.*, product_name,
    row_number() OVER (PARTITION BY merchant_id ORDER BY revenue_cents DESC, product_id)::INT AS place
FROM sales LEFT JOIN each_product USING (product_id)
QUALIFY place <= 3
"""

PRODUCT_PRICE_REALIZATION = f"""{SHARED_CTES}
SELECT product_id, order_month, sum(quantity)::BIGINT AS units, sum(l.cents)::BIGINT AS sold_cents,
    sum(quantity * list_price_in_cents)::BIGINT AS list_cents, sold_cents / nullif(list_cents, 0) AS realization,
    count(*) FILTER (unit_price_in_cents > list_price_in_cents) AS lines_above_list
FROM each_line l JOIN real_valued USING (order_id) JOIN each_product USING (product_id)
WHERE l.cents IS NOT NULL AND list_price_in_cents IS NOT NULL
GROUP BY product_id, order_month
"""

CUSTOMER_COHORT_RETENTION = f"""{SHARED_CTES},
joined AS (
    SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM real_valued WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM joined GROUP BY ALL),
cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_month)::INTEGER AS month_offset,
        count(DISTINCT customer_id) AS active_customers, count(*) AS orders, sum(cents)::BIGINT AS revenue_cents
    FROM joined GROUP BY ALL
)
SELECT *, active_customers / cohort_size AS retention,
    (sum(revenue_cents) OVER (PARTITION BY cohort_month ORDER BY month_offset))::BIGINT AS cumulative_cents
FROM cells JOIN sizes USING (cohort_month)
"""
