"""Reference DuckDB SQL for the quality jobs, run on the raw tables. Tests compare the Spark jobs against it."""

from tallyloom.plans.plain_sql import SHARED_CTES
from tallyloom.sources.schemas import FEEDS, ORDER_FEEDS, RAW_FEEDS, REFUND_FEEDS

DQ_DUPLICATE_KEYS = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, {FEEDS[feed].key} AS key_value, count(*) AS copies"
    f" FROM raw_{feed} GROUP BY ALL HAVING copies > 1"
    for feed in RAW_FEEDS
)

DQ_ORPHANS = " UNION ALL ".join(
    f"SELECT DISTINCT '{child}' AS feed, {FEEDS[child].key} AS row_id, '{key}' AS column_name, {key} AS missing_id"
    f" FROM raw_{child} WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM raw_{parent})"
    for parent, key in ((feed, FEEDS[feed].key) for feed in RAW_FEEDS)
    for child in RAW_FEEDS
    if key in FEEDS[child].columns and key != FEEDS[child].key
)

DQ_ACCEPTED_VALUES = """
SELECT DISTINCT line_item_id, order_id, line_status FROM raw_line_items
WHERE line_status NOT IN ('pending', 'fulfilled', 'cancelled', 'refunded')
"""

DQ_ENUM_PROFILE = " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, {column} AS observed_value, count(*) AS row_count,"
    f" count(*) / sum(count(*)) OVER () AS row_share FROM (SELECT DISTINCT * FROM {table}) GROUP BY {column}"
    for table, column in (
        ("raw_orders", "order_status"),
        ("raw_orders", "is_test"),
        ("raw_line_items", "line_status"),
        ("raw_merchants", "customer_type"),
        ("raw_merchants", "tier"),
        ("raw_refunds_stripe", "tender_type"),
    )
)

DQ_OVER_SHIPMENT = f"""{SHARED_CTES}
SELECT line_item_id, order_id, quantity, sum(s.quantity_shipped)::BIGINT AS quantity_shipped,
    (sum(s.quantity_shipped) - quantity)::BIGINT AS excess
FROM each_line JOIN each_shipment_line s USING (line_item_id)
GROUP BY line_item_id, order_id, quantity
HAVING excess > 0
"""

DQ_UNSHIPPABLE_ORDERS = f"""{SHARED_CTES}
SELECT order_id, order_status, shipment_count, shipped_at AS first_shipped_at
FROM each_order JOIN shipped USING (order_id)
WHERE order_status IN ('pending', 'cancelled')
"""

DQ_STATUS_CONSISTENCY = f"""{SHARED_CTES}
SELECT order_id, order_status, count(line_item_id) AS line_count,
    count(*) FILTER (line_status = 'cancelled') AS cancelled_lines,
    CASE WHEN order_status = 'shipped' AND cancelled_lines > 0 THEN 'shipped_with_cancelled_line'
        WHEN order_status = 'partially_cancelled' AND cancelled_lines = 0 THEN 'no_cancelled_line' END AS problem
FROM each_order LEFT JOIN each_line USING (order_id)
GROUP BY order_id, order_status
HAVING problem IS NOT NULL
"""

DQ_PAID_AT = """
SELECT DISTINCT order_id, merchant_id, order_status, paid_at FROM raw_orders
WHERE order_status IN ('pending', 'cancelled') AND paid_at IS NOT NULL
"""

DQ_CROSS_ORDER_SHIPMENT_LINES = f"""{SHARED_CTES}
SELECT shipment_line_item_id, s.order_id AS shipment_order_id, l.order_id AS line_order_id,
    quantity_shipped * unit_price_in_cents AS misplaced_cents
FROM each_shipment_line JOIN each_shipment s USING (shipment_id) JOIN each_line l USING (line_item_id)
WHERE s.order_id <> l.order_id
"""

DQ_REFUND_LINES = f"""{SHARED_CTES},
returns AS (
    SELECT *, sum(qty_refunded) OVER (PARTITION BY line_item_id) AS returned
    FROM (SELECT DISTINCT * FROM raw_refunds_shopify)
),
findings AS (
    SELECT refund_id, r.order_id, r.line_item_id, unnest([
        CASE WHEN l.line_item_id IS NULL THEN 'unknown_line' END,
        CASE WHEN l.order_id <> r.order_id THEN 'other_order' END,
        CASE WHEN returned > quantity THEN 'over_quantity' END,
        CASE WHEN amount_in_cents <> qty_refunded * unit_price_in_cents THEN 'amount_mismatch' END
    ]) AS problem
    FROM returns r LEFT JOIN each_line l ON l.line_item_id = r.line_item_id
)
SELECT * FROM findings WHERE problem IS NOT NULL
"""

DQ_SUMMARY = " UNION ALL ".join(
    f"SELECT '{name}' AS test_name, '{severity}' AS severity, count(*) AS failures,"
    f" if(failures = 0, 'pass', if('{severity}' = 'error', 'fail', 'warn')) AS status FROM ({query})"
    for name, severity, query in (
        ("dq_duplicate_keys", "warn", DQ_DUPLICATE_KEYS),
        ("dq_orphans", "warn", DQ_ORPHANS),
        ("dq_paid_at", "warn", DQ_PAID_AT),
        ("dq_accepted_values", "error", DQ_ACCEPTED_VALUES),
        ("dq_over_shipment", "error", DQ_OVER_SHIPMENT),
        ("dq_unshippable_orders", "error", DQ_UNSHIPPABLE_ORDERS),
        ("dq_status_consistency", "error", DQ_STATUS_CONSISTENCY),
        ("dq_cross_order_shipment_lines", "error", DQ_CROSS_ORDER_SHIPMENT_LINES),
        ("dq_refund_lines", "error", DQ_REFUND_LINES),
    )
)

SOURCE_FRESHNESS = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, max(loaded_at) AS last_loaded_at,
        (epoch_us(TIMESTAMP '2026-05-01') - epoch_us(last_loaded_at)) / 3600e6 AS age_hours,
        CASE WHEN age_hours IS NULL OR age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END
            AS status
    FROM raw_{feed}""" for feed in ORDER_FEEDS + REFUND_FEEDS
)

LAGS = " UNION ALL ".join(
    f"""SELECT '{name}' AS feed, date_trunc('month', loaded_at)::DATE AS load_month,
        epoch_us(loaded_at) - epoch_us({feed.event_time}) AS micros,
        micros // 1000000 - (micros % 1000000 < 0)::INT AS lag
    FROM (SELECT DISTINCT * FROM {feed.table})"""
    for name, feed in FEEDS.items()
    if feed.event_time
)

LOAD_LAG_PROFILE = f"""
SELECT feed, load_month, count(*) AS row_count, count(*) - count(lag) AS undated_rows,
    count(*) FILTER (lag > 86400) AS late_rows,
    list(lag ORDER BY lag NULLS LAST)[(50 * count(lag) + 99) // 100] AS p50_seconds,
    list(lag ORDER BY lag NULLS LAST)[(99 * count(lag) + 99) // 100] AS p99_seconds,
    max(lag) AS max_seconds
FROM ({LAGS})
GROUP BY feed, load_month
"""

DAILY_LOADS = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, loaded_at::DATE AS load_date, count(DISTINCT {FEEDS[feed].key}) AS loaded"
    f" FROM raw_{feed} GROUP BY ALL"
    for feed in ORDER_FEEDS
)

FEED_VOLUME_ANOMALIES = f"""
WITH loads AS ({DAILY_LOADS}),
calendar AS (
    SELECT feed, unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date
    FROM loads GROUP BY feed
),
compared AS (
    SELECT feed, load_date, coalesce(loaded, 0) AS row_count, count(*) OVER recent AS days_before,
        median(coalesce(loaded, 0)::DOUBLE) OVER recent AS baseline
    FROM calendar LEFT JOIN loads USING (feed, load_date)
    WINDOW recent AS (PARTITION BY feed ORDER BY load_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT feed, load_date, row_count, baseline, if(row_count < baseline, 'low', 'high') AS direction
FROM compared
WHERE days_before = 28 AND (row_count < baseline / 2 OR row_count > baseline * 2)
"""

ORDER_FACT_QUARANTINE = f"""{SHARED_CTES},
screened AS (
    SELECT order_id, cents AS revenue_cents, concat_ws(',',
        CASE WHEN m.merchant_id IS NULL THEN 'unknown_merchant' END,
        CASE WHEN ordered_at IS NULL THEN 'no_order_time' END,
        CASE WHEN line_count = 0 THEN 'no_lines' END,
        CASE WHEN order_id IN (SELECT order_id FROM each_line WHERE cents IS NULL) THEN 'unpriced_line' END
    ) AS reasons
    FROM valued o LEFT JOIN each_merchant m ON m.merchant_id = o.merchant_id
)
SELECT *, if(reasons = '', 'published', 'quarantined') AS destination FROM screened
"""

DATED_ROWS = " UNION ".join(
    f"SELECT '{feed}' AS feed, {FEEDS[feed].key} AS row_id, order_id, {FEEDS[feed].event_time} AS event_at, loaded_at"
    f" FROM raw_{feed}"
    for feed in ("orders", "shipments", *REFUND_FEEDS)
)

DQ_EVENT_ORDER = f"""{SHARED_CTES},
dated AS ({DATED_ROWS})
SELECT feed, row_id, 'after_load' AS problem, order_id, event_at, loaded_at AS limit_at
FROM dated WHERE event_at > loaded_at
UNION ALL
SELECT feed, row_id, 'before_order', order_id, event_at, ordered_at
FROM dated JOIN each_order USING (order_id) WHERE event_at < ordered_at
UNION ALL
SELECT 'orders', order_id, 'before_order', order_id, paid_at, ordered_at FROM each_order WHERE paid_at < ordered_at
"""
