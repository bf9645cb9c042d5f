"""Reference queries for the incremental jobs, written as full rebuilds in DuckDB SQL over the raw tables."""

from tallyloom.plans.plain_sql import (
    LINE_FACT_COLUMNS,
    ORDER_FACT,
    ORDER_FACT_AS_IS,
    NON_TEST_PREDICATE,
    SHARED_CTES,
)
from tallyloom.refunds.plain_sql import ALLOCATION_CTES, NET_LINES, REFUND_CTES
from tallyloom.sources.schemas import ORDER_FEEDS, ORDER_VALUE_TYPES

CORRECTIONS_CTES = """
winners AS (
    SELECT * FROM order_changes QUALIFY row_number() OVER (PARTITION BY entity, row_id ORDER BY change_id DESC) = 1
),
current_orders AS (
    SELECT * EXCLUDE (loaded_at) FROM each_order
    WHERE order_id NOT IN (SELECT row_id FROM winners WHERE entity = 'order')
    UNION ALL BY NAME
    SELECT row_id AS order_id, unnest(order_row) FROM winners WHERE entity = 'order' AND op <> 'delete'
),
current_lines AS (
    SELECT * EXCLUDE (loaded_at) FROM each_line
    WHERE line_item_id NOT IN (SELECT row_id FROM winners WHERE entity = 'line')
    UNION ALL BY NAME
    SELECT row_id AS line_item_id, unnest(line_row), line_row.quantity * line_row.unit_price_in_cents AS cents,
        change_id AS last_change_id
    FROM winners WHERE entity = 'line' AND op <> 'delete'
),
current_valued AS (
    SELECT o.*, count(line_item_id) AS line_count, coalesce(sum(cents), 0)::BIGINT AS cents
    FROM current_orders o LEFT JOIN current_lines USING (order_id)
    GROUP BY ALL
)"""

ORDER_FACT_INCREMENTAL = f"""
WITH events AS (
    SELECT order_id, loaded_at, true AS is_order FROM raw_orders
    UNION ALL SELECT order_id, loaded_at, false FROM raw_line_items
    UNION ALL SELECT order_id, loaded_at, false FROM raw_shipments
    UNION ALL SELECT order_id, c.loaded_at, false FROM raw_shipment_line_items c JOIN raw_shipments USING (shipment_id)
),
runs AS (
    SELECT *, CASE WHEN loaded_at < '2026-01-01' THEN '2026-01-01' WHEN loaded_at < '2026-03-01' THEN '2026-03-01'
        ELSE '2026-05-01' END::TIMESTAMP AS run_at
    FROM events
)
SELECT order_id, merchant_id, ordered_at, shipped_at, shipment_count, line_count, quantity_shipped, revenue,
    max(run_at) FILTER (is_order) AS created_at_dwh, max(run_at) AS updated_at_dwh
FROM ({ORDER_FACT}) JOIN runs USING (order_id)
GROUP BY ALL
"""

LOADED_BEFORE_FEBRUARY_CTES = ", ".join(
    f"raw_{feed} AS (SELECT * FROM raw_{feed} WHERE loaded_at < '2026-02-01')"
    for feed in ORDER_FEEDS
)

ORDER_FACT_INCREMENTAL_AS_IS = f"""
WITH written AS (
    SELECT *, TIMESTAMP '2026-02-01' AS run_at FROM (WITH {LOADED_BEFORE_FEBRUARY_CTES} SELECT * FROM ({ORDER_FACT_AS_IS}))
),
rewritten AS (
    SELECT *, TIMESTAMP '2026-05-01' AS run_at FROM ({ORDER_FACT_AS_IS})
    WHERE ordered_at >= (SELECT coalesce(max(run_at), TIMESTAMP '1900-01-01') FROM written)
)
SELECT order_id, merchant_name, ordered_at, shipped_at, shipment_count, revenue,
    run_at AS created_at_dwh, run_at AS updated_at_dwh
FROM (FROM written UNION ALL FROM rewritten)
QUALIFY run_at = max(run_at) OVER (PARTITION BY order_id)
"""

INCREMENTAL_MARK_MISSES = f"""{SHARED_CTES},
news AS (
    SELECT * FROM (
        SELECT order_id, 'line' AS kind, loaded_at FROM each_line
        UNION ALL SELECT order_id, 'shipment', loaded_at FROM each_shipment
        UNION ALL SELECT order_id, 'content', c.loaded_at
            FROM each_shipment_line c JOIN each_shipment USING (shipment_id)
    ) WHERE loaded_at >= '2026-02-01'
)
SELECT order_id, if(o.loaded_at >= '2026-02-01', 'missing', 'stale') AS problem,
    count(*) FILTER (kind = 'line') AS new_lines,
    count(*) FILTER (kind = 'shipment') AS new_shipments,
    count(*) FILTER (kind = 'content') AS new_shipment_lines
FROM each_order o LEFT JOIN news USING (order_id)
WHERE ordered_at IS NULL OR ordered_at < '2026-02-01'
GROUP BY order_id, problem
HAVING problem = 'missing' OR count(kind) > 0
"""

ORDER_FACT_CHANGE_MERGE = f"""{SHARED_CTES}, {CORRECTIONS_CTES}
SELECT order_id, merchant_id, merchant_name, order_status, is_test, ordered_at, line_count, cents / 100 AS revenue
FROM current_valued LEFT JOIN each_merchant USING (merchant_id)
"""

DAILY_REVENUE_CHANGE_MERGE = f"""{SHARED_CTES}, {CORRECTIONS_CTES}
SELECT ordered_at::DATE AS order_date, sum(cents) / 100 AS daily_revenue, count(*) AS orders
FROM current_valued WHERE {NON_TEST_PREDICATE} GROUP BY ALL
"""

CHANGED_ORDER_COLUMNS = ", ".join(
    f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in ORDER_VALUE_TYPES
)

ORDER_FACT_SNAPSHOT_DIFF = f"""{SHARED_CTES}, {CORRECTIONS_CTES}
SELECT order_id,
    CASE WHEN a.order_id IS NULL THEN 'inserted' WHEN b.order_id IS NULL THEN 'deleted' ELSE 'updated' END
        AS change_type,
    CASE WHEN change_type = 'updated'
        THEN concat_ws(',', {CHANGED_ORDER_COLUMNS}, CASE WHEN a.cents <> b.cents THEN 'revenue' END) END
        AS changed_columns,
    a.cents AS old_cents, b.cents AS new_cents
FROM valued a FULL JOIN current_valued b USING (order_id)
WHERE changed_columns IS DISTINCT FROM ''
"""

ORDER_LINE_FACT_APPEND = f"""{SHARED_CTES},
offers AS (
    SELECT row_id AS line_item_id, line_row.* FROM order_changes
    WHERE entity = 'line' AND op <> 'delete' AND row_id NOT IN (SELECT line_item_id FROM each_line)
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at, change_id) = 1
)
SELECT {LINE_FACT_COLUMNS}, false AS appended FROM each_line
UNION ALL
SELECT {LINE_FACT_COLUMNS}, true FROM offers
"""

ORDER_LINE_FACT_UPSERT = f"{SHARED_CTES}, {CORRECTIONS_CTES} SELECT {LINE_FACT_COLUMNS}, last_change_id FROM current_lines"

ORDER_LINE_NET_FACT_INCREMENTAL = (
    f"{REFUND_CTES}, {CORRECTIONS_CTES}, {ALLOCATION_CTES} {NET_LINES}"
)

ORDER_FACT_MONTH_BACKFILL = f"""{SHARED_CTES}
SELECT order_month, count(*) AS orders, sum(line_count)::BIGINT AS line_count, sum(cents)::BIGINT AS revenue_cents,
    if(order_month < '2025-07-01', 1, 2) AS attempt
FROM valued GROUP BY order_month
"""
