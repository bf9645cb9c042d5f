"""Reference DuckDB batch queries over the raw tables that define the streaming jobs' expected results."""

from tallyloom.incremental.plain_sql import CORRECTIONS_CTES
from tallyloom.plans.plain_sql import ORDER_FACT, SHARED_CTES
from tallyloom.refunds.plain_sql import REFUND_CTES

ORDER_FACT_STREAM = f"""
SELECT order_id, merchant_id, merchant_name, ordered_at, shipped_at, shipment_count, line_count, quantity_shipped,
    revenue
FROM ({ORDER_FACT})
"""

ORDER_STATE_STREAM = f"""{SHARED_CTES}, {CORRECTIONS_CTES}
SELECT o.*, count(DISTINCT change_id) AS change_count, max(change_id) AS last_change_id
FROM current_orders o LEFT JOIN order_changes c ON c.entity = 'order' AND c.row_id = o.order_id
GROUP BY ALL
"""

REFUND_FACT_STREAM = f"{REFUND_CTES} SELECT * EXCLUDE (tender_count) FROM refunds"

HOURLY_SHIPMENTS_STREAM = f"""{SHARED_CTES}
SELECT date_trunc('hour', shipped_at) AS hour_start,
    count(*) FILTER (loaded_at <= shipped_at + INTERVAL 48 HOUR) AS on_time,
    count(*) FILTER (loaded_at > shipped_at + INTERVAL 48 HOUR) AS late
FROM each_shipment WHERE shipped_at IS NOT NULL GROUP BY ALL
"""

LATE_SHIPMENT_ALERTS_STREAM = f"""{SHARED_CTES}
SELECT order_id, merchant_id, ordered_at + INTERVAL 14 DAY AS due_at, shipped_at,
    if(shipped_at IS NULL, 'unshipped', 'shipped_late') AS alert
FROM real_valued LEFT JOIN shipped USING (order_id)
WHERE order_status IS DISTINCT FROM 'cancelled'
    AND due_at < greatest((SELECT max(loaded_at) FROM raw_orders), (SELECT max(loaded_at) FROM raw_shipments))
    AND (shipped_at IS NULL OR shipped_at > due_at)
"""
