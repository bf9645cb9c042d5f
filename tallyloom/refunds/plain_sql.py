"""Reference DuckDB SQL for the refund jobs. Tests compare the Spark output with these queries on the raw tables."""

from tallyloom.plans.plain_sql import NON_TEST_PREDICATE, SHARED_CTES

REFUNDS_UNIFIED = """
SELECT DISTINCT 'shopify' AS source, * EXCLUDE (loaded_at) FROM raw_refunds_shopify
UNION ALL BY NAME
SELECT DISTINCT 'stripe' AS source, * EXCLUDE (loaded_at, processed_at), processed_at AS refunded_at
FROM raw_refunds_stripe
UNION ALL BY NAME
SELECT DISTINCT 'internal_pos' AS source, * EXCLUDE (loaded_at) FROM raw_refunds_internal_pos
"""

REFUND_CTES = f"""{SHARED_CTES},
refund_rows AS (
    SELECT *, min(refund_id) OVER (PARTITION BY source, order_id, refunded_at) AS first_id
    FROM ({REFUNDS_UNIFIED})
    WHERE order_id IS NOT NULL AND amount_in_cents IS NOT NULL AND refunded_at IS NOT NULL
),
reported AS (
    SELECT source, first_id AS refund_id, order_id, refunded_at, sum(amount_in_cents)::BIGINT AS amount_in_cents,
        count(*) FILTER (source = 'stripe') AS tender_count
    FROM refund_rows
    GROUP BY ALL
),
twins AS (
    SELECT a.refund_id AS kept_id, b.refund_id AS twin_refund_id, b.tender_count AS twin_tenders
    FROM reported a JOIN reported b USING (order_id, refunded_at, amount_in_cents)
    WHERE a.source = 'shopify' AND b.source = 'stripe'
),
refunds AS (
    SELECT source, refund_id, order_id, refunded_at, amount_in_cents,
        coalesce(twin_tenders, tender_count) AS tender_count, twin_refund_id
    FROM reported LEFT JOIN twins ON CASE WHEN source = 'shopify' THEN refund_id END = kept_id
    WHERE NOT (source = 'stripe' AND refund_id IN (SELECT twin_refund_id FROM twins))
),
refundable AS (
    SELECT order_id, coalesce(sum(cents), 0)::BIGINT AS cents
    FROM each_line
    WHERE line_status IS DISTINCT FROM 'cancelled'
    GROUP BY ALL
)"""

# Requires a ``current_lines`` relation with the same schema as ``each_line``.
ALLOCATION_CTES = """
takers AS (
    SELECT order_id, line_item_id, cents::HUGEINT AS weight, sum(cents) OVER (PARTITION BY order_id) AS whole
    FROM current_lines
    WHERE cents > 0 AND line_status IS DISTINCT FROM 'cancelled'
),
quotas AS (
    SELECT *, ((amount_in_cents * weight) % whole + whole) % whole AS remainder,
        (amount_in_cents * weight - remainder) // whole AS floored
    FROM refunds LEFT JOIN takers USING (order_id)
    WHERE source <> 'shopify'
),
allocations AS (
    SELECT source, first_id AS refund_id, line_item_id, order_id, refunded_at,
        sum(amount_in_cents)::BIGINT AS allocated_cents
    FROM refund_rows WHERE source = 'shopify' GROUP BY ALL
    UNION ALL
    SELECT source, refund_id, line_item_id, order_id, refunded_at,
        coalesce(floored + (row_number() OVER (one_refund ORDER BY remainder DESC, line_item_id)
            <= amount_in_cents - sum(floored) OVER one_refund)::INT, amount_in_cents)::BIGINT
    FROM quotas
    WINDOW one_refund AS (PARTITION BY source, refund_id)
)"""

NET_LINES = """
SELECT line_item_id, l.order_id, product_id, coalesce(cents, 0) AS gross_cents,
    coalesce(sum(allocated_cents), 0)::BIGINT AS refunded_cents, gross_cents - refunded_cents AS net_cents
FROM current_lines l LEFT JOIN allocations USING (line_item_id)
GROUP BY line_item_id, l.order_id, product_id, cents
"""

REFUND_TENDERS = f"""{REFUND_CTES}
SELECT order_id, refunded_at AS processed_at, min(refund_id) AS refund_id, count(*) AS tender_count,
    sum(r.amount_in_cents)::BIGINT AS amount_in_cents,
    sum(if(tender_type = 'card', r.amount_in_cents, 0))::BIGINT AS card_cents,
    sum(if(tender_type = 'store_credit', r.amount_in_cents, 0))::BIGINT AS store_credit_cents,
    sum(if(tender_type IN ('card', 'store_credit'), 0, r.amount_in_cents))::BIGINT AS other_cents
FROM refund_rows r WHERE source = 'stripe' GROUP BY order_id, refunded_at
"""

REFUND_FACT = f"{REFUND_CTES} SELECT * FROM refunds"

REFUND_ALLOCATION = f"""{REFUND_CTES}, current_lines AS (FROM each_line), {ALLOCATION_CTES}
SELECT * EXCLUDE (refunded_at) FROM allocations
"""

ORDER_LINE_NET_FACT = (
    f"{REFUND_CTES}, current_lines AS (FROM each_line), {ALLOCATION_CTES} {NET_LINES}"
)

ORDER_NET_REVENUE = f"""{REFUND_CTES}
SELECT order_id, merchant_id, cents AS gross_cents, count(refund_id) AS refund_count,
    coalesce(sum(amount_in_cents), 0)::BIGINT AS refunded_cents, gross_cents - refunded_cents AS net_cents,
    max(refunded_at) AS last_refunded_at
FROM valued LEFT JOIN refunds USING (order_id)
GROUP BY order_id, merchant_id, cents
"""

REFUND_CEILING_CHECK = f"""{REFUND_CTES}
SELECT order_id, sum(amount_in_cents)::BIGINT AS refunded_cents, coalesce(cents, 0) AS refundable_cents,
    refunded_cents - refundable_cents AS excess_cents
FROM refunds LEFT JOIN refundable USING (order_id)
GROUP BY order_id, cents
HAVING excess_cents > 0
"""

REFUND_ELIGIBLE_MERCHANTS = f"""{REFUND_CTES}
SELECT merchant_id, count(*) AS eligible_orders, coalesce(sum(cents), 0)::BIGINT AS refundable_cents
FROM each_order LEFT JOIN refundable USING (order_id)
WHERE {NON_TEST_PREDICATE} AND order_status IN ('shipped', 'partially_shipped') AND merchant_id IS NOT NULL
GROUP BY merchant_id
HAVING count(*) >= 2
"""

MERCHANT_REFUND_PATTERNS = f"""{REFUND_CTES},
flagged AS (
    SELECT *, source = 'stripe' AND refund_id IN (SELECT twin_refund_id FROM twins) AS dropped FROM reported
)
SELECT merchant_id,
    coalesce(nullif(concat_ws('+',
        max(source) FILTER (source = 'shopify'),
        max(source) FILTER (source = 'stripe'),
        max(source) FILTER (source = 'internal_pos')), ''), 'none') AS feeds,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT order_id) FILTER (source IS NOT NULL) AS refunded_orders,
    coalesce(sum(amount_in_cents) FILTER (NOT dropped), 0)::BIGINT AS refunded_cents,
    coalesce(sum(amount_in_cents) FILTER (dropped), 0)::BIGINT AS double_counted_cents
FROM each_order LEFT JOIN flagged USING (order_id)
GROUP BY merchant_id
"""
