"""Reference queries for the audits in DuckDB SQL over the raw tables. Tests compare the Spark jobs against them."""

from tallyloom.plans.plain_sql import SHARED_CTES

DOUBLE_SUBMITTED_ORDERS = f"""{SHARED_CTES},
baskets AS (
    SELECT order_id, list_sort(list((product_id, quantity, unit_price_in_cents))) AS basket
    FROM each_line GROUP BY order_id
),
chained AS (
    SELECT order_id, cents, lag(order_id) OVER same_basket AS previous_order_id,
        epoch_us(ordered_at) - lag(epoch_us(ordered_at)) OVER same_basket AS gap
    FROM real_valued JOIN baskets USING (order_id)
    WHERE merchant_id IS NOT NULL AND customer_id IS NOT NULL AND ordered_at IS NOT NULL
    WINDOW same_basket AS (PARTITION BY merchant_id, customer_id, basket ORDER BY ordered_at, order_id)
)
SELECT order_id, previous_order_id, gap // 1000000 AS gap_seconds, cents AS revenue_cents
FROM chained WHERE gap <= 600000000
"""

REVENUE_AUDIT_SAMPLE = f"""{SHARED_CTES},
laid_out AS (
    SELECT order_id, merchant_id, cents AS revenue_cents, sum(cents) OVER (ORDER BY order_id)::BIGINT AS running_cents
    FROM real_valued WHERE cents > 0
)
SELECT *, (running_cents + 500000) // 1000000 - (running_cents - revenue_cents + 500000) // 1000000 AS hits
FROM laid_out WHERE hits > 0
"""

FREQUENT_PRODUCT_BUNDLES = f"""{SHARED_CTES},
members AS (
    SELECT DISTINCT order_id, product_id FROM each_line JOIN real_valued USING (order_id) WHERE product_id IS NOT NULL
),
census AS (SELECT count(DISTINCT order_id) AS baskets, greatest(10, baskets / 5000) AS needed FROM members),
grown AS (
    SELECT order_id, [product_id] AS bundle FROM members
    UNION ALL
    SELECT order_id, list_append(bundle, product_id) AS larger
    FROM grown JOIN members USING (order_id)
    WHERE product_id > bundle[-1] AND len(bundle) < 4
    QUALIFY count(*) OVER (PARTITION BY larger) >= (SELECT needed FROM census)
)
SELECT array_to_string(bundle, ',') AS products, len(bundle)::INT AS bundle_size, count(*) AS orders,
    count(*) / (SELECT baskets FROM census) AS support
FROM grown WHERE len(bundle) > 1 GROUP BY bundle
"""

APPROX_HEAVY_KEYS = " UNION ALL ".join(
    f"""(SELECT '{column}' AS column_name, {column} AS key_value, count(*) AS estimated_rows,
        sum(count(*)) OVER ()::BIGINT AS total_rows
    FROM raw_{feed} WHERE {column} IS NOT NULL GROUP BY {column} QUALIFY estimated_rows * 200 >= total_rows)"""
    for column, feed in (
        ("merchant_id", "orders"),
        ("customer_id", "orders"),
        ("product_id", "line_items"),
    )
)
