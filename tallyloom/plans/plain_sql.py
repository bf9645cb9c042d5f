"""Reference DuckDB SQL for the core models over the raw tables. Tests compare the Spark jobs against it.

The queries favour readability over speed. ``SHARED_CTES`` opens a ``WITH`` clause that all packages extend.
"""

NON_TEST_PREDICATE = "coalesce(lower(is_test), '') <> 'true'"

SHARED_CTES = f"""
WITH RECURSIVE each_order AS (SELECT DISTINCT * FROM raw_orders),
each_line AS (SELECT DISTINCT *, quantity * unit_price_in_cents AS cents FROM raw_line_items),
each_shipment AS (SELECT DISTINCT * FROM raw_shipments),
each_shipment_line AS (SELECT DISTINCT * FROM raw_shipment_line_items),
each_merchant AS (SELECT DISTINCT * FROM raw_merchants),
each_product AS (SELECT DISTINCT * FROM raw_products),
valued AS (
    SELECT o.*, ordered_at::DATE AS order_date, date_trunc('month', ordered_at)::DATE AS order_month,
        count(l.line_item_id) AS line_count,
        coalesce(sum(l.quantity), 0)::BIGINT AS total_quantity,
        coalesce(sum(l.cents), 0)::BIGINT AS cents
    FROM each_order o LEFT JOIN each_line l USING (order_id)
    GROUP BY ALL
),
real_valued AS (SELECT * FROM valued WHERE {NON_TEST_PREDICATE}),
parcels AS (
    SELECT s.shipment_id, s.order_id, s.shipped_at,
        row_number() OVER (PARTITION BY s.order_id ORDER BY s.shipped_at NULLS LAST, s.shipment_id) AS shipment_no,
        count(DISTINCT l.line_item_id) AS line_count,
        coalesce(sum(quantity_shipped), 0)::BIGINT AS units,
        coalesce(sum(quantity_shipped * unit_price_in_cents), 0)::BIGINT AS cents
    FROM each_shipment s
    LEFT JOIN (each_shipment_line c JOIN each_line l USING (line_item_id)) ON c.shipment_id = s.shipment_id
    GROUP BY s.shipment_id, s.order_id, s.shipped_at
),
parcels_with_repeats AS (
    SELECT s.shipment_id, sum(quantity_shipped)::BIGINT AS units,
        sum(quantity_shipped * unit_price_in_cents)::BIGINT AS cents
    FROM raw_orders o
    JOIN raw_shipments s ON s.order_id = o.order_id
    JOIN raw_shipment_line_items c ON c.shipment_id = s.shipment_id
    JOIN raw_line_items l ON l.line_item_id = c.line_item_id
    GROUP BY ALL
),
shipped AS (
    SELECT order_id, count(*) AS shipment_count, min(shipped_at) AS shipped_at FROM each_shipment GROUP BY ALL
),
legacy AS (
    SELECT o.*, p.shipped_at, coalesce(shipment_count, 0) AS shipment_count,
        coalesce(p.line_count, 0) AS line_count, r.units AS total_quantity, r.cents
    FROM each_order o
    LEFT JOIN shipped USING (order_id)
    LEFT JOIN parcels p ON p.order_id = o.order_id AND p.shipment_no = 1
    LEFT JOIN parcels_with_repeats r USING (shipment_id)
)"""

STG_ORDERS = "SELECT * EXCLUDE (loaded_at) FROM raw_orders"
STG_LINE_ITEMS = "SELECT * EXCLUDE (loaded_at), unit_price_in_cents / 100 AS unit_price FROM raw_line_items"
STG_SHIPMENTS = "SELECT * EXCLUDE (loaded_at) FROM raw_shipments"
STG_SHIPMENT_LINE_ITEMS = "SELECT * EXCLUDE (loaded_at) FROM raw_shipment_line_items"
STG_MERCHANTS = "SELECT * FROM raw_merchants"
STG_PRODUCTS = "SELECT *, list_price_in_cents / 100 AS list_price FROM raw_products"

LKP_MERCHANTS = "SELECT DISTINCT * FROM raw_merchants"
LKP_PRODUCTS = "SELECT DISTINCT product_id, product_name, list_price_in_cents / 100 AS list_price FROM raw_products"

ORDER_FACT = f"""{SHARED_CTES},
units_shipped AS (
    SELECT order_id, sum(quantity_shipped) AS units
    FROM each_shipment JOIN each_shipment_line USING (shipment_id)
    GROUP BY ALL
)
SELECT order_id, merchant_id, merchant_name, customer_id, customer_type, order_status, is_test, ordered_at,
    paid_at, shipped_at, coalesce(shipment_count, 0) AS shipment_count, line_count, total_quantity,
    coalesce(units, 0)::BIGINT AS quantity_shipped, cents / 100 AS revenue
FROM valued
LEFT JOIN each_merchant USING (merchant_id)
LEFT JOIN shipped USING (order_id)
LEFT JOIN units_shipped USING (order_id)
"""

ORDER_FACT_AS_IS = f"""{SHARED_CTES}
SELECT legacy.* EXCLUDE (loaded_at, cents), merchant_name, customer_type, cents / 100 AS revenue
FROM legacy LEFT JOIN each_merchant USING (merchant_id)
"""

LINE_FACT_COLUMNS = """line_item_id, order_id, product_id, quantity, unit_price_in_cents / 100 AS unit_price,
    quantity * (unit_price_in_cents / 100) AS line_revenue"""

ORDER_LINE_FACT = f"SELECT DISTINCT {LINE_FACT_COLUMNS} FROM raw_line_items"

SHIPMENT_FACT = f"""{SHARED_CTES}
SELECT shipment_id, order_id, merchant_id, shipped_at, shipment_no, line_count, units AS total_quantity,
    cents AS revenue_cents
FROM parcels JOIN each_order USING (order_id)
"""

ORDER_LINE_FULFILMENT = f"""{SHARED_CTES},
deliveries AS (
    SELECT line_item_id, shipment_id, shipped_at, quantity_shipped,
        sum(quantity_shipped) OVER (PARTITION BY line_item_id ORDER BY shipped_at NULLS LAST) AS so_far
    FROM each_shipment_line JOIN each_shipment USING (shipment_id)
)
SELECT line_item_id, order_id, quantity, count(DISTINCT shipment_id) AS shipment_count,
    coalesce(sum(d.quantity_shipped), 0)::BIGINT AS quantity_shipped,
    CASE WHEN quantity IS NOT NULL THEN greatest(quantity - coalesce(sum(d.quantity_shipped), 0), 0) END::BIGINT
        AS open_quantity,
    min(shipped_at) FILTER (quantity > 0 AND so_far >= quantity) AS completed_at
FROM each_line LEFT JOIN deliveries d USING (line_item_id)
GROUP BY line_item_id, order_id, quantity
"""
