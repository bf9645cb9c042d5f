"""Reference DuckDB SQL for the warehouse reports. Tests run it on the raw tables to validate job output."""

from tallyloom.plans.plain_sql import NON_TEST_PREDICATE, SHARED_CTES
from tallyloom.reporting.plain_sql import DAILY_REVENUE, REVENUE_RECONCILIATION_AS_IS
from tallyloom.sources.schemas import CATALOGUE_FEEDS, ORDER_FEEDS

WAREHOUSE_FULL_REFRESH = SHARED_CTES + " UNION ALL ".join(
    f" SELECT '{model}' AS model, '{namespace}' AS namespace, '{materialization}' AS materialized, count(*) AS row_count"
    f" FROM {relation}"
    for model, namespace, materialization, relation in (
        *(
            (f"{prefix}_{feed}", f"{domain}_{layer}", "view", f"raw_{feed}")
            for domain, feeds in (
                ("orders", ORDER_FEEDS),
                ("merchants", CATALOGUE_FEEDS),
            )
            for feed in feeds
            for prefix, layer in (("base", "base"), ("stg", "staging"))
        ),
        ("lkp_merchants", "merchants_lookup", "table", "each_merchant"),
        ("lkp_products", "merchants_lookup", "table", "each_product"),
        ("order_fact", "orders_dw", "incremental", "each_order"),
        ("order_line_fact", "orders_dw", "incremental", "each_line"),
        ("daily_revenue", "orders_reporting", "view", f"({DAILY_REVENUE})"),
    )
)

WAREHOUSE_INCREMENTAL_RUN = f"""{SHARED_CTES},
runs(run_no, run_at, horizon) AS (
    VALUES (1, TIMESTAMP '2026-01-01', TIMESTAMP '2026-01-01'), (2, TIMESTAMP '2026-03-01', TIMESTAMP '2026-03-01'),
        (3, TIMESTAMP '2026-05-01', TIMESTAMP 'infinity')
),
seen AS (SELECT run_no, run_at, order_id, ordered_at FROM runs JOIN each_order ON loaded_at < horizon),
after_first AS (SELECT * FROM seen WHERE run_no = 1),
after_second AS (
    FROM after_first UNION ALL
    FROM seen WHERE run_no = 2 AND ordered_at >= (SELECT coalesce(max(run_at), '1900-01-01') FROM after_first)
),
writes AS (
    FROM after_second UNION ALL
    FROM seen WHERE run_no = 3 AND ordered_at >= (SELECT coalesce(max(run_at), '1900-01-01') FROM after_second)
),
line_totals AS (SELECT run_at, (SELECT count(*) FROM each_line WHERE loaded_at < horizon) AS size FROM runs)
SELECT r.run_at, 'order_fact' AS model,
    CASE WHEN r.run_no > 1 THEN coalesce(max(w.run_at) FILTER (w.run_no < r.run_no), '1900-01-01') END AS mark,
    count(*) FILTER (w.run_no = r.run_no) AS rows_written, count(DISTINCT order_id) AS row_count
FROM runs r LEFT JOIN writes w ON w.run_no <= r.run_no
GROUP BY r.run_at, r.run_no
UNION ALL
SELECT run_at, 'order_line_fact', NULL, size - lag(size, 1, 0) OVER (ORDER BY run_at), size FROM line_totals
UNION ALL
SELECT run_at, 'lkp_merchants', NULL, (SELECT count(*) FROM each_merchant), (SELECT count(*) FROM each_merchant)
FROM runs
UNION ALL
SELECT run_at, 'lkp_products', NULL, (SELECT count(*) FROM each_product), (SELECT count(*) FROM each_product)
FROM runs
"""

TESTED_KEYS = (
    ("stg_merchants", "merchant_id", "raw_merchants"),
    ("stg_orders", "order_id", "raw_orders"),
    ("stg_line_items", "line_item_id", "raw_line_items"),
    ("order_fact", "order_id", "each_order"),
    ("order_line_fact", "line_item_id", "each_line"),
)

WAREHOUSE_TESTS = SHARED_CTES + " UNION ALL ".join(
    f" SELECT '{test_name}' AS test_name, '{severity}' AS severity, count(*) AS failures,"
    f" if(failures = 0, 'pass', if('{severity}' = 'error', 'fail', 'warn')) AS status FROM ({violations_sql})"
    for test_name, severity, violations_sql in (
        *(
            (
                f"unique_{model}_{key}",
                "error",
                f"SELECT {key} FROM {relation} GROUP BY {key} HAVING count({key}) > 1",
            )
            for model, key, relation in TESTED_KEYS
        ),
        *(
            (f"not_null_{model}_{key}", "error", f"FROM {relation} WHERE {key} IS NULL")
            for model, key, relation in (
                *TESTED_KEYS,
                ("stg_line_items", "order_id", "raw_line_items"),
            )
        ),
        ("revenue_reconciliation", "warn", REVENUE_RECONCILIATION_AS_IS),
    )
)

REVENUE_PER_PRODUCT = f"""{SHARED_CTES}
SELECT product_id, product_name, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units,
    sum(l.cents) / 100 AS revenue
FROM each_line l JOIN real_valued USING (order_id) LEFT JOIN each_product USING (product_id)
GROUP BY ALL
"""

WAREHOUSE_SETUP_FROM_EXPORT = f"""
WITH merchants AS (
    SELECT DISTINCT nullif(merchant_id, '') AS merchant_id, nullif(merchant_name, '') AS merchant_name,
        merchant_created_at
    FROM raw_merchants
),
sales AS (
    SELECT nullif(merchant_id, '') AS merchant_id, count(DISTINCT nullif(o.order_id, '')) AS orders,
        sum(quantity * unit_price_in_cents) FILTER ({NON_TEST_PREDICATE}) AS cents
    FROM raw_orders o LEFT JOIN raw_line_items l ON l.order_id = nullif(o.order_id, '')
    GROUP BY ALL
),
ids AS (SELECT merchant_id FROM merchants UNION SELECT merchant_id FROM sales)
SELECT ids.merchant_id, merchant_name, merchant_created_at, coalesce(orders, 0) AS orders,
    coalesce(cents, 0)::BIGINT AS non_test_cents
FROM ids
LEFT JOIN merchants m ON m.merchant_id = ids.merchant_id
LEFT JOIN sales s ON s.merchant_id IS NOT DISTINCT FROM ids.merchant_id
"""
