"""Reference DuckDB queries over the raw tables, used by the tests to verify the Spark history jobs."""

from tallyloom.plans.plain_sql import NON_TEST_PREDICATE, SHARED_CTES

DEDUPED_VERSIONS_CTE = """
saves AS (
    SELECT * FROM merchant_versions WHERE changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY merchant_id, changed_at ORDER BY version_id DESC) = 1
)"""

MERCHANT_HISTORY = f"""
WITH {DEDUPED_VERSIONS_CTE},
starts AS (
    SELECT * FROM saves
    QUALIFY [merchant_name, customer_type, tier] IS DISTINCT FROM
        lag([merchant_name, customer_type, tier]) OVER (PARTITION BY merchant_id ORDER BY changed_at)
)
SELECT merchant_id, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY merchant_id ORDER BY changed_at) AS valid_to,
    valid_to IS NULL AS is_current, merchant_name, customer_type, tier
FROM starts
"""

WITH_TIERS = f"""{SHARED_CTES}, {DEDUPED_VERSIONS_CTE},
tiered AS (
    SELECT o.*, v.version_id, v.tier AS tier_at_order, m.tier AS current_tier
    FROM valued o
    LEFT JOIN saves v ON v.merchant_id = o.merchant_id AND v.changed_at <= o.ordered_at
    LEFT JOIN each_merchant m ON m.merchant_id = o.merchant_id
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY v.changed_at DESC) = 1
)"""

MERCHANT_TIER_AT_ORDER = f"""{WITH_TIERS}
SELECT order_id, merchant_id, ordered_at, version_id, tier_at_order, current_tier,
    coalesce(tier_at_order <> current_tier, false) AS tier_changed
FROM tiered
"""

REVENUE_BY_TIER_AT_ORDER = f"""{WITH_TIERS}
SELECT order_month, tier_at_order, current_tier, count(*) AS orders, sum(cents)::BIGINT AS revenue_cents
FROM tiered WHERE {NON_TEST_PREDICATE} GROUP BY ALL
"""
