"""Check that every job expressible in SQL matches its reference query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tallyloom.jobs import discover_jobs
from tallyloom.reporting.plain_sql import DAILY_REVENUE
from tallyloom.warehouse.plain_sql import REVENUE_PER_PRODUCT
from tests.helpers import LARGE_DATA_SETTINGS, assert_matches_sql, changed_settings

JOBS = discover_jobs()
# Dataset fixture name and Spark settings for each run configuration.
RUN_CONFIGS = {
    "sample": ("sample", {}),
    "messy": ("messy", {}),
    "large-data plans": ("messy", LARGE_DATA_SETTINGS),
}

# These are tested against brute force, an exact round trip or error bounds instead.
JOBS_WITHOUT_SQL = {
    "approx_distinct_customers",
    "approx_order_value_quantiles",
    "clusters_of_test_accounts",
    "merchant_revenue_forecast",
    "merchant_segments",
    "order_line_fact_csv_stream",
    "raw_csv_export",
    "raw_csv_load",
    "refund_allocation_capped",
    "refund_near_matches",
    "refund_propensity_model",
    "ship_delay_model",
    "source_schema_drift",
    "stg_orders_from_csv",
    "warehouse_describe",
    "warehouse_setup_from_csv",
}
# These filter by a key set or check for large groups.
JOBS_WITH_SIZE_DEPENDENT_PLANS = [
    "daily_revenue_change_merge",
    "daily_revenue_stream",
    "double_submitted_orders",
    "dq_orphans",
    "dq_summary",
    "hourly_shipments_stream",
    "incremental_mark_misses",
    "late_shipment_alerts_stream",
    "merchant_history",
    "merchant_tier_at_order",
    "order_fact_change_merge",
    "order_fact_incremental",
    "order_fact_incremental_as_is",
    "order_fact_month_backfill",
    "order_fact_snapshot_diff",
    "order_fact_stream",
    "order_line_fact_append",
    "order_line_fact_upsert",
    "order_line_fulfilment",
    "order_line_net_fact",
    "order_line_net_fact_incremental",
    "order_state_stream",
    "refund_allocation",
    "refund_fact_stream",
    "restated_close_by_product_and_tier",
    "revenue_audit_sample",
    "revenue_by_tier_at_order",
    "shipment_fact",
    "warehouse_incremental_run",
]


def get_sql_statement(name: str) -> str:
    sql_overrides = {
        "daily_revenue_stream": DAILY_REVENUE,
        "warehouse_sql_query": REVENUE_PER_PRODUCT,
    }
    package = JOBS[name].__module__.rpartition(".")[0]
    return sql_overrides.get(name) or getattr(
        import_module(f"{package}.plain_sql"), name.upper()
    )


def compare(spark, source: str, name: str) -> int:
    return assert_matches_sql(
        JOBS[name](spark, source), source, get_sql_statement(name)
    )


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single job leaves most cores idle on such small inputs."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    futures = {}
    for run, (dataset_fixture, settings) in RUN_CONFIGS.items():
        with changed_settings(spark, settings), ThreadPoolExecutor(4) as pool:
            for name in (
                params["name"] for params in selected_params if params["run"] == run
            ):
                futures[run, name] = pool.submit(
                    compare, spark, request.getfixturevalue(dataset_fixture), name
                )
    return futures


@pytest.mark.parametrize("name", sorted(JOBS.keys() - JOBS_WITHOUT_SQL))
@pytest.mark.parametrize("run", ["sample", "messy"])
def test_job_matches_reference_sql(comparisons, run, name):
    assert comparisons[run, name].result() > 0


@pytest.mark.parametrize("name", JOBS_WITH_SIZE_DEPENDENT_PLANS)
@pytest.mark.parametrize("run", ["large-data plans"])
def test_job_matches_reference_sql_with_large_data_plan(comparisons, run, name):
    assert comparisons[run, name].result() > 0
