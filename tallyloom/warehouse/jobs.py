"""End-to-end warehouse jobs, each returning a report DataFrame."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.flags import IS_TEST_ORDER_SQL, is_real_order
from tallyloom.functions.money import cents_to_dollars, line_cents, total
from tallyloom.incremental.schedule import ROUTINE_RUNS, with_load_cutoffs
from tallyloom.ingest.drops import get_complete_drops, load_drops
from tallyloom.ingest.export import export_raw_tables, load_csv_folder
from tallyloom.operators.joins import large, lookup, union_all
from tallyloom.plans.audit_columns import AUDIT_COLUMNS
from tallyloom.quality.checks import summarize_checks
from tallyloom.reporting.reconciliation import aggregate_raw_order_values
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.store import TableStore
from tallyloom.warehouse.build import Warehouse

REVENUE_PER_PRODUCT_QUERY = f"""
    WITH ordered AS (
        SELECT order_id, product_id, sum(quantity) AS units,
            sum(quantity * CAST(round(unit_price * 100) AS bigint)) AS cents
        FROM order_line_fact
        GROUP BY order_id, product_id
    ),
    sales AS (
        SELECT product_id, count(*) AS orders, sum(units) AS units, CAST(sum(cents) AS double) / 100 AS revenue
        FROM ordered JOIN order_fact USING (order_id)
        WHERE NOT {IS_TEST_ORDER_SQL}
        GROUP BY product_id
    )
    SELECT product_id, product_name, orders, units, revenue
    FROM sales LEFT JOIN lkp_products USING (product_id)
"""


def warehouse_full_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild all models from scratch and list them with their row counts.

    The models can then be read by name, as in ``spark.table("orders_dw.order_fact")``. A run without a target
    uses isolated namespaces only when the metastore is shared.
    """
    is_in_memory_catalog = (
        spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    )
    return _rebuild_warehouse(
        spark, source, target, prefix="" if is_in_memory_catalog else None
    ).inventory()


def warehouse_incremental_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_times: Sequence[datetime] = ROUTINE_RUNS,
) -> DataFrame:
    """Run an incremental refresh for each run time after the last completed run, and return the run log."""
    warehouse = Warehouse(spark, source, target)
    for run_at, load_cutoff in with_load_cutoffs(run_times):
        if run_at > (warehouse.last_run_at or datetime.min):
            warehouse.refresh_tables(run_at=run_at, loaded_before=load_cutoff)
    warehouse.publish()
    return warehouse.run_log()


def warehouse_tests(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Report data test results without modifying the stored warehouse. An empty target is built first.

    Use ``Warehouse.test`` to raise on failures instead.
    """
    return summarize_checks(Warehouse(spark, source, target).open().checks())


def warehouse_sql_query(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    query: str = REVENUE_PER_PRODUCT_QUERY,
) -> DataFrame:
    """Run read-only SQL against the models (revenue per product by default). An empty target is built first."""
    return Warehouse(spark, source, target).open().catalog.sql(query)


def warehouse_describe(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return the data dictionary: each model's row count and business columns with their types and descriptions.

    Excludes load and audit timestamps, and cents columns that duplicate dollar columns. An empty target is built first.
    """
    warehouse = Warehouse(spark, source, target).open()
    column_name = F.col("column_name")
    is_redundant_cents = column_name.endswith("_cents") & ~F.col("model").startswith(
        "base_"
    )
    columns = warehouse.dictionary().filter(
        ~column_name.isin("loaded_at", *AUDIT_COLUMNS) & ~is_redundant_cents
    )
    return columns.join(warehouse.inventory().select("model", "row_count"), "model")


def warehouse_setup_from_export(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    plain_text: bool = False,
) -> DataFrame:
    """Seed a warehouse from a CSV export of the raw tables, and report order count and finance revenue per merchant.

    The export is written to ``<target>/export`` twice, so the totals also verify that an export overwrites the
    previous one. ``non_test_cents`` includes duplicate rows from the loader, matching finance's calculation.
    The CSV files are gzipped unless ``plain_text`` is set, since they are several times larger than the tables.
    """
    store = TableStore(spark, target)
    for _ in range(2):
        export_raw_tables(
            RawTables.of(spark, source), store.root / "export", compress=not plain_text
        )
    load_csv_folder(store, (store.root / "export").uri)
    read_model = _rebuild_warehouse(spark, store.root.uri, target).catalog.model

    line_totals = (
        read_model("stg_line_items")
        .groupBy("order_id")
        .agg(F.sum(line_cents()).alias("cents"))
    )
    orders = (
        read_model("stg_orders")
        .groupBy("merchant_id", "order_id")
        .agg(F.count_if(is_real_order()).alias("copies"))
    )
    has_merchant_id = F.col("merchant_id").isNotNull()
    return (
        union_all(
            [
                lookup(orders, large(line_totals), "order_id"),
                read_model("stg_merchants"),
            ]
        )
        .groupBy("merchant_id")
        .agg(
            *(
                F.max(F.when(has_merchant_id, F.col(name))).alias(name)
                for name in ("merchant_name", "merchant_created_at")
            ),
            F.count("order_id").alias("orders"),
            total(F.col("cents") * F.col("copies")).alias("non_test_cents"),
        )
    )


def warehouse_setup_from_csv(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Validate and load the CSV drops, build all models from them, and report finance revenue per loaded drop."""
    store = TableStore(spark, target)
    load_drops(store, RawTables.of(spark, source).as_loaded("csv_drops"))
    _rebuild_warehouse(spark, store.root.uri, target)

    orders = store.read("raw_orders")
    order_keys = ["drop_id", "order_id"]
    metric_dfs = [
        get_complete_drops(store),
        orders.select(order_keys).dropna().distinct().withColumn("orders", F.lit(1)),
        aggregate_raw_order_values(orders, store.read("raw_line_items"), order_keys),
    ]
    return (
        union_all(metric_dfs)
        .groupBy("drop_id")
        .agg(
            total("orders").alias("orders"),
            cents_to_dollars(F.sum("all_cents")).alias("total_revenue"),
            cents_to_dollars(F.sum("non_test_cents")).alias("non_test_revenue"),
        )
    )


def _rebuild_warehouse(
    spark: SparkSession, source: str, target: str | None, prefix: str | None = None
) -> Warehouse:
    warehouse = Warehouse(spark, source, target, prefix)
    warehouse.run(full_refresh=True)
    return warehouse
