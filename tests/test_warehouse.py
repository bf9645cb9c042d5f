"""Test the warehouse catalog, refreshes, data quality checks, read-only SQL and CLI."""

import csv
from datetime import datetime

import pytest

from tallyloom.cli import main
from tallyloom.incremental.high_water_mark import get_high_water_mark
from tallyloom.plans import plain_sql
from tallyloom.quality.checks import ChecksFailed
from tallyloom.reporting.plain_sql import DAILY_REVENUE_AS_IS
from tallyloom.sources.raw import SourceError
from tallyloom.sources.schemas import FEEDS, RAW_FEEDS
from tallyloom.sources.store import TableStore
from tallyloom.warehouse.build import Warehouse
from tallyloom.warehouse.jobs import (
    warehouse_describe,
    warehouse_full_refresh,
    warehouse_incremental_run,
    warehouse_tests,
)
from tallyloom.warehouse.models import MODELS, SOURCE_FEEDS
from tallyloom.warehouse.plain_sql import (
    WAREHOUSE_FULL_REFRESH,
    WAREHOUSE_INCREMENTAL_RUN,
)
from tests.helpers import (
    assert_matches_sql,
    parse_ts,
    crash_on_commit,
    rows_of,
    run_sql,
    table,
    write_feeds,
)

CLEAN_TABLES = {
    "orders": table("order_id ordered_at", ("O1", parse_ts("2025-05-01 09:30"))),
    "line_items": table(
        "line_item_id order_id quantity unit_price_in_cents", ("L1", "O1", 2, 500)
    ),
    "shipments": table("shipment_id order_id", ("S1", "O1")),
    "shipment_line_items": table(
        "shipment_line_item_id shipment_id line_item_id quantity_shipped",
        ("X1", "S1", "L1", 1),
    ),
}


@pytest.fixture(scope="module")
def built(spark, messy, tmp_path_factory):
    warehouse = Warehouse(
        spark, messy, str(tmp_path_factory.mktemp("warehouse")), prefix="built_"
    )
    warehouse.run()
    return warehouse


def test_all_models_are_documented_in_their_namespaces(spark, built):
    assert len(MODELS) == 17
    assert len(spark.catalog.listDatabases("built_*")) == 7
    for model in MODELS.values():
        qualified_name = f"built_{model.namespace}.{model.name}"
        assert spark.catalog.getTable(qualified_name).description == model.description
        assert model.layer == "base" or all(
            column.metadata["comment"] for column in spark.table(qualified_name).schema
        )


def test_models_match_legacy_sql(built, messy):
    fact_df = built.catalog.model("order_fact").drop(
        "revenue_cents", "created_at_dwh", "updated_at_dwh"
    )
    assert_matches_sql(fact_df, messy, plain_sql.ORDER_FACT_AS_IS)
    assert_matches_sql(
        built.catalog.model("stg_line_items"), messy, plain_sql.STG_LINE_ITEMS
    )
    assert_matches_sql(built.catalog.model("daily_revenue"), messy, DAILY_REVENUE_AS_IS)


def test_error_level_checks_report_all_failures_and_expose_violations(built):
    with pytest.raises(ChecksFailed) as exc_info:
        built.test()
    assert len(exc_info.value.failures) == 4
    check = next(
        check
        for check in built.checks()
        if check.name == "not_null_stg_line_items_order_id"
    )
    assert (
        check.violations.filter("order_id IS NULL").count()
        == exc_info.value.failures[check.name]
    )


@pytest.mark.parametrize(
    "query",
    [
        "SELECT product_id FROM lkp_products ORDER BY 1 DESC LIMIT 2;",
        "select product_id from built_merchants_lookup.lkp_products where product_id > 'P2' order by 1 desc -- drop it",
        "WITH last AS (SELECT * FROM LKP_PRODUCTS WHERE product_id > 'P2') SELECT product_id FROM last ORDER BY 1 DESC",
        "/* é😀; */ SELECT lkp_products.product_id FROM `lkp_products` ORDER BY 1 DESC LIMIT 2; -- reflect(x); DROP",
        "WITH lkp_products AS (FROM lkp_products SELECT * WHERE product_id > 'P2') TABLE lkp_products ORDER BY 1 DESC",
        "SELECT product_id FROM lkp_products p"
        " WHERE (SELECT count(*) FROM lkp_products WHERE product_id > p.product_id) < 2"
        " GROUP BY ALL HAVING count(*) > 0 ORDER BY 1 DESC",
    ],
)
def test_queries_accept_qualified_and_unqualified_model_names(built, query):
    assert [row.product_id for row in built.catalog.sql(query).collect()] == [
        "P4",
        "P3",
    ]


@pytest.mark.parametrize(
    ("statement", "expected"),
    [
        ("DESCRIBE order_fact; -- all of it", "The number of parcels of the order."),
        ("desc order_fact revenue", "double"),
        ("DESCRIBE QUERY SELECT count(*) FROM order_fact", "bigint"),
        ("EXPLAIN FORMATTED SELECT * FROM daily_revenue", "HashAggregate"),
        ("SHOW COLUMNS IN lkp_products", "list_price"),
        ("SHOW VIEWS IN built_orders_dw", "order_line_fact"),
        ("SHOW DATABASES", "built_orders_dw"),
    ],
)
def test_allows_describe_explain_and_show_statements(built, statement, expected):
    assert expected in str(built.catalog.sql(statement).collect())


def test_data_dictionary_lists_business_columns_without_modifying_warehouse(
    spark, built, messy
):
    data_dictionary = warehouse_describe(spark, messy, built.tables.root.uri).collect()
    assert TableStore(spark, built.tables.root.uri).version == built.tables.version
    assert {(row.model, row.row_count) for row in data_dictionary} == {
        (row["model"], row["row_count"])
        for row in run_sql(messy, WAREHOUSE_FULL_REFRESH).to_pylist()
    }
    schemas = {
        name: {
            row.column_name: row.data_type
            for row in data_dictionary
            if row.model == name
        }
        for name in MODELS
    }
    for feed in SOURCE_FEEDS:
        assert schemas[f"base_{feed}"] == {
            name: data_type.simpleString()
            for name, data_type in FEEDS[feed].columns.items()
        }
        assert schemas[f"stg_{feed}"].keys() == {
            name.removesuffix("_in_cents") for name in FEEDS[feed].columns
        }
    assert (schemas["lkp_merchants"], schemas["lkp_products"]) == (
        schemas["stg_merchants"],
        schemas["stg_products"],
    )
    assert schemas["order_line_fact"].keys() ^ schemas["stg_line_items"].keys() == {
        "line_revenue",
        "line_status",
    }
    derived_columns = "merchant_name customer_type shipped_at shipment_count line_count total_quantity revenue"
    assert schemas["order_fact"].keys() ^ schemas["stg_orders"].keys() == set(
        derived_columns.split()
    )
    assert schemas["daily_revenue"] == {
        "order_date": "date",
        "daily_revenue": "double",
        "orders": "bigint",
    }
    assert all(
        row.description for row in data_dictionary if not row.model.startswith("base_")
    )


def test_checks_validate_stored_tables_without_modifying_them(spark, tmp_path, target):
    source = write_feeds(tmp_path / "raw", **CLEAN_TABLES)
    warehouse = Warehouse(spark, source, target)
    warehouse.refresh_tables(run_at=parse_ts("2025-06-02"))
    with warehouse.tables.transaction() as txn:
        txn.append("order_line_fact", txn.read("order_line_fact"))
    check_statuses = dict(
        rows_of(warehouse_tests(spark, source, target), "test_name status")
    )
    assert check_statuses["unique_order_line_fact_line_item_id"] == "fail"
    reloaded_store = TableStore(spark, target)
    assert (reloaded_store.version, get_high_water_mark(reloaded_store)) == (
        warehouse.tables.version,
        parse_ts("2025-06-02"),
    )


@pytest.mark.parametrize(
    "statement",
    [
        " ; ",
        "-- nothing",
        "DROP VIEW built_orders_dw.order_fact",
        "CREATE TABLE stolen USING parquet AS SELECT * FROM order_fact",
        "WITH x AS (SELECT 1) INSERT OVERWRITE DIRECTORY 'nowhere' USING parquet SELECT * FROM x",
        "FROM order_fact INSERT INTO stolen SELECT *",
        "SELECT 1) INSERT INTO stolen (SELECT 1",
        "SELECT 1; DROP VIEW built_orders_dw.order_fact",
        "EXECUTE IMMEDIATE 'DROP VIEW built_orders_dw.order_fact'",
        "DROP DATABASE built_orders_dw CASCADE",
        "USE built_orders_dw",
        "RESET",
        "",
        "SET spark.sql.ansi.enabled = false",
        "CACHE TABLE order_fact",
        "INSERT INTO IDENTIFIER('stolen' || '') SELECT 1",
        "BEGIN DROP VIEW built_orders_dw.order_fact; END",
        "EXPLAIN DROP VIEW built_orders_dw.order_fact",
        "SELECT TRANSFORM(1) USING 'true' AS (x)",
        "WITH x AS (SELECT TRANSFORM(1) USING 'true' AS (x)) TABLE x",
        "SELECT 1 WHERE 1 IN (SELECT CASE WHEN EXISTS (SELECT TRANSFORM(1) USING 'true' AS (x)) THEN 1 END)",
        "DESCRIBE QUERY SELECT TRANSFORM(1) USING 'true' AS (x)",
        "SELECT (SELECT Reflect('java.lang.Math', 'abs', 1))",
        "SELECT * FROM explode(array(`java_method`('java.lang.Math', 'abs', 1)))",
        "EXPLAIN VALUES (transform(array(1), x -> try_reflect('java.lang.Math', 'abs', x)))",
        "SELECT IDENTIFIER('ref' || 'lect')('java.lang.Math', 'abs', 1)",
        "SELECT IDENTIFIER('reflect')('java.lang.Math', 'abs', 1)",
    ],
)
def test_rejects_empty_and_unsafe_statements(spark, built, statement):
    with pytest.raises(ValueError):
        built.catalog.sql(statement)
    assert spark.catalog.tableExists("built_orders_dw.order_fact")


def test_full_refresh_tables_are_readable_and_isolated_from_other_temp_warehouses(
    spark, messy, tmp_path
):
    inventory = warehouse_full_refresh(
        spark, write_feeds(tmp_path, **CLEAN_TABLES)
    ).collect()
    Warehouse(spark, messy).run()
    assert all(
        spark.table(f"{row.namespace}.{row.model}").count() == row.row_count
        for row in inventory
    )


def test_source_error_lists_all_missing_sources(spark, tmp_path):
    with pytest.raises(
        SourceError, match="raw_orders.*raw_line_items.*raw_merchants.*raw_products"
    ):
        Warehouse(spark, tmp_path).run()


def test_incremental_run_preserves_existing_rows_and_full_refresh_overwrites_them(
    spark, tmp_path, target
):
    Warehouse(
        spark, write_feeds(tmp_path / "first", **CLEAN_TABLES), target
    ).refresh_tables(run_at=parse_ts("2025-06-02"))
    orders = table(
        "order_id ordered_at",
        ("late", parse_ts("2025-06-01")),
        ("new", parse_ts("2025-06-02")),
        ("undated", None),
    )
    source = write_feeds(
        tmp_path / "second",
        orders=orders,
        line_items=table("line_item_id", ("L1",), ("L2",)),
    )
    with crash_on_commit():
        Warehouse(spark, source, target).run(run_at=parse_ts("2025-06-03"))

    warehouse = Warehouse(spark, source, target)
    warehouse.run(run_at=parse_ts("2025-06-03"))
    assert rows_of(spark.table("orders_dw.order_fact"), "order_id") == [
        ("O1",),
        ("new",),
    ]
    assert rows_of(
        spark.table("orders_dw.order_line_fact"), "line_item_id quantity"
    ) == [("L1", 2), ("L2", None)]
    warehouse.run(full_refresh=True)
    assert rows_of(spark.table("orders_dw.order_fact"), "order_id") == [
        ("late",),
        ("new",),
        ("undated",),
    ]
    assert rows_of(
        spark.table("orders_dw.order_line_fact"), "line_item_id quantity"
    ) == [("L1", None), ("L2", None)]


def test_interrupted_incremental_runs_resume_without_duplicates(spark, messy, target):
    with crash_on_commit(2):
        warehouse_incremental_run(spark, messy, target)
    assert_matches_sql(
        warehouse_incremental_run(spark, messy, target),
        messy,
        WAREHOUSE_INCREMENTAL_RUN,
    )


def test_cli_builds_and_validates_warehouse_from_csv(
    spark, tmp_path, target, capsys, caplog
):
    for feed in RAW_FEEDS:
        with (tmp_path / f"{feed}.csv").open("w", newline="") as file:
            writer = csv.DictWriter(file, list(FEEDS[feed].columns))
            writer.writeheader()
            for row in CLEAN_TABLES.get(feed, []):
                writer.writerow(
                    {
                        k: v.isoformat() if isinstance(v, datetime) else v
                        for k, v in row.items()
                    }
                )
    output_path = str(tmp_path / "figure")
    assert (
        main(
            [
                "setup",
                "--source",
                str(tmp_path),
                "--target",
                target,
                "--output",
                output_path,
            ],
            spark,
        )
        == 0
    )
    assert rows_of(spark.read.parquet(output_path)) == [
        ("as_loaded", 10.0, 10.0),
        ("distinct", 10.0, 10.0),
    ]

    path_args = ["--source", target, "--target", target]
    assert main(["run", *path_args], spark) == 0
    assert main(["test", *path_args], spark) == 0
    assert "warn revenue_reconciliation" in caplog.text
    assert main(["sql", *path_args, "SELECT * FROM daily_revenue"], spark) == 0
    assert "2025-05-01" in capsys.readouterr().out


def test_cli_exit_codes_and_job_options(spark, built, messy, capsys):
    assert (
        main(
            [
                "test",
                "--source",
                messy,
                "--target",
                built.tables.root.uri,
                "--prefix",
                "built_",
            ],
            spark,
        )
        == 1
    )
    assert (
        main(
            ["job", "source_freshness", "checked_at=2000-01-01", "--source", messy],
            spark,
        )
        == 0
    )
    assert capsys.readouterr().out.count("pass") == 7
    assert (
        main(["job", "source_freshness", "colour=red", "--source", messy], spark) == 2
    )
    assert main(["jobs"]) == 0
    assert "month_end_close" in capsys.readouterr().out
