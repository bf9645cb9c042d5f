"""Build, refresh and test the warehouse."""

from collections.abc import Callable
from datetime import datetime
from os import PathLike, fspath
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.times import moment, utc_now
from tallyloom.incremental.high_water_mark import get_high_water_mark, write_legacy_fact
from tallyloom.operators.joins import large, lookup, union_all
from tallyloom.operators.key_set import KeySet
from tallyloom.plans.audit_columns import add_audit_columns
from tallyloom.plans.line_fact import LINE_FACT, line_fact_rows
from tallyloom.plans.lookups import build_merchant_lookup, build_product_lookup
from tallyloom.plans.order_fact import ORDER_FACT
from tallyloom.quality.checks import (
    Check,
    enforce_checks,
    build_primary_key_checks,
    not_null,
)
from tallyloom.reporting.reconciliation import revenue_reconciliation
from tallyloom.session import run_concurrently
from tallyloom.sources.raw import RawTables
from tallyloom.sources.store import TableStore, Transaction
from tallyloom.warehouse.catalog import Catalog
from tallyloom.warehouse.models import MODELS, SOURCE_FEEDS

RUN_LOG = "run_log"
TESTED_KEYS = {
    "stg_merchants": "merchant_id",
    "stg_orders": "order_id",
    "stg_line_items": "line_item_id",
    ORDER_FACT: "order_id",
    LINE_FACT: "line_item_id",
}


class Warehouse:
    """Models built on a directory of raw tables, with lookup and fact tables stored in ``target``.

    Without a target, the warehouse is temporary and its namespace ``prefix`` defaults to a unique value,
    so that it cannot overwrite the persistent warehouse's views in the catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | PathLike,
        target: str | None = None,
        prefix: str | None = None,
    ):
        if prefix is None:
            prefix = "" if target else f"scratch_{uuid4().hex[:12]}_"
        self.spark = spark
        self.source = fspath(source)
        self.tables = TableStore(spark, target)
        self.catalog = Catalog(spark, prefix)

    def run(self, full_refresh: bool = False, run_at: datetime | None = None) -> None:
        """Refresh the materialized models and publish all models to the catalog."""
        self.refresh_tables(full_refresh, run_at)
        self.publish()

    def open(self) -> "Warehouse":
        """Publish the warehouse without refreshing it, building it first only if it has never been built."""
        if self.last_run_at is None:
            self.refresh_tables()
        self.publish()
        return self

    def refresh_tables(
        self,
        full_refresh: bool = False,
        run_at: datetime | None = None,
        loaded_before: datetime | None = None,
    ) -> None:
        """Overwrite the lookups, append new line items, and upsert the orders past the high-water mark.

        A full refresh, like a first run, builds from scratch. The four tables and the run log are committed
        atomically, so an interrupted run changes nothing and is safe to retry.
        """
        run_at = run_at or utc_now()
        raw = (
            RawTables.of(self.spark, self.source)
            .require(SOURCE_FEEDS)
            .loaded_before(loaded_before)
        )
        with self.tables.transaction() as run:
            high_water_mark = None if full_refresh else get_high_water_mark(run)
            writers: dict[str, Callable[[], DataFrame]] = {
                ORDER_FACT: lambda: write_legacy_fact(
                    run, raw, run_at, high_water_mark
                ),
                LINE_FACT: lambda: _write_line_fact(run, raw, run_at, full_refresh),
                "lkp_merchants": lambda: run.replace(
                    "lkp_merchants", build_merchant_lookup(raw)
                ),
                "lkp_products": lambda: run.replace(
                    "lkp_products", build_product_lookup(raw)
                ),
            }

            def write_model(name: str) -> DataFrame:
                written = writers[name]()
                return _build_run_log_entry(
                    name,
                    written,
                    run.read(name),
                    run_at,
                    high_water_mark if name == ORDER_FACT else None,
                )

            run.append(
                RUN_LOG, union_all(run_concurrently(self.spark, write_model, writers))
            )
            run.progress["last_run_at"] = run_at.isoformat()

    @property
    def last_run_at(self) -> datetime | None:
        """The timestamp of the latest completed run, or None if the warehouse has not been built."""
        timestamp = self.tables.progress.get("last_run_at")
        return datetime.fromisoformat(timestamp) if timestamp else None

    def publish(self) -> None:
        """Register the models in their namespaces. Required once per session if there is no metastore."""
        self.catalog.publish(TableStore(self.spark, self.source), self.tables)

    def run_log(self) -> DataFrame:
        """Return the high-water mark, rows written and resulting row count per run and materialized model."""
        return self.tables.read(RUN_LOG)

    def inventory(self) -> DataFrame:
        """List every model with its namespace, materialization and row count."""

        def summarize_model(name: str) -> DataFrame:
            return self.catalog.model(name).select(
                F.lit(name).alias("model"),
                F.lit(MODELS[name].namespace).alias("namespace"),
                F.lit(MODELS[name].materialized).alias("materialized"),
                F.count("*").alias("row_count"),
            )

        return union_all(run_concurrently(self.spark, summarize_model, MODELS))

    def dictionary(self) -> DataFrame:
        """Return ``data_type`` and ``description`` for each ``model`` and ``column_name``, as reported by DESCRIBE."""

        def describe_model(name: str) -> DataFrame:
            columns = self.catalog.sql(f"DESCRIBE {name}").toDF(
                "column_name", "data_type", "description"
            )
            return columns.select(F.lit(name).alias("model"), "*")

        return union_all(run_concurrently(self.spark, describe_model, MODELS))

    def checks(self) -> list[Check]:
        """Return eleven error-severity key checks and the warning-only revenue reconciliation."""
        models = dict(
            zip(
                TESTED_KEYS,
                run_concurrently(self.spark, self.catalog.model, TESTED_KEYS),
            )
        )
        return [
            *(
                check
                for name, key in TESTED_KEYS.items()
                for check in build_primary_key_checks(name, models[name], key)
            ),
            not_null("stg_line_items", models["stg_line_items"], "order_id"),
            revenue_reconciliation(
                models[ORDER_FACT], models["stg_orders"], models["stg_line_items"]
            ),
        ]

    def test(self) -> None:
        """Run every check, then raise ``ChecksFailed`` if any check with severity ``error`` has violations."""
        enforce_checks(self.checks())


def _write_line_fact(
    run: Transaction, raw: RawTables, run_at: datetime, full_refresh: bool
) -> DataFrame:
    """Rebuild the line fact, or anti-join just the IDs and build and append only the missing rows."""
    if full_refresh or not run.has(LINE_FACT):
        return run.replace(LINE_FACT, add_audit_columns(line_fact_rows(raw), run_at))
    lines = raw.as_loaded("line_items")
    key = "line_item_id"
    new_keys = KeySet.of(
        key,
        lookup(
            lines.select(key), large(run.read(LINE_FACT).select(key)), key, "left_anti"
        ),
    )
    return run.append(
        LINE_FACT,
        add_audit_columns(
            line_fact_rows(raw.replacing(line_items=new_keys.rows_of(lines))), run_at
        ),
    )


def _build_run_log_entry(
    name: str,
    written: DataFrame,
    stored: DataFrame,
    run_at: datetime,
    high_water_mark: datetime | None,
) -> DataFrame:
    rows = written.select(F.lit(True).alias("written")).union(
        stored.select(F.lit(False))
    )
    return rows.select(
        moment(run_at).alias("run_at"),
        F.lit(name).alias("model"),
        moment(high_water_mark).alias("mark"),
        F.count_if("written").alias("rows_written"),
        F.count_if(~F.col("written")).alias("row_count"),
    )
