"""Register the models as documented views in the Spark catalog and run read-only SQL against them."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.flags import IS_TEST_ORDER_SQL
from tallyloom.plans.staging import get_staging_expressions
from tallyloom.session import run_concurrently
from tallyloom.sources.raw import build_source_sql
from tallyloom.sources.store import TableStore
from tallyloom.warehouse.models import COLUMN_DESCRIPTIONS, MODELS, Model
from tallyloom.warehouse.read_only import prepare_read_only_statement

DAILY_REVENUE_COLUMNS = {
    "order_date": "CAST(ordered_at AS date)",
    "daily_revenue": "CAST(sum(revenue_cents) AS double) / 100",
    "orders": "count(order_id)",
}


class Catalog:
    """The namespaces of one warehouse. A ``prefix`` isolates warehouses that share a metastore."""

    def __init__(self, spark: SparkSession, prefix: str = ""):
        self.spark = spark
        self.prefix = prefix

    def qualified(self, name: str) -> str:
        """A model's full name, such as ``orders_dw.order_fact``."""
        return f"{self.prefix}{MODELS[name].namespace}.{name}"

    def model(self, name: str) -> DataFrame:
        """Read a model as a DataFrame."""
        return self.spark.table(self.qualified(name))

    def publish(self, source: TableStore, tables: TableStore) -> None:
        """Create or replace every model's view over the current source and materialized tables."""
        for namespace in {model.namespace for model in MODELS.values()}:
            location = _quote_sql_string(f"{tables.root.uri}/_namespaces/{namespace}")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.prefix}{namespace} LOCATION {location}"
            )
        for layers in (("base", "lookup", "dw"), ("staging", "reporting")):
            models = [model for model in MODELS.values() if model.layer in layers]
            run_concurrently(
                self.spark,
                lambda model: self._create_view(model, source, tables),
                models,
            )

    def sql(self, statement: str) -> DataFrame:
        """Run a query, DESCRIBE, EXPLAIN or SHOW, rejecting other statements. Model names may be unqualified."""
        qualified_names = {name: self.qualified(name) for name in MODELS}
        return self.spark.sql(
            prepare_read_only_statement(self.spark, statement, qualified_names)
        )

    def _create_view(
        self, model: Model, source: TableStore, tables: TableStore
    ) -> None:
        columns, query = self._definition(model, source, tables)
        column_defs = ", ".join(
            f"{name} COMMENT {_quote_sql_string(COLUMN_DESCRIPTIONS[name])}"
            for name in columns
        )
        schema_clause = f"({column_defs})" if columns else "WITH SCHEMA EVOLUTION"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(model.name)} {schema_clause}"
            f" COMMENT {_quote_sql_string(model.description)} AS {query}"
        )

    def _definition(
        self, model: Model, source: TableStore, tables: TableStore
    ) -> tuple[list[str], str]:
        """Return a view's columns and query. Base views omit the column list to follow source schema changes."""
        if model.layer == "base":
            return [], build_source_sql(source, model.feed)
        if model.materialized != "view":
            return tables.columns(model.name), tables.as_sql(model.name)
        if model.layer == "staging":
            return _build_select(
                get_staging_expressions(model.feed),
                f"FROM {self.qualified(f'base_{model.feed}')}",
            )
        non_test_orders = (
            f"{self.qualified('order_fact')} WHERE NOT {IS_TEST_ORDER_SQL}"
        )
        return _build_select(
            DAILY_REVENUE_COLUMNS,
            f"FROM {non_test_orders} GROUP BY order_date ORDER BY order_date NULLS LAST",
        )


def _build_select(columns: dict[str, str], clauses: str) -> tuple[list[str], str]:
    expressions = ", ".join(f"{sql} AS {name}" for name, sql in columns.items())
    return list(columns), f"SELECT {expressions} {clauses}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
