"""Order value: the sum of an order's lines regardless of status, gross of refunds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.flags import is_real_order
from tallyloom.functions.money import line_cents, zero_if_null
from tallyloom.operators.joins import large, lookup
from tallyloom.sources.raw import RawTables


def get_non_test_orders(raw: RawTables) -> DataFrame:
    """Return deduplicated orders, excluding test orders."""
    return raw.unique("orders", is_real_order())


def get_non_test_order_lines(raw: RawTables, *order_columns: str) -> DataFrame:
    """Return deduplicated lines that match a non-test order, with the given order columns."""
    orders = get_non_test_orders(raw).select("order_id", *order_columns)
    return lookup(
        raw.unique("line_items", by=["order_id", "product_id"]),
        large(orders),
        "order_id",
        "inner",
    )


def with_line_totals(
    orders: DataFrame, raw: RawTables, **extra_measures: Column
) -> DataFrame:
    """Add ``line_count``, ``total_quantity``, ``revenue_cents`` and ``extra_measures`` over each order's lines.

    Null measures default to 0. Lines are aggregated to order grain before the join, so the join is
    one-to-one even if a single order holds most of the lines.
    """
    measures = {
        "line_count": F.count("*"),
        "total_quantity": F.sum("quantity"),
        "revenue_cents": F.sum(line_cents()),
        **extra_measures,
    }
    lines = raw.unique("line_items", F.col("order_id").isNotNull(), by=["order_id"])
    totals = lines.groupBy("order_id").agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    return orders.join(large(totals), "order_id", "left").withColumns(
        {name: zero_if_null(name) for name in measures}
    )


def get_orders_with_totals(raw: RawTables) -> DataFrame:
    """Return deduplicated orders with their line totals, including test orders."""
    return with_line_totals(raw.unique("orders"), raw)


def get_non_test_orders_with_totals(raw: RawTables) -> DataFrame:
    """Return deduplicated non-test orders with their line totals."""
    return with_line_totals(get_non_test_orders(raw), raw)
