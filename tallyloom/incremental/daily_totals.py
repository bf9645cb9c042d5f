"""Maintain daily revenue totals by applying deltas from changed orders instead of re-aggregating."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.incremental.batches import filter_to_orders
from tallyloom.operators.joins import union_all
from tallyloom.operators.key_set import KeySet
from tallyloom.plans.order_values import get_orders_with_totals
from tallyloom.reporting.daily import daily_totals
from tallyloom.sources.raw import RawTables
from tallyloom.sources.store import Transaction

ORDER_VALUES_TABLE = "order_values"
DAILY_TOTALS = "daily_totals"
SUM_COLUMNS = ("revenue_cents", "orders")


def revalue_orders(
    run: Transaction, current: RawTables, touched: KeySet | None
) -> None:
    """Recompute revenue for the affected orders and update the daily totals. Fully rebuild if ``touched`` is None."""
    orders = get_orders_with_totals(
        filter_to_orders(current, touched) if touched else current
    )
    new_values = orders.select("order_id", "is_test", "ordered_at", "revenue_cents")
    if touched is None:
        run.replace(
            DAILY_TOTALS, daily_totals(run.replace(ORDER_VALUES_TABLE, new_values))
        )
        return
    old_values = touched.rows_of(run.read(ORDER_VALUES_TABLE))
    apply_daily_deltas(
        run,
        old_values,
        run.upsert(ORDER_VALUES_TABLE, new_values, "order_id", replacing=touched.ids),
    )


def apply_daily_deltas(
    run: Transaction, old_values: DataFrame, new_values: DataFrame
) -> None:
    """Subtract the changed orders' ``old_values`` from the daily totals and add their ``new_values``.

    Totals use integer cents, so rounding errors cannot accumulate. Days with no remaining orders are dropped.
    """
    reversals = daily_totals(old_values).withColumns(
        {name: -F.col(name) for name in SUM_COLUMNS}
    )
    existing_totals = [run.read(DAILY_TOTALS)] if run.has(DAILY_TOTALS) else []
    entries = union_all([*existing_totals, reversals, daily_totals(new_values)])
    totals = entries.groupBy("order_date").agg(
        *(F.sum(name).alias(name) for name in SUM_COLUMNS)
    )
    run.replace(DAILY_TOTALS, totals.filter(F.col("orders") > 0))
