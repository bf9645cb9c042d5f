"""Boolean business flags for orders and line items. None of them evaluates to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Use a regex instead of lower(), whose Unicode tables take seconds to load in each new JVM.
IS_TEST_ORDER_SQL = r"coalesce(CAST(is_test AS string) RLIKE r'(?i)\Atrue\z', false)"


def is_test_order() -> Column:
    """Flag orders whose ``is_test`` is ``true`` (case-insensitive, untrimmed). Null, the usual case, means non-test."""
    return F.expr(IS_TEST_ORDER_SQL)


def is_real_order() -> Column:
    """Flag non-test orders, which are included in financial reporting."""
    return ~is_test_order()


def is_refund_eligible() -> Column:
    """Flag non-test orders with a shipped or partially shipped status."""
    return is_real_order() & _has_status("shipped", "partially_shipped")


def is_unshippable() -> Column:
    """Flag pending or cancelled orders, which should have no payment or shipment."""
    return _has_status("pending", "cancelled")


def is_not_cancelled(status_col: str) -> Column:
    """Flag rows where ``status_col`` is not exactly ``cancelled``, including nulls."""
    return ~F.col(status_col).eqNullSafe("cancelled")


def _has_status(*statuses: str) -> Column:
    return F.col("order_status").isNotNull() & F.col("order_status").isin(*statuses)
