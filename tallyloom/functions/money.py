"""Monetary expressions. Amounts are aggregated as integer cents and converted to dollars only on output."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_INTEGER = "decimal(38,0)"


def line_cents() -> Column:
    """Return the order line amount in cents, or null if the quantity or price is null."""
    return F.col("quantity") * F.col("unit_price_in_cents")


def shipped_cents() -> Column:
    """Return the shipment line amount in cents, using the unit price of the referenced order line."""
    return F.col("quantity_shipped") * F.col("unit_price_in_cents")


def cents_to_dollars(cents: Column | str) -> Column:
    """Convert cents to dollars without rounding."""
    return (F.col(cents) if isinstance(cents, str) else cents).cast("double") / 100


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum the non-null values in rows matching ``where``, returning 0 if there are none."""
    value = F.col(value) if isinstance(value, str) else value
    return zero_if_null(F.sum(value if where is None else F.when(where, value)))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding towards negative infinity. The divisor must be positive."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)
