"""Column expressions for strings and arrays that run in near-linear time in the input length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark otherwise recomputes it at each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def words(text: Column) -> Column:
    """Split the text into non-empty tokens on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def lines(text: Column) -> Column:
    """Split the text on line feeds."""
    return F.split(text, "\n")


def array_sum(values: Column) -> Column:
    """Return the sum of an integer array, or 0 if it is empty."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def running_sums(values: Column) -> Column:
    """Return inclusive prefix sums. The stride doubles at each step; appending to an array would be quadratic."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def compute_prefix_sums(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1), array, scan_step
        )

    return let(values, compute_prefix_sums)
