"""Data quality checks. A check is a named query for rows that violate a rule, and passes if it returns none."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import union_all

ERROR = "error"
WARN = "warn"

log = logging.getLogger(__name__)


class ChecksFailed(Exception):
    """Raised when checks of severity ``error`` fail; ``failures`` maps check names to violation counts."""

    def __init__(self, failures: dict[str, int]):
        super().__init__(
            ", ".join(
                f"{name} ({count} violations)" for name, count in failures.items()
            )
        )
        self.failures = failures


@dataclass(frozen=True)
class Check:
    """A named data quality check; ``violations`` is a lazy DataFrame that can be queried or written as usual."""

    name: str
    violations: DataFrame
    severity: str = ERROR


def unique(model: str, df: DataFrame, *key_columns: str) -> Check:
    """Build a check that the key is unique, ignoring rows with a null in any key column."""
    key_counts = (
        df.dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(F.count("*").alias("copies"))
    )
    return Check(
        "_".join(["unique", model, *key_columns]),
        key_counts.filter(F.col("copies") > 1),
    )


def not_null(model: str, df: DataFrame, *columns: str) -> Check:
    """Build a check that the given columns contain no nulls."""
    return Check(
        "_".join(["not_null", model, *columns]),
        df.filter(reduce(or_, map(F.isnull, columns))),
    )


def build_primary_key_checks(
    model: str, df: DataFrame, *key_columns: str
) -> list[Check]:
    """Build the uniqueness and not-null checks for a primary key."""
    return [unique(model, df, *key_columns), not_null(model, df, *key_columns)]


def summarize_checks(checks: Iterable[Check]) -> DataFrame:
    """Return one row per check with its ``failures`` count and ``status``: pass, warn or fail."""
    counts = union_all(
        check.violations.select(
            F.lit(check.name).alias("test_name"),
            F.lit(check.severity).alias("severity"),
            F.count("*").alias("failures"),
        )
        for check in checks
    )
    status = (
        F.when(F.col("failures") == 0, "pass")
        .when(F.col("severity") == ERROR, "fail")
        .otherwise("warn")
    )
    return counts.withColumn("status", status)


def enforce_checks(checks: Iterable[Check]) -> None:
    """Run all checks and log each result, then raise ``ChecksFailed`` if any of severity ``error`` failed."""
    failures = {}
    for result in summarize_checks(checks).collect():
        level = logging.INFO if result.status == "pass" else logging.WARNING
        log.log(
            level,
            "%s %s: %d violations",
            result.status,
            result.test_name,
            result.failures,
        )
        if result.status == "fail":
            failures[result.test_name] = result.failures
    if failures:
        raise ChecksFailed(failures)
