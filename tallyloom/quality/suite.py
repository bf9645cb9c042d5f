"""Data quality suite for the raw feeds, to run before a refresh."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.quality import business_rules, keys, values
from tallyloom.quality.checks import ERROR, WARN, Check, summarize_checks
from tallyloom.sources.raw import RawTables, Source

# Issues the loader and the source cause in normal operation are warnings; inconsistent data is an error.
SEVERITIES = {
    keys.dq_duplicate_keys: WARN,
    keys.dq_orphans: WARN,
    business_rules.dq_paid_at: WARN,
    values.dq_accepted_values: ERROR,
    business_rules.dq_over_shipment: ERROR,
    business_rules.dq_unshippable_orders: ERROR,
    business_rules.dq_status_consistency: ERROR,
    business_rules.dq_cross_order_shipment_lines: ERROR,
    business_rules.dq_refund_lines: ERROR,
}


def build_source_checks(raw: RawTables) -> list[Check]:
    """Build every source check with its severity. Pass the result to ``enforce_checks`` to fail a run on errors."""
    return [
        Check(query.__name__, query(raw.spark, raw), severity)
        for query, severity in SEVERITIES.items()
    ]


def dq_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per source check with its severity, violation count and status."""
    return summarize_checks(build_source_checks(RawTables.of(spark, source)))
