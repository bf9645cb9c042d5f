"""SCD Type 2 merchant history: one validity period per state, regardless of version arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.times import epoch_micros
from tallyloom.incremental.batches import (
    DEFAULT_BATCHES,
    split_by_load_time,
    filter_new_rows,
)
from tallyloom.operators.dedupe import last_per_key
from tallyloom.operators.joins import get_distinct_keys, filter_by_keys
from tallyloom.operators.ordered import has_large_group, add_preceding_aggregates
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.schemas import MERCHANT_VALUE_TYPES
from tallyloom.sources.store import TableStore

VERSIONS_TABLE = "known_versions"
HISTORY_TABLE = "merchant_history"


def build_validity_periods(versions: DataFrame) -> DataFrame:
    """Build contiguous periods from timestamped versions. ``valid_to`` is exclusive, and null for the current period.

    The highest ``version_id`` breaks timestamp ties. Versions with unchanged attributes do not start a new period.
    """
    attributes = F.struct(*MERCHANT_VALUE_TYPES)
    partition_cols = ["merchant_id"]
    is_skewed = has_large_group(versions.select(partition_cols))
    deduped = last_per_key(
        versions.drop("loaded_at"), ["merchant_id", "changed_at"], ["version_id"]
    )
    with_previous = add_preceding_aggregates(
        deduped,
        partition_cols,
        ["changed_at"],
        latest={"previous": attributes},
        split=is_skewed,
    )
    period_starts = with_previous.filter(
        ~attributes.eqNullSafe(F.col("previous"))
    ).select(
        "merchant_id",
        F.col("changed_at").alias("valid_from"),
        (-epoch_micros("changed_at")).alias("newest_first"),
        *MERCHANT_VALUE_TYPES,
    )
    periods = add_preceding_aggregates(
        period_starts,
        partition_cols,
        ["newest_first"],
        latest={"valid_to": F.col("valid_from")},
        split=is_skewed,
    )
    is_current = F.col("valid_to").isNull().alias("is_current")
    return periods.select(
        "merchant_id", "valid_from", "valid_to", is_current, *MERCHANT_VALUE_TYPES
    )


def merge_versions(store: TableStore, versions: DataFrame) -> None:
    """Merge a batch of versions into the stored history, rewriting only merchants with new versions.

    Versions are stored alongside the periods because a no-op version can become a real change when a
    late-arriving version precedes it.
    """
    with store.transaction() as run:
        dated_versions = versions.filter(F.col("changed_at").isNotNull())
        new_versions = run.append(
            VERSIONS_TABLE,
            filter_new_rows(dated_versions, run, VERSIONS_TABLE, "version_id"),
        )
        affected_versions = filter_by_keys(
            run.read(VERSIONS_TABLE),
            get_distinct_keys("merchant_id", new_versions),
            "merchant_id",
        )
        run.upsert(
            HISTORY_TABLE, build_validity_periods(affected_versions), "merchant_id"
        )


def merchant_history(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Build the SCD Type 2 merchant history by merging versions in load-time batches."""
    store = TableStore(spark, target)
    for versions in split_by_load_time(
        RawTables.of(spark, source), "merchant_versions", batches
    ):
        merge_versions(store, versions)
    return store.read(HISTORY_TABLE)
