"""State that streaming jobs persist between micro-batches: deduplication keys and running totals."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import union_all
from tallyloom.operators.key_set import KeySet
from tallyloom.session import run_concurrently
from tallyloom.sources.raw import RawTables
from tallyloom.sources.schemas import FEEDS
from tallyloom.sources.scratch import materialize
from tallyloom.sources.store import Transaction


class TotalsChange(NamedTuple):
    """Totals for the keys affected by a batch, before and after the update."""

    before: DataFrame
    after: DataFrame


def get_dedup_state_table(feed: str) -> str:
    """Return the name of the state table that ``deduplicate_batch`` uses for a feed."""
    return f"seen_{feed}"


def deduplicate_batch(
    run: Transaction, batch: DataFrame, feeds: Sequence[str], whole_rows: bool = False
) -> RawTables:
    """Return the batch's distinct rows with unseen keys. State holds only keys unless ``whole_rows`` is set.

    Each feed is read and shuffled once. Only keys are matched against the state, and the few matches are dropped.
    """

    def deduplicate_feed(feed: str) -> DataFrame:
        state_table = get_dedup_state_table(feed)
        key = FEEDS[feed].key
        rows = materialize(
            batch.filter(F.col("stream") == feed)
            .select(FEEDS[feed].schema.names)
            .distinct()
        )
        if run.has(state_table):
            duplicate_keys = KeySet(rows.select(key)).rows_of(
                run.read(state_table).select(key)
            )
            rows = KeySet.of(key, duplicate_keys).other_rows_of(rows)
        if whole_rows:
            return run.append(state_table, rows)
        run.append(state_table, rows.select(key).sortWithinPartitions(key))
        return rows

    return RawTables.of(
        run.spark,
        dict(zip(feeds, run_concurrently(run.spark, deduplicate_feed, feeds))),
    )


def adjust_totals(
    run: Transaction,
    table: str,
    key: str,
    deltas: Sequence[DataFrame],
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> TotalsChange:
    """Merge ``deltas`` into a table with one row per ``key``, aggregating each column as given in ``agg_funcs``.

    Deltas may omit columns. A key's history is read as a single pre-aggregated row. Each updated row stores its
    old values in ``previous``, so the table needs only one lookup.
    """
    updates = union_all(deltas).filter(F.col(key).isNotNull()).select(key, *agg_funcs)
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    if run.has(table):
        stored = KeySet.of(key, updates).rows_of(run.read(table))
    else:
        stored = updates.groupBy(key).agg(*agg_exprs).limit(0)
    grouped = union_all(
        [updates, stored.withColumn("previous", F.struct(*agg_funcs))]
    ).groupBy(key)
    upserted = run.upsert(
        table, grouped.agg(*agg_exprs, F.max("previous").alias("previous")), key
    )
    return TotalsChange(
        upserted.filter("previous IS NOT NULL").select(key, "previous.*"),
        upserted.drop("previous"),
    )
