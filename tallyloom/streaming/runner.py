"""Run streaming jobs with exactly-once batch processing, on live data or as a historical replay.

The feeds contain duplicates, rows that arrive months late, and child rows that precede their parents. Finance cannot
accept dropped rows, so no job uses a watermark. Without one, Spark's stateful operators would keep unbounded state
on the executors, and they would send a hot key to a single task. Jobs therefore keep their state in tables (see
``memory``), and each micro-batch aggregates only its own rows and the stored totals of the affected keys.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.incremental.batches import DEFAULT_BATCHES
from tallyloom.incremental.positions import read_incremental
from tallyloom.operators.joins import union_all
from tallyloom.session import run_concurrently
from tallyloom.sources.folders import Location
from tallyloom.sources.raw import RawTables
from tallyloom.sources.schemas import FEEDS
from tallyloom.sources.store import TableStore, Transaction

# Increment whenever the state format changes, since jobs cannot resume from state written by an older version.
STATE_VERSION = 2


@dataclass(frozen=True)
class StreamJob:
    """A streaming query over a union of feeds, with a ``stream`` column identifying each row's feed.

    Attributes:
        apply: Applies one micro-batch to the job's tables.
    """

    feeds: tuple[str, ...]
    apply: Callable[[Transaction, DataFrame], None]

    def start(
        self,
        store: TableStore,
        landing_path: str,
        every: str | None = None,
        max_files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Stream the Parquet files in ``<landing_path>/stream=<feed>``, resuming from the last checkpoint.

        ``every`` is the trigger interval, such as "1 minute"; without it, the query processes the available files and
        stops. The checkpoint is stored alongside the tables so that they are reset together.
        """
        if (
            "batch_id" in store.progress
            and store.progress.get("memory_version") != STATE_VERSION
        ):
            raise ValueError(
                f"{store.root.uri} was written by another version of this job; stream into a new target"
            )
        streams = union_all(
            _read_stream(store.spark, landing_path, feed, max_files_per_batch)
            for feed in self.feeds
        )
        return (
            streams.writeStream.foreachBatch(
                lambda batch, batch_id: self.process(store, batch, batch_id)
            )
            .option("checkpointLocation", f"{store.root.uri}/_stream_checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )

    def process(self, store: TableStore, batch: DataFrame, batch_id: int) -> None:
        """Commit a batch's changes and ID atomically, skipping committed batches that Spark retries after a crash."""
        if batch_id <= store.progress.get("batch_id", -1):
            return
        with store.transaction() as run:
            self.apply(run, batch)
            run.progress.update(batch_id=batch_id, memory_version=STATE_VERSION)

    def land(self, raw: RawTables, landing_path: str) -> None:
        """Append the rows of the job's feeds to its landing directory."""

        def write_feed(feed: str) -> None:
            raw.as_loaded(feed).write.parquet(
                f"{landing_path}/stream={feed}", mode="append"
            )

        raw.require(self.feeds)
        run_concurrently(raw.spark, write_feed, self.feeds)

    def replay(
        self, raw: RawTables, store: TableStore, batches: int = DEFAULT_BATCHES
    ) -> TableStore:
        """Stream unprocessed rows in load order, restarting the query for each batch."""
        landing_path = f"{store.root.uri}/_landing"
        for _, load_cutoff in raw.require(self.feeds).load_periods(self.feeds, batches):
            with store.transaction() as run:
                increment = read_incremental(run, raw, self.feeds, load_cutoff)
                if increment.has_news:
                    self.land(increment.new, landing_path)
            self.start(store, landing_path).awaitTermination()
        if "batch_id" not in store.progress:
            # Empty feeds do not trigger a batch, but the job's tables must still be created.
            with store.transaction() as run:
                self.apply(run, self.tagged(raw))
        return store

    def tagged(self, raw: RawTables) -> DataFrame:
        """Union the job's feeds, adding the feed name as the ``stream`` column."""
        return union_all(
            raw.as_loaded(feed).withColumn("stream", F.lit(feed)) for feed in self.feeds
        )


def _read_stream(
    spark: SparkSession, landing_path: str, feed: str, max_files: int | None
) -> DataFrame:
    feed_dir = Location(spark, f"{landing_path}/stream={feed}")
    feed_dir.make_folder()
    reader = spark.readStream.schema(FEEDS[feed].schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(feed_dir.uri).withColumn("stream", F.lit(feed))
