"""Checks for out-of-order timestamps that would assign amounts to the wrong reporting period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.joins import large, lookup, union_all
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.schemas import FEEDS, REFUND_FEEDS

POST_ORDER_FEEDS = ("shipments", *REFUND_FEEDS)


def dq_event_order(spark: SparkSession, source: Source) -> DataFrame:
    """Return payments, shipments and refunds dated ``before_order``, and rows dated ``after_load``.

    ``event_at`` is the invalid timestamp and ``limit_at`` is the bound it violates. Equal and null timestamps pass.
    """
    raw = RawTables.of(spark, source)

    def select_events(
        feed: str, time_column: str, limit_column: str = "loaded_at"
    ) -> DataFrame:
        columns = (F.lit(feed), FEEDS[feed].key, "order_id", time_column, limit_column)
        return (
            raw.as_loaded(feed)
            .select(*columns)
            .toDF("feed", "row_id", "order_id", "event_at", "limit_at")
        )

    events_by_feed = {
        feed: select_events(feed, FEEDS[feed].event_time)
        for feed in ("orders", *POST_ORDER_FEEDS)
    }
    order_times = large(
        raw.unique("orders").select("order_id", F.col("ordered_at").alias("limit_at"))
    )
    post_order_events = lookup(
        union_all(map(events_by_feed.get, POST_ORDER_FEEDS)).drop("limit_at"),
        order_times,
        "order_id",
        "inner",
    )
    violations_by_problem = {
        "before_order": union_all(
            [select_events("orders", "paid_at", "ordered_at"), post_order_events]
        ).filter("event_at < limit_at"),
        "after_load": union_all(events_by_feed.values()).filter("event_at > limit_at"),
    }
    violations = union_all(
        df.withColumn("problem", F.lit(problem))
        for problem, df in violations_by_problem.items()
    )
    return violations.select(
        "feed", "row_id", "problem", "order_id", "event_at", "limit_at"
    ).distinct()
