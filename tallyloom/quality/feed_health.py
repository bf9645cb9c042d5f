"""Feed health checks: freshness, load lag and volume anomalies."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.times import (
    SECONDS_PER_DAY,
    truncate_to_date,
    hours_between,
    moment,
    truncate_to_month,
    whole_seconds_between,
)
from tallyloom.operators.joins import union_all
from tallyloom.operators.percentiles import compute_exact_percentiles
from tallyloom.sources.raw import RawTables, Source
from tallyloom.sources.schemas import FEEDS, ORDER_FEEDS, REFUND_FEEDS

WARN_AFTER_HOURS = 24
ERROR_AFTER_HOURS = 48
BASELINE_DAYS = 28


def source_freshness(
    spark: SparkSession, source: Source, checked_at: datetime = datetime(2026, 5, 1)
) -> DataFrame:
    """Return the age of each feed's latest load as of ``checked_at``. A feed with no loads has status ``error``."""
    feeds = ORDER_FEEDS + REFUND_FEEDS
    raw = RawTables.of(spark, source).require(feeds)
    latest_loads = union_all(
        raw.as_loaded(feed).select(
            F.lit(feed).alias("feed"), F.max("loaded_at").alias("last_loaded_at")
        )
        for feed in feeds
    )
    age_hours = hours_between("last_loaded_at", moment(checked_at))
    status = (
        F.when(age_hours <= WARN_AFTER_HOURS, "pass")
        .when(age_hours <= ERROR_AFTER_HOURS, "warn")
        .otherwise("error")
    )
    return latest_loads.withColumns({"age_hours": age_hours, "status": status})


def load_lag_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the lag in seconds between event time and load time, per feed and load month.

    Rows with a lag of more than a day count as late. The percentiles are exact; use them to size the lookback
    window of an incremental job and the delay before a period close.
    """
    event_time_columns = {
        name: feed.event_time for name, feed in FEEDS.items() if feed.event_time
    }
    raw = RawTables.of(spark, source).require(event_time_columns)
    lags = union_all(
        raw.unique(feed).select(
            F.lit(feed).alias("feed"),
            truncate_to_month("loaded_at").alias("load_month"),
            whole_seconds_between(event_time, "loaded_at").alias("lag"),
        )
        for feed, event_time in event_time_columns.items()
    )
    return compute_exact_percentiles(
        lags,
        ["feed", "load_month"],
        "lag",
        percents={"p50_seconds": 50, "p99_seconds": 99, "max_seconds": 100},
        counts={
            "row_count": F.lit(True),
            "undated_rows": F.col("lag").isNull(),
            "late_rows": F.col("lag") > SECONDS_PER_DAY,
        },
    )


def feed_volume_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Return the days on which a feed's row count is under half or over twice its median for the previous 28 days.

    Missing days are filled with 0 so that outages are detected. The window runs over one row per feed and day.
    """
    raw = RawTables.of(spark, source).require(ORDER_FEEDS)
    loads = union_all(
        raw.unique(feed).select(
            F.lit(feed).alias("feed"), truncate_to_date("loaded_at").alias("day")
        )
        for feed in ORDER_FEEDS
    )
    next_load_day = F.lead("day").over(Window.partitionBy("feed").orderBy("day"))
    daily_counts = (
        loads.groupBy("feed", "day")
        .agg(F.count("*").alias("rows"))
        .withColumn("until", F.coalesce(F.date_sub(next_load_day, 1), "day"))
        .withColumn("load_date", F.explode(F.sequence("day", "until")))
        .withColumn(
            "row_count",
            F.when(F.col("load_date") == F.col("day"), F.col("rows")).otherwise(0),
        )
    )
    baseline_window = (
        Window.partitionBy("feed").orderBy("load_date").rowsBetween(-BASELINE_DAYS, -1)
    )
    middle_index = BASELINE_DAYS // 2
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    return (
        daily_counts.withColumn(
            "recent", F.sort_array(F.collect_list("row_count").over(baseline_window))
        )
        .withColumn(
            "baseline",
            (F.get("recent", middle_index - 1) + F.get("recent", middle_index)) / 2,
        )
        .withColumn(
            "direction",
            F.when(row_count < baseline / 2, "low").when(
                row_count > baseline * 2, "high"
            ),
        )
        .filter((F.size("recent") == BASELINE_DAYS) & F.col("direction").isNotNull())
        .select("feed", "load_date", "row_count", "baseline", "direction")
    )
