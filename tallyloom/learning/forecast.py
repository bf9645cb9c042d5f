"""Forecast next week's revenue per merchant using a linear trend with a separate intercept for each weekday."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.flags import is_real_order
from tallyloom.functions.money import WIDE_INTEGER, floor_div, total
from tallyloom.functions.times import EPOCH
from tallyloom.reporting.merchants import aggregate_merchant_daily_revenue
from tallyloom.sources.raw import RawTables, Source

DAYS_PER_WEEK = 7
MIN_HISTORY_DAYS = 2 * DAYS_PER_WEEK


def merchant_revenue_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Return each merchant's least-squares revenue forecast, in cents, for the seven days after the history.

    The history spans the first to the last non-test order across all merchants, with 0 on days without orders.
    Fewer than 14 days yield no forecast. All merchants share one design matrix, which has a closed-form solution:
    the weekday mean, plus a slope fitted to time centered within each weekday. This needs only eight exact sums
    per merchant, and days without orders are never materialized.
    """
    raw = RawTables.of(spark, source)
    orders = raw.as_loaded("orders").filter(
        is_real_order() & F.col("merchant_id").isNotNull()
    )
    time_range = orders.agg(F.min("ordered_at"), F.max("ordered_at")).first()
    start_date, end_date = ((timestamp or EPOCH).date() for timestamp in time_range)
    start_date_col = F.lit(start_date.isoformat()).cast("date")
    history_days = (end_date - start_date).days + 1
    weekday_counts = [
        len(range(weekday, history_days, DAYS_PER_WEEK))
        for weekday in range(DAYS_PER_WEEK)
    ]

    # Measure centered time in half weeks so that it stays an integer.
    day_offset = F.datediff("order_date", start_date_col)
    centered_time = (
        2 * floor_div(day_offset, DAYS_PER_WEEK)
        - F.get(F.lit(weekday_counts), day_offset % DAYS_PER_WEEK)
        + 1
    )
    sum_of_squares = sum(n * (n * n - 1) // 3 for n in weekday_counts)
    cents = F.col("revenue_cents").cast(WIDE_INTEGER)
    by_merchant = aggregate_merchant_daily_revenue(raw).groupBy("merchant_id")
    merchant_sums = by_merchant.agg(
        F.sum(cents * centered_time).alias("moment"),
        F.array(
            *(
                total(cents, where=day_offset % DAYS_PER_WEEK == weekday)
                for weekday in range(DAYS_PER_WEEK)
            )
        ).alias("weekday_cents"),
    )

    day = F.col("day")
    weekday_count = F.get(F.lit(weekday_counts), day % DAYS_PER_WEEK).cast("long")
    numerator = F.get("weekday_cents", day % DAYS_PER_WEEK) * sum_of_squares + F.col(
        "moment"
    ) * weekday_count * (weekday_count + 1)
    return (
        merchant_sums.filter(F.lit(history_days >= MIN_HISTORY_DAYS))
        .withColumn(
            "day",
            F.explode(F.lit(list(range(history_days, history_days + DAYS_PER_WEEK)))),
        )
        .select(
            "merchant_id",
            F.date_add(start_date_col, day).alias("forecast_date"),
            (
                numerator.cast("double")
                / (weekday_count.cast("double") * sum_of_squares)
            ).alias("forecast_cents"),
        )
    )
