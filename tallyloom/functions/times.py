"""Date and time arithmetic on timezone-naive UTC timestamps.

Spark's ``date_trunc`` and ``timestampdiff`` convert through the session time zone and return incorrect
results in daylight-saving gaps. These helpers are independent of the session time zone.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def moment(value: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal, converting timezone-aware values to UTC first."""
    if value is not None and value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def truncate_to_date(time_col: str) -> Column:
    """Truncate a timestamp column to its date."""
    return F.col(time_col).cast("date")


def truncate_to_month(time_col: str) -> Column:
    """Truncate a timestamp or date column to the first day of the month."""
    return F.trunc(truncate_to_date(time_col), "month")


def truncate_to_hour(time_col: str) -> Column:
    """Truncate a timestamp column to the hour."""
    return F.col(time_col) - F.make_dt_interval(
        secs=F.pmod(seconds_between(moment(EPOCH), time_col), SECONDS_PER_HOUR)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    start, end = (
        F.col(time_col) if isinstance(time_col, str) else time_col
        for time_col in (start, end)
    )
    return (end - start).cast("decimal(18,6)")


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down."""
    return F.floor(seconds_between(start, end)).cast("long")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_HOUR


def epoch_micros(time_col: str) -> Column:
    """Convert a timestamp column to microseconds since the Unix epoch."""
    return (seconds_between(moment(EPOCH), time_col) * MICROS_PER_SECOND).cast("long")
