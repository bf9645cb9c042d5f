"""Deduplicate to one row per key by aggregating, so partial aggregation shrinks skewed keys before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first row per key by ``order_by``. The remaining columns break ties deterministically."""
    return _select_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``."""
    return _select_per_key(df, keys, order_by, F.max)


def _select_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_cols)).alias("_row")
    )
    return deduplicated.select(
        [name if name in keys else f"_row.{name}" for name in df.columns]
    )
