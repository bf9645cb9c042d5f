"""Many-to-one joins that stay eligible for adaptive skew join optimization, and multi-DataFrame unions."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_lookup_counter = count()


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a ``table`` with one row per key. Null keys never match.

    Spark broadcasts the table if it is small enough, and otherwise splits skewed join partitions. However, it
    only splits them if both sides come directly from a shuffle and no downstream operator relies on that
    partitioning. An aggregation or another join on the same key would break these conditions, so each lookup
    also joins on a uniquely seeded hash of the keys, which prevents adjacent operators from sharing its shuffle.
    """
    keys = [on] if isinstance(on, str) else list(on)
    lookup_keys = [f"_lookup_{key}" for key in keys]
    seed = F.lit(f"lookup {next(_lookup_counter)}")
    conditions = [
        F.col(key) == F.col(lookup_key) for key, lookup_key in zip(keys, lookup_keys)
    ]
    conditions.append(F.xxhash64(seed, *keys) == F.xxhash64(seed, *lookup_keys))
    return rows.join(
        table.withColumnsRenamed(dict(zip(keys, lookup_keys))), conditions, how
    ).drop(*lookup_keys)


def large(table: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that a table that grows with order volume is never broadcast.

    Spark would use the compressed size on disk, which greatly underestimates the in-memory size of sequential ids.
    """
    return table.hint("merge")


def filter_by_keys(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Return the rows whose ``on`` value occurs in ``keys``, which must not contain duplicates."""
    return lookup(rows, keys.select(on), on, "left_semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_distinct_keys(key: str, *dfs: DataFrame) -> DataFrame:
    """Return the distinct non-null values of ``key`` across the DataFrames."""
    return (
        union_all(df.select(key) for df in dfs)
        .filter(F.col(key).isNotNull())
        .distinct()
    )
