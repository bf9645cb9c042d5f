"""Filter large tables by a set of keys, choosing the join strategy from the set's measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.money import total
from tallyloom.operators.bloom import bloom_size_in_words, sift
from tallyloom.operators.joins import get_distinct_keys, large, lookup
from tallyloom.sources.scratch import materialize

BROADCAST_BYTES_SETTING = "spark.tallyloom.maxBroadcastKeyBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20
HASH_ENTRY_BYTES = 48
FILTER_WORDS_PER_KIB = 64


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for a set of ids, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def get_max_filter_words(spark: SparkSession) -> int:
    """Return the maximum size, in 64-bit words, of a Bloom filter broadcast in place of the ids."""
    return get_max_broadcast_bytes(spark) // 1024 * FILTER_WORDS_PER_KIB


class KeySet:
    """A single-column DataFrame of distinct ``ids``, used to filter other tables on the column of the same name.

    The semi and anti joins are exact and preserve duplicate rows. Size only affects the join strategy: ids that fit
    in memory are broadcast. Larger sets use a Bloom filter, and only rows that pass it are shuffled for the exact
    join. If the ids would saturate it (67 million by default), the table is shuffled once. The id range is also
    pushed down to the scan; since ids increase over time, this skips files older than all of them.
    """

    def __init__(self, ids: DataFrame):
        self.ids = ids
        (self.key,) = ids.columns
        entry_bytes = F.octet_length(F.col(self.key).cast("string")) + HASH_ENTRY_BYTES
        stats = ids.agg(
            F.min(self.key), F.max(self.key), F.count("*"), total(entry_bytes)
        )
        min_id, max_id, num_ids, size_bytes = stats.first()
        self._in_range = F.col(self.key).between(F.lit(min_id), F.lit(max_id))
        self._fits = size_bytes <= get_max_broadcast_bytes(ids.sparkSession)
        self._words = (
            0 if self._fits else bloom_size_in_words(num_ids, self._most_words())
        )

    @classmethod
    def of(cls, key: str, *dfs: DataFrame) -> KeySet:
        """Build a materialized key set from the distinct non-null values of ``key`` across the DataFrames."""
        return cls(materialize(get_distinct_keys(key, *dfs)))

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        return self._join(df.filter(self._in_range), "left_semi")

    def other_rows_of(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti join)."""
        return self._join(df, "left_anti")

    def candidates_of(self, df: DataFrame) -> DataFrame:
        """Return ``rows_of`` plus any false positives, avoiding the shuffle of an exact join."""
        return (
            self.sift(df.filter(self._in_range))[0] if self._words else self.rows_of(df)
        )

    def sift(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches."""
        return sift(df, self.ids, self._words)

    def _most_words(self) -> int:
        return get_max_filter_words(self.ids.sparkSession)

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if self._fits:
            ids = F.broadcast(self.ids.toDF("_key_set_id"))
            return df.join(ids, F.col(self.key) == F.col("_key_set_id"), how)
        if not self._words:
            return lookup(df, large(self.ids), self.key, how)
        # Avoid semi and anti joins here: Spark would push them below the Bloom filter join and shuffle every row.
        candidates, non_matches = self.sift(df)
        if how == "left_semi":
            return lookup(candidates, large(self.ids), self.key, "inner")
        flagged = lookup(
            candidates,
            large(self.ids.withColumn("_sieve_match", F.lit(True))),
            self.key,
        )
        return non_matches.unionByName(
            flagged.filter(F.isnull("_sieve_match")).drop("_sieve_match")
        )
