"""Salted many-to-many joins that balance output rows, as well as input rows, across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import lookup, union_all
from tallyloom.operators.ordered import get_max_group_rows
from tallyloom.sources.scratch import materialize


def fan_out_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames, salting skewed keys across tasks. Both inputs should be cheap to re-read.

    Adaptive query execution detects skew from input sizes, so it misses a key with ten thousand rows per side that
    produces a hundred million rows. Output rows are therefore counted per key first. For keys over the per-task
    limit, left rows are hashed to a salt and right rows are replicated for every salt.
    """
    spark = left.sparkSession
    tagged = union_all(
        [
            left.select(*keys, F.lit(1).alias("_left")),
            right.select(*keys, F.lit(1).alias("_right")),
        ]
    )
    required_salts = F.ceil(
        F.count("_left") / get_max_group_rows(spark) * F.count("_right")
    )
    hot_keys = (
        tagged.groupBy(*keys)
        .agg(F.least(required_salts, F.count("_left")).alias("_salts"))
        .filter("_salts > 1")
    )
    if hot_keys.isEmpty():
        return left.join(right, list(keys))

    hot_keys = materialize(hot_keys)
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = lookup(left, hot_keys, keys).withColumn(
        "_salt", F.pmod(F.xxhash64(*left.columns), num_salts)
    )
    replicated = lookup(right, hot_keys, keys).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted, replicated = (
        df.drop("_salts").repartition(num_partitions, *keys, "_salt")
        for df in (salted, replicated)
    )
    return salted.join(replicated, [*keys, "_salt"]).drop("_salt")
