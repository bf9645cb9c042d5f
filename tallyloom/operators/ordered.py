"""Skew-aware running sums, row numbers and previous values over ordered groups.

A window processes each group in a single task. That is the best plan for small groups, but causes a straggler
when one group holds a third of the table, so these operators check for skew and split groups where needed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyloom.operators.joins import union_all
from tallyloom.sources.scratch import materialize

GROUP_ROWS_SETTING = "spark.tallyloom.maxGroupRows"
DEFAULT_GROUP_ROWS = 100_000
SAMPLE_ROWS_PER_GROUP = 500


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def has_large_group(keys_df: DataFrame) -> bool:
    """Return whether any group, keyed by all columns of ``keys_df``, exceeds the maximum group size.

    Group sizes are estimated from a sample to keep the shuffle small. The result only selects between equivalent
    plans, and the probability of missing a group of twice the maximum size is below 1e-60.
    """
    max_rows = get_max_group_rows(keys_df.sparkSession)
    fraction = min(1.0, SAMPLE_ROWS_PER_GROUP / max_rows)
    group_sizes = (
        keys_df.sample(fraction, seed=0)
        .groupBy(keys_df.columns)
        .agg(F.count("*").alias("_rows"))
    )
    return not group_sizes.filter(F.col("_rows") > max_rows * fraction).isEmpty()


def add_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
    split: bool | None = None,
) -> DataFrame:
    """Add columns that aggregate the preceding rows in each row's group.

    Args:
        keys: Grouping columns. If empty, the whole table is one group.
        order_by: Columns that define a total order within a group, ascending with nulls first.
        sums: New columns holding the sum of an expression over the preceding rows, 0 for the first row.
        latest: New columns holding the last non-null value of an expression in the preceding rows.
        split: Whether to split groups across tasks. By default ``df`` is sampled for skew; callers can avoid
            that by running ``has_large_group`` on a cheaper input, such as the key column of a raw table.

    When splitting, the table is range-partitioned by its sort order. Each partition gets its own window, seeded
    with a carryover row that aggregates the preceding partitions.
    """
    if not keys:
        single_group = df.withColumn("_table", F.lit(0))
        return add_preceding_aggregates(
            single_group, ["_table"], order_by, sums=sums, latest=latest, split=True
        ).drop("_table")
    sums, latest = sums or {}, latest or {}
    inputs = df.withColumns({**sums, **latest})
    if split is None:
        split = has_large_group(df.select(*keys))
    if not split:
        return _apply_window_aggregates(
            inputs, _preceding_rows_window(keys, order_by), sums, latest
        )

    partitioned = materialize(
        inputs.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    seeded = union_all(
        [partitioned, _build_carryover_rows(partitioned, keys, order_by, sums, latest)]
    ).repartitionById(num_partitions, "_slice")
    partition_window = _preceding_rows_window(
        ["_slice", *keys], [F.col("_carried").isNull(), *order_by]
    )
    return (
        _apply_window_aggregates(seeded, partition_window, sums, latest)
        .filter("_carried IS NULL")
        .drop("_slice", "_carried")
    )


def add_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
    split: bool | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group as ``output_column``."""
    preceding_counts = add_preceding_aggregates(
        df, keys, order_by, sums={output_column: F.lit(1)}, split=split
    )
    return preceding_counts.withColumn(output_column, F.col(output_column) + 1)


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[str | Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _apply_window_aggregates(
    df: DataFrame,
    window: WindowSpec,
    sums: Mapping[str, Column],
    latest: Mapping[str, Column],
) -> DataFrame:
    return df.withColumns(
        {name: F.coalesce(F.sum(name).over(window), F.lit(0)) for name in sums}
        | {name: F.last(name, ignorenulls=True).over(window) for name in latest}
    )


def _build_carryover_rows(
    partitioned: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column],
    latest: Mapping[str, Column],
) -> DataFrame:
    """Build one seed row per partition with the running aggregates of the group that may continue into it.

    Partitions are consecutive ranges of the sorted table, so only a partition's last group can continue into the
    next. Each aggregation here produces one row per shuffle partition.
    """
    last_groups = partitioned.groupBy("_slice").agg(
        F.max(F.struct(*keys)).alias("_last_group")
    )
    last_group_rows = partitioned.join(F.broadcast(last_groups), "_slice").filter(
        F.struct(*keys) == F.col("_last_group")
    )
    partial_aggregates = last_group_rows.groupBy("_slice", *keys).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(
            F.max_by(name, F.when(F.col(name).isNotNull(), F.struct(*order_by))).alias(
                name
            )
            for name in latest
        ),
    )
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    carryover = _apply_window_aggregates(
        partial_aggregates, cumulative_window, sums, latest
    )
    return carryover.withColumns(
        {"_slice": F.col("_slice") + 1, "_carried": F.lit(True)}
    )
