"""Exact percentiles of integer values without collecting a group's rows into one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.money import floor_div

BIN_BITS = 12


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percents: Mapping[str, int],
    counts: Mapping[str, Column],
) -> DataFrame:
    """Return one row per group with nearest-rank percentiles of ``value_column`` and conditional row counts.

    Percentile p is the value at rank ceil(p * n / 100) among the n non-null values, or null if n is 0.

    Rows are counted per value, and the counts are grouped into bins of 4,096 consecutive values. The window runs
    over bins only, so a group's rows per task are bounded by its value range (durations in seconds span about
    7,700 bins a year) regardless of its row count.
    """
    histogram = df.groupBy(*keys, value_column).agg(
        F.count(value_column).alias("_rows"),
        *(F.count_if(condition).alias(name) for name, condition in counts.items()),
    )
    count_totals = [F.sum(name).alias(name) for name in counts]
    bins = histogram.groupBy(
        *keys, F.shiftright(value_column, BIN_BITS).alias("_bin")
    ).agg(
        F.sum("_rows").alias("_rows"),
        F.collect_list(
            F.struct(F.col(value_column).alias("value"), F.col("_rows").alias("rows"))
        ).alias("_values"),
        *count_totals,
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("_bin")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bins_with_offsets = bins.withColumns(
        {
            "_below": F.sum("_rows").over(cumulative_window) - F.col("_rows"),
            "_all": F.sum("_rows").over(group_window),
        }
    )
    bin_percentiles = bins_with_offsets.withColumns(
        {name: _percentile_in_bin(percent) for name, percent in percents.items()}
    )
    return bin_percentiles.groupBy(*keys).agg(
        *count_totals, *(F.max(name).alias(name) for name in percents)
    )


def _percentile_in_bin(percent: int) -> Column:
    """Return the percentile value if it falls in this row's bin, otherwise null."""
    rank_in_bin = floor_div(F.col("_all") * percent + 99, 100) - F.col("_below")

    def merge(acc: Column, entry: Column) -> Column:
        updated = F.struct(
            (acc["to_go"] - entry["rows"]).alias("to_go"), entry["value"].alias("value")
        )
        return F.when(acc["to_go"] > 0, updated).otherwise(acc)

    initial = F.struct(
        rank_in_bin.alias("to_go"), F.lit(None).cast("long").alias("value")
    )
    result = F.aggregate(F.sort_array("_values"), initial, merge)
    return F.when(rank_in_bin.between(1, F.col("_rows")), result["value"])
