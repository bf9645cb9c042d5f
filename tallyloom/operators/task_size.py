"""Bounded task sizes for aggregations over high-cardinality keys.

Spark sizes tasks by compressed bytes. A narrow row takes a few bytes compressed but about a hundred in a hash table
or sort, and with a fixed number of shuffle partitions, each partition grows with the table.
"""

from collections.abc import Iterable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.joins import union_all
from tallyloom.sources.scratch import materialize

TASK_ROWS_SETTING = "spark.tallyloom.maxTaskRows"
DEFAULT_TASK_ROWS = 1_000_000
ROW_BYTES_BY_SETTING = {
    "spark.sql.files.maxPartitionBytes": 16,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8,
}
PARTITION_COUNT_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)

_settings_lock = Lock()


def compute_in_small_tasks(result: DataFrame, inputs: Iterable[DataFrame]) -> DataFrame:
    """Compute ``result`` in tasks that each process about ``TASK_ROWS_SETTING`` rows of ``inputs``.

    Unless all inputs fit in one task, the result is materialized with temporary session config overrides, which
    also affect concurrent queries in the same session. ``repartition`` would need no overrides, but it skips the
    partial aggregation that reduces skewed keys before the shuffle.
    """
    spark = result.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    num_tasks = -(-union_all(df.select() for df in inputs).count() // rows_per_task)
    if num_tasks <= 1:
        return result
    with _settings_lock:
        original_settings = {
            name: spark.conf.get(name, None)
            for name in (*ROW_BYTES_BY_SETTING, *PARTITION_COUNT_SETTINGS)
        }
        num_partitions = max(
            num_tasks,
            *(int(spark.conf.get(name) or 0) for name in PARTITION_COUNT_SETTINGS),
        )
        size_settings = {
            name: min(_get_setting_bytes(spark, name), rows_per_task * row_bytes)
            for name, row_bytes in ROW_BYTES_BY_SETTING.items()
        }
        try:
            _apply_settings(
                spark,
                size_settings | dict.fromkeys(PARTITION_COUNT_SETTINGS, num_partitions),
            )
            return materialize(result)
        finally:
            _apply_settings(spark, original_settings)


def _get_setting_bytes(spark: SparkSession, setting: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(setting)
    )


def _apply_settings(spark: SparkSession, settings: dict[str, str | int | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, str(value))
