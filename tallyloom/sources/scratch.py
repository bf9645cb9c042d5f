"""Materialize intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.folders import Location, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scoped_folders")


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a temporary folder accessible to all executors."""
    return TemporaryFolder(Location(spark, _get_scratch_root(spark)))


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute ``df`` once by writing it to temporary Parquet files and reading it back.

    This truncates the lineage, lets several consumers reuse the result, and gives Spark accurate size
    statistics for deciding whether to broadcast it in later joins.
    """
    return _write(df, _scoped_folders.get([]), partition_by)[0]


class IterationCheckpointer:
    """Checkpoints each iteration of a loop, deleting the previous checkpoint once the next is written.

    Checkpoints belong to the scratch scope in which the checkpointer was created, so each iteration can use its own scope.
    """

    def __init__(self):
        self._scope = _scoped_folders.get([])
        self._held: TemporaryFolder | None = None

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write the next checkpoint. DataFrames derived from the previous one can no longer be read."""
        checkpointed_df, folder = _write(df, self._scope)
        if self._held:
            self._held.release()
        self._held = folder
        return checkpointed_df


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete data materialized inside the block on exit, so that long-running jobs do not accumulate scratch files.

    Yields a function that materializes a DataFrame in the enclosing scope, for results needed after the block.
    """
    outer_scope, folders = _scoped_folders.get([]), []
    token = _scoped_folders.set(folders)
    try:
        yield lambda df: _write(df, outer_scope)[0]
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.release()


def _write(
    df: DataFrame, scope: list[TemporaryFolder], partition_by: str | None = None
) -> tuple[DataFrame, TemporaryFolder]:
    folder = create_scratch_folder(df.sparkSession)
    scope.append(folder)
    path = f"{folder.uri}/rows"
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path), folder


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"
