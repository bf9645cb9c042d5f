"""Utilities for running Arrow and NumPy code on executors in size-limited batches."""

import io
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from importlib.resources import files
from typing import TypeVar
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.scratch import create_scratch_folder

Tool = TypeVar("Tool")

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Arrow buffers grow by doubling. This leaves headroom below 2 MiB for the last row of a batch.
BATCH_BYTES = 2_000_000
SMALL_BUFFER_SETTINGS = {
    # Spark defaults to 64 MiB, and a task holds several copies of its batch across the JVM and Python.
    BATCH_BYTES_SETTING: str(BATCH_BYTES),
    # Vectored reads load all texts of a row group through a native buffer, which each reader thread then retains.
    "parquet.hadoop.vectored.io.enabled": "false",
    # A non-vectored read may make a native copy of one allocation, 8 MiB by default.
    "parquet.read.allocation.size": str(2**18),
}

_contexts_with_library = WeakSet()
_kept_tools, _used_tools = {}, set()


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the library and apply any ``SMALL_BUFFER_SETTINGS`` not already set on the session.

    The settings limit executor off-heap memory while texts move from Parquet to Python. They are read when a
    DataFrame is evaluated, so they must remain set. A row that exceeds the limits is still passed intact.
    """
    distribute_library(spark)
    for name, value in SMALL_BUFFER_SETTINGS.items():
        if all(
            spark.conf.get(conf_key, None) is None
            for conf_key in (name, f"spark.hadoop.{name}")
        ):
            spark.conf.set(name, value)


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so they do not need it installed."""
    if spark.sparkContext in _contexts_with_library:
        return
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w") as archive:
        pending = [("tallyloom", files("tallyloom"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    zip_path = create_scratch_folder(spark) / "tallyloom-workers.zip"
    zip_path.create(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri)
    _contexts_with_library.add(spark.sparkContext)


def map_batches(
    df: DataFrame, step: Callable[..., Iterator[pa.RecordBatch]], schema: str, **kwargs
) -> DataFrame:
    """Apply ``step(batches, **kwargs)`` to each partition."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(partial(_run_step, partial(step, **kwargs)), schema)


def _run_step(
    step: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with tidy_worker():
        yield from step(batches)


def get_or_build_cached(factory: Callable[[str], Tool], definition: str) -> Tool:
    """Return ``factory(definition)``, cached per process until another is requested or a task does not use it."""
    key = factory, definition
    if key not in _kept_tools:
        _kept_tools.clear()
        _kept_tools[key] = factory(definition)
    _used_tools.add(key)
    return _kept_tools[key]


@contextmanager
def tidy_worker() -> Iterator[None]:
    """On exit, evict the cached object if the block did not use it, and release unused memory to the OS.

    Spark reuses Python workers for the whole application, so each would otherwise stay at its peak memory usage.
    """
    _used_tools.clear()
    try:
        yield
    finally:
        if not _used_tools:
            _kept_tools.clear()
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, row_bytes: int = 64
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks whose size (text plus ``row_bytes`` per row) is at most one row over ``max_bytes``."""
    for batch in batches:
        sizes = row_bytes + pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive element ``offsets``."""
    byte_pos = offsets.astype(np.int64) * data.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_pos), pa.py_buffer(data)],
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a matrix as one binary value."""
    return to_binary_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).cast(pa.binary())


def unpack_rows(values: pa.Array, dtype: type) -> np.ndarray:
    """Deserialize the output of ``pack_rows`` into a matrix. Requires at least one row."""
    return flatten_bytes(values)[0].view(dtype).reshape(len(values), -1)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes (space, tab, LF, VT, FF and CR)."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
