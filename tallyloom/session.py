"""SparkSession defaults and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Refreshes and micro-batches run the same plans repeatedly, so let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_ACTIONS = 8


def build_session(
    app_name: str = "tallyloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Master, memory and partition counts come from the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to the items concurrently so that one job's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        make_inheritable = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, make_inheritable(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
