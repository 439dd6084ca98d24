"""Helpers for creating a Spark session and submitting concurrent jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site for every column operation is slow on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with recommended settings. The library also works without them."""
    options = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("riskloom").config(map=options).getOrCreate()


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_cache_capacity(spark: SparkSession) -> int:
    """Return the active executors' total storage memory for caching, in bytes."""
    sc = spark.sparkContext
    memory_status = sc._jsc.sc().getExecutorMemoryStatus().values().toList()
    capacities = sorted(
        memory_status.apply(i)._1() for i in range(memory_status.size())
    )
    # Executors are all the same size. The extra entry is the driver, which runs tasks only in local mode.
    return capacities[(len(capacities) - 1) // 2] * max(1, len(capacities) - 1)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action for each item concurrently and return the results in input order.

    The threads only wait for the cluster. They inherit the caller's job group and tags, so
    cancelling the caller's jobs also cancels theirs.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
