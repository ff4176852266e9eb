"""Session setup, tuning settings and concurrent submission of independent Spark jobs."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

ROWS_PER_TASK = "spark.careatlas.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 200_000
CONCURRENT_JOBS = 8

# The JVM does not JIT-compile methods above this size in bytes; codegen for wide rows can reach it.
HUGE_METHOD_LIMIT = 8000

# Large enough to cache the generated code of a full pass or batch, so the next avoids recompiling.
CODEGEN_CACHE_MAX_ENTRIES = 1000

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def session_builder() -> SparkSession.Builder:
    """Return a builder with the recommended settings; master and sizing are left to the caller."""
    return (
        SparkSession.builder.appName("careatlas")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.sql.codegen.hugeMethodLimit", HUGE_METHOD_LIMIT)
        .config("spark.sql.codegen.cache.maxEntries", CODEGEN_CACHE_MAX_ENTRIES)
        .config(STATE_STORE, ROCKSDB_STATE_STORE)
    )


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a join key, ordered group or graph is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the explicit partition count for shuffles that AQE must not coalesce by byte size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative if it is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a session config value within a ``with`` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def shuffles_sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily set shuffle partitions to ``rows / rows_per_task``, with at least one per core.

    AQE coalesces by compressed size, which is a poor proxy for the row count of repetitive data,
    and never creates more tasks than the session's shuffle partition count.
    """
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(rows / rows_per_task(spark))
    )
    with (
        setting(spark, "spark.sql.shuffle.partitions", num_partitions),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = CONCURRENT_JOBS,
) -> list[Result]:
    """Apply ``func`` to the items concurrently and return the results in input order.

    The Spark jobs inherit the caller's job group and scheduler pool. On failure, pending calls are
    cancelled and the exception is raised once the running calls have finished.
    """
    if at_once == 1:
        return [func(item) for item in items]
    pool = ThreadPoolExecutor(at_once)
    try:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs with ``map_concurrently`` and return their results."""
    return map_concurrently(spark, lambda job: job(), jobs)
