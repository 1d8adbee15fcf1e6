"""SparkSession defaults and helpers for running independent Spark actions concurrently."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 16

# Below this row count, a separate task is not worth the overhead.
MIN_ROWS_PER_TASK = 10_000

# Performance tuning only; these settings never affect results.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("stockloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return the task count for ``row_count`` rows, capped at shuffle partitions unless ``rows_per_task`` needs more."""
    return max(
        math.ceil(row_count / rows_per_task),
        min(shuffle_partitions(spark), row_count // MIN_ROWS_PER_TASK + 1),
    )


def run_in_parallel(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle."""
    if len(actions) < 2:
        return {key: action() for key, action in actions.items()}
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            key: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for key, action in actions.items()
        }
        return {key: future.result() for key, future in futures.items()}
