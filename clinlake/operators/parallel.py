"""Concurrent job submission and task sizing."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
BYTES_PER_TASK = 128 * 2**20
_MIN_BYTES_PER_TASK = 2**20


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to each item in a thread pool so its Spark jobs run concurrently. Results keep input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def estimate_task_count(
    spark: SparkSession, size_bytes: int, bytes_per_task: int = BYTES_PER_TASK
) -> int:
    """Return a task count that respects `bytes_per_task` and uses every core if the input is large enough."""
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(size_bytes / _MIN_BYTES_PER_TASK),
    )
    return max(1, useful_parallelism, math.ceil(size_bytes / bytes_per_task))
