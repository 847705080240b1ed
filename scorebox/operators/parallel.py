"""Run Spark actions concurrently, and size partitions to use all cores with bounded tasks."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")

_CONCURRENT_JOBS = 8
_ROWS_PER_TASK = 500_000


def for_each_concurrently(
    spark: SparkSession, items: Iterable[Item], action: Callable[[Item], object]
) -> None:
    """Run one Spark action per item concurrently, wait for all, and raise the first failure."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    for future in futures:
        future.result()


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate from a row count the partitions needed to sort or group narrow rows in memory.

    Spark sizes tasks by compressed bytes, which for ball data are a tenth of the in-memory size.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(cores, df.count() // _ROWS_PER_TASK + 1)
