"""Concurrent submission of independent Spark actions, so that straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K", bound=Hashable)
V = TypeVar("V")


def run_in_parallel(
    spark: SparkSession, items: Iterable[K], action: Callable[[K], V]
) -> dict[K, V]:
    """Run ``action`` on the items concurrently in the caller's job group, raising the first failure in item order."""
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
