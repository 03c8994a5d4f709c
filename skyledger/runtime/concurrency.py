"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def side_by_side(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run `func` on all items concurrently, so one job's straggler tasks don't leave the cluster idle.

    Every call runs to completion even if another fails; the first error is raised afterwards.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(func), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
