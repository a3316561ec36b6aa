"""Run independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def parallel_map(
    spark: SparkSession, func: Callable, items: Iterable, parallelism: int = 8
) -> list:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    Threads inherit the caller's job group, tags and scheduler pool.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        # Wrap once per item so that each thread gets its own copy of Spark's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps concurrently and return their results in order."""
    return parallel_map(spark, lambda step: step(), steps)
