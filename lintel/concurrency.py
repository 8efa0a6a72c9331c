"""Helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def map_jobs(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Apply ``job`` to each item on up to ``max_workers`` threads and return the results in input order.

    Each job is itself distributed. Running them concurrently keeps the executors busy while one is
    being planned or waiting on a straggler task. Jobs inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_jobs(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent ``jobs`` concurrently and return the results in input order."""
    return map_jobs(spark, lambda job: job(), jobs)
