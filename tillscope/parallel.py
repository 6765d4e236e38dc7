"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 10


def run_concurrently(*actions: Callable[[], Result]) -> list[Result]:
    """Run the actions in a thread pool, so that small jobs share the cluster instead of queueing.

    Waits for all actions to finish, then returns their results in order or raises the first failure.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
