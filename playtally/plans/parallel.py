"""Run independent Spark actions concurrently so that small writes do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run `actions` concurrently and return their results. An exception is raised only after all have finished."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def parallel_map(spark: SparkSession, action: Callable, items: Iterable) -> list:
    return run_in_parallel(spark, *[partial(action, item) for item in items])
