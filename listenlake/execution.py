"""Helpers for running Spark actions concurrently and shipping code to executors."""

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to improve cluster utilization.

    Results are returned in input order. Exceptions propagate only after all actions finish.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def task_code(function: Callable) -> Callable:
    """Register an executor-side function's module to be pickled by value.

    The function and its same-module helpers are serialized with the task, so executors do not
    need the library installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
