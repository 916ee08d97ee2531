"""Run the queries of many test cases concurrently, since a small query leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession


@contextmanager
def prefetched(
    request: pytest.FixtureRequest, spark: SparkSession, query: Callable[..., DataFrame]
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit ``query(session, name, folder)`` per test case and yield futures by (name, folder).

    Covers the module's selected tests that use the requesting fixture. Each query runs in its own
    Spark session to avoid temporary view name collisions.
    """

    def run_query(name: str, folder: str) -> pa.Table:
        return query(spark.newSession(), name, folder).toArrow()

    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    try:
        yield {case: pool.submit(run_query, *case) for case in dict.fromkeys(cases)}
    finally:
        pool.shutdown(cancel_futures=True)
