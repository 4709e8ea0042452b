"""Submit independent Spark jobs concurrently so that the cluster is not idle between them."""

import contextvars
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 16


class JobPool(ThreadPoolExecutor):
    """A thread pool whose tasks inherit the caller's job group, scheduler pool and scratch scope."""

    def __init__(self, spark: SparkSession):
        super().__init__(MAX_CONCURRENT_JOBS, thread_name_prefix="servery")
        self._spark = spark

    def submit(self, fn: Callable, /, *args: Any, **kwargs: Any) -> Future:
        wrapped_fn = inheritable_thread_target(self._spark)(fn)
        return super().submit(
            contextvars.copy_context().run, wrapped_fn, *args, **kwargs
        )


def map_concurrently(spark: SparkSession, job: Callable, arguments: Iterable) -> list:
    """Call `job` once per argument, concurrently, and return the results in order."""
    with JobPool(spark) as pool:
        return list(pool.map(job, arguments))
