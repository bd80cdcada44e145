"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Enough to keep the cluster busy, without many jobs competing for executor memory.
MAX_CONCURRENT_ACTIONS = 4


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run actions in a thread pool to make use of otherwise idle cores.

    Each action inherits the caller's job group and scratch scope. Results are returned in
    input order, and an exception is raised only after every action has finished.
    """
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, wrap_target(action)) for action in actions
        ]
    return [future.result() for future in futures]
