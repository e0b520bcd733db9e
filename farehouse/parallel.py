"""Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_PARALLEL_STEPS = 4


def run_in_parallel(
    spark: SparkSession, *steps: Callable[[], Any], at_once: int = MAX_PARALLEL_STEPS
) -> list[Any]:
    """Run the steps in a thread pool and return their results in input order.

    Jobs inherit the caller's job group and tags. Exceptions propagate only after every step has
    finished, so no writes are still in progress.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
