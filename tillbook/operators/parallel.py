"""Run independent Spark jobs concurrently so that small jobs don't leave the cluster idle."""

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")


def run_in_parallel(
    spark: SparkSession, job: Callable[[Key], Result], keys: Collection[Key]
) -> dict[Key, Result]:
    """Run ``job`` concurrently for each key, in the caller's job group and scheduler pool.

    Waits for all jobs to finish before returning or raising the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(job), key) for key in keys
        }
    return {key: future.result() for key, future in futures.items()}
