"""Helpers for temporary configuration and concurrent jobs on the caller's Spark session."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Writing hundreds of partitions is bound by file creation, not data volume. AQE would coalesce a
# small write into a single task; this keeps it parallel without affecting large writes.
# The setting affects every query in a session, so it should be set by whoever builds the session.
PARALLEL_SMALL_WRITES = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [key for key in settings if previous[key] != settings[key]]
    for key in changed_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in changed_keys:
            if previous[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous[key])


def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Like :func:`session_settings`, but only apply settings that are not already set."""
    unset = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    return session_settings(spark, unset)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently, so small tables use idle executors."""
    with ThreadPoolExecutor(8) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]
