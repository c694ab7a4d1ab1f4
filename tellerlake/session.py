"""Spark session setup for the CLI and helpers for running actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A refresh compiles far more classes than the default cache size of 100, and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing ten years of monthly partitions is faster on the driver than in a distributed job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "tellerlake", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master and resource settings are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SESSION_DEFAULTS, **(conf or {})})
        .getOrCreate()
    )


@contextmanager
def background(spark: SparkSession, threads: int) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits Spark actions to a thread pool, and wait for all of them on exit.

    This lets one job's straggler tasks overlap with other jobs. The threads inherit the caller's
    job group, so cancelling the group also cancels their jobs.
    """
    with ThreadPoolExecutor(max_workers=max(threads, 1)) as pool:
        yield lambda action, *args: pool.submit(
            inheritable_thread_target(spark)(action), *args
        )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    actions = list(actions)
    with background(spark, len(actions)) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]
