"""SparkSession setup and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs share many stages, so a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. These defaults do not affect job results."""
    builder = SparkSession.builder.appName("bitacora").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_partition_count(spark: SparkSession) -> int:
    """Return a partition count for work Spark cannot size itself: the configured shuffle partitions, or one per core.

    On a cluster, executors may still be starting, so Spark's default is the minimum when no count is configured.
    """
    sc = spark.sparkContext
    config_key = "spark.sql.shuffle.partitions"
    if sc.master.startswith("local") and spark.conf.get(config_key, None) is None:
        return sc.defaultParallelism
    return max(int(spark.conf.get(config_key)), sc.defaultParallelism)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run a few independent actions concurrently, so that small ones don't leave the cluster idle.

    Results are returned in input order. Each action inherits the caller's job group, tags and scratch scope.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
