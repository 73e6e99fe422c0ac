"""Spark session setup and helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings affect performance only, not results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One location can hold a third of the rows, so split skewed join partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A backfill runs the same plans for every day, so keep their generated classes cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes wide projections slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "nimbostar", conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the default configuration, overridden by ``conf``."""
    return (
        SparkSession.builder.appName(name)
        .config(map=DEFAULT_SPARK_CONF | (conf or {}))
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily set a Spark config value unless it is already set. Results must not depend on it."""
    if spark.conf.get(name, None):
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions as concurrent Spark jobs and return their results in order.

    Waits for all actions to finish before raising the first failure, so no write outlives the call.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def map_in_parallel(
    spark: SparkSession, func: Callable[[str], Any], names: Iterable[str]
) -> dict[str, Any]:
    """Call ``func`` on each name concurrently and return the results keyed by name."""
    names = list(names)
    return dict(
        zip(names, run_in_parallel(spark, *(partial(func, name) for name in names)))
    )
