"""Create a Spark session and run independent jobs on it concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# None of these settings affect results, so the jobs also run in an externally created session.

WIDE_TABLE_SETTINGS = {
    # The JVM JIT-compiles whole-stage code over dozens of columns late or never; such stages are much faster unfused.
    "spark.sql.codegen.maxFields": "40",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# For tables with few partitions, keeping one writer open per partition avoids sorting every row.
FEW_PARTITIONS_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "10"}

SETTINGS = {
    **WIDE_TABLE_SETTINGS,
    **FEW_PARTITIONS_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A run compiles several hundred classes, many shared between stages; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # For wide plans, rendering the full plan at every AQE step and capturing each Python call site are expensive.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("terrapanel").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, without overriding any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def try_run_concurrently(
    spark: SparkSession, tasks: Mapping[str, Callable[[], T]]
) -> tuple[dict[str, T], dict[str, Exception]]:
    """Run independent Spark actions concurrently, so that small jobs use the task slots that large ones leave idle.

    Returns the results of successful tasks and the errors of failed ones, both keyed by task name.
    """
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(task))
            for name, task in tasks.items()
        }
    errors = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception() is not None
    }
    return {
        name: future.result() for name, future in futures.items() if name not in errors
    }, errors


def run_concurrently(
    spark: SparkSession, tasks: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run tasks as in :func:`try_run_concurrently`, but raise the first error once all have finished."""
    results, errors = try_run_concurrently(spark, tasks)
    if errors:
        raise next(iter(errors.values()))
    return results


def map_concurrently(
    spark: SparkSession, task: Callable[[str], T], names: Iterable[str]
) -> dict[str, T]:
    """Call ``task`` on each name using :func:`run_concurrently`."""
    return run_concurrently(spark, {name: partial(task, name) for name in names})
