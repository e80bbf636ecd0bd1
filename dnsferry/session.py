"""Default Spark configuration for the jobs, and SparkSession utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

_MIN_LISTING_TASKS = 8


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply performance defaults without overriding explicit settings. These defaults do not affect results."""
    listing_tasks = max(_MIN_LISTING_TASKS, spark.sparkContext.defaultParallelism)
    defaults = {
        # One gateway can account for a third of all lookups, so split hot keys even if it adds a shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Inboxes and outputs have many small directories, so avoid one listing task per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(listing_tasks),
    }
    apply_default_settings(spark, defaults)
    return spark


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the `settings` that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def borrowed(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults with `apply_default_settings`, and unset the applied keys on exit."""
    applied_keys = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_or_create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned SparkSession. If `master` is omitted, the value passed to spark-submit applies."""
    builder = SparkSession.builder.appName("dnsferry").config(map=dict(settings or {}))
    return tune_session((builder.master(master) if master else builder).getOrCreate())


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all of them and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimiser prunes from any query plan that uses it."""
    return spark.createDataFrame([], schema).limit(0)


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an Observation that collects aggregate metrics while `df` is written, avoiding an extra pass."""
    observation = Observation()
    return (
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items())),
        observation,
    )
