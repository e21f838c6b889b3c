"""Utilities for configuring the Spark session, serializing modules for executors and running jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from types import ModuleType

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results, so the jobs also run in an externally configured session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "mastline") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The cluster sets master, memory and checkpoint directory."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set in the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def register_pickle_by_value(*modules: ModuleType) -> None:
    """Serialize these small modules with the tasks that use them, so executors do not need the package installed."""
    for module in modules:
        cloudpickle.register_pickle_by_value(module)


def run_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run one Spark job per item concurrently, so that straggler tasks in one job do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
