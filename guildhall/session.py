"""Spark session setup for the CLI. Every job also accepts an externally created session."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

Item = TypeVar("Item")
Result = TypeVar("Result")

# Number of independent work items, such as models or checks, that are submitted concurrently.
DEFAULT_THREADS = 8

STARTUP_SETTINGS = {
    "spark.app.name": "guildhall",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression slows down the building of large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and ``spark-submit`` options override the defaults.

    Omit ``master`` under ``spark-submit``, which supplies it.
    """
    builder = SparkSession.builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    configured_keys = {*dict(spark.sparkContext.getConf().getAll()), *(settings or {})}
    for key in DEFAULT_SETTINGS.keys() - configured_keys:
        spark.conf.set(key, DEFAULT_SETTINGS[key])
    return spark


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = DEFAULT_THREADS,
) -> list[Result]:
    """Apply ``func`` to the items in a thread pool, so that their Spark jobs share the cluster.

    The jobs inherit the caller's job group and scheduler pool. Results are returned in input order.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
