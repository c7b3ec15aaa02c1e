"""SparkSession defaults and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Size estimates from compressed files can be 30x too low. Keep the static broadcast threshold
    # small and let AQE broadcast larger join sides based on runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "2m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    # Recording the Python call site of every column operation slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Multi-step jobs generate more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "3000",
    # The library adds no artifacts, and isolation creates a class loader per streaming query.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. Omit ``master`` under ``spark-submit``."""
    config = {**_DEFAULT_SPARK_CONF, **(settings or {})}
    builder = SparkSession.builder.appName("tallyhouse").config(map=config)
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        wrapped_jobs = (inheritable_thread_target(spark)(job) for job in jobs)
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
    return [future.result() for future in futures]
