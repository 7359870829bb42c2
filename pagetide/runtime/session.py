"""Spark session creation and tuning, and concurrent execution of independent jobs."""

import os
import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Tuning only: results do not depend on the session's time zone or join settings.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Observed metrics arrive as listener events and must not be dropped in a burst of task events.
    "spark.scheduler.listenerbus.eventqueue.capacity": "200000",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Tasks are short in local mode, and these settings remove much of their startup overhead.
LOCAL_SETTINGS = {
    # Every sort and aggregation first zeroes a memory page, which is up to 64 MB by default.
    "spark.buffer.pageSize": "2m",
    # Over TCP, a short round trip to a Python worker can stall for 40 ms.
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower(),
    # Let workers reuse array memory across tasks to avoid repeated page faults.
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(256 << 20),
}
# The cluster's own settings take precedence over these defaults.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.codegen.useIdInClassName": "false",
    # A row can hold an entire web page, so the default batch of 4,096 can exhaust task memory.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("pagetide")
    local_settings = LOCAL_SETTINGS if (master or "").startswith("local") else {}
    builder = builder.config(
        map={**STARTUP_SETTINGS, **local_settings, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in (SQL_DEFAULTS | partition_defaults(spark)).items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def partition_defaults(spark: SparkSession) -> dict[str, str]:
    """Return settings for one shuffle partition per core in local mode.

    The count matters because partitions of cached data and streaming state are not coalesced.
    """
    cores = str(spark.sparkContext.defaultParallelism)
    return {"spark.sql.shuffle.partitions": cores} if is_local(spark) else {}


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set in the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so one job's stragglers overlap with the next.

    Returns results in input order. Waits for all jobs to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        inherit_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_properties(job)) for job in jobs
        ]
    return [future.result() for future in futures]
