"""Spark session configuration, including intermediate storage and broadcast size limits."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BROADCAST_SETTING = "spark.wordvote.broadcastBytes"
# By default, a broadcast is capped at this size and at this fraction of the smallest JVM heap.
MAX_BROADCAST_BYTES = 256 * 2**20
MAX_BROADCAST_HEAP_SHARE = 1 / 16

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark clean up this run's checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative and streaming jobs repeat their plans; cached code stays JIT-compiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. Any classic (non-Connect) session works too."""
    builder = SparkSession.builder.appName("wordvote")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def jvm_class(spark: SparkSession, name: str) -> Any:
    """Look up a JVM class, for the few Java and Scala APIs that PySpark does not wrap."""
    return getattr(spark._jvm, name)


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the application runs with a local master."""
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, shared by all executors.

    The setting is optional only with a local master, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not folder and not is_single_machine(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="wordvote-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/work-{uuid.uuid4().hex}"


def get_broadcast_budget(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    if (configured_bytes := spark.conf.get(BROADCAST_SETTING, None)) is not None:
        return int(configured_bytes)
    heap_bytes = jvm_class(spark, "java.lang.Runtime").getRuntime().maxMemory()
    if not spark._jsc.isLocal():
        heap_bytes = min(heap_bytes, spark._jsc.sc().executorMemory() * 2**20)
    return min(MAX_BROADCAST_BYTES, int(heap_bytes * MAX_BROADCAST_HEAP_SHARE))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs share the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
