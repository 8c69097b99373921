"""Spark session setup and parallelism helpers."""

from __future__ import annotations

import contextvars
import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Recommended settings for performance. Job results do not depend on them.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution (AQE) splits skewed join partitions and picks broadcast joins from runtime sizes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming queries retain state for every key they have seen, so keep the state store on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Unlike the default INT96, this encoding has min/max statistics that let scans skip old files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``.

    A local session uses one shuffle partition per core unless the partition count is set explicitly.
    """
    builder = SparkSession.builder.appName("candor").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark.sparkContext.master.startswith("local") and not spark.conf.get(
        SHUFFLE_PARTITIONS_KEY, None
    ):
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


def cpu_bound_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a CPU-bound stage, whose cost AQE cannot infer from data size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
    )


def partition_count_for(
    spark: SparkSession, total_work: float, work_per_task: float
) -> int:
    """Return a partition count that caps each task at ``work_per_task``, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(total_work / work_per_task / cores))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, so that a small one does not leave the cluster idle.

    Returns their results in order. If one fails, the others finish before its error is raised.
    """
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(targets), 1)) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, target) for target in targets
        ]
    return [future.result() for future in futures]
