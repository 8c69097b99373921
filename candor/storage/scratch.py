"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from candor.storage import folders

# Default maximum size of a Parquet row group, which cannot be split across tasks.
ROW_GROUP_BYTES = 128 << 20
MIN_TASK_BYTES = 128 << 10

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder in local mode only."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_folder()


@cache
def _local_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='candor-')}"


def scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder that is deleted when the enclosing ``scratch_scope`` or the application exits."""
    folder = folders.TemporaryFolder(spark, shared_folder(spark))
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's scratch folders on exit, so that loops and streams do not fill the shared folder."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a unique path in the shared folder."""
    return (
        output.rstrip("/")
        if output
        else f"{shared_folder(spark)}/candor-output-{uuid.uuid4().hex}"
    )


def spread_across_cores(df: DataFrame, path: str) -> DataFrame:
    """Repartition the table stored at ``path`` for compute-heavy per-row work.

    Only a table with too few row groups to use every core is repartitioned. Larger tables are never shuffled.
    """
    spark = df.sparkSession
    size_bytes = folders.size_in_bytes(spark, path)
    cores = spark.sparkContext.defaultParallelism
    num_partitions = min(cores, size_bytes // MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < cores * ROW_GROUP_BYTES
        else df
    )


def write_table(rows: DataFrame, path: str, *partition_columns: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    rows.write.partitionBy(*partition_columns).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def materialize(rows: DataFrame, spread: bool = False) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, applying ``spread_across_cores`` if ``spread`` is set.

    Unlike a cache, the table survives executor loss, truncates the lineage, supports column
    pruning and gives the optimizer accurate size statistics.
    """
    path = f"{scratch_folder(rows.sparkSession)}/rows"
    df = write_table(rows, path)
    return spread_across_cores(df, path) if spread else df
