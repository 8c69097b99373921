"""Line-based text file I/O. Only a line feed ends a line, so a stray carriage return corrupts at most one line."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candor.operators.ordering import number_in_read_order
from candor.session import cpu_bound_partition_count
from candor.storage import folders

# Spark's placeholder for a null value in a partition directory name.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Read a file, folder or glob into one ``line_text`` row per line."""
    return spark.read.schema("line_text string").text(path, lineSep=line_sep)


def write_partitioned_lines(lines: DataFrame, folder: str, *partitions: str) -> None:
    """Write ``line_text`` as text files partitioned by the given integer or boolean columns.

    Range partitioning writes a small output partition as one file and splits a large one across as many
    tasks as needed. Any extra columns are included in the hash so that identical lines can be split too.
    """
    repartitioned = lines.repartitionByRange(
        cpu_bound_partition_count(lines.sparkSession),
        *partitions,
        F.hash(*lines.columns),
    )
    repartitioned = repartitioned.select(*partitions, "line_text")
    if folders.mounted(lines.sparkSession, folder):
        folders.require_paths_absent(lines.sparkSession, folder)
        folders.write_atomically(
            lines.sparkSession,
            folder,
            partial(_write_to_mounted_fs, repartitioned, partitions),
        )
    else:
        repartitioned.write.partitionBy(*partitions).text(folder)


def _write_to_mounted_fs(
    lines: DataFrame, partitions: tuple[str, ...], folder: str
) -> None:
    """Write partition directories directly from the tasks, in the same layout as Spark's writer.

    On a mounted file system, Spark's writer can spawn several processes per file, and the driver then moves
    the directories sequentially. Here files are named by partition id, so a retried task overwrites its own output.
    """
    root = folders.mounted(lines.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for partition_dir, partition_rows in itertools.groupby(rows, itemgetter(0)):
            temp_path = Path(root, partition_dir, f"_pending-{uuid.uuid4().hex}")
            temp_path.parent.mkdir(parents=True, exist_ok=True)
            with temp_path.open("wb") as file:
                file.writelines((line or b"") + b"\n" for _, line in partition_rows)
            temp_path.replace(
                temp_path.with_name(f"part-{TaskContext.get().partitionId():05d}.txt")
            )
        yield from ()

    segments = (
        F.concat(
            F.lit(f"{name}="),
            F.nvl(F.col(name).cast("string"), F.lit(NULL_PARTITION_VALUE)),
        )
        for name in partitions
    )
    lines_with_paths = lines.sortWithinPartitions(*partitions).select(
        F.concat_ws("/", *segments).alias("place"), F.col("line_text").cast("binary")
    )
    lines_with_paths.mapInArrow(write_partition, "place string").write.format(
        "noop"
    ).mode("append").save()
    folders.write_text_file(lines.sparkSession, f"{folder}/_SUCCESS", "")


def read_partitioned_lines(
    spark: SparkSession, folder: str, partitions: str, pattern: str = ""
) -> DataFrame:
    """Read the lines under ``folder`` with typed partition columns, optionally limited to paths matching ``pattern``.

    By default Spark launches a listing task per directory and a read task for every few files, however
    small. Both are capped here at the number of tasks used for writing.
    """
    schema = f"line_text string, {partitions}"
    if not folders.list_children(spark, folder):
        return read_lines(spark, folder).to(StructType.fromDDL(schema))
    with _limit_listing_parallelism(spark):
        lines = (
            spark.read.schema(schema)
            .option("basePath", folder)
            .text(f"{folder}/{pattern}", lineSep="\n")
        )
    return lines.coalesce(cpu_bound_partition_count(spark))


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file listing parallelism, a session-only setting, unless it is already configured."""
    if spark.conf.get(LISTING_PARALLELISM_KEY, None):
        yield
        return
    spark.conf.set(LISTING_PARALLELISM_KEY, cpu_bound_partition_count(spark))
    try:
        yield
    finally:
        spark.conf.unset(LISTING_PARALLELISM_KEY)


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` within each file, even when a file is split across tasks."""
    numbered = number_in_read_order(
        lines,
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start"),
        "line_no",
    )
    return numbered.withColumn("line_no", F.col("line_no") + 1)
