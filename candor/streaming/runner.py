"""Read tables as streams and process each micro-batch exactly once."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from candor.schemas import TABLE_SCHEMAS
from candor.session import run_concurrently
from candor.sources.tables import Tables
from candor.storage import folders
from candor.storage.scratch import (
    output_folder,
    spread_across_cores,
    scratch_folder,
    scratch_scope,
)
from candor.storage.versions import UpsertTable, VersionStore

BatchHandler = Callable[[DataFrame, int], None]

# Split a backlog into at least this many micro-batches, or more if they would exceed BYTES_PER_BATCH.
BACKLOG_BATCHES = 3
BYTES_PER_BATCH = 64 << 30


def read_stream(
    spark: SparkSession, folder: str, table: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files from ``folder`` recursively, using the named table's schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=bytes_per_batch
    ).parquet(folder)


class StreamJob(ABC):
    """Base class for jobs that stream their ``inputs`` and store their checkpoint and tables in one folder.

    On restart, Spark replays the uncommitted batch with the same batch ID. Each table
    is written at most once per batch ID, so no row is lost or duplicated.
    """

    inputs: Sequence[str]

    def __init__(self, tables: Tables, folder: str | None = None):
        self.tables = tables
        self.spark = tables.spark
        self.folder = output_folder(tables.spark, folder)

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer, given one stream for each of its ``inputs``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start a query that processes new files in the input tables' folders until it is stopped."""
        streams = (
            read_stream(self.spark, self.tables.path(name), name)
            for name in self.inputs
        )
        return self.writer(*streams).trigger(processingTime=every).start()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result.

        A table stored as a folder is streamed in place. A single file cannot be streamed, so it is split
        and replayed in arrival order, restarting the query for each partition.
        """
        paths = {name: self.tables.path(name) for name in self.inputs}
        single_files = [
            name for name, path in paths.items() if folders.is_file(self.spark, path)
        ]
        replays = run_concurrently(
            self.spark,
            *(
                partial(_TableReplay, self.tables, name, self.folder)
                for name in single_files
            ),
        )
        streams = {replay.name: replay.stream() for replay in replays}
        for name in paths.keys() - streams.keys():
            batch_bytes = math.ceil(
                (folders.size_in_bytes(self.spark, paths[name]) + 1) / BACKLOG_BATCHES
            )
            streams[name] = read_stream(
                self.spark, paths[name], name, min(batch_bytes, BYTES_PER_BATCH)
            )

        writer = self.writer(*(streams[name] for name in self.inputs)).trigger(
            availableNow=True
        )
        for part in range(BACKLOG_BATCHES if replays else 1):
            for replay in replays:
                replay.deliver(part)
            writer.start().awaitTermination()
        return self.read()

    def _table(
        self, name: str, schema: str, keys: Sequence[str], order: Sequence[str] = ()
    ) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.folder}/{name}", schema, keys, order)

    def _versions(self, name: str, schema: str) -> VersionStore:
        return VersionStore(self.spark, f"{self.folder}/{name}", schema)

    def _upserting(
        self, stream: DataFrame, table: UpsertTable, handler: BatchHandler | None = None
    ) -> DataStreamWriter:
        """Build a writer that upserts each batch into ``table``, then passes the stored batch to ``handler``, if any."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if not table.upsert(batch_id, batch):
                # Stateful operators only commit state if their output is consumed, even for a replayed batch.
                batch.write.format("noop").mode("append").save()
            if handler:
                handler(table.batch(batch_id), batch_id)

        return self._each_batch(stream, process_batch)

    def _handling(self, stream: DataFrame, handler: BatchHandler) -> DataStreamWriter:
        """Build a writer that materializes each batch for ``handler``, allowing repeated reads and adaptive joins."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            path = f"{scratch_folder(self.spark)}/batch"
            batch.write.parquet(path)
            handler(
                spread_across_cores(
                    self.spark.read.schema(batch.schema).parquet(path), path
                ),
                batch_id,
            )

        return self._each_batch(stream, process_batch)

    def _each_batch(self, stream: DataFrame, handler: BatchHandler) -> DataStreamWriter:
        writer = stream.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.foreachBatch(scratch_scope()(handler))


class _TableReplay:
    """Replays a single-file table as a stream, range-partitioned by its first column, which increases with arrival."""

    def __init__(self, tables: Tables, name: str, folder: str):
        self.spark, self.name = tables.spark, name
        self.waiting = f"{folder}/replay/waiting/{name}"
        self.landed = f"{folder}/replay/landed/{name}"

        def write_partitions(path: str) -> None:
            table = tables.scan(name)
            order_column = table.columns[0]
            quantiles = [part / BACKLOG_BATCHES for part in range(1, BACKLOG_BATCHES)]
            is_above = (
                (F.col(order_column) > bound).cast("int")
                for bound in table.approxQuantile(order_column, quantiles, 0.01)
            )
            tables[name].withColumn("part", sum(is_above, F.lit(0))).write.partitionBy(
                "part"
            ).parquet(path)

        folders.write_atomically(self.spark, self.waiting, write_partitions)
        folders.create(self.spark, self.landed)

    def stream(self) -> DataFrame:
        return read_stream(self.spark, self.landed, self.name)

    def deliver(self, part: int) -> None:
        if folders.exists(self.spark, f"{self.waiting}/part={part}"):
            folders.move(
                self.spark, f"{self.waiting}/part={part}", f"{self.landed}/part={part}"
            )
