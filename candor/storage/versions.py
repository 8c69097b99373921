"""Versioned tables stored as numbered Parquet folders. Writes are append-only and versions are immutable."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candor.operators.joins import semi_join, prefilter_by_keys
from candor.operators.ordering import latest_per_key
from candor.storage import folders

# Every COMPACT_AFTER upserts, compact the changes if they have reached this fraction of the snapshot size.
# The size threshold keeps the total rewrite cost linear as the table grows.
COMPACT_AFTER = 16
COMPACTION_THRESHOLD = 0.25


class VersionStore:
    """Numbered versions that share a schema. Each is written once, atomically.

    Assumes a single writer, so the folder is listed once per run rather than once per batch.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema)

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}"

    def numbers(self) -> list[int]:
        return self._numbers

    @cached_property
    def _numbers(self) -> list[int]:
        return [int(name) for name in folders.list_children(self.spark, self.folder)]

    def add(self, version: int, df: DataFrame) -> bool:
        """Write a version unless it already exists, and return whether it was written."""
        is_new = folders.write_atomically(
            self.spark, self._path(version), df.select(*self.schema.names).write.parquet
        )
        self._numbers = sorted({*self._numbers, version})
        return is_new

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the given versions, or all versions by default."""
        paths = [
            self._path(version)
            for version in (self.numbers() if versions is None else versions)
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def size_in_bytes(self, versions: Sequence[int]) -> int:
        return sum(
            folders.size_in_bytes(self.spark, self._path(version))
            for version in versions
        )

    def latest(self, before: float = math.inf) -> DataFrame:
        """Read the latest version (below ``before``, if given). Returns an empty DataFrame if there is none."""
        return self.read(
            [version for version in self.numbers() if version < before][-1:]
        )


class UpsertTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus subsequent changes.

    An upsert writes only its own rows, so its cost scales with the batch size rather than the table
    size. Rows are deduplicated per key by keeping the highest ``order``, with ties going to the latest upsert.
    Upserts are idempotent per batch ID.

    Every file is sorted by key, and snapshot files cover disjoint key ranges. A lookup of a few keys
    can therefore skip other files and pages using Parquet statistics.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
    ):
        self.keys = list(keys)
        self.order = [*order, "_upsert"]
        self.changes = VersionStore(
            spark, f"{folder}/changes", f"{schema}, _upsert bigint"
        )
        self.snapshots = VersionStore(
            spark, f"{folder}/snapshots", f"{schema}, _upsert bigint"
        )

    def upsert(self, batch_id: int, df: DataFrame) -> bool:
        """Upsert a batch and return whether it was new. ``batch_id`` must increase with each new batch."""
        versioned = df.withColumn("_upsert", F.lit(batch_id).cast("bigint"))
        is_new = self.changes.add(batch_id, versioned.sortWithinPartitions(*self.keys))
        snapshot, uncompacted = self._live_versions()
        if uncompacted and len(uncompacted) % COMPACT_AFTER == 0:
            if self.changes.size_in_bytes(
                uncompacted
            ) >= COMPACTION_THRESHOLD * self.snapshots.size_in_bytes(snapshot):
                self.snapshots.add(
                    uncompacted[-1], self._standing().orderBy(*self.keys)
                )
        return is_new

    def batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single upsert."""
        return self.changes.read([batch_id]).drop("_upsert")

    def read(self, lookup_keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by ``lookup_keys``, a DataFrame of the leading key columns."""
        return self._standing(lookup_keys).drop("_upsert")

    def _live_versions(self) -> tuple[list[int], list[int]]:
        snapshot = self.snapshots.numbers()[-1:]
        return snapshot, [
            version
            for version in self.changes.numbers()
            if version > max(snapshot, default=-1)
        ]

    def _standing(self, lookup_keys: DataFrame | None = None) -> DataFrame:
        snapshot, uncompacted = self._live_versions()
        df = self.changes.read(uncompacted)
        if snapshot:
            df = df.unionByName(self.snapshots.read(snapshot))
        if lookup_keys is not None:
            df = semi_join(
                prefilter_by_keys(df, lookup_keys.select(self.keys[0])), lookup_keys
            )
        return latest_per_key(df, self.keys, self.order)
