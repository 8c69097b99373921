"""Input tables, stored as ``<name>.parquet`` files or folders in a single data folder."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candor.schemas import TABLE_SCHEMAS
from candor.sources import training_files
from candor.storage import folders
from candor.storage.scratch import spread_across_cores

# Tables whose rows cost far more to parse than to read.
TEXT_TABLES = {
    "list_pages",
    "detail_pages",
    "profile_pages",
    "review_archive",
    "training_lines",
    "feature_lines",
}


class Request(NamedTuple):
    """A request to rank the reviews of one hotel."""

    location_id: int
    business_id: int
    request_id: int


class Tables:
    """Provides access to a data folder's tables by name, e.g. ``tables["list_pages"]``.

    Each table's files are listed once, so every pass of a job sees the same rows even as new files arrive.
    Pass a DataFrame as a keyword argument to override a table that is stored elsewhere.
    If the folder has no ``stop_words`` table, Spark's default English stop words are used.
    """

    def __init__(self, spark: SparkSession, folder: str, **overrides: DataFrame):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.request: Request | None = None
        self._paths: dict[str, str] = {}
        self._scans = dict(overrides)
        self._ready = dict(overrides)

    def __getitem__(self, name: str) -> DataFrame:
        """Return the table, with text tables partitioned so that parsing uses all cores."""
        if name not in self._ready:
            table = self.scan(name)
            self._ready[name] = (
                spread_across_cores(table, self.path(name))
                if name in TEXT_TABLES
                else table
            )
        return self._ready[name]

    def scan(self, name: str) -> DataFrame:
        """Return the table without repartitioning, for jobs that do not parse its text."""
        if name not in self._scans:
            self._scans[name] = self._read(name)
        return self._scans[name]

    def path(self, name: str) -> str:
        return self._paths.get(name, f"{self.folder}/{name}.parquet")

    def has(self, name: str) -> bool:
        return name in self._scans or folders.exists(self.spark, self.path(name))

    def origin(self, *names: str) -> dict[str, object]:
        """Return the named tables' provenance (folder, request and file fingerprint) for a resumable job to record."""
        fingerprint = folders.fingerprint(self.spark, *map(self.path, names))
        return {"folder": self.folder, "request": self.request, "files": fingerprint}

    def for_request(self, request: Request | None) -> Tables:
        """Return a copy with ``request`` as the only request and only its hotel's list pages, or ``self`` if ``None``."""
        if request is None:
            return self
        request = Request(*request)
        request_df = self.spark.range(1, numPartitions=1).select(
            *(
                F.lit(value).cast("bigint").alias(name)
                for name, value in request._asdict().items()
            ),
            F.current_timestamp().alias("requested_at"),
        )
        hotel_pages = self["list_pages"].filter(
            F.col("business_id") == request.business_id
        )
        tables = self._replacing(trust_requests=request_df, list_pages=hotel_pages)
        tables.request = request
        return tables

    def with_training_files(self, path: str | None) -> Tables:
        """Return a copy that reads ``training_lines`` from the files under ``path``, or ``self`` if ``None``."""
        if path is None:
            return self
        tables = self._replacing(training_lines=training_files.read(self.spark, path))
        tables._paths["training_lines"] = path
        return tables

    def _replacing(self, **overrides: DataFrame) -> Tables:
        tables = Tables(self.spark, self.folder, **{**self._ready, **overrides})
        tables.request, tables._paths = self.request, dict(self._paths)
        return tables

    def _read(self, name: str) -> DataFrame:
        if name == "stop_words" and not self.has(name):
            stop_words = StopWordsRemover.loadDefaultStopWords("english")
            return self.spark.range(1, numPartitions=1).select(
                F.explode(F.lit(stop_words)).alias("word")
            )
        schema = StructType.fromDDL(TABLE_SCHEMAS[name])
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*schema.names)
        )
