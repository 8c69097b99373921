"""Resumable crawler that reuses pages from the fetch logs and fetches missing ones in batches (waves)."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candor.functions import addresses
from candor.operators import pages
from candor.operators.joins import skew_join, prefilter_by_keys
from candor.operators.ordering import number_in_read_order
from candor.schemas import TABLE_SCHEMAS
from candor.sources.site import Site
from candor.sources.tables import Tables
from candor.storage import folders
from candor.storage.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    write_table,
)

# Batch size: roughly the maximum number of fetches lost when a crawl is interrupted.
PAGES_PER_WAVE = 50_000


class PageKind(NamedTuple):
    """A page type. ``key`` identifies a page in its log; a page can have several URLs built from ``address_parts``."""

    name: str
    key: list[str]
    address_parts: list[str]
    address: Callable[[], Column]

    @property
    def log(self) -> str:
        return f"{self.name}_pages"


LIST = PageKind(
    "list",
    pages.LIST_PAGE_KEY,
    ["location_id", *pages.LIST_PAGE_KEY],
    addresses.list_path,
)
DETAIL = PageKind(
    "detail",
    ["review_id"],
    ["location_id", "business_id", "review_id"],
    addresses.detail_path,
)
PROFILE = PageKind("profile", ["uid"], ["uid"], addresses.profile_path)


@dataclass(frozen=True)
class Crawler:
    """Fetches pages missing from the ``given`` logs via ``site`` and appends each batch to the logs in ``folder``."""

    given: Tables
    site: Site
    folder: str
    pages_per_wave: int = PAGES_PER_WAVE
    retry_failed: bool = False

    def obtain(self, kind: PageKind, requested: DataFrame) -> DataFrame:
        """Load or fetch each distinct requested URL, returning its parts, ``url_path``, ``kind``, ``outcome`` and ``html``."""
        url_columns = kind.address_parts
        html = F.col("html")
        logged_pages = prefilter_by_keys(
            pages.landed(self._given_log(kind)), requested.select(kind.key[0])
        )
        latest_pages = pages.current(logged_pages, *kind.key).select(*kind.key, html)
        joined = materialize(
            skew_join(requested.select(*url_columns).distinct(), latest_pages, kind.key)
        )
        missing = joined.filter(html.isNull()).drop("html")

        completed = (
            pages.landed(self._own_log(kind))
            if self.retry_failed
            else self._own_log(kind)
        )
        self._fetch(
            kind, missing.join(completed.select(*url_columns), url_columns, "left_anti")
        )

        fetched = missing.join(
            pages.landed(self._own_log(kind)).select(*url_columns, html),
            url_columns,
            "left",
        )
        reused = joined.filter(html.isNotNull()).withColumn("outcome", F.lit("kept"))
        attempted = fetched.withColumn(
            "outcome", F.when(html.isNull(), "failed").otherwise("fetched")
        )
        return reused.unionByName(attempted).withColumns(
            {"url_path": kind.address(), "kind": F.lit(kind.name)}
        )

    def _own_log(self, kind: PageKind) -> DataFrame:
        """Read the batches this crawl has written so far.

        Each path is listed explicitly because Spark would treat scans of the parent folder at different
        times as identical.
        """
        spark, path = self.given.spark, self._path(kind)
        batch_paths = (
            f"{path}/{batch_dir}" for batch_dir in folders.list_children(spark, path)
        )
        return spark.read.schema(TABLE_SCHEMAS[kind.log]).parquet(*batch_paths)

    def _given_log(self, kind: PageKind) -> DataFrame:
        """Read the input fetch log, or return an empty DataFrame if there is none, as before the first crawl."""
        if self.given.has(kind.log):
            return self.given.scan(kind.log)
        return self.given.spark.read.schema(TABLE_SCHEMAS[kind.log]).parquet()

    def _path(self, kind: PageKind) -> str:
        return Tables(self.given.spark, self.folder).path(kind.log)

    @scratch_scope()
    def _fetch(self, kind: PageKind, pending: DataFrame) -> None:
        """Fetch every pending URL and log the attempt. Fetch ids continue from the maximum across both logs."""
        spark = self.given.spark
        path = self._path(kind)
        combined_log = self._given_log(kind).union(self._own_log(kind))
        folders.create(spark, path)
        num_batches = math.ceil(pending.count() / self.pages_per_wave)
        if not num_batches:
            return
        batched = pending.withColumn("url_path", kind.address()).withColumn(
            "wave", F.pmod(F.xxhash64("url_path"), num_batches)
        )
        batched = write_table(batched, f"{scratch_folder(spark)}/owed", "wave")
        next_id = combined_log.agg(F.coalesce(F.max("fetch_id") + 1, F.lit(0))).first()[
            0
        ]
        for batch_id in range(num_batches):
            attempts = self.site(batched.filter(F.col("wave") == batch_id))
            numbered = number_in_read_order(
                attempts, F.lit(0), F.spark_partition_id(), "fetch_id"
            )
            rows = numbered.withColumn("fetch_id", F.col("fetch_id") + next_id).select(
                *combined_log.columns
            )
            folders.write_atomically(
                spark,
                f"{path}/wave={len(folders.list_children(spark, path))}",
                rows.write.parquet,
            )
            next_id += batched.filter(F.col("wave") == batch_id).count()
