"""Restartable jobs: stages completed in an earlier run are reused instead of recomputed."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from candor.storage import folders
from candor.storage.scratch import spread_across_cores, scratch_scope

log = logging.getLogger(__name__)


class StageStore:
    """Stores a job's stage outputs by name under one folder.

    The first run's ``settings``, including a fingerprint of its inputs, are persisted. A run with different
    settings is rejected, because it would reuse incompatible stage outputs.
    """

    def __init__(self, spark: SparkSession, folder: str, **settings: object):
        self.spark = spark
        self.folder = folder
        if settings:
            self._require_settings(json.dumps(settings, default=repr, sort_keys=True))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def files(self, name: str, write: Callable[[str], None]) -> str:
        """Return the stage's folder, calling ``write`` to populate it unless the stage is already complete.

        Any scratch tables that ``write`` creates are deleted afterwards.
        """
        with scratch_scope():
            is_new = folders.write_atomically(self.spark, self.path(name), write)
        log.info("%s %s", "finished" if is_new else "reusing", self.path(name))
        return self.path(name)

    def table(
        self, name: str, build: Callable[[], DataFrame], spread: bool = False
    ) -> DataFrame:
        """Return the stage's table, calling ``build`` if it is missing. ``spread`` applies ``spread_across_cores``."""
        reader = self.spark.read

        def write(path: str) -> None:
            rows = build()
            rows.write.parquet(path)
            reader.schema(rows.schema)

        df = reader.parquet(self.files(name, write))
        return spread_across_cores(df, self.path(name)) if spread else df

    def _require_settings(self, requested: str) -> None:
        path = self.path("_settings.json")
        folders.write_atomically(
            self.spark,
            path,
            lambda tmp_path: folders.write_text_file(self.spark, tmp_path, requested),
        )
        stored = folders.read_text_file(self.spark, path)
        if stored != requested:
            raise ValueError(
                f"{self.folder} was started with {stored}; use a new folder for {requested}"
            )
