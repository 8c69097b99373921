"""Tests for atomic writes, idempotent upserts, and shared scratch storage and its cleanup."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from candor.session import run_concurrently
from candor.storage import folders, versions
from candor.storage.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    shared_folder,
)
from candor.storage.stages import StageStore
from candor.storage.versions import UpsertTable
from tests.support import file_mtimes, count_scanned_rows, settings


def test_interrupted_write_leaves_no_output(spark, tmp_path):
    def write_then_fail(path: str) -> None:
        spark.range(3).write.parquet(path)
        raise InterruptedError

    target = str(tmp_path / "table")
    with pytest.raises(InterruptedError):
        folders.write_atomically(spark, target, write_then_fail)
    assert folders.list_children(spark, str(tmp_path)) == [] and not file_mtimes(
        tmp_path
    )

    assert folders.write_atomically(spark, target, spark.range(5).write.parquet)
    assert not folders.write_atomically(spark, target, write_then_fail)
    assert spark.read.parquet(target).count() == 5


def test_completed_stage_is_not_recomputed(spark, tmp_path):
    StageStore(spark, str(tmp_path)).table("numbers", lambda: spark.range(4))
    assert (
        StageStore(spark, str(tmp_path))
        .table("numbers", lambda: pytest.fail("built again"))
        .count()
        == 4
    )


def test_upsert_keeps_latest_row_per_key_across_replays_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "COMPACT_AFTER", 2)
    table = UpsertTable(
        spark, str(tmp_path), "id bigint, time int, batch int", ["id"], ["time"]
    )
    for batch_id, (num_rows, event_time) in enumerate(
        [(3, 5), (4, 1), (2, 5), (1, 9), (5, 0)]
    ):
        batch_df = spark.range(num_rows).withColumns(
            {"time": F.lit(event_time), "batch": F.lit(batch_id)}
        )
        assert table.upsert(batch_id, batch_df)
        assert not table.upsert(batch_id, batch_df.withColumn("time", F.lit(99)))

    assert table.snapshots.numbers() == [1, 3]
    assert [row.batch for row in table.read().orderBy("id").collect()] == [
        3,
        2,
        0,
        1,
        4,
    ]
    assert sorted(row.id for row in table.read(spark.range(3, 9)).collect()) == [3, 4]


def test_single_key_lookup_skips_most_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "COMPACT_AFTER", 2)
    table = UpsertTable(spark, str(tmp_path), "id bigint", ["id"])
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for i in range(3):
            table.upsert(
                i,
                spark.range(i, 900_000, 3, 1).select(
                    (F.col("id") * 7919 % 900_000).alias("id")
                ),
            )
        result_df = table.read(spark.range(123_456, 123_457))
        assert result_df.count() == 1 and count_scanned_rows(result_df) < 900_000 / 10


def test_fingerprint_changes_when_files_change(spark, tmp_path):
    fingerprints = [folders.fingerprint(spark, str(tmp_path / "table"))]
    for mode in ("append", "append", "overwrite"):
        spark.range(3).write.mode(mode).parquet(str(tmp_path / "table"))
        fingerprints.append(folders.fingerprint(spark, str(tmp_path / "table")))
    assert (
        len(set(fingerprints)) == 4
        and folders.fingerprint(spark, f"{tmp_path}/tab*") == fingerprints[-1]
    )


def test_scratch_folders_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_dir = Path(scratch_folder(spark))
    with scratch_scope():
        scoped_dir, (thread_dir,) = scratch_folder(spark), run_concurrently(
            spark, lambda: scratch_folder(spark)
        )
        assert Path(scoped_dir).is_dir() and Path(scoped_dir).parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert (
        outer_dir.is_dir()
        and not Path(scoped_dir).exists()
        and not Path(thread_dir).exists()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    # Stub session with a remote master and no checkpoint directory.
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_materialize_splits_single_partition_across_cores(spark):
    df = spark.range(200_000, numPartitions=1).withColumn(
        "text", F.md5(F.col("id").cast("string"))
    )
    num_partitions = (
        materialize(df, spread=True).select(F.spark_partition_id()).distinct().count()
    )
    assert num_partitions >= min(spark.sparkContext.defaultParallelism, 8)


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
