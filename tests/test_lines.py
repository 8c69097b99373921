"""Tests for reading and writing text files in partition directories."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from candor.session import cpu_bound_partition_count
from candor.sources.lines import read_partitioned_lines, write_partitioned_lines
from candor.storage import folders

PARTITIONS = "request_id bigint, is_training boolean"
ROWS = [
    (1, True, "7\té 😀\r"),
    (1, True, "7\té 😀\r"),
    (1, False, ""),
    (-2, None, "a\nb"),
    (None, True, None),
]


def test_direct_writes_to_mounted_paths_match_generic_storage_writes(
    spark, tmp_path, monkeypatch
):
    lines = spark.createDataFrame(ROWS, f"{PARTITIONS}, line_text string")

    def write_and_read(name: str) -> Counter:
        write_partitioned_lines(
            lines, str(tmp_path / name), "request_id", "is_training"
        )
        return Counter(
            read_partitioned_lines(spark, str(tmp_path / name), PARTITIONS).collect()
        )

    with monkeypatch.context() as patch:
        patch.setattr(folders, "mounted", lambda spark, path: None)
        expected = write_and_read("store")
    monkeypatch.setattr(
        DataFrameWriter,
        "text",
        lambda *_: pytest.fail("the driver would move every folder"),
    )
    assert write_and_read("mounted 100%") == expected and expected.total() == 6
    with pytest.raises(FileExistsError):
        write_and_read("mounted 100%")


def test_read_task_count_is_bounded_with_many_partition_directories(spark, tmp_path):
    request_count = 40 * cpu_bound_partition_count(spark)
    sc = spark.sparkContext
    original_conf = spark.conf.getAll
    lines = spark.range(request_count).selectExpr(
        "id AS request_id", "string(id) AS line_text"
    )
    write_partitioned_lines(lines, str(tmp_path / "many"), "request_id")
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        rows = read_partitioned_lines(
            spark, str(tmp_path / "many"), "request_id bigint"
        ).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(tmp_path.name)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert max(
        tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids
    ) <= cpu_bound_partition_count(spark)
    assert Counter(map(tuple, rows)) == Counter(
        (str(request_id), request_id) for request_id in range(request_count)
    )
    assert spark.conf.getAll == original_conf
