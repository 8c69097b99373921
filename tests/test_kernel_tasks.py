"""Tests for partitioning a large model's kernel evaluations across tasks."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from candor.models import expansion
from candor.models.kernels import SIGMOID
from tests.brute_force import column_array, kernel
from tests.support import collect_rows
from tests.test_one_class import to_vector_df


@pytest.mark.parametrize("broadcast_entries", [expansion.BROADCAST_ENTRIES, 0])
def test_task_count_scales_with_pair_count(spark, monkeypatch, broadcast_entries):
    monkeypatch.setattr(expansion, "LIGHT_SUPPORT", 10)
    monkeypatch.setattr(expansion, "PAIRS_PER_TASK", 2_000)
    monkeypatch.setattr(expansion, "POINTS_PER_TILE", 100)
    vectors = np.random.default_rng(0).normal(size=(3200, 3))
    points = to_vector_df(spark, vectors).coalesce(1)
    support = points.filter("point < 20").withColumn("alpha", F.lit(1.0))
    model = expansion.KernelExpansion.exact(support, SIGMOID, broadcast_entries)

    result_df = model.meet(
        points, lambda rows, _: rows.select(["point"]), "point bigint"
    )
    rows_per_partition = Counter(
        partition_id
        for (partition_id,) in result_df.select(F.spark_partition_id()).collect()
    )
    assert (
        rows_per_partition.total() == len(vectors)
        and 20 * max(rows_per_partition.values()) <= 1.5 * expansion.PAIRS_PER_TASK
    )
    sums = column_array(collect_rows(model.sums(points).orderBy("point")), "kernel_sum")
    assert sums == pytest.approx(
        kernel("sigmoid", vectors, vectors[:20]).sum(axis=1), abs=1e-12
    )
