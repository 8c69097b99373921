"""Tests for kernel sums computed jointly across multiple models."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from candor.models import expansion
from candor.models.joint import JointKernelSums
from candor.models.kernels import Kernel
from candor.models.one_class import (
    OneClassSVM,
    to_training_points,
    boundary_offsets,
    with_scores,
)
from tests.brute_force import column_array, group_rows, kernel
from tests.support import collect_rows
from tests.test_one_class import to_vector_df, assert_converged, make_review_vectors


@pytest.mark.parametrize("broadcast_models", [2, 0])
def test_each_kernel_value_is_computed_once_for_all_models(
    spark, monkeypatch, broadcast_models
):
    monkeypatch.setattr(expansion, "BROADCAST_MODELS", broadcast_models)
    monkeypatch.setattr(expansion, "SUPPORT_PER_TILE", 8)
    evaluation_count = spark.sparkContext.accumulator(0)

    class CountingKernel(Kernel):
        def strips(self, rows, support):
            evaluation_count.add(len(rows) * len(support))
            return Kernel.strips(self, rows, support)

    vectors = np.random.default_rng(0).normal(size=(50, 4))
    points = to_vector_df(spark, vectors, vectors, vectors)
    joint = JointKernelSums(points, [0, 1, 2], CountingKernel())
    for support_size in (20, 22):
        support = points.filter(F.col("point") < support_size).withColumn(
            "alpha", F.col("model") + 1.0
        )
        sums = collect_rows(joint.of(support).sums(points).orderBy("model", "point"))
        expected = kernel("sigmoid", vectors, vectors[:support_size]).sum(axis=1)
        assert column_array(sums, "kernel_sum") == pytest.approx(
            np.outer([1, 2, 3], expected).ravel(), abs=1e-12
        )
        assert evaluation_count.value == len(vectors) * support_size


def test_multi_block_models_converge_with_joint_sums(spark):
    vectors = make_review_vectors(1200)
    points = to_training_points(
        to_vector_df(spark, vectors, vectors[:900]), "point", "model"
    )
    solution = OneClassSVM(
        block_rows=400, joint=JointKernelSums(points, [0, 1], Kernel())
    ).fit(points)
    result = group_rows(
        collect_rows(
            with_scores(solution, boundary_offsets(solution)).orderBy("point")
        ),
        "model",
    )
    assert_converged(result[0], vectors)
    assert_converged(result[1], vectors[:900])
