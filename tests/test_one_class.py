"""Tests for the one-class SVM solver and kernel sums on models too large for a single block, tile or broadcast."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candor.models import descent, expansion
from candor.models.estimation import choose_kernel_evaluator
from candor.models.expansion import KernelExpansion
from candor.models.kernels import KERNEL_NAMES, LINEAR, SIGMOID, Kernel
from candor.models.one_class import (
    BLOCK_ROWS,
    ConvergenceError,
    OneClassSVM,
    to_training_points,
    boundary_offsets,
    quantile_offsets,
    with_scores,
)
from candor.models.sparse import SparseRows
from tests.brute_force import (
    band,
    column_array,
    group_rows,
    kernel,
    optimal_alphas,
    quantile_offset,
)
from tests.support import file_mtimes, collect_rows


def make_review_vectors(row_count: int, seed: int = 0) -> np.ndarray:
    """Generate vectors of sparse, long-tailed term weights followed by a rating and a heavy-tailed count."""
    rng = np.random.default_rng(seed)
    frequency = 0.5 / np.arange(1, 151)
    term_weights = (rng.random((row_count, len(frequency))) < frequency) * -np.log(
        frequency
    )
    return np.column_stack(
        [
            term_weights,
            rng.integers(1, 6, row_count),
            np.floor(rng.pareto(1.5, row_count)),
        ]
    )


def to_vector_df(spark, *datasets: np.ndarray) -> DataFrame:
    rows = [
        (
            model_id,
            point_id,
            np.flatnonzero(vector).tolist(),
            vector[vector != 0].tolist(),
        )
        for model_id, vectors in enumerate(datasets)
        for point_id, vector in enumerate(vectors)
    ]
    return spark.createDataFrame(
        rows, "model bigint, point bigint, slots array<bigint>, weights array<double>"
    )


def assert_converged(result: list[dict], vectors: np.ndarray) -> None:
    """Assert that scores match a dense calculation and alphas are optimal to within 0.25% of their sum."""
    alpha = column_array(result, "alpha")
    tolerance = 0.00025 * len(vectors)
    assert alpha.sum() == pytest.approx(0.1 * len(vectors))
    sums = [
        kernel("sigmoid", batch, vectors[alpha > 0]) @ alpha[alpha > 0]
        for batch in np.array_split(vectors, 16)
    ]
    score = np.concatenate(sums) - column_array(result, "rho")
    assert column_array(result, "ranking_score") == pytest.approx(score, abs=1e-6)
    assert (
        score[alpha < 0.99].min() >= -tolerance
        and score[alpha > 0.01].max() <= tolerance
    )


@pytest.mark.parametrize("name", KERNEL_NAMES)
def test_multi_block_model_converges_alongside_small_models(spark, name):
    datasets = [
        make_review_vectors(1500),
        make_review_vectors(40, 1),
        make_review_vectors(1, 2),
        np.zeros((5, 3)),
    ]
    solution = OneClassSVM(Kernel(name), block_rows=500).fit(
        to_training_points(to_vector_df(spark, *datasets), "point", "model")
    )
    result = group_rows(
        collect_rows(
            with_scores(solution, boundary_offsets(solution)).orderBy("point")
        ),
        "model",
    )

    for model_id, vectors in enumerate(datasets):
        alpha = column_array(result[model_id], "alpha")
        score = column_array(result[model_id], "ranking_score")
        gram = kernel(name, vectors, vectors)
        assert (
            alpha.min() >= 0
            and alpha.max() <= 1
            and alpha.sum() == pytest.approx(0.1 * len(vectors))
        )
        assert column_array(result[model_id], "kernel_sum") == pytest.approx(
            gram @ alpha, abs=1e-6
        )
        if name == "sigmoid":
            tolerance = 0.001 * len(vectors)
            assert (score[alpha < 0.99] >= -tolerance).all() and (
                score[alpha > 0.01] <= tolerance
            ).all()
        elif name == "linear":
            expected = optimal_alphas(gram) @ vectors
            assert np.linalg.norm(alpha @ vectors - expected) <= 0.02 * np.linalg.norm(
                expected
            )
        elif name == "poly":
            expected = optimal_alphas(gram)
            assert (alpha - expected) @ gram @ (alpha - expected) <= 0.02**2 * (
                expected @ gram @ expected
            )
        else:
            expected = gram @ optimal_alphas(gram)
            actual = gram @ alpha
            errors = (actual - quantile_offset(actual)) - (
                expected - quantile_offset(expected)
            )
            assert np.sqrt(np.mean(errors**2)) <= 0.1 * quantile_offset(expected)


def test_fit_raises_at_max_sweeps_and_resumes_from_checkpoint(spark, tmp_path):
    points = to_training_points(
        to_vector_df(spark, make_review_vectors(1200)), "point", "model"
    )
    with pytest.raises(ConvergenceError):
        OneClassSVM(block_rows=400, max_sweeps=0).fit(points, str(tmp_path))
    mtimes_before = file_mtimes(tmp_path)

    solution = OneClassSVM(block_rows=400).fit(points, str(tmp_path))
    assert mtimes_before.items() < file_mtimes(tmp_path).items()
    scored = collect_rows(with_scores(solution, boundary_offsets(solution)))
    alpha = column_array(scored, "alpha")
    score = column_array(scored, "ranking_score")
    assert (score[alpha < 0.99] >= -1.2).all() and (score[alpha > 0.01] <= 1.2).all()


@pytest.mark.parametrize("name", KERNEL_NAMES)
def test_solves_block_larger_than_working_set(spark, monkeypatch, name):
    monkeypatch.setattr(descent, "WORKING_SET", 64)
    vectors = make_review_vectors(400)
    alpha, sums = descent.solve(
        Kernel(name),
        to_training_points(to_vector_df(spark, vectors), "point").toArrow(),
    )
    assert sums == pytest.approx(kernel(name, vectors, vectors) @ alpha)
    assert (
        sums[alpha > 0].max() - sums[alpha < 1].min() <= 1e-4 * sums[alpha > 0].mean()
    )


def test_zero_mean_features_give_zero_weight_vector(spark):
    vectors = np.random.default_rng(3).normal(size=(200, 5)) * [1, 1, 10, 100, 0.1]
    alpha, _ = descent.solve(
        Kernel("linear"),
        to_training_points(to_vector_df(spark, vectors), "point").toArrow(),
    )
    assert np.linalg.norm(alpha @ vectors) < 1e-6


def test_rbf_kernel_preserves_precision_for_large_magnitude_vectors(spark):
    vectors = np.array(
        [
            [1.23456789e12, 0.1],
            [1.23456789e12, 2.3],
            [1e21, 0.0],
            [0.0, 1.0],
            [0.0, 0.0],
        ]
    )
    rows = SparseRows.from_arrow(to_vector_df(spark, vectors).toArrow())
    assert Kernel("rbf").matrix(rows) == pytest.approx(kernel("rbf", vectors, vectors))


@pytest.mark.parametrize("name", KERNEL_NAMES)
def test_tiled_and_broadcast_sums_are_exact(spark, monkeypatch, name):
    monkeypatch.setattr(expansion, "POINTS_PER_TILE", 40)
    monkeypatch.setattr(expansion, "SUPPORT_PER_TILE", 2)
    vectors = np.vstack([make_review_vectors(150), np.zeros(152)])
    vectors[[5, 9]] = vectors[1]
    points = to_vector_df(spark, vectors)
    support = points.filter("point < 12").withColumn("alpha", (F.col("point") - 3) / 10)
    expected = kernel(name, vectors, vectors[:12]) @ ((np.arange(12) - 3) / 10)

    for model in (
        KernelExpansion.exact(support, Kernel(name)),
        KernelExpansion.exact(support, Kernel(name), broadcast_entries=0),
    ):
        for sums in (model.sums(points), model.with_sums(points, "kernel_sum")):
            assert column_array(
                collect_rows(sums.orderBy("point")), "kernel_sum"
            ) == pytest.approx(expected, rel=1e-14, abs=1e-9)


@pytest.mark.parametrize("broadcast_models", [2, 0])
def test_sigmoid_sums_are_within_tolerance_for_large_model_and_exact_for_small_model(
    spark, monkeypatch, broadcast_models
):
    monkeypatch.setattr(expansion, "BROADCAST_MODELS", broadcast_models)
    monkeypatch.setattr(expansion, "SUPPORT_PER_TILE", 1000)
    large = make_review_vectors(30_000)
    small = make_review_vectors(300, 1)
    tolerance = 0.04
    alpha = np.where(large[:, -2] < 3, 1.0, 0.05)
    alpha_df = spark.createDataFrame(
        list(enumerate(alpha.tolist())), "point bigint, alpha double"
    )
    evaluator = choose_kernel_evaluator(
        to_vector_df(spark, large, small).join(alpha_df, "point"), SIGMOID, tolerance
    )
    assert evaluator.head.support.count() < len(large) / 5

    sums = group_rows(
        collect_rows(
            evaluator.sums(to_vector_df(spark, large[:500], small)).orderBy("point")
        ),
        "model",
    )
    errors = (
        column_array(sums[0], "kernel_sum")
        - kernel("sigmoid", large[:500], large) @ alpha
    )
    assert np.abs(errors).max() <= tolerance * alpha.sum()
    assert column_array(sums[1], "kernel_sum") == pytest.approx(
        kernel("sigmoid", small, small) @ alpha[:300]
    )


def test_falls_back_to_exact_sums_when_approximation_cannot_meet_tolerance(spark):
    vectors = np.random.default_rng(4).normal(size=(6000, 2))
    tolerance = 0.1
    points = np.array([[0.01, 0.0], [500.0, 0.0], [0.0, -300.0]])
    evaluator = choose_kernel_evaluator(
        to_vector_df(spark, vectors).withColumn("alpha", F.lit(1.0)), SIGMOID, tolerance
    )
    for sums in (
        evaluator.sums(to_vector_df(spark, points)),
        evaluator.with_sums(to_vector_df(spark, points), "kernel_sum"),
    ):
        errors = column_array(
            collect_rows(sums.orderBy("point")), "kernel_sum"
        ) - kernel("sigmoid", points, vectors).sum(axis=1)
        assert 1e-9 < abs(errors[0]) <= tolerance * len(vectors)
        assert errors[1:] == pytest.approx([0, 0], abs=1e-9)


def test_multi_block_fit_is_optimal_on_exact_sums(spark):
    vectors = make_review_vectors(32_000)
    solution = OneClassSVM(block_rows=1000).fit(
        to_training_points(to_vector_df(spark, vectors), "point")
    )
    assert_converged(
        collect_rows(
            with_scores(solution, boundary_offsets(solution)).orderBy("point")
        ),
        vectors,
    )


def test_fits_at_and_just_above_block_size_meet_same_tolerance(spark):
    datasets = [make_review_vectors(BLOCK_ROWS), make_review_vectors(BLOCK_ROWS + 1)]
    solution = OneClassSVM().fit(
        to_training_points(to_vector_df(spark, *datasets), "point", "model")
    )
    result = group_rows(
        collect_rows(
            with_scores(solution, boundary_offsets(solution)).orderBy("point")
        ),
        "model",
    )
    for model_id, vectors in enumerate(datasets):
        assert_converged(result[model_id], vectors)


def test_badly_scaled_linear_models_converge(spark):
    rng = np.random.default_rng(5)

    def make_features() -> np.ndarray:
        feature_count = rng.integers(2, 9)
        shifted = rng.normal(
            rng.choice([0, 0, 1, 3], feature_count),
            size=(rng.integers(5, 300), feature_count),
        )
        return shifted * 10.0 ** rng.integers(-3, 5, feature_count)

    datasets = [make_features() for _ in range(150)]
    result = group_rows(
        collect_rows(
            OneClassSVM(LINEAR).fit(
                to_training_points(to_vector_df(spark, *datasets), "point", "model")
            )
        ),
        "model",
    )
    for model_id, vectors in enumerate(datasets):
        alpha = column_array(result[model_id], "alpha")
        vectors = vectors[column_array(result[model_id], "point")]
        weights = alpha @ vectors
        # The Frank-Wolfe gap (to the best vertex) is an upper bound on the squared distance from the optimum.
        gap = weights @ weights - np.sort(vectors @ weights) @ np.clip(
            alpha.sum() - np.arange(len(alpha)), 0, 1
        )
        assert (
            gap
            <= (
                0.02 * np.linalg.norm(weights)
                + 2e-7 * alpha @ np.linalg.norm(vectors, axis=1)
                + 1e-6
            )
            ** 2
        )


@pytest.mark.parametrize("huge", [-1e6, -1e12, -1e20])
def test_linear_fit_reaches_optimum_despite_extreme_outlier(spark, huge):
    vectors = make_review_vectors(120)
    vectors[0, 0] = huge
    solution = OneClassSVM(LINEAR).fit(
        to_training_points(to_vector_df(spark, vectors), "point")
    )
    actual = column_array(collect_rows(solution.orderBy("point")), "alpha") @ vectors
    # A negligible alpha on the outlier cancels the first feature, so the remaining features determine the optimum.
    inlier_features = vectors[1:, 1:]
    expected = np.append(
        0,
        optimal_alphas(inlier_features @ inlier_features.T, 12 / 119) @ inlier_features,
    )
    assert np.linalg.norm(actual - expected) <= 0.02 * np.linalg.norm(expected)


def test_max_training_rows_sample_is_independent_of_partitioning(spark):
    points = to_training_points(
        to_vector_df(spark, make_review_vectors(500), make_review_vectors(30, 1)),
        "point",
        "model",
    )
    first, second = (
        OneClassSVM(max_training_rows=100).fit(df)
        for df in (points, points.repartition(3))
    )
    assert dict(first.groupBy("model").count().collect()) == {0: 100, 1: 30}
    assert sorted(first.select("model", "point").collect()) == sorted(
        second.select("model", "point").collect()
    )


def test_quantile_offset_is_robust_to_floating_point_error(spark):
    solution = to_training_points(spark.range(30), "id").withColumn(
        "kernel_sum", F.col("id") + 1.0
    )
    assert quantile_offsets(solution).first().rho == 3.0


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="kernel"):
        Kernel("cubic")
    with pytest.raises(ValueError, match="nu"):
        to_training_points(spark.range(1), "id", nu=0)
