"""Tests for sigmoid kernel sums on models with many support vectors."""

from __future__ import annotations

import numpy as np
import pytest

from candor.models import kernels, sparse
from candor.models.kernels import SIGMOID, Kernel
from tests.brute_force import kernel
from tests.test_sparse import to_sparse_rows

SUPPORT_VECTOR_COUNT = kernels.COLUMNS_PER_STRIP + 500


def vectors(count: int, seed: int) -> np.ndarray:
    """Generate random signed vectors whose features range from dense to very sparse."""
    rng = np.random.default_rng(seed)
    return rng.normal(0, 3, (count, 150)) * (
        rng.random((count, 150)) < np.geomspace(1, 1e-4, 150)
    )


@pytest.mark.parametrize(
    "gamma, coef0, models", [(0.1, 0.0, ()), (-0.3, 0.5, (3,)), (0.1, 1e3, ())]
)
def test_sums_include_every_pair_without_materializing_kernel_matrix(
    monkeypatch, gamma, coef0, models
):
    monkeypatch.setattr(kernels, "SUPPORT_AT_ONCE", 1_000, raising=False)
    monkeypatch.setattr(
        Kernel, "strips", lambda *_: pytest.fail("the kernel matrix was built")
    )
    rows = vectors(1_100, 0)
    support = vectors(SUPPORT_VECTOR_COUNT, 1)
    rows[::50] *= 1e9
    alpha = np.random.default_rng(2).uniform(-1, 1, (SUPPORT_VECTOR_COUNT, *models))
    alpha[::10] = 0
    with np.errstate(over="raise"):
        sums = Kernel("sigmoid", gamma, coef0).sums(
            to_sparse_rows(rows), to_sparse_rows(support), alpha
        )
    assert sums == pytest.approx(
        np.tanh(gamma * rows @ support.T + coef0) @ alpha, rel=0, abs=1e-11
    )


def test_sums_preserve_precision_for_near_zero_and_empty_rows():
    rows = np.abs(vectors(4, 0)) * [[1], [1e-12], [0], [1e-200]]
    support = np.abs(vectors(SUPPORT_VECTOR_COUNT, 1))
    sums = SIGMOID.sums(
        to_sparse_rows(rows),
        to_sparse_rows(support),
        np.full(SUPPORT_VECTOR_COUNT, 0.3),
    )
    np.testing.assert_allclose(
        sums, 0.3 * np.tanh(0.1 * rows @ support.T).sum(axis=1), rtol=1e-12, atol=0
    )


@pytest.mark.parametrize("count", [0, 3])
def test_sums_are_zero_for_rows_sharing_no_features_with_support_vectors(count):
    rows = np.hstack([np.zeros((count, 150)), np.ones((count, 1))])
    assert (
        SIGMOID.sums(
            to_sparse_rows(rows),
            to_sparse_rows(vectors(SUPPORT_VECTOR_COUNT, 1)),
            np.ones(SUPPORT_VECTOR_COUNT),
        ).tolist()
        == [0] * count
    )


def test_tiles_have_bounded_size_and_cover_each_dot_product_once():
    left, right = vectors(250, 0), vectors(2_100, 1)
    products = np.zeros((len(left), len(right)))
    for row_index, column_index, tile in sparse.iter_dot_product_tiles(
        to_sparse_rows(left), to_sparse_rows(right)
    ):
        assert tile.size <= sparse.TILE_ROWS * sparse.TILE_COLUMNS
        products[row_index, column_index] += tile
    np.testing.assert_allclose(products, left @ right.T, rtol=0, atol=1e-12)
