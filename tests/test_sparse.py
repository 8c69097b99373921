"""Tests for dot products of sparse rows."""

from __future__ import annotations

import numpy as np
import pytest

from candor.models.sparse import DotIndex, SparseRows
from tests.test_one_class import make_review_vectors


def to_sparse_rows(vectors: np.ndarray) -> SparseRows:
    return SparseRows(
        np.cumsum([0, *np.count_nonzero(vectors, axis=1)]),
        vectors.nonzero()[1],
        vectors[vectors != 0],
    )


@pytest.mark.parametrize("lines", [1, 7, 100])
def test_dot_index_matches_dense_product_for_any_batch_size(lines):
    support = make_review_vectors(200)
    rows = np.vstack(
        [np.zeros((8, 152)), make_review_vectors(40, 1), np.zeros((2, 152))]
    )
    batches = list(DotIndex(to_sparse_rows(support)).dots(to_sparse_rows(rows), lines))
    assert max(map(len, batches)) == min(lines, len(rows))
    assert np.vstack(batches) == pytest.approx(rows @ support.T, rel=1e-14)
