"""Tests for the one-class scoring jobs against dense reference solutions and optimality conditions."""

from __future__ import annotations

import json

import numpy as np
import pytest
from candor.models.kernels import POLY
from candor.plans import one_request
from candor.sources.tables import Request
from tests import brute_force
from tests.brute_force import column_array, group_rows, kernel
from tests.support import collect_rows


def assert_optimal(
    training_rows: list[dict],
    training_vectors: np.ndarray,
    test_rows: list[dict],
    test_vectors: np.ndarray,
):
    """Assert that alphas are feasible and optimal, and that scores equal the sigmoid kernel sums minus a shared offset."""
    alpha = column_array(training_rows, "alpha")
    score = column_array(training_rows, "ranking_score")
    tolerance = 0.001 * len(training_rows)
    assert alpha.min() >= 0 and alpha.max() <= 1
    assert alpha.sum() == pytest.approx(0.1 * len(training_rows))
    assert (score[alpha < 0.99] >= -tolerance).all() and (
        score[alpha > 0.01] <= tolerance
    ).all()
    all_vectors = np.vstack([training_vectors, test_vectors])
    sums = (
        kernel("sigmoid", all_vectors, training_vectors[alpha > 0]) @ alpha[alpha > 0]
    )
    assert (
        np.ptp(sums - column_array(training_rows + test_rows, "ranking_score")) < 1e-6
    )


def assert_ranked(test_rows: list[dict], *tiebreakers: str):
    sorted_rows = sorted(
        test_rows,
        key=lambda row: (-row["ranking_score"], *(row[name] for name in tiebreakers)),
    )
    assert [row["rank_no"] for row in sorted_rows] == list(range(len(test_rows)))
    assert all(
        row["band"] == brute_force.band(row["ranking_score"]) and row["alpha"] is None
        for row in test_rows
    )


def answer_with_vectors(spark, data_dir: str, output, **options) -> list:
    """Score one request and return its training rows, saved training vectors, test rows and saved test vectors."""
    rows_by_split = group_rows(
        collect_rows(
            one_request.answer_one_request(spark, data_dir, str(output), **options)
        ),
        "is_training",
    )
    path_prefix = f"{output}/{rows_by_split[True][0]['request_id']}"
    feature_count = spark.read.parquet(f"{path_prefix}-vocabulary").count() + 7
    result = []
    for split, rows in (
        ("training", rows_by_split[True]),
        ("test", rows_by_split[False]),
    ):
        saved_rows = collect_rows(
            spark.read.parquet(f"{path_prefix}-{split}").orderBy("source_id")
        )
        vectors = np.array(
            [
                np.bincount(np.array(row["slots"], int), row["weights"], feature_count)
                for row in saved_rows
            ]
        )
        result += [sorted(rows, key=lambda row: row["entry_no"]), vectors]
    return result


def test_scores_explicit_request_with_polynomial_kernel(spark, odd_dir, tmp_path):
    options = {"request": Request(7, 2, 77), "kernel": POLY, "nu": 0.2}
    training_rows, vectors, *_ = answer_with_vectors(
        spark, odd_dir, tmp_path, **options
    )
    alpha = column_array(training_rows, "alpha")
    score = column_array(training_rows, "ranking_score")
    sums = kernel("poly", vectors, vectors) @ alpha
    rho = np.median(sums - score)
    assert training_rows[0]["request_id"] == 77 and alpha.sum() == pytest.approx(
        0.2 * len(training_rows)
    )
    assert score + rho == pytest.approx(sums)
    assert (
        score[alpha < 1].min() >= -1e-3 * rho and score[alpha > 0].max() <= 1e-3 * rho
    )
