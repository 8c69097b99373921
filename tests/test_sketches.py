"""Tests that the approximate jobs match exact results within their documented error bounds."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from candor.plans import features, reporting
from tests.brute_force import column_array, group_rows
from tests.support import query, collect_rows


def test_finds_all_frequent_terms_with_counts_within_error_bound(spark, data_dir):
    expected = query(
        data_dir,
        "SELECT is_training, term, sum(term_count)::BIGINT AS n "
        "FROM archive_tokens JOIN review_archive USING (row_id) GROUP BY ALL",
    )
    result = group_rows(
        collect_rows(features.approx_frequent_terms(spark, data_dir)), "is_training"
    )
    for is_training, rows in group_rows(expected, "is_training").items():
        counts = {row["term"]: row["n"] for row in rows}
        total = sum(counts.values())
        assert {
            term for term, count in counts.items() if count >= 0.001 * total
        } <= set(column_array(result[is_training], "term"))
        for row in result[is_training]:
            assert (
                row["total_tokens"] == total and counts[row["term"]] >= 0.0005 * total
            )
            assert abs(row["estimated_count"] - counts[row["term"]]) <= 0.0005 * total


def test_feature_width_estimates_are_within_tolerance(spark, data_dir):
    expected = query(
        data_dir,
        "SELECT location_id, count(DISTINCT row_id) AS row_count, count(DISTINCT term) AS distinct_terms, "
        "count(DISTINCT lower(uid)) AS distinct_reviewers FROM review_archive LEFT JOIN archive_tokens USING (row_id) "
        "WHERE location_id IS NOT NULL GROUP BY 1 ORDER BY 1",
    )
    result = collect_rows(
        features.approx_feature_width(spark, data_dir).orderBy("location_id")
    )
    for actual_row, expected_row in zip(result, expected, strict=True):
        assert (actual_row["location_id"], actual_row["row_count"]) == (
            expected_row["location_id"],
            expected_row["row_count"],
        )
        assert actual_row == pytest.approx(expected_row, rel=0.05, abs=3)


def test_quantiles_are_observed_scores_within_rank_error_bound(spark, data_dir):
    scores_by_request = group_rows(
        query(data_dir, "SELECT * FROM logged_scores WHERE ranking_score IS NOT NULL"),
        "request_id",
    )
    result = group_rows(
        collect_rows(reporting.approx_score_quantiles(spark, data_dir).orderBy("pct")),
        "request_id",
    )
    assert set(result) == set(scores_by_request)
    for request_id, rows in result.items():
        scores = np.sort(column_array(scores_by_request[request_id], "ranking_score"))
        assert list(column_array(rows, "pct")) == [1, 10, 25, 50, 75, 90, 99]
        assert (
            set(column_array(rows, "scored")) == {len(scores)}
            and (np.diff(column_array(rows, "quantile_score")) >= 0).all()
        )
        for row in rows:
            ranks = np.flatnonzero(scores == row["quantile_score"]) + 1
            assert (
                np.abs(ranks - len(scores) * row["pct"] / 100).min()
                <= 0.001 * len(scores) + 1
            )


def test_hashed_tfidf_computes_document_frequency_per_hash_bucket(spark, data_dir):
    result = collect_rows(features.hashed_tfidf(spark, data_dir))
    term_counts = [(row["row_id"], row["term"], row["term_count"]) for row in result]
    tokens = query(data_dir, "SELECT row_id, term, term_count FROM archive_tokens")
    assert sorted(term_counts) == sorted(tuple(row.values()) for row in tokens)

    term_slots = {(row["term"], row["slot"]) for row in result}
    assert len(term_slots) == len(dict(term_slots)) and all(
        0 <= slot < 262_144 for _, slot in term_slots
    )
    collisions = sum(
        math.comb(bucket_size, 2)
        for bucket_size in Counter(slot for _, slot in term_slots).values()
    )
    assert collisions <= 10 + len(term_slots) ** 2 / 262_144

    doc_count = len(query(data_dir, "SELECT row_id FROM review_archive"))
    doc_frequency = Counter(
        slot for _, slot in {(row["row_id"], row["slot"]) for row in result}
    )
    expected = [
        row["term_count"] * math.log((doc_count + 1) / (doc_frequency[row["slot"]] + 1))
        for row in result
    ]
    assert np.allclose(column_array(result, "weight"), expected)
