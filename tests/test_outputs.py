"""Tests for job outputs, recovery after interruption and idempotent reruns."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from candor.operators.term_statistics import TermStatistics
from candor.plans import archive, extraction, feature_job, files, request_features
from candor.schemas import REVIEW_COLUMNS
from candor.sources.tables import Request, Tables
from tests import odd_data
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    file_mtimes,
    query,
    collect_rows,
    write_tables,
)

HOTEL_REQUEST = Request(location_id=7, business_id=1, request_id=1)


def stop(*_, **__):
    raise InterruptedError


def test_single_request_features_match_batch_features(spark, odd_dir, tmp_path):
    batch_df = request_features.build_request_features(spark, odd_dir, str(tmp_path))
    single_request_df = request_features.build_request_features(
        spark, odd_dir, request=HOTEL_REQUEST
    )
    assert_same_rows(
        collect_rows(single_request_df), collect_rows(batch_df.filter("request_id = 1"))
    )

    training_df = feature_job.build_review_features(
        spark, odd_dir, request=HOTEL_REQUEST
    ).filter("is_training")
    expected = training_df.select(
        F.col("source_id").alias("line_id"), "id", "feature", "weight"
    )
    assert_same_rows(
        collect_rows(request_features.training_features(spark, str(tmp_path), 1)),
        collect_rows(expected),
    )
    with pytest.raises(ValueError, match="request 404"):
        request_features.training_features(spark, str(tmp_path), 404)


def test_dense_features_are_never_overwritten(spark, odd_dir, tmp_path):
    files.export_dense_features(spark, odd_dir, str(tmp_path))
    mtimes_before = file_mtimes(tmp_path)
    with pytest.raises(FileExistsError):
        files.export_dense_features(spark, odd_dir, str(tmp_path))
    assert file_mtimes(tmp_path) == mtimes_before


def test_requests_without_location_or_business_are_quarantined(
    spark, odd_dir, tmp_path
):
    extraction.harvest_reviews(spark, odd_dir, str(tmp_path))
    invalid_df = spark.read.parquet(str(tmp_path / "invalid_requests")).select(
        "request_id", "reason"
    )
    assert dict(invalid_df.collect()) == {4: "no_location", 5: "no_business"}


def test_every_invalid_line_is_quarantined_with_its_reason(spark, odd_dir, tmp_path):
    files.load_training_files(spark, odd_dir, str(tmp_path / "training"))
    parsed_lines = query(
        odd_dir, "SELECT file_name, verdict AS reason FROM parsed_training_lines"
    )
    quarantined = spark.read.parquet(str(tmp_path / "training/quarantine")).select(
        "file_name", "reason"
    )
    assert_same_rows(
        collect_rows(quarantined),
        [row for row in parsed_lines if row["reason"] not in ("good", "header")],
    )

    loaded_df = files.load_feature_files(spark, odd_dir, str(tmp_path / "features"))
    quarantined = collect_rows(
        spark.read.parquet(str(tmp_path / "features/quarantine"))
    )
    assert loaded_df.count() + len(quarantined) == len(
        query(odd_dir, "SELECT line_id FROM feature_lines")
    )
    assert {row["reason"] for row in quarantined} == {
        "blank",
        "malformed",
        "wrong_width",
    }


def test_archive_merge_is_idempotent(spark, odd_dir, tmp_path):
    first, second = (
        archive.merge_reviews_into_archive(spark, odd_dir, str(tmp_path))
        for _ in range(2)
    )
    assert_same_rows(
        collect_rows(second.select(*REVIEW_COLUMNS)),
        collect_rows(first.select(*REVIEW_COLUMNS)),
    )
    assert {row.outcome for row in first.collect()} == {"inserted", "updated", "kept"}
    assert {row.outcome for row in second.collect()} == {"kept"}


def test_term_statistics_include_late_arriving_rows(spark, odd_dir, tmp_path):
    tables = odd_data.tables()
    output_dir = tmp_path / "output"
    initial_data_dir = write_tables(
        tmp_path / "earlier",
        **{**tables, "review_archive": tables["review_archive"][100:]},
    )
    archive.update_term_statistics(spark, initial_data_dir, str(output_dir))
    assert_matches_sql(
        archive.update_term_statistics(spark, odd_dir, str(output_dir)),
        "update_term_statistics",
        odd_dir,
    )

    mtimes_before = file_mtimes(output_dir)
    archive.update_term_statistics(spark, odd_dir, str(output_dir))
    assert file_mtimes(output_dir) == mtimes_before


def test_interrupted_load_is_applied_exactly_once_after_restart(
    spark, odd_dir, tmp_path, monkeypatch
):
    tables = Tables(spark, odd_dir)
    statistics = TermStatistics(spark, str(tmp_path))
    load_args = "all", tables["review_archive"], tables["stop_words"]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("candor.storage.folders.move", stop)
        statistics.apply(*load_args)
    assert statistics.applied_loads() == []
    assert statistics.apply(*load_args) and not statistics.apply(*load_args)
    assert_matches_sql(statistics.current(), "update_term_statistics", odd_dir)
