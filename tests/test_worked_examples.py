"""Tests with hand-computed results on small synthetic tables, so jobs are not checked only against their own SQL."""

from __future__ import annotations

import pytest

from candor import catalog
from tests.pages import card, detail_page, list_page, profile_page
from tests.support import at, write_tables


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name: str, columns: str, **tables: list[dict]) -> list[tuple]:
        result_df = catalog.jobs()[job_name](spark, write_tables(tmp_path, **tables))
        return sorted(map(tuple, result_df.select(*columns.split()).collect()))

    return run_job


def rows(
    id_col: str, timestamp_col: str | None, columns: str, *values: tuple
) -> list[dict]:
    """Build rows with sequential IDs and hourly timestamps, in input order."""
    return [
        {id_col: i, timestamp_col: at(i), **dict(zip(columns.split(), row))}
        for i, row in enumerate(values)
    ]


def test_band_changes_compares_latest_scores_of_consecutive_requests(run):
    scores = [(1, 7, -1.0), (1, 7, 0.5), (2, 7, None), (3, 7, -0.25), (4, 7, -0.75)]
    scores += [(1, 8, 1.0), (3, 8, -0.75), (1, 9, 0.0)]
    score_log = rows("score_id", "scored_at", "request_id id ranking_score", *scores)
    assert run(
        "band_changes", "from_band to_band moves mean_shift", score_log=score_log
    ) == [
        ("highly trustable", "highly unreliable", 2, 1.25),
        ("highly unreliable", "highly unreliable", 1, 0.5),
    ]


def test_fake_positive_reviews_do_not_improve_business_rank(run):
    reviews = [
        (7, 1, 10, 5.0),
        (7, 1, 11, 3.0),
        (7, 2, 12, 1.0),
        (7, 2, 12, 3.5),
        (7, 3, 13, 5.0),
        (7, 3, 14, 5.0),
    ]
    assert run(
        "business_trust_ranking",
        "rank_no business_id reviews fake_reviews mean_rating genuine_rating",
        review_archive=rows(
            "row_id", "loaded_at", "location_id business_id id rating", *reviews
        ),
        score_log=rows(
            "score_id",
            "scored_at",
            "id ranking_score",
            (10, -1.0),
            (11, 0.0),
            (12, 1.0),
            (13, -0.01),
        ),
    ) == [(0, 2, 1, 0, 3.5, 3.5), (1, 1, 2, 1, 4.0, 3.0), (2, 3, 1, 1, 5.0, None)]


def test_crawl_coverage_counts_fetched_and_missing_data(run):
    first_page = list_page(
        card(1, text="Cut..."), card(2, "GONE", text="Cut..."), links=(10, 20)
    )
    list_pages = [
        (1, 0, first_page),
        (1, 10, list_page(card(1))),
        (1, 20, None),
        (1, 30, list_page(card(3))),
    ]
    assert run(
        "crawl_coverage",
        "request_id pages_announced pages_landed reviews distinct_reviews cut without_text without_profile",
        trust_requests=rows(
            "request_id",
            "requested_at",
            "location_id business_id",
            (7, 1),
            (7, 2),
            (None, 1),
        ),
        list_pages=rows(
            "fetch_id", "fetched_at", "business_id page_offset html", *list_pages
        ),
        detail_pages=rows(
            "fetch_id", "fetched_at", "review_id html", (1, detail_page((1, "Whole")))
        ),
        profile_pages=rows(
            "fetch_id", "fetched_at", "uid html", ("AB12", profile_page())
        ),
    ) == [(0, 3, 2, 3, 2, 2, 1, 1), (1, 1, 0, 0, 0, 0, 0, 0)]


def test_feature_drift_counts_test_values_outside_training_range(run):
    lines = [
        (1, True, "1\t0\t2"),
        (1, True, "2\t4\t2"),
        (1, False, "3\t4\t1"),
        (1, False, "4\t5\t4"),
    ]
    assert run(
        "feature_drift",
        "request_id slot training_mean training_min training_max test_mean test_outside",
        feature_lines=rows(
            "line_id",
            None,
            "request_id is_training line_text",
            *lines,
            (2, True, "5\t1"),
        ),
    ) == [(1, 0, 2.0, 0.0, 4.0, 4.5, 1), (1, 1, 2.0, 2.0, 2.0, 2.5, 2)]


def test_review_is_refreshed_only_by_newer_public_profile(run):
    profiles = [
        ("AB12", profile_page("early")),
        ("CD34", "<p>Private</p>"),
        ("AB12", profile_page(since=2010)),
    ]
    reviews = [
        ("cd34", "old", 1.0),
        ("ab12", "old", 1.0),
        ("ab12", "as recent", 2.0),
        (None, "nobody", None),
    ]
    assert run(
        "refresh_archive_profiles",
        "row_id refreshed user_id member_year",
        review_archive=rows("row_id", "loaded_at", "uid user_id member_year", *reviews),
        profile_pages=rows("fetch_id", "fetched_at", "uid html", *profiles),
    ) == [
        (0, False, "old", 1.0),
        (1, True, "walker-7", 6.0),
        (2, False, "as recent", 2.0),
        (3, False, "nobody", None),
    ]
