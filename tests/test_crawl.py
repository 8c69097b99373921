"""Tests for crawling a small synthetic site from a local directory and for handling fetch errors."""

from __future__ import annotations

import io
import urllib.error
import urllib.response
from email.message import Message

import pytest

from candor.plans import crawling, extraction
from candor.sources.site import HttpSite
from tests.pages import card, detail_page, list_page, profile_page
from tests.support import at, file_mtimes, collect_rows, write_tables

SITE = {
    "Hotel_Review-g7-d1": list_page(card(1, text="Cut..."), card(2), links=(10, 20)),
    "Hotel_Review-g7-d1-or10": list_page(card(3, uid="GONE"), card(1, text="Cut...")),
    "ShowUserReviews-g7-d1-r1": detail_page((1, "The whole café story")),
    "MemberOverlay?uid=AB12": profile_page(),
}


def test_crawl_fetches_each_page_once_and_writes_landing_tables(spark, tmp_path):
    site_dir = tmp_path / "site"
    output_dir = tmp_path / "landed"
    site_dir.mkdir()
    for path, html in SITE.items():
        (site_dir / path).write_text(html, "utf-8")
    request_rows = [(1, 7, 1), (2, 7, 1), (3, 7, 99), (4, None, 5)]
    requests = [
        dict(zip(("request_id", "location_id", "business_id"), row), requested_at=at(0))
        for row in request_rows
    ]
    data_dir = write_tables(tmp_path / "data", trust_requests=requests)

    fetches = collect_rows(
        crawling.crawl_hotel_pages(spark, data_dir, site_dir.as_uri(), str(output_dir))
    )
    dead_links = [
        "Hotel_Review-g7-d1-or20",
        "Hotel_Review-g7-d99",
        "MemberOverlay?uid=GONE",
    ]
    expected = [
        (f"/{path}", "fetched" if path in SITE else "failed")
        for path in [*SITE, *dead_links]
    ]
    assert sorted((row["url_path"], row["outcome"]) for row in fetches) == sorted(
        expected
    )

    reviews_df = (
        extraction.harvest_reviews(spark, str(output_dir))
        .filter("request_id = 2")
        .orderBy("page_offset", "block_no")
    )
    assert [
        (row["id"], row["review"], row["user_id"]) for row in collect_rows(reviews_df)
    ] == [
        (1, "the whole café story", "walker-7"),
        (2, "a quiet room.", "walker-7"),
        (3, "a quiet room.", ""),
        (1, "the whole café story", "walker-7"),
    ]

    mtimes_before = file_mtimes(output_dir)
    crawling.crawl_hotel_pages(spark, data_dir, site_dir.as_uri(), str(output_dir))
    assert file_mtimes(output_dir) == mtimes_before
    assert [
        row.request_id
        for row in spark.read.parquet(str(output_dir / "invalid_requests")).collect()
    ] == [4]

    (site_dir / "MemberOverlay?uid=GONE").write_text(profile_page(), "utf-8")
    retried_df = crawling.crawl_hotel_pages(
        spark, data_dir, site_dir.as_uri(), str(output_dir), retry_failed=True
    )
    assert (
        sorted(
            row.url_path[1:]
            for row in retried_df.filter("outcome = 'failed'").collect()
        )
        == dead_links[:2]
    )


class StubOpener:
    """URL opener stub that replays one outcome per request, either raising an error or returning a Latin-1 page."""

    def __init__(self, outcomes: list):
        self.outcomes = list(outcomes)

    def open(self, url: str, timeout: float):
        outcome, headers = self.outcomes.pop(0), Message()
        if isinstance(outcome, int):
            raise urllib.error.HTTPError(url, outcome, "", headers, None)
        if isinstance(outcome, Exception):
            raise outcome
        headers["Content-Type"] = "text/html; charset=latin-1"
        return urllib.response.addinfourl(
            io.BytesIO(outcome.encode("latin-1")), headers, url
        )


@pytest.mark.parametrize(
    ("outcomes", "page", "unused"),
    [
        (["café", "again"], "café", 1),
        ([TimeoutError(), 503, "café"], "café", 0),
        ([429, "café"], "café", 0),
        ([404, "café"], None, 1),
        ([500, 500, 500, "café"], None, 1),
    ],
)
def test_fetch_retries_only_transient_errors(outcomes, page, unused):
    opener = StubOpener(outcomes)
    assert (
        HttpSite("https://reviews.example", pause_seconds=0).fetch(opener, "/page")
        == page
    )
    assert len(opener.outcomes) == unused
