"""Tests for HTML parsing edge cases and malformed markup. All pages are synthetic."""

from __future__ import annotations

import random
import re
import time

import pyarrow as pa
import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from candor.functions import markup
from candor.operators import pages
from tests.pages import (
    MARCH_3,
    PLAIN_DATE,
    RELATIVE_DATE,
    card,
    detail_page,
    list_page,
    profile_page,
)
from tests.support import collect_rows

# Reference review block regex: plain lazy quantifiers between parts, with "." stopping at the same characters as in Java.
BLOCK_PARTS = [
    markup.CARD_START,
    markup.CARD_AUTHOR,
    markup.CARD_RATING,
    markup.CARD_TEXT.replace("*", "+"),
]
REFERENCE_BLOCK_PATTERN = re.compile(
    ".+?".join(BLOCK_PARTS).replace(".", "[^\r\x85\N{LINE SEPARATOR}]"), re.ASCII
)


def page() -> Column:
    return markup.cleaned(F.col("html"))


def evaluate(spark, expression: Column, *htmls: str) -> list:
    return (
        spark.createDataFrame(pa.table({"html": htmls}))
        .select(expression)
        .toArrow()[0]
        .to_pylist()
    )


def parse_review_cards(spark, *cards: str) -> list[dict]:
    page_df = spark.createDataFrame(pa.table({"html": [list_page(*cards)]}))
    return collect_rows(pages.block_rows(pages.parse_lists(page_df)))


def test_cleaning_removes_line_feeds_and_quotes_without_adding_whitespace(spark):
    assert evaluate(spark, page(), 'Nice\nROOM "x"\r&amp; É') == ["niceroom x\r&amp; é"]


def test_blocks_match_reference_regex_on_fuzzed_markup(spark):
    rng = random.Random(5)
    card_tokens = [
        "<div id=review_",
        "12",
        " ",
        "profile_",
        "ab",
        " ",
        "ui_bubble_rating bubble_",
        "4",
        "0",
    ]
    card_tokens += ["<div class=entry><p class=partial_entry>", "text", "</p>"]

    def make_fuzzed_html() -> str:
        replacements = [*card_tokens, "", "", "", "\r", "\u2028", "é"]
        return "".join(
            rng.choice(replacements) if rng.random() < 0.2 else token
            for token in card_tokens * rng.randint(1, 4)
        )

    htmls = [make_fuzzed_html() for _ in range(5000)]
    expected = [
        [match[0] for match in REFERENCE_BLOCK_PATTERN.finditer(html)] for html in htmls
    ]
    assert (
        evaluate(spark, markup.extract_review_blocks(F.col("html")), *htmls) == expected
    )

    matches = [
        match for html in htmls for match in REFERENCE_BLOCK_PATTERN.finditer(html)
    ]
    reviews = collect_rows(
        pages.block_rows(
            pages.parse_lists(spark.createDataFrame(pa.table({"html": htmls})))
        )
    )
    assert len(matches) > 1000
    assert [
        (row["id"], row["uid"], row["rating"], row["review"]) for row in reviews
    ] == [(int(match[1]), match[2], float(match[3]), match[4]) for match in matches]


def test_page_without_review_texts_avoids_catastrophic_backtracking(spark):
    html = list_page(*(card(i, text=None) for i in range(400)))
    start = time.monotonic()
    assert evaluate(spark, markup.extract_review_blocks(page()), html) == [[]]
    assert time.monotonic() - start < 30


def test_incomplete_card_merges_with_next_card_unless_parsed_strictly(spark):
    cards = (
        card(1, rating=None, text="First"),
        card(2, uid="CD34", rating=2, text="Second"),
        card(3),
    )
    reviews = parse_review_cards(spark, *cards)
    assert [
        (row["id"], row["uid"], row["rating"], row["review"]) for row in reviews
    ] == [
        (1, "ab12", 2.0, "second"),
        (3, "ab12", 4.0, "a quiet room."),
    ]
    ratings = F.transform(
        markup.cards(page()),
        lambda card_html: markup.parse_card_fields(card_html)["rating"],
    )
    assert evaluate(spark, ratings, list_page(*cards)) == [[None, 2.0, 4.0]]


def test_uses_last_relative_date_and_falls_back_to_plain_date(spark):
    june = RELATIVE_DATE.format("June 30, 2014")
    may = PLAIN_DATE.format("May 5, 2015")
    reviews = parse_review_cards(
        spark, *(card(1, date=date) for date in (MARCH_3 + june, june + may, may, ""))
    )
    dates = [
        (row["review_month"], row["review_day"], row["review_year"]) for row in reviews
    ]
    assert dates == [
        ("june", 30, 2014),
        ("june", 30, 2014),
        ("may", 5, 2015),
        ("", 0, 0),
    ]


def test_only_trailing_ellipsis_marks_text_as_truncated(spark):
    reviews = parse_review_cards(
        spark,
        card(1, text="Nice..."),
        card(2, text="Nice... really"),
        card(2**40, text="Nice... "),
    )
    assert [(row["id"], row["review"], row["is_cut"]) for row in reviews] == [
        (1, "", True),
        (2, "nice... really", False),
        (2**40, "nice... ", False),
    ]


@pytest.mark.parametrize(
    ("links", "last"), [((), 0), ((10, 90, 20), 20), ((5,), 0), ((35, 2**31), 30)]
)
def test_last_offset_uses_last_in_range_pagination_link(spark, links, last):
    assert evaluate(
        spark, markup.last_offset(F.col("html")), list_page(links=links)
    ) == [last]


def test_detail_texts_are_filtered_by_review_id(spark):
    html = detail_page((12, "Teaser..."), (123, "Another"), (12, "The whole story"))
    texts = markup.extract_detail_texts(page(), F.lit(12))
    assert evaluate(spark, texts, html) == [["teaser...", "the whole story"]]


def test_profile_values_come_from_first_matches_or_defaults(spark):
    fields = markup.parse_profile_fields(page(), as_of_year=2020)
    htmls = profile_page(), profile_page(counts=("1,234", 7, 0, 0, 0)), "<p>Private</p>"
    profiles = evaluate(
        spark, F.struct(*(value.alias(name) for name, value in fields.items())), *htmls
    )
    assert [list(profile.values()) for profile in profiles] == [
        ["walker-7", 8, 3, 5, 4, 3, 2, 1],
        ["walker-7", 8, 3, 7, 7, 0, 0, 0],
        ["", 0, 0, 0, 0, 0, 0, 0],
    ]


def test_displayed_numbers_allow_separators_and_ignore_labels_in_usernames(spark):
    html = profile_page("poor_level9", level=2, counts=("1,234", 7, 5, 3))
    (displayed_numbers,) = evaluate(
        spark, markup.parse_displayed_profile_numbers(page()), html
    )
    assert list(displayed_numbers.values()) == [2, 1234, 7, 5, 3, None]
