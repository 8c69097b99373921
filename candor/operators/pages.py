"""Parse pages from the fetch logs.

Pages are parsed on the map side, before duplicates and older fetches are dropped, so that
only the extracted fields are shuffled, never the raw HTML.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candor.functions import markup
from candor.functions.binding import evaluate_once
from candor.operators.ordering import latest_per_key

FETCH_ORDER = ["fetched_at", "fetch_id"]
LIST_PAGE_KEY = ["business_id", "page_offset"]


def landed(fetches: DataFrame) -> DataFrame:
    """Return the successful fetches (those with non-null ``html``)."""
    return fetches.filter(F.isnotnull("html"))


def cleaned(fetches: DataFrame) -> DataFrame:
    """Return the successful fetches with ``html`` replaced by a cleaned ``page`` column."""
    return (
        landed(fetches)
        .withColumn("page", evaluate_once(markup.cleaned(F.col("html"))))
        .drop("html")
    )


def distinct(fetches: DataFrame) -> DataFrame:
    """Deduplicate fetches by ``fetch_id``, since a fetch can be delivered more than once."""
    return fetches.dropDuplicates(["fetch_id"])


def current(parsed_pages: DataFrame, *page_key: str) -> DataFrame:
    """Return the latest parsed fetch for each page."""
    return latest_per_key(parsed_pages, page_key, FETCH_ORDER)


def parse_lists(list_pages: DataFrame) -> DataFrame:
    """Parse each successful list page fetch into an array of review ``blocks``."""
    return (
        cleaned(list_pages)
        .withColumn(
            "blocks", evaluate_once(markup.extract_review_blocks(F.col("page")))
        )
        .drop("page")
    )


def block_rows(parsed_lists: DataFrame) -> DataFrame:
    """Explode pages into one row per review block, with page columns, ``block_no``, review fields and ``is_cut``."""
    block = F.col("_block")
    return (
        parsed_lists.select("*", F.posexplode("blocks").alias("block_no", "_block"))
        .withColumns(
            {
                "_parts": markup.extract_block_parts(block),
                "_date": markup.extract_block_date(block),
            }
        )
        .withColumns(markup.parse_block_fields(block, F.col("_parts"), F.col("_date")))
        .drop("blocks", "_block", "_parts", "_date")
    )


def distinct_fetch_blocks(list_pages: DataFrame) -> DataFrame:
    """Return the review blocks of every distinct fetch."""
    return block_rows(distinct(parse_lists(list_pages)))


def current_lists(list_pages: DataFrame) -> DataFrame:
    return current(parse_lists(list_pages), *LIST_PAGE_KEY)


def current_blocks(list_pages: DataFrame) -> DataFrame:
    """Return the review blocks from each list page's latest fetch, including pages outside the pagination range."""
    return block_rows(current_lists(list_pages))


def get_last_page_offsets(list_pages: DataFrame) -> DataFrame:
    """Return ``(business_id, last_offset)`` for each hotel whose first page was fetched successfully."""
    first_pages = landed(list_pages).filter(F.col("page_offset") == 0)
    last_offsets = first_pages.select(
        "business_id",
        *FETCH_ORDER,
        markup.last_offset(F.col("html")).alias("last_offset"),
    )
    return current(last_offsets, "business_id").drop(*FETCH_ORDER)


def parse_details(detail_pages: DataFrame) -> DataFrame:
    """Parse each successful detail page fetch into ``detail_text`` ('' if not found) and ``match_count``."""
    texts = cleaned(detail_pages).withColumn(
        "texts",
        evaluate_once(markup.extract_detail_texts(F.col("page"), F.col("review_id"))),
    )
    return texts.select(
        "review_id",
        *FETCH_ORDER,
        F.coalesce(markup.last_element(F.col("texts")), F.lit("")).alias("detail_text"),
        F.size("texts").alias("match_count"),
    )


def current_details(detail_pages: DataFrame) -> DataFrame:
    return current(parse_details(detail_pages), "review_id")


def parse_profiles(
    profile_pages: DataFrame, as_of_year: int = markup.MEMBERSHIP_YEAR
) -> DataFrame:
    """Parse each successful profile page fetch into the eight profile columns."""
    return (
        cleaned(profile_pages)
        .withColumns(markup.parse_profile_fields(F.col("page"), as_of_year))
        .drop("page")
    )


def current_profiles(
    profile_pages: DataFrame, as_of_year: int = markup.MEMBERSHIP_YEAR
) -> DataFrame:
    return current(parse_profiles(profile_pages, as_of_year), "uid")
