"""Jobs that extract reviews, full texts and profiles from fetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candor.functions import markup
from candor.operators import harvest, pages
from candor.operators.joins import skew_join, forward_asof_join
from candor.schemas import BLOCK_COLUMNS, PROFILE_COLUMNS
from candor.sources.tables import Tables
from candor.storage import folders
from candor.storage.scratch import materialize, output_folder, write_table


def harvest_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the fifteen-column review table from each open request's list, detail and profile pages.

    Writes ``reviews``, and ``invalid_requests`` for requests with no location or no business.

    Returns one row per request and review within the pagination range of the hotel's first page. A review
    that is listed on two pages, or whose hotel was requested twice, appears twice. Fields from a missing
    detail or profile page default to '' or 0, so no column is null.
    """
    tables = Tables(spark, data_dir)
    output = output_folder(spark, output)
    folders.require_paths_absent(
        spark, f"{output}/reviews", f"{output}/invalid_requests"
    )
    harvest.invalid_requests(tables["trust_requests"]).write.parquet(
        f"{output}/invalid_requests"
    )
    return write_table(harvest.build_request_reviews(tables), f"{output}/reviews")


def extract_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every review, with author, rating, date and text, from every fetched list page.

    All distinct fetches are included, not just the latest, which preserves the history of each page.
    Truncated text is flagged ``is_cut`` and left empty, since partial text would distort the features.
    """
    blocks = pages.distinct_fetch_blocks(Tables(spark, data_dir)["list_pages"])
    return blocks.select("fetch_id", "block_no", *BLOCK_COLUMNS, "is_cut")


def extract_reviews_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each review card on the latest list pages independently, leaving missing fields null.

    In the default extraction, a review with no author, rating or text takes that field from the next
    review, which is then dropped. Here no card can affect another, and ``is_complete`` flags the cards
    that have all three fields.
    """
    parsed = pages.cleaned(Tables(spark, data_dir)["list_pages"]).withColumn(
        "cards", markup.cards(F.col("page"))
    )
    return (
        pages.current(parsed, *pages.LIST_PAGE_KEY)
        .select(*pages.LIST_PAGE_KEY, F.posexplode("cards").alias("card_no", "card"))
        .withColumns(markup.parse_card_fields(F.col("card")))
        .withColumn(
            "is_complete",
            F.isnotnull("uid") & F.isnotnull("rating") & F.isnotnull("review"),
        )
        .drop("card")
    )


def page_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count extracted and dropped reviews per fetched list page, to detect markup changes and bot challenges.

    ``cards`` counts the reviews that start on the page, ``blocks`` the extracted reviews and ``lost``
    the difference. ``cut`` counts the blocks with truncated text and ``undated`` those with no
    parseable date.
    """
    parsed = pages.cleaned(Tables(spark, data_dir)["list_pages"]).withColumns(
        {
            "cards": markup.count_cards(F.col("page")),
            "found": markup.extract_review_blocks(F.col("page")),
        }
    )
    counts = parsed.select(
        "fetch_id",
        *pages.LIST_PAGE_KEY,
        "cards",
        F.size("found").alias("blocks"),
        (F.col("cards") - F.size("found")).alias("lost"),
        F.size(F.filter("found", markup.is_cut)).alias("cut"),
        F.size(
            F.filter("found", lambda block: markup.extract_block_date(block).isNull())
        ).alias("undated"),
    )
    return pages.distinct(counts)


def extract_detail_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each review's full text from its latest detail page and count its distinct versions across fetches.

    A page may contain its review several times, as a preview and in full; the last match is used, and
    ``match_count`` is the number of matches. A ``text_versions`` value above 1 means that the review
    was edited.
    """
    fetches = pages.parse_details(Tables(spark, data_dir)["detail_pages"])
    versions = fetches.groupBy("review_id", "detail_text").agg(
        F.max(F.struct(*pages.FETCH_ORDER, "match_count")).alias("fetch")
    )
    reviews = versions.groupBy("review_id").agg(
        F.max(F.struct("fetch", "detail_text")).alias("latest"),
        F.count_if(F.col("detail_text") != "").alias("text_versions"),
    )
    return reviews.select(
        "review_id",
        "latest.fetch.fetch_id",
        F.col("latest.detail_text").alias("review"),
        "latest.fetch.match_count",
        "text_versions",
    )


def backfill_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill truncated texts on the latest list pages from detail pages, and record the source of each text.

    ``origin`` is ``list`` if the text was not truncated and ``detail`` if it was backfilled. It is
    ``no_page`` if the detail page is missing and ``no_text`` if that page does not contain the review;
    in both cases the text is empty.
    """
    tables = Tables(spark, data_dir)
    blocks = pages.current_blocks(tables["list_pages"])
    backfilled = harvest.with_full_text(
        blocks, pages.current_details(tables["detail_pages"])
    )
    return backfilled.select(*pages.LIST_PAGE_KEY, "block_no", "id", "review", "origin")


def extract_profiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of_year: int = markup.MEMBERSHIP_YEAR,
) -> DataFrame:
    """Build the ``profiles`` table: name, years of membership, level and rating histogram of each author.

    Uses each author's latest profile page. Missing values default to '' or 0. Years of
    membership are counted up to ``as_of_year``.
    """
    profiles = pages.current_profiles(
        Tables(spark, data_dir)["profile_pages"], as_of_year
    )
    return write_table(
        profiles.select("uid", "fetch_id", *PROFILE_COLUMNS),
        f"{output_folder(spark, output)}/profiles",
    )


def find_misread_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the numeric profile fields whose ``extracted`` value differs from the value ``shown`` on the page.

    The profile patterns skip counts formatted like ``(1,234)`` and can match a label inside a
    member's name. This mostly affects the most active authors, and the counts feed the model unscaled.
    """
    page = F.col("page")
    parsed = pages.cleaned(Tables(spark, data_dir)["profile_pages"]).withColumns(
        {
            **markup.parse_profile_fields(page),
            "on_page": markup.parse_displayed_profile_numbers(page),
        }
    )
    comparison_structs = (
        F.struct(
            F.lit(name).alias("value_name"),
            F.col(name).alias("extracted"),
            F.col("on_page")[name].alias("shown"),
        )
        for name in ["user_level", *markup.HISTOGRAM_LABELS]
    )
    comparisons = pages.current(parsed, "uid").select(
        "uid", "fetch_id", F.inline(F.array(*comparison_structs))
    )
    return comparisons.filter(F.col("extracted") != F.coalesce("shown", F.lit(0.0)))


def enrich_reviews_at_crawl_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each crawled review to its author's profile as of crawl time.

    A profile is fetched after the list page that links to it, so a forward as-of join selects the first
    profile fetch at or after the list page fetch. If there is none, the latest earlier fetch is used.
    """
    tables = Tables(spark, data_dir)
    block_columns = ["fetch_id", "block_no", "id", "uid"]
    blocks = pages.distinct_fetch_blocks(tables["list_pages"]).select(
        *block_columns, "fetched_at", F.upper("uid").alias("author")
    )
    profile_fetches = materialize(
        pages.distinct(pages.parse_profiles(tables["profile_pages"])).select(
            F.col("uid").alias("author"),
            *pages.FETCH_ORDER,
            F.struct(
                F.col("fetch_id").alias("profile_fetch_id"), *PROFILE_COLUMNS
            ).alias("profile"),
        )
    )
    latest_profiles = pages.current(profile_fetches, "author").select(
        "author", F.col("profile").alias("last_profile")
    )
    return (
        skew_join(
            forward_asof_join(
                blocks, profile_fetches, "author", "fetched_at", "profile"
            ),
            latest_profiles,
            ["author"],
        )
        .withColumn("profile", F.coalesce("profile", "last_profile"))
        .select(*block_columns, "profile.*")
        .fillna(harvest.EMPTY_PROFILE)
    )
