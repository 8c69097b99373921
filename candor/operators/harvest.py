"""Build complete reviews by selecting each request's pages and joining full texts and author profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candor.functions import markup
from candor.operators import pages
from candor.operators.joins import semi_join, skew_join, prefilter_by_keys
from candor.schemas import PROFILE_COLUMNS, PROFILE_TYPES, REVIEW_COLUMNS
from candor.session import run_concurrently, cpu_bound_partition_count
from candor.sources.tables import Tables
from candor.storage.scratch import materialize

# Default values for reviews whose author's profile page is missing or empty.
EMPTY_PROFILE = {
    name: "" if dtype == "string" else 0.0 for name, dtype in PROFILE_TYPES.items()
}

PAGES_PER_CHUNK = 10_000


def _is_valid_request() -> Column:
    return F.isnotnull("location_id") & F.isnotnull("business_id")


def get_valid_requests(trust_requests: DataFrame) -> DataFrame:
    """Return the distinct requests with a non-null ``location_id`` and ``business_id``."""
    return (
        trust_requests.filter(_is_valid_request())
        .select("request_id", "location_id", "business_id")
        .distinct()
    )


def invalid_requests(trust_requests: DataFrame) -> DataFrame:
    """Return the distinct invalid requests, each with a rejection ``reason``."""
    reason = F.when(F.isnull("business_id"), "no_business").otherwise("no_location")
    return (
        trust_requests.filter(~_is_valid_request())
        .distinct()
        .withColumn("reason", reason)
    )


def with_last_offset(hotels: DataFrame, last_offsets: DataFrame) -> DataFrame:
    """Add each hotel's ``last_offset``, defaulting to 0 (first page only) until its first page is fetched."""
    return skew_join(hotels, last_offsets, ["business_id"]).fillna({"last_offset": 0})


def explode_page_offsets(hotels: DataFrame) -> DataFrame:
    """Explode each row into one row per ``page_offset`` from 0 to its ``last_offset``.

    Pagination can list millions of pages, so the range is chunked and repartitioned before the final explode.
    """
    last_offset = F.col("last_offset").cast("bigint")
    step = markup.PAGE_STEP
    chunks = hotels.withColumn(
        "_start",
        F.explode(F.sequence(F.lit(0), last_offset, F.lit(step * PAGES_PER_CHUNK))),
    )
    offsets = F.sequence(
        "_start",
        F.least(F.col("_start") + step * (PAGES_PER_CHUNK - 1), last_offset),
        F.lit(step),
    )
    return (
        chunks.repartition(cpu_bound_partition_count(hotels.sparkSession))
        .withColumn("page_offset", F.explode(offsets.cast("array<int>")))
        .drop("_start", "last_offset")
    )


def join_listed_pages(hotel_pages: DataFrame, last_offsets: DataFrame) -> DataFrame:
    """Join each page to every row of ``last_offsets`` whose pagination range includes it.

    The outer join prevents Spark from broadcasting the pages, which are far larger than
    their compressed file sizes suggest.
    """
    is_listed = markup.is_listed_offset(
        F.col("page_offset"), F.coalesce("last_offset", F.lit(-1))
    )
    return (
        skew_join(hotel_pages, last_offsets, ["business_id"])
        .filter(is_listed)
        .drop("last_offset")
    )


def join_to_hotels(df: DataFrame, hotels: DataFrame) -> DataFrame:
    """Join ``df`` to ``hotels`` (for example, requests) on a salted ``business_id``.

    Adaptive query execution cannot detect join fan-out, so a hotel's R requests are salted into about sqrt(R)
    buckets. Each row of ``df`` is replicated per bucket and repartitioned across all tasks before the fan-out.
    """
    bucket_counts = hotels.groupBy("business_id").agg(
        F.floor(F.sqrt(F.count("*"))).alias("_groups")
    )
    salt = F.pmod(F.xxhash64(*hotels.columns), "_groups").alias("_group")
    salted_hotels = skew_join(hotels, bucket_counts, ["business_id"]).select(
        *hotels.columns, salt
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_groups") - 1)).alias("_group")
    replicated_df = skew_join(df, bucket_counts, ["business_id"], "inner").select(
        *df.columns, all_salts
    )
    return skew_join(
        replicated_df.repartition(cpu_bound_partition_count(df.sparkSession)),
        salted_hotels,
        ["business_id", "_group"],
        "inner",
    )


def extract_listed_blocks(list_pages: DataFrame, hotels: DataFrame) -> DataFrame:
    """Extract review blocks from the latest list pages in the pagination range of each hotel's first page.

    Duplicate businesses in ``hotels`` count once, and other businesses are filtered out before parsing.
    The small tables are joined first, so the pages go through only one join.
    """
    hotels = hotels.select("business_id")
    list_pages = prefilter_by_keys(list_pages, hotels)
    latest_pages = pages.current_lists(list_pages).select(
        *pages.LIST_PAGE_KEY, "blocks"
    )
    return pages.block_rows(
        join_listed_pages(
            latest_pages, semi_join(pages.get_last_page_offsets(list_pages), hotels)
        )
    )


def required_detail_keys(blocks: DataFrame) -> DataFrame:
    return blocks.filter("is_cut").select(F.col("id").alias("review_id"))


def required_profile_keys(blocks: DataFrame) -> DataFrame:
    return blocks.select(F.upper("uid").alias("uid"))


def with_full_text(blocks: DataFrame, latest_details: DataFrame) -> DataFrame:
    """Fill the ``review`` of truncated blocks from their detail pages, and add the text's ``origin``."""
    texts = latest_details.select(F.col("review_id").alias("id"), "detail_text")
    is_truncated = F.col("is_cut")
    detail_text = F.col("detail_text")
    origin = (
        F.when(~is_truncated, "list")
        .when(detail_text.isNull(), "no_page")
        .when(detail_text == "", "no_text")
        .otherwise("detail")
    )
    review = F.when(is_truncated & detail_text.isNotNull(), detail_text).otherwise(
        F.col("review")
    )
    return (
        skew_join(blocks, texts, ["id"])
        .withColumns({"review": review, "origin": origin})
        .drop("detail_text")
    )


def with_profiles(blocks: DataFrame, latest_profiles: DataFrame) -> DataFrame:
    """Add the author's profile columns and a ``has_profile`` flag to each block."""
    profiles = latest_profiles.select(F.col("uid").alias("_author"), *PROFILE_COLUMNS)
    joined_df = skew_join(
        blocks.withColumn("_author", F.upper("uid")), profiles, ["_author"]
    )
    return (
        joined_df.withColumn("has_profile", F.isnotnull("user_id"))
        .fillna(EMPTY_PROFILE)
        .drop("_author")
    )


def enrich_blocks(blocks: DataFrame, tables: Tables) -> DataFrame:
    """Enrich blocks with full texts and the latest profile values. Neither lookup adds or drops rows.

    The fetch logs are prefiltered to the pages these blocks reference before any page is parsed.
    """
    blocks = materialize(blocks)
    details, profiles = run_concurrently(
        tables.spark,
        lambda: pages.current_details(
            prefilter_by_keys(tables["detail_pages"], required_detail_keys(blocks))
        ),
        lambda: pages.current_profiles(
            prefilter_by_keys(tables["profile_pages"], required_profile_keys(blocks))
        ),
    )
    return with_profiles(with_full_text(blocks, details), profiles)


def build_request_texts(requests: DataFrame, tables: Tables) -> DataFrame:
    """Return the position, ``id`` and full ``review`` text of each request's reviews, without reading profiles."""
    blocks = materialize(extract_listed_blocks(tables["list_pages"], requests))
    details = pages.current_details(
        prefilter_by_keys(tables["detail_pages"], required_detail_keys(blocks))
    )
    texts = join_to_hotels(
        with_full_text(blocks, details), requests.select("request_id", "business_id")
    )
    return texts.select("request_id", "page_offset", "block_no", "id", "review")


def build_request_reviews(tables: Tables) -> DataFrame:
    """Return the fifteen review columns for every review of every valid request, keeping duplicates.

    Each hotel's reviews are enriched once, before being joined to its requests.
    """
    requests = get_valid_requests(tables["trust_requests"]).select(
        "request_id", "business_id"
    )
    reviews = enrich_blocks(
        extract_listed_blocks(tables["list_pages"], requests), tables
    )
    return join_to_hotels(reviews, requests).select(
        "request_id", *pages.LIST_PAGE_KEY, "block_no", *REVIEW_COLUMNS
    )
