"""Crawl jobs: fetch pages, compact the fetch logs, and report pending pages and coverage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candor.functions import addresses, markup
from candor.operators import harvest, pages
from candor.operators.joins import skew_join
from candor.session import run_concurrently
from candor.sources.crawler import DETAIL, LIST, PAGES_PER_WAVE, PROFILE, Crawler
from candor.sources.site import SnapshotSite, HttpSite
from candor.sources.tables import Tables
from candor.storage.scratch import materialize, output_folder, write_table
from candor.storage.stages import StageStore

CRAWL_COLUMNS = ["url_path", "kind", "outcome", "html"]


def crawl(tables: Tables, crawler: Crawler) -> DataFrame:
    """Crawl each requested hotel's first list page, its remaining list pages, then detail and profile pages.

    Returns one row per required URL with its ``kind``, its raw ``html``, and the ``outcome``: ``kept`` (reused from
    the fetch logs), ``fetched``, or ``failed``. Failed pages trigger no further fetches.
    """
    trust_requests = tables["trust_requests"]
    stages = StageStore(
        tables.spark, crawler.folder, inputs=tables.origin("trust_requests")
    )
    run_concurrently(
        tables.spark,
        lambda: stages.table("trust_requests.parquet", lambda: trust_requests),
        lambda: stages.table(
            "invalid_requests", lambda: harvest.invalid_requests(trust_requests)
        ),
    )
    hotel_key = ["location_id", "business_id"]
    first_pages = crawler.obtain(
        LIST,
        harvest.get_valid_requests(trust_requests).withColumn("page_offset", F.lit(0)),
    )
    last_offsets = pages.landed(first_pages).select(
        *hotel_key, markup.last_offset(F.col("html")).alias("last_offset")
    )
    list_pages = first_pages.unionByName(
        crawler.obtain(
            LIST, harvest.explode_page_offsets(last_offsets).filter("page_offset > 0")
        )
    )

    blocks = materialize(
        pages.block_rows(pages.parse_lists(list_pages)).select(
            *hotel_key, "id", "uid", "is_cut"
        )
    )
    detail_pages = crawler.obtain(
        DETAIL, blocks.filter("is_cut").withColumnRenamed("id", "review_id")
    )
    profile_pages = crawler.obtain(PROFILE, harvest.required_profile_keys(blocks))
    return reduce(
        DataFrame.union,
        (df.select(*CRAWL_COLUMNS) for df in (list_pages, detail_pages, profile_pages)),
    )


def crawl_hotel_pages(
    spark: SparkSession,
    data_dir: str,
    base_url: str | None = None,
    output: str | None = None,
    connections: int = HttpSite.connections,
    proxy: str | None = None,
    pages_per_wave: int = PAGES_PER_WAVE,
    retry_failed: bool = False,
) -> DataFrame:
    """Fetch the missing pages of the requested hotels and record every attempt in fetch logs under ``output``.

    Pages are fetched from ``base_url`` or, if it is not set, from the snapshot table ``site_pages``. Pages already
    in the data folder's fetch logs are reused. Rerunning with the same ``output`` resumes after the last completed
    wave; ``retry_failed`` also retries failed pages. See ``crawl`` for the result.
    """
    tables = Tables(spark, data_dir)
    site = (
        HttpSite(base_url, connections, proxy=proxy)
        if base_url
        else SnapshotSite(tables["site_pages"])
    )
    return crawl(
        tables,
        Crawler(
            tables, site, output_folder(spark, output), pages_per_wave, retry_failed
        ),
    )


def _extract_lookup_keys(list_pages: DataFrame) -> DataFrame:
    """Return the detail page and author profile lookup keys for each review on the latest list pages."""
    return pages.current_blocks(list_pages).select(
        "location_id",
        "business_id",
        F.col("id").alias("review_id"),
        "is_cut",
        F.upper("uid").alias("uid"),
    )


def plan_list_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected list page URLs of each request with their state: ``landed``, ``failed`` or ``missing``.

    This is the crawl frontier. The page count comes from the pagination on a hotel's first page, so only
    that page is listed until it has been fetched successfully.
    """
    tables = Tables(spark, data_dir)
    list_pages = tables.scan("list_pages")
    requests = harvest.with_last_offset(
        harvest.get_valid_requests(tables["trust_requests"]),
        pages.get_last_page_offsets(list_pages),
    )
    fetch_status = list_pages.groupBy(*pages.LIST_PAGE_KEY).agg(
        F.bool_or(F.isnotnull("html")).alias("is_landed")
    )
    state = (
        F.when(F.col("is_landed"), "landed")
        .when(~F.col("is_landed"), "failed")
        .otherwise("missing")
    )
    return skew_join(
        harvest.explode_page_offsets(requests), fetch_status, pages.LIST_PAGE_KEY
    ).select(
        "request_id",
        "page_offset",
        addresses.list_path().alias("url_path"),
        state.alias("page_state"),
    )


def plan_lookup_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing detail and profile pages, with the number of reviews that depend on each.

    A truncated review needs its detail page, and every review needs its author's profile. Each page is
    listed once, so the crawler can prioritise the pages that complete the most reviews.
    """
    tables = Tables(spark, data_dir)
    lookup_keys = materialize(_extract_lookup_keys(tables["list_pages"]))

    def find_missing_pages(
        kind: str, required_keys: DataFrame, join_key: str, url_path: Column
    ) -> DataFrame:
        fetched_keys = (
            pages.landed(tables.scan(f"{kind}_pages")).select(join_key).distinct()
        )
        missing_keys = skew_join(required_keys, fetched_keys, [join_key], "left_anti")
        return missing_keys.select(
            url_path.alias("url_path"), F.lit(kind).alias("kind"), "review_id"
        )

    missing_details = find_missing_pages(
        "detail", lookup_keys.filter("is_cut"), "review_id", addresses.detail_path()
    )
    missing_profiles = find_missing_pages(
        "profile", lookup_keys, "uid", addresses.profile_path()
    )
    waiting_reviews = F.count_distinct("review_id").alias("waiting_reviews")
    return (
        missing_details.union(missing_profiles)
        .groupBy("url_path", "kind")
        .agg(waiting_reviews)
    )


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report crawl coverage per request: pages fetched, reviews found, and missing texts and profiles.

    Metrics are aggregated once per hotel and then joined to its requests.
    """
    tables = Tables(spark, data_dir)
    requests = harvest.get_valid_requests(tables["trust_requests"])
    last_offsets = pages.get_last_page_offsets(tables["list_pages"])
    fetched_keys = (
        pages.landed(tables.scan("list_pages")).select(*pages.LIST_PAGE_KEY).distinct()
    )
    page_counts = (
        harvest.join_listed_pages(fetched_keys, last_offsets)
        .groupBy("business_id")
        .agg(F.count("*").alias("pages_landed"))
    )

    blocks = harvest.extract_listed_blocks(
        tables["list_pages"], requests.select("business_id").distinct()
    )
    quality_checks = {
        "cut": F.col("is_cut"),
        "without_text": F.col("review") == "",
        "without_profile": ~F.col("has_profile"),
    }
    review_counts = (
        harvest.enrich_blocks(blocks, tables)
        .groupBy("business_id")
        .agg(
            F.count("*").alias("reviews"),
            F.count_distinct("id").alias("distinct_reviews"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in quality_checks.items()
            ),
        )
    )
    expected_counts = harvest.with_last_offset(requests, last_offsets).select(
        "request_id",
        "business_id",
        markup.page_count(F.col("last_offset")).alias("pages_announced"),
    )
    return skew_join(
        expected_counts,
        page_counts.join(review_counts, "business_id", "left"),
        ["business_id"],
    ).fillna(0)


def compact_landed_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the fetch logs to one row per page, with its latest cleaned HTML and its fetch and failure counts.

    Writes ``pages``, partitioned by kind.
    """
    tables = Tables(spark, data_dir)
    page_keys = {
        "list": F.concat_ws("/", *pages.LIST_PAGE_KEY),
        "detail": F.col("review_id").cast("string"),
        "profile": F.col("uid"),
    }
    key_columns = ["kind", "page_key"]

    def read_fetch_log(kind: str) -> DataFrame:
        fetch_log = tables.scan(f"{kind}_pages").withColumns(
            {"kind": F.lit(kind), "page_key": page_keys[kind]}
        )
        return fetch_log.select(*key_columns, *pages.FETCH_ORDER, "html")

    fetches = reduce(DataFrame.union, map(read_fetch_log, page_keys))
    fetch_counts = (
        fetches.select(*key_columns, "fetch_id", F.isnull("html").alias("failed"))
        .distinct()
        .groupBy(*key_columns)
        .agg(F.count("*").alias("fetches"), F.count_if("failed").alias("failures"))
    )
    latest_pages = pages.current(pages.landed(fetches), *key_columns)
    cleaned_pages = latest_pages.select(
        *key_columns, "fetch_id", markup.cleaned(F.col("html")).alias("cleaned")
    )
    return write_table(
        fetch_counts.join(cleaned_pages, key_columns, "left"),
        f"{output_folder(spark, output)}/pages",
        "kind",
    )
