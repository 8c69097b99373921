"""Tests that the main jobs' physical plans prune scans, limit shuffles and stay in the JVM."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from candor import catalog
from candor.operators import harvest, joins, pages, terms
from candor.sources.tables import Request, Tables
from tests.support import executed_plan, settings


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def columns_read(plan: str, table: str) -> set[str]:
    schemas = re.findall(rf"{table}\.parquet.*ReadSchema: struct<(.*)>", plan)
    return {field.split(":")[0] for schema in schemas for field in schema.split(",")}


def test_harvesting_uses_neither_python_nor_nested_loops(spark, odd_dir):
    plan = executed_plan(harvest.build_request_reviews(Tables(spark, odd_dir)))
    assert not re.search("Python|InArrow|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize("kind", ["list", "detail", "profile"])
def test_pages_are_parsed_before_their_only_shuffle(spark, odd_dir, kind):
    current_df = getattr(pages, f"current_{kind}s")(
        Tables(spark, odd_dir)[f"{kind}_pages"]
    )
    after_shuffle, before_shuffle = executed_plan(current_df).split("Exchange")
    assert "regexp_extract" in before_shuffle and "html" not in after_shuffle


def test_single_request_pushes_down_hotel_filter_to_list_page_scan(spark, odd_dir):
    tables = Tables(spark, odd_dir).for_request(Request(7, 2, 9))
    plan = executed_plan(
        harvest.extract_listed_blocks(tables["list_pages"], tables["trust_requests"])
    )
    scans = [line for line in plan.splitlines() if "list_pages.parquet" in line]
    assert scans and all("EqualTo(business_id,2)" in scan for scan in scans)
    assert any("EqualTo(page_offset,0)" in scan for scan in scans)


@pytest.mark.parametrize(
    ("log", "key"), [("detail_pages", "review_id"), ("profile_pages", "uid")]
)
def test_single_request_pushes_down_key_filter_to_scan(spark, odd_dir, log, key):
    plan = executed_plan(
        harvest.build_request_reviews(
            Tables(spark, odd_dir).for_request(Request(7, 1, 9))
        )
    )
    assert re.search(
        rf"{log}\.parquet.*PushedFilters: \[[^R]*(In|EqualTo)\({key}", plan
    )


def test_large_key_set_prefilters_by_broadcast_join_before_parsing(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(joins, "LISTED_KEYS", 2)
    filtered_df = joins.prefilter_by_keys(
        Tables(spark, odd_dir)["detail_pages"], spark.range(1, 9).toDF("review_id")
    )
    parsed_df = pages.parse_details(filtered_df)
    after_join, before_join = executed_plan(parsed_df).split("BroadcastHashJoin")
    assert (
        "regexp_extract" in after_join
        and "regexp_extract" not in before_join
        and "Exchange" not in after_join
    )
    assert {1} <= {row.review_id for row in parsed_df.collect()} <= set(range(1, 9))


def test_top_reviews_pushes_down_row_id_filter_to_archive_scan(spark, odd_dir):
    plan = executed_plan(catalog.jobs()["top_reviews_with_text"](spark, odd_dir))
    assert re.search(r"review_archive\.parquet.*PushedFilters: \[In\(row_id", plan)


def test_rare_terms_are_dropped_before_the_vocabulary_is_ranked(spark):
    count = F.floor(1000 / (F.col("id") + 1)) + 1
    totals = spark.range(5000).select(
        F.format_string("t%04d", "id").alias("term"), count.alias("total_count")
    )
    assert terms.filter_top_term_candidates(totals, 95).count() == 100
    vocabulary = terms.select_top_terms(totals, 95).orderBy("slot")
    assert [row.term for row in vocabulary.collect()] == [f"t{i:04}" for i in range(95)]


@pytest.mark.parametrize("job", ["reviewer_trust", "monthly_fake_share"])
def test_score_summaries_prune_review_text_column(spark, odd_dir, job):
    scanned_columns = columns_read(
        executed_plan(catalog.jobs()[job](spark, odd_dir)), "review_archive"
    )
    assert "id" in scanned_columns and "review" not in scanned_columns


def test_downstream_filter_does_not_reparse_pages(spark, odd_dir):
    parsed_df = pages.parse_lists(Tables(spark, odd_dir)["list_pages"])
    plan = executed_plan(
        pages.block_rows(parsed_df).filter("is_cut").select("block_no")
    )
    assert plan.count("regexp_extract_all") == plan.count("lower(") == 1
