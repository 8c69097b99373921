"""Tests that ordered operations and joins stay exact under data skew and distribute hot keys across tasks."""

from __future__ import annotations

import itertools
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candor.operators import harvest, ordering
from candor.operators.joins import semi_join, skew_join, forward_asof_join
from tests.brute_force import group_rows
from tests.support import assert_same_rows, executed_plan, collect_rows, settings

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# Lower the thresholds so that a few megabytes of data trigger AQE skew join handling.
EAGER_SKEW_JOIN = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
}


@pytest.fixture
def rows() -> list[dict]:
    rng = random.Random(3)
    keys = ["hot"] * 8 + ["a", "b", None]
    values = [None] * 300 + [1, 2, 3]
    return [
        {
            "key": rng.choice(keys),
            "time": rng.randint(0, 50),
            "id": i,
            "value": rng.choice(values),
        }
        for i in range(3000)
    ]


@pytest.fixture
def frame(spark, rows):
    with settings(spark, NO_COALESCING):
        yield spark.createDataFrame(pa.Table.from_pylist(rows))


def sort_and_group(rows: list[dict], keys: list[str]) -> list[list[dict]]:
    sorted_rows = sorted(rows, key=lambda row: (-row["time"], row["id"]))
    return list(
        group_rows(sorted_rows, lambda row: tuple(row[key] for key in keys)).values()
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_ranks_are_consecutive_when_group_spans_partitions(frame, rows, keys):
    ranked_df = ordering.rank_within(frame, keys, [F.desc("time"), "id"])
    expected = [
        {**row, "rank_no": rank}
        for group in sort_and_group(rows, keys)
        for rank, row in enumerate(group)
    ]
    assert_same_rows(collect_rows(ranked_df), expected)
    assert (
        ranked_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < len(rows) / 4
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_is_exact_for_small_and_large_k(frame, rows, keys, k):
    expected = [
        {**row, "rank_no": rank}
        for group in sort_and_group(rows, keys)
        for rank, row in enumerate(group[:k])
    ]
    assert_same_rows(
        collect_rows(ordering.top_k(frame, keys, [F.desc("time"), "id"], k)), expected
    )


def test_latest_per_key_applies_partial_group_limit_before_shuffle(frame):
    plan = executed_plan(ordering.latest_per_key(frame, ["key"], ["time", "id"]))
    assert "Partial" in plan.split("Exchange")[1].split("WindowGroupLimit")[1]


def test_forward_fill_propagates_across_all_null_partitions(frame, rows):
    expected = []
    for group in sort_and_group(rows, ["key"]):
        last_value = None
        for row in group:
            expected.append({**row, "before": last_value})
            last_value = row["value"] or last_value
    filled_df = ordering.forward_fill(
        frame, ["key"], [F.desc("time"), "id"], "value", "before"
    )
    assert_same_rows(collect_rows(filled_df), expected)


def test_forward_asof_join_matches_first_event_at_or_after_row_time(frame, rows):
    events = [row for row in rows if row["value"]]

    def find_next_event_value(row: dict) -> int | None:
        candidates = [
            (e["time"], e["value"])
            for e in events
            if e["key"] == row["key"] and e["time"] >= row["time"]
        ]
        return min(candidates)[1] if candidates else None

    joined_df = forward_asof_join(
        frame.drop("value"), frame.where(F.isnotnull("value")), "key", "time", "value"
    )
    assert_same_rows(
        collect_rows(joined_df),
        [{**row, "value": find_next_event_value(row)} for row in rows],
    )


def test_hot_key_is_split_even_when_joined_with_its_own_aggregate(spark):
    reviews = spark.range(400_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 5 = 0, id % 1000, 1)")
    )
    with settings(spark, EAGER_SKEW_JOIN):
        joined_df = skew_join(reviews, reviews.groupBy("key").count(), ["key"])
        summary = joined_df.groupBy("key").agg(
            F.sum(F.col("id") * F.col("count")), F.count("*").alias("rows")
        )
        assert "skew=true" in executed_plan(summary)
        assert summary.agg(F.sum("rows")).first()[0] == 400_000


def test_running_total_accumulates_across_partitions(frame, rows):
    (sorted_rows,) = sort_and_group(rows, [])
    totals = itertools.accumulate((row["value"] or 0 for row in sorted_rows), initial=0)
    result_df = ordering.running_total(frame, [F.desc("time"), "id"], "value", "before")
    assert_same_rows(
        collect_rows(result_df),
        [{**row, "before": total} for row, total in zip(sorted_rows, totals)],
    )


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_hotel_join_distributes_hot_key_fan_out_across_tasks(spark, broadcast_bytes):
    reviews, requests = (
        spark.range(400, numPartitions=1).withColumn("business_id", F.lit(1))
        for _ in range(2)
    )
    no_coalescing_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes, **no_coalescing_conf},
    ):
        joined_df = harvest.join_to_hotels(
            reviews, requests.withColumnRenamed("id", "request_id")
        )
        result_pdf = joined_df.select(
            "id", "request_id", F.spark_partition_id().alias("task")
        ).toPandas()
    assert (
        len(result_pdf)
        == len(result_pdf.drop_duplicates(["id", "request_id"]))
        == 400 * 400
    )
    assert result_pdf["task"].value_counts().max() < len(result_pdf) / 3


def test_semi_join_with_duplicate_keys_does_not_duplicate_rows(frame, rows):
    keys = frame.where("key = 'hot'").select("key")
    assert_same_rows(
        collect_rows(semi_join(frame, keys)),
        [row for row in rows if row["key"] == "hot"],
    )


def test_large_page_offset_range_is_exploded_across_tasks(spark):
    offsets = harvest.explode_page_offsets(
        spark.range(1).withColumn("last_offset", F.lit(3_000_000))
    )
    offsets_with_partition_id = offsets.withColumn("task", F.spark_partition_id())
    summary = offsets_with_partition_id.agg(
        F.count("*"),
        F.count_distinct("page_offset"),
        F.max("page_offset"),
        F.count_distinct("task"),
    )
    assert (
        tuple(summary.first())[:3] == (300_001, 300_001, 3_000_000)
        and summary.first()[3] >= 8
    )
