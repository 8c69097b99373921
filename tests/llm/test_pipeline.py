from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, replace_words, edge_case_rows, random_text
from tests.support import file_mtimes

BENCHMARK_QUESTION = random_text(500, 20)


def write_data_folder(spark, folder, rows):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_QUESTION)], "item_id bigint, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (doc_id, random_text(doc_id, 100), "en", f"source {doc_id % 3}")
        for doc_id in range(30)
    ]
    rows_to_drop = [
        (31, "12 34 !!", "en", "web"),
        (32, replace_words(random_text(7, 100), 50), "en", "web"),
        (33, f"{random_text(33, 60)}. {BENCHMARK_QUESTION}", "en", "web"),
    ]
    data_dir = write_data_folder(
        spark, tmp_path / "data", [*clean_rows, *rows_to_drop, *edge_case_rows()]
    )
    output_dir = tmp_path / "run"
    result = (
        corpus_pipeline.run(spark, data_dir, str(output_dir)).sort("start").collect()
    )

    tables = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    tables += [
        spark.read.parquet(str(output_dir / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.dtypes == tables[0].dtypes for table in tables)
    raw, filtered, deduplicated, decontaminated, mixed = (
        Counter(row.doc_id for row in table.collect()) for table in tables
    )
    assert raw - filtered == Counter([31, 9001, 9002, 9003])
    assert filtered - deduplicated == Counter([32, 9005, 9006])
    assert deduplicated - decontaminated == Counter([33])
    assert set(mixed) <= set(decontaminated) and max(mixed.values()) == 2
    assert Counter(row.doc_id for row in result) == mixed

    mtimes_before = file_mtimes(output_dir)
    assert (
        corpus_pipeline.run(spark, data_dir, str(output_dir)).sort("start").collect()
        == result
    )
    assert file_mtimes(output_dir) == mtimes_before
    documents(spark, [(99, "landed later")]).write.mode("append").parquet(
        f"{data_dir}/documents.parquet"
    )
    with pytest.raises(ValueError, match="new folder"):
        corpus_pipeline.run(spark, data_dir, str(output_dir))


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [])).count() == 0
    )
