"""Tests that every operator is available as a CLI job. All texts and web captures are synthetic."""

from __future__ import annotations

import pytest

from candor import catalog, cli
from candor.llm import jobs, license_texts
from tests.llm.corpus import documents, random_text
from tests.llm.test_web_archives import HTTP_HEADER, arc

JOBS = catalog.jobs_in(jobs)


@pytest.fixture
def run(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)

    def run_job(*args):
        cli.main([*map(str, args), "--result", f"{tmp_path}/result"], JOBS)
        return spark.read.parquet(f"{tmp_path}/result").collect()

    return run_job


def test_cli_lists_one_job_per_operator_and_excludes_helpers():
    assert len(JOBS) == 10 and "read_table" not in JOBS
    assert set(JOBS) <= set(cli.build_parser(JOBS).format_help().split())


def test_reports_overlap_with_another_corpus(spark, run, tmp_path):
    existing_text = random_text(1, 2_000)
    new_text = random_text(2, 2_000)
    documents(spark, [(1, existing_text)]).write.parquet(
        f"{tmp_path}/old/documents.parquet"
    )
    documents(
        spark, [(1, new_text), (2, existing_text), (3, f"{existing_text} {new_text}")]
    ).write.parquet(f"{tmp_path}/new/documents.parquet")
    overlap = dict(
        run("report_overlap", tmp_path / "new", "--corpus", tmp_path / "old")
    )
    assert overlap == {1: 0, 2: 1, 3: pytest.approx(0.5, abs=0.1)}


def test_reports_licenses_for_source_tree(spark, run, tmp_path):
    rows = [
        (1, "tool/LICENSE", license_texts.TEXTS["MIT"]),
        (2, "tool/src/main.c", "int main;"),
        (3, "notes.txt", ""),
    ]
    spark.createDataFrame(
        rows, "doc_id bigint, path string, text string"
    ).write.parquet(f"{tmp_path}/files.parquet")
    assert {row.doc_id: row.license for row in run("report_licenses", tmp_path)} == {
        1: "MIT",
        2: "MIT",
        3: None,
    }


def test_converts_arc_to_warc(run, tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "one.arc").write_bytes(
        b"".join(arc(1, ("http://a.example/", "20010101000000", HTTP_HEADER)))
    )
    (converted,) = run(
        "convert_archives", tmp_path / "arc", "--output", tmp_path / "warc"
    )
    assert converted.records == 2 and len([*(tmp_path / "warc").glob("*.warc.gz")]) == 1
