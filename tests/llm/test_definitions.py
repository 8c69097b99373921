"""Tests that jobs with a reference SQL definition return the same rows as that query."""

from __future__ import annotations

import duckdb
import pytest

from candor.llm import definitions, jobs
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.report_contamination, definitions.CONTAMINATION),
        (jobs.group_near_duplicates, definitions.DUPLICATE_GROUPS),
    ],
    ids=["contamination", "duplicate groups"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    result = job(spark, sample_dir)
    assert result.columns == expected.column_names
    assert_same_rows(collect_rows(result), expected.to_pylist())
