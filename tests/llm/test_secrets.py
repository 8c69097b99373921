"""Tests for secret detection. All credentials are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest

from candor.llm import jobs
from tests.llm.corpus import documents, uses_python_workers, sample_rows

RANDOM_KEY = "q7Zp3LxV9mKd2RwT8bNc5HyG"


def find_secrets_by_pattern(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ia){assignment_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_report_includes_all_known_pattern_matches(spark, sample_dir):
    report_df = jobs.report_secrets(spark, sample_dir)
    by_doc_id = {row.doc_id: row for row in report_df.collect()}
    assert not uses_python_workers(report_df) and any(
        row.spans for row in by_doc_id.values()
    )
    for row in sample_rows(sample_dir):
        expected, actual = (
            find_secrets_by_pattern(row["text"]),
            by_doc_id[row["doc_id"]],
        )
        expected_spans = [":".join(map(str, span)) for span in expected]
        counts = Counter(kind for kind, *_ in expected)
        assert (actual.n_assign, actual.n_access, actual.n_hex) == (
            counts["assign"],
            counts["access"],
            counts["hex"],
        )
        assert (
            actual.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(actual.spans.split(",")) and bool(
            expected_spans
        ) == bool(actual.spans)
