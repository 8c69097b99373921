"""Tests for keyword extraction on an archive too large for a single task."""

from __future__ import annotations

import itertools
import re

from candor.plans import features
from tests.support import assert_matches_sql, at, executed_plan, write_tables


def test_sort_partition_count_scales_with_weight_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(features, "WEIGHTS_PER_TASK", 10)
    # Synthetic reviews: one hotel with 300 unique terms, and ten hotels with ten each.
    words = ["".join(letters) for letters in itertools.product("bcdfghjk", repeat=3)][
        :400
    ]
    archive = [
        {
            "row_id": i,
            "id": i,
            "business_id": max(i // 10, 29),
            "review": f"{word} " * (1 + i % 7),
            "loaded_at": at(i),
        }
        for i, word in enumerate(words)
    ]
    data_dir = write_tables(tmp_path, review_archive=archive)
    keywords = features.business_keywords(spark, data_dir)
    assert_matches_sql(keywords, "business_keywords", data_dir)
    assert (
        int(
            re.search(
                r"rangepartitioning\(business_id.*?, (\d+)\)", executed_plan(keywords)
            )[1]
        )
        >= 40
    )
