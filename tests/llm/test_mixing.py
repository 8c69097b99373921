from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import pytest

from candor.llm import jobs, tables
from candor.llm.mixing import TrainingMix
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    sample_rows,
    split_on_whitespace,
)


def water_fill(sizes, weights, budget, max_epochs):
    targets, unallocated = {}, set(sizes)
    while unallocated:
        scale = (budget * sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in unallocated
        )
        capped = {
            source
            for source in unallocated
            if weights[source] * scale > max_epochs * sizes[source]
        }
        targets |= {
            source: min(max_epochs * sizes[source], weights[source] * scale)
            for source in capped or unallocated
        }
        unallocated -= set(targets)
    return targets


def assert_allocation_matches_targets(allocation, rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_on_whitespace(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = water_fill(
        sizes, dict(zip(sorted_sources, itertools.cycle([5, 2, 1]))), 1.5, 2
    )
    assert Counter(row[:2] for row in allocation) == Counter(
        (row[0], len(split_on_whitespace(row[1]))) for row in rows
    )

    rows_by_source = defaultdict(list)
    for row in allocation:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 2
        rows_by_source[row.source].append(row)
    for source, source_rows in rows_by_source.items():
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= max(
            row.size for row in source_rows
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )


def weights(spark, **source_weights):
    return spark.createDataFrame(
        [(name, float(weight)) for name, weight in source_weights.items()],
        ["source", "weight"],
    )


def test_job_allocation_matches_targets_on_sample_data(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], None, row["source"])
        for row in sample_rows(sample_dir)
    ]
    assert_allocation_matches_targets(
        jobs.allocate_source_mix(spark, sample_dir).collect(), rows
    )


def test_resamples_edge_case_rows_and_preserves_columns(spark):
    rows = [
        *edge_case_rows(),
        (1, None, None, "Empty"),
        *((n, random_text(n, 50 + n), None, "é") for n in range(2, 90)),
    ]
    docs = documents(spark, rows)
    mix = jobs.source_mix(docs)
    allocation = mix.allocation().collect()
    mixed_docs = mix.documents()
    assert_allocation_matches_targets(allocation, rows)
    assert mixed_docs.columns == docs.columns and set(mixed_docs.collect()) <= set(
        docs.collect()
    )
    assert Counter(r.doc_id for r in mixed_docs.collect()) == Counter(
        r.doc_id for r in allocation for _ in range(r.copies)
    )


def test_excess_budget_is_redistributed_and_sampling_depends_only_on_seed(
    spark, monkeypatch
):
    counts = {"tiny": 10, "small": 150, "large": 800, "unwanted": 40}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = documents(
        spark,
        [(doc_id, "one word", None, source) for doc_id, source in enumerate(sources)],
    )

    def allocate(docs, seed):
        mix = TrainingMix(
            docs, weights(spark, tiny=1, small=1, large=1, absent=9), 1, 2.5, seed
        )
        return sorted(mix.allocation().collect())

    allocation, copies = allocate(docs, 1), Counter()
    for row in allocation:
        copies[row.source] += row.copies
    assert copies == {"tiny": 25, "small": 375, "large": 600, "unwanted": 0}
    assert allocate(docs, 2) != allocation
    monkeypatch.setattr(tables, "BROADCAST_BYTES", 0)
    assert allocate(docs.repartition(7), 1) == allocation


def test_oversized_budget_is_capped_at_max_epochs(spark):
    mix = TrainingMix(
        documents(spark, [(1, "a b", None, "x"), (2, "c", None, "y")]),
        weights(spark, x=1, y=3),
        10,
        2,
    )
    assert sorted((row.target, row.taken) for row in mix.allocation().collect()) == [
        (2, 2),
        (4, 4),
    ]


def test_empty_input_returns_empty_mix(spark):
    mix = jobs.source_mix(documents(spark, []))
    assert mix.allocation().count() == mix.documents().count() == 0
