from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from candor.llm import jobs, minhash, tables
from candor.llm.components import connected_components
from candor.llm.near_duplicates import NearDuplicates
from tests.llm.corpus import (
    documents,
    replace_words,
    edge_case_rows,
    random_text,
    sample_rows,
    shingles,
)


def reference_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def brute_force(rows, threshold_pct):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text, *_ in rows]
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingle_sets
        if shingle_set and doc_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in itertools.combinations(candidates, 2)
        if (100 + threshold_pct) * len(left & right)
        >= threshold_pct * (len(left) + len(right))
    ]
    component = reference_connected_components(
        [doc_id for doc_id, _ in shingle_sets], edges
    )
    return Counter(
        (doc_id, len(shingle_set), component[doc_id], component[doc_id] == doc_id)
        for doc_id, shingle_set in shingle_sets
    )


def adversarial_rows():
    """Build rows with near-threshold duplicates, a transitive chain, shared boilerplate and many exact duplicates."""
    rng = random.Random(1)
    texts = [
        replace_words(
            random_text(1, 150),
            *rng.sample(range(150), rng.randint(1, 4)),
            mark=variant,
        )
        for variant in range(150)
    ]
    texts += [
        replace_words(random_text(2, 200), *range(0, 6 * step, 6)) for step in range(30)
    ]
    texts += [
        f"{random_text(3, 80)} {random_text(100 + i, rng.randint(5, 25))}"
        for i in range(80)
    ]
    texts += [random_text(4, 30)] * 100 + [
        random_text(4, 30).upper().replace(" ", "\n "),
        "too short",
        "Too  short",
        "too",
    ]
    # One pair exactly at the similarity threshold (17 of 20 shingles) and one just below it.
    texts += [
        random_text(5, 24),
        random_text(5, 21),
        random_text(6, 23),
        random_text(6, 20),
    ]
    ids = rng.sample(range(5000), len(texts))
    return [
        *zip(ids, texts),
        *edge_case_rows(),
        (None, random_text(4, 30)),
        (9007, random_text(9007, 25)),
    ]


@pytest.mark.parametrize(
    ("block_shingles", "broadcast_bytes"),
    [(1 << 20, tables.BROADCAST_BYTES), (2_000, 0)],
)
def test_groups_match_brute_force(spark, monkeypatch, block_shingles, broadcast_bytes):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", broadcast_bytes)
    groups_df = NearDuplicates(0.85, block_shingles=block_shingles).groups(
        documents(spark, adversarial_rows())
    )
    assert Counter(map(tuple, groups_df.collect())) == brute_force(
        adversarial_rows(), 85
    )


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in sample_rows(sample_dir)]
    assert Counter(
        map(tuple, jobs.group_near_duplicates(spark, sample_dir).collect())
    ) == brute_force(rows, 85)


def test_keeps_one_row_per_group(spark):
    text = random_text(1, 99)
    docs_df = documents(
        spark,
        [
            *edge_case_rows(),
            (2, text),
            (1, replace_words(text, 50)),
            (3, text),
            (4, None),
        ],
    )
    deduplicated_df = NearDuplicates().keep_one(docs_df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns and set(rows) <= set(
        docs_df.collect()
    )
    assert Counter(row.doc_id for row in rows) == Counter(
        [None, -3, 1, 4, 9001, 9002, 9003, 9004, 9005, 9006]
    )


def test_empty_input_returns_no_rows(spark):
    assert NearDuplicates().keep_one(documents(spark, [])).count() == 0


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [
        *itertools.pairwise(rng.sample(range(300), 300)),
        *((999, leaf) for leaf in range(400, 600)),
    ]
    edges += [tuple(rng.choices(range(1000, 1300), k=2)) for _ in range(200)]
    expected = reference_connected_components(itertools.chain(*edges), edges)
    actual = connected_components(
        spark.createDataFrame(edges, "high bigint, low bigint").coalesce(2)
    ).rows.collect()
    assert sorted(map(tuple, actual)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize("words", [12, 44, 1004])
def test_minhash_signatures_estimate_jaccard_similarity(words):
    texts = [
        random_text(seed, length)
        for seed in range(200)
        for length in (words, 4 + (words - 4) * 3 // 4)
    ]
    signatures = minhash.ShingleSets.of(pa.array(texts), 5).signatures(252)
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.75, abs=0.01)
    assert not np.any(signatures[0] == signatures[2])


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.85, 1.0])
def test_lsh_banding_meets_target_miss_rate(threshold):
    bands, width = minhash.Banding.for_threshold(threshold)
    assert (
        1 - threshold**width
    ) ** bands <= minhash.MISS_RATE and bands * width <= minhash.MAX_BINS
