from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from candor.llm import tables
from candor.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    ascii_lower,
    documents,
    replace_words,
    edge_case_rows,
    random_text,
)

BENCHMARK_ITEM = random_text(1, 25)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force(rows, items, width):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = words(text)
        for start in range(max(len(tokens) - width + 1, 1) if tokens else 0):
            ngram_index[tuple(tokens[start : start + width])].add(item_id)
    for doc_id, text, *_ in rows:
        tokens = words(text)
        spans = [
            (start, start + length)
            for length in set(map(len, ngram_index))
            for start in range(len(tokens) - length + 1)
        ]
        spans = [
            (start, stop)
            for start, stop in spans
            if tuple(tokens[start:stop]) in ngram_index
        ]
        matched_positions = {position for span in spans for position in range(*span)}
        matched_ids = {
            item
            for start, stop in spans
            for item in ngram_index[tuple(tokens[start:stop])]
        } - {None}
        yield doc_id, len(tokens), tuple(sorted(matched_positions)), tuple(
            sorted(matched_ids)
        )


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string").coalesce(1)


def assert_matches_brute_force(spark, rows, items, width=10):
    result = find_contamination(
        documents(spark, rows), benchmark(spark, items), width
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, tuple(row.hit_words), tuple(row.item_ids))
        for row in result
    )
    assert actual == Counter(brute_force(rows, items, width))


@pytest.mark.parametrize("broadcast_bytes", [tables.BROADCAST_BYTES, 800])
def test_matches_brute_force_with_many_partial_matches(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)

    def generate_text(max_words):
        return "".join(
            rng.choice("abBÉé") + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(rng.randint(0, max_words))
        )

    items = [(item_id, generate_text(12)) for item_id in range(25)] + [
        (25, "É"),
        (26, "a é"),
    ]
    assert_matches_brute_force(
        spark, [(doc_id, generate_text(60)) for doc_id in range(150)], items, width=5
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    rows = [
        *edge_case_rows(),
        (1, BENCHMARK_ITEM.upper().replace(" ", "; ")),
        (2, " ".join(BENCHMARK_ITEM.split()[:9])),
        (3, replace_words(BENCHMARK_ITEM, 12)),
        (4, f"{random_text(4, 60_000)} {BENCHMARK_ITEM}"),
        (None, BENCHMARK_ITEM),
        (5, BENCHMARK_ITEM),
        (5, BENCHMARK_ITEM),
        (5, "clean under the same id"),
    ]
    items = [
        (10, BENCHMARK_ITEM),
        (10, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (2, None),
        (3, " ..."),
        (None, random_text(9005, 12)),
    ]
    assert_matches_brute_force(spark, rows, items)


def test_only_contaminated_rows_are_dropped(spark):
    docs = documents(
        spark,
        [
            *edge_case_rows(),
            (1, f"Before. {BENCHMARK_ITEM}"),
            (9006, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
        ],
    )
    clean_docs = drop_contaminated(docs, benchmark(spark, [(1, BENCHMARK_ITEM)]))
    assert clean_docs.columns == docs.columns
    assert Counter(clean_docs.collect()) == Counter(
        documents(spark, edge_case_rows()).collect()
    )


def test_handles_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, BENCHMARK_ITEM)])
    assert_matches_brute_force(spark, [(1, BENCHMARK_ITEM)], [])
