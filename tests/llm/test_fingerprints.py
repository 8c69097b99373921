from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from candor.llm.fingerprints import (
    HASH_BITS,
    containment,
    estimate_containment,
    fingerprint,
    fingerprint_documents,
    merge_fingerprints,
    resemblance,
)
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    uses_python_workers,
    shingles,
)


def compare_fingerprints(spark, metric, *texts):
    df = spark.createDataFrame(
        [texts], ", ".join(f"t{i} string" for i in range(len(texts)))
    )
    return df.select(
        metric(*(fingerprint(F.col(name)) for name in df.columns))
    ).collect()[0][0]


def test_fingerprint_keeps_all_shingle_hashes_below_threshold(spark):
    rows = [*edge_case_rows(), (1, "two words"), (2, "again and " * 50)]
    docs = documents(spark, rows)
    full_rows = fingerprint_documents(docs, fraction=1).collect()
    sampled_df = fingerprint_documents(docs, fraction=0.25)
    assert Counter((r.doc_id, len(r.fingerprint)) for r in full_rows) == Counter(
        (r[0], len(shingles(r[1]))) for r in rows
    )
    expected = [
        [value for value in row.fingerprint if value < 2**HASH_BITS // 4]
        for row in full_rows
    ]
    assert [
        row.fingerprint for row in sampled_df.collect()
    ] == expected and not uses_python_workers(sampled_df)


def test_containment_detects_short_text_in_long_document(spark):
    short_text = random_text(1, 2_000)
    long_text = f"{random_text(2, 50_000)} {random_text(1, 1_000)}"
    assert (
        compare_fingerprints(
            spark, containment, random_text(1, 1_000).upper(), long_text
        )
        == 1
    )
    assert compare_fingerprints(
        spark, containment, short_text, long_text
    ) == pytest.approx(0.5, abs=0.1)
    assert compare_fingerprints(
        spark, resemblance, short_text, long_text
    ) == pytest.approx(0.02, abs=0.006)
    assert (
        compare_fingerprints(spark, containment, random_text(3, 1_000), long_text) == 0
    )


def test_merged_fingerprints_equal_full_text_fingerprint(spark):
    words = random_text(1, 600).split()
    texts = (" ".join(part) for part in (words[:304], words[300:], words))
    assert compare_fingerprints(
        spark,
        lambda first, second, expected: merge_fingerprints(first, second) == expected,
        *texts,
    )


def test_estimates_containment_across_multiple_corpus_documents(spark):
    corpus = fingerprint_documents(
        documents(spark, [(seed, random_text(seed, 1_000)) for seed in (1, 2, 2, 3)])
    )
    rows = [
        (1, f"{random_text(1, 900)} {random_text(2, 900)}"),
        (2, random_text(3, 900)),
        (2, random_text(4, 900)),
    ]
    rows += [(3, None), (None, random_text(5, 99))]
    estimates = dict(
        estimate_containment(
            fingerprint_documents(documents(spark, rows)), corpus
        ).collect()
    )
    assert estimates == {
        1: pytest.approx(1, abs=0.02),
        2: pytest.approx(0.5, abs=0.1),
        3: None,
        None: 0,
    }


def test_handles_empty_fingerprints_and_tables(spark):
    assert (
        compare_fingerprints(spark, containment, None, "")
        == compare_fingerprints(spark, resemblance, None, "")
        == 1
    )
    assert (
        compare_fingerprints(spark, containment, "", random_text(1, 200))
        == compare_fingerprints(spark, containment, random_text(1, 200), "")
        == 0
    )
    assert fingerprint_documents(documents(spark, [])).count() == 0
