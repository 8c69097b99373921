"""Threshold-scaled sketches of texts (FracMinHash; Irber et al., 2022). Built-in expressions only.

A fingerprint holds every shingle hash below a fixed fraction of the hash range. Unlike a sketch of
fixed size it samples all texts at the same rate, so it tells how much of a short text a long one
contains, and the union of two fingerprints is the fingerprint of both texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candor.functions.binding import bind_value, evaluate_once
from candor.llm.expressions import SPACED_WORD, ascii_lower
from candor.llm.tables import select_texts
from candor.operators.joins import skew_join

FRACTION = 1 / 8
SHINGLE_WORDS = 5
# So many that a kept hash is spelled in at most fourteen hex digits.
HASH_BITS = 56


def fingerprint_documents(
    docs: DataFrame, fraction: float = FRACTION, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``doc_id`` and ``fingerprint`` for every row.

    Each row is sketched whole and by itself, without a shuffle: repeated rows get equal fingerprints, a null
    id is handed on, a null or empty text has the empty fingerprint, and an empty table gives no rows.
    Other columns are ignored.
    """
    sketch = fingerprint(F.col("text"), fraction, shingle_words)
    return select_texts(docs).select(
        "doc_id", evaluate_once(sketch).alias("fingerprint")
    )


def estimate_containment(fingerprints: DataFrame, corpus: DataFrame) -> DataFrame:
    """For each ``doc_id``, the estimated share of its shingles that occur anywhere in a corpus, as ``containment``.

    Both tables come from ``fingerprint_documents``. The corpus's merged fingerprint stays a table of hashes, so it can
    have any size. Rows with the same id count as one text, and one with an empty fingerprint gets null.
    """
    merged = (
        corpus.select(F.explode("fingerprint").alias("hash"))
        .distinct()
        .withColumn("is_shared", F.lit(True))
    )
    own = fingerprints.select(
        "doc_id", F.explode_outer("fingerprint").alias("hash")
    ).distinct()
    share = F.try_divide(F.count("is_shared"), F.count("hash"))
    return (
        skew_join(own, merged, ["hash"])
        .groupBy("doc_id")
        .agg(share.alias("containment"))
    )


def fingerprint(
    text: Column, fraction: float = FRACTION, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """The distinct kept hashes of a text's word shingles, ascending. Case of A to Z and spacing do not count.

    A text of fewer than ``shingle_words`` words is one shingle.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")

    def shingle_hashes(word_hashes: Column) -> Column:
        starts = F.slice(
            word_hashes,
            1,
            F.greatest(F.size(word_hashes) - shingle_words + 1, F.lit(1)),
        )
        return F.transform(
            starts,
            lambda _, start: F.shiftrightunsigned(
                F.xxhash64(
                    *(F.get(word_hashes, start + step) for step in range(shingle_words))
                ),
                64 - HASH_BITS,
            ),
        )

    words = F.regexp_extract_all(
        ascii_lower(F.coalesce(text, F.lit(""))), F.lit(SPACED_WORD), 0
    )
    hashes = bind_value(
        F.transform(words, lambda word: F.xxhash64(word)), shingle_hashes
    )
    return F.sort_array(
        F.array_distinct(
            F.filter(hashes, lambda value: value < int(fraction * (1 << HASH_BITS)))
        )
    )


def merge_fingerprints(first: Column, second: Column) -> Column:
    """The fingerprint of two texts taken together."""
    return F.sort_array(F.array_union(first, second))


def containment(part: Column, whole: Column) -> Column:
    """The estimated share of one text's shingles that another has. An empty fingerprint lies only in an empty one."""
    shared = F.size(F.array_intersect(part, whole))
    return F.coalesce(
        F.try_divide(shared, F.size(part)), (F.size(whole) == 0).cast("double")
    )


def resemblance(first: Column, second: Column) -> Column:
    """The estimated Jaccard similarity of two texts' shingles; 1 for two empty fingerprints."""
    shared = F.size(F.array_intersect(first, second))
    return F.coalesce(
        F.try_divide(shared, F.size(F.array_union(first, second))), F.lit(1.0)
    )


def fingerprint_to_hex(sketch: Column) -> Column:
    """A fingerprint as comma-separated hex numbers."""
    return F.array_join(F.transform(sketch, lambda value: F.hex(value)), ",")
