"""Tokenize documents, count terms and fit a vocabulary. A document is a row with a ``review`` column."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candor.functions import text
from candor.operators.joins import skew_join
from candor.operators.ordering import top_k
from candor.storage.scratch import materialize

VOCABULARY_SIZE = 262_144
MAX_INLINE_STOP_WORDS = 2_000


def with_words(documents: DataFrame) -> DataFrame:
    """Add ``tokens`` without removing stop words. This suffices for a fitted vocabulary, which excludes them."""
    return documents.withColumn("tokens", text.words(F.col("review")))


def with_tokens(
    documents: DataFrame,
    stop_words: DataFrame,
    inline_limit: int = MAX_INLINE_STOP_WORDS,
) -> DataFrame:
    """Tokenize each review into ``tokens``, removing stop words and preserving word order.

    Up to ``inline_limit`` stop words are inlined in the query plan. Longer lists use an anti join.
    """
    lowercase_stop_words = stop_words.select(F.lower("word").alias("word"))
    inline_stop_words = [
        row.word for row in lowercase_stop_words.limit(inline_limit + 1).collect()
    ]
    if len(inline_stop_words) <= inline_limit:
        filtered_tokens = F.filter(
            text.words(F.col("review")),
            lambda word: ~word.isin(sorted(set(inline_stop_words))),
        )
        return documents.withColumn("tokens", filtered_tokens)

    documents_with_id = materialize(
        documents.withColumn("_document", F.monotonically_increasing_id())
    )
    words = documents_with_id.select(
        "_document", F.posexplode(text.words(F.col("review"))).alias("position", "word")
    )
    ordered_words = F.sort_array(F.collect_list(F.struct("position", "word")))["word"]
    tokens = (
        skew_join(words, lowercase_stop_words, ["word"], "left_anti")
        .groupBy("_document")
        .agg(ordered_words.alias("tokens"))
    )
    joined_df = documents_with_id.join(tokens, "_document", "left").drop("_document")
    return joined_df.withColumn("tokens", F.coalesce("tokens", F.array()))


def count_terms_per_document(tokenized_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per document and distinct token, with ``columns``, ``term`` and ``term_count``."""
    return tokenized_df.select(*columns, F.inline(text.term_counts(F.col("tokens"))))


def aggregate_term_counts(
    tokenized_df: DataFrame, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute ``total_count``, ``doc_count`` and ``extra_aggs`` per term, across the corpus or per ``by`` group."""
    count_aggs = [
        F.sum("term_count").alias("total_count"),
        F.count("*").alias("doc_count"),
    ]
    return (
        count_terms_per_document(tokenized_df, *by)
        .groupBy(*by, "term")
        .agg(*count_aggs, *extra_aggs)
    )


def select_top_terms(
    term_counts: DataFrame, vocab_size: int = VOCABULARY_SIZE, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``vocab_size`` most frequent terms with a ``slot``. Ties break by term, so slots are deterministic."""
    ranked_df = top_k(
        term_counts if by else filter_top_term_candidates(term_counts, vocab_size),
        by,
        [F.desc("total_count"), "term"],
        vocab_size,
    )
    return ranked_df.withColumn("slot", F.col("rank_no").cast("bigint")).drop("rank_no")


def filter_top_term_candidates(term_counts: DataFrame, vocab_size: int) -> DataFrame:
    """Keep the ``vocab_size`` most frequent terms plus ties, using a count histogram to avoid sorting the terms."""
    term_counts = materialize(term_counts)
    histogram = (
        term_counts.groupBy("total_count")
        .count()
        .orderBy(F.desc("total_count"))
        .limit(vocab_size)
        .toArrow()
    )
    cumulative_terms = itertools.accumulate(histogram["count"].to_pylist())
    thresholds = (
        count
        for count, num_terms in zip(
            histogram["total_count"].to_pylist(), cumulative_terms
        )
        if num_terms >= vocab_size
    )
    return term_counts.filter(F.col("total_count") >= next(thresholds, 0))


def with_idf(term_counts: DataFrame, num_documents: int) -> DataFrame:
    return term_counts.withColumn(
        "idf", text.idf(F.lit(num_documents).cast("bigint"), F.col("doc_count"))
    )


def vocabulary(
    documents: DataFrame, stop_words: DataFrame, vocab_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Fit a vocabulary with columns ``(term, slot, total_count, doc_count, idf, max_count)``.

    Empty and duplicate documents are counted. ``max_count`` is a term's highest count in any single document.
    """
    term_counts = aggregate_term_counts(
        with_tokens(documents, stop_words), (), F.max("term_count").alias("max_count")
    )
    vocabulary_df = with_idf(
        select_top_terms(term_counts, vocab_size), documents.count()
    )
    return vocabulary_df.select(
        "term", "slot", "total_count", "doc_count", "idf", "max_count"
    )
