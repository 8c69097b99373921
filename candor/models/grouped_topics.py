"""Fit one topic model per group, each with its own vocabulary and IDF, for any number of groups of any size.

Each group's documents are hash-partitioned into blocks of bounded size. Most groups fit in one block and are
weighted and fitted after a single shuffle. The blocks of a larger group run each iteration in parallel,
and Spark aggregates their topic-term counts between iterations. Both paths use the same initial counts
and compute the same sums, so the block size does not affect the topics.

A fitted table has rows ``(model, term, counts, totals)``: ``counts`` holds the term's weight assigned to
each topic, and ``totals`` holds each topic's smoothed weight over all terms.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candor.functions import text
from candor.models.topics import ITERATIONS, SEED, TOPICS, WORDS_PER_TOPIC
from candor.models.variational import fit_blocks
from candor.operators import terms
from candor.operators.joins import skew_join
from candor.operators.ordering import top_k
from candor.session import partition_count_for
from candor.storage.scratch import materialize

# Too little text to exceed the vocabulary size limit, so single-block groups need no vocabulary pruning.
CHARACTERS_PER_BLOCK = 1_000_000
# Approximate amount of text a task fits at once. Its slowest documents cost the same regardless of batch size.
CHARACTERS_PER_BIN = 2_000_000
INIT_SPREAD = 0.2

TABLE_SCHEMA = "model bigint, term string, counts array<double>, totals array<double>"


@dataclass(frozen=True)
class GroupedLDA:
    topics: int = TOPICS
    iterations: int = ITERATIONS
    words: int = WORDS_PER_TOPIC
    characters_per_block: int = CHARACTERS_PER_BLOCK

    @property
    def prior(self) -> float:
        return 1 / self.topics

    def top_words(self, tokenized: DataFrame) -> DataFrame:
        """Return each topic's top terms as ``(model, topic, rank_no, term, probability)``.

        Expects rows of ``(model, document, review, tokens)``. Models with fewer than ``words`` weighted
        terms are excluded.
        """
        char_count = F.sum(F.length("review"))
        sizes = tokenized.groupBy("model").agg(
            F.count("*").alias("documents"), char_count.alias("characters")
        )
        sizes = materialize(
            sizes.withColumn(
                "blocks", F.ceil(F.col("characters") / self.characters_per_block)
            )
        )
        stats = sizes.agg(
            F.sum("characters"), F.sum(F.when(F.col("blocks") > 1, F.col("blocks")))
        ).first()
        total_chars, num_split_blocks = (value or 0 for value in stats)
        num_bins = partition_count_for(
            sizes.sparkSession, total_chars, CHARACTERS_PER_BIN
        )

        blocked = skew_join(tokenized, sizes, ["model"]).filter("blocks > 0")
        blocked = blocked.withColumn("block", F.pmod(F.xxhash64("document"), "blocks"))
        # Batch small blocks into bins so NumPy works on long arrays. A model's blocks are assigned round-robin.
        blocked = blocked.withColumn(
            "bin", F.pmod(F.hash("model") + F.col("block"), F.lit(num_bins)).cast("int")
        )
        fitted = self._fit_whole(blocked.filter("blocks = 1"), num_bins)
        if num_split_blocks:
            num_split_partitions = min(num_bins, num_split_blocks)
            fitted = fitted.unionByName(
                self._fit_split(blocked.filter("blocks > 1"), num_split_partitions)
            )

        probabilities = F.zip_with(
            "counts", "totals", lambda count, total: (count + self.prior) / total
        )
        topic_terms = fitted.select(
            "model", "term", F.posexplode(probabilities).alias("topic", "probability")
        )
        return (
            top_k(
                topic_terms,
                ["model", "topic"],
                [F.desc("probability"), "term"],
                self.words,
            )
            .withColumn(
                "listed", F.count("*").over(Window.partitionBy("model", "topic"))
            )
            .filter(F.col("listed") == self.words)
            .select("model", "topic", "rank_no", "term", "probability")
        )

    def _fit_whole(self, documents: DataFrame, num_partitions: int) -> DataFrame:
        """Fit single-block models, returning only the rows that are top-word candidates."""
        entries = _with_weights(
            _partition_by_bin(_entries(documents), num_partitions),
            F.count("*").over(_term_block_window()),
        )
        counts = F.when(F.col("is_first"), self._first_counts()).otherwise(
            _empty_counts()
        )
        return self._draw(
            entries.withColumn("counts", counts), self.iterations, self.words
        )

    def _fit_split(self, documents: DataFrame, num_partitions: int) -> DataFrame:
        """Fit multi-block models, aggregating the counts across blocks after each iteration."""
        join_keys = ["model", "term"]
        vocabularies = terms.select_top_terms(
            terms.aggregate_term_counts(documents, ["model"]), by=["model"]
        ).select(*join_keys, "doc_count")
        in_vocabulary = _partition_by_bin(
            skew_join(_entries(documents), vocabularies, join_keys, "inner"),
            num_partitions,
        )
        entries = materialize(_with_weights(in_vocabulary, F.col("doc_count")))
        first_entries = entries.filter("is_first")
        other_entries = entries.filter(~F.col("is_first")).withColumns(
            {"counts": _empty_counts(), "totals": _empty_counts()}
        )
        topic_counts = (
            first_entries.select(*join_keys)
            .distinct()
            .withColumn("counts", self._first_counts())
        )
        for _ in range(self.iterations):
            with_counts = skew_join(
                skew_join(first_entries, topic_counts, join_keys),
                self._totals(topic_counts),
                ["model"],
            )
            block_counts = self._draw(
                _partition_by_bin(
                    with_counts.unionByName(other_entries), num_partitions
                ),
                1,
            )
            topic_counts = materialize(
                block_counts.groupBy(*join_keys).agg(self._sums().alias("counts"))
            )
        return skew_join(topic_counts, self._totals(topic_counts), ["model"])

    def _first_counts(self) -> Column:
        """Return near-uniform initial counts that depend only on the term, to break symmetry between topics."""
        noise = (
            F.xxhash64("term", F.lit(topic), F.lit(SEED)) / 2.0**63
            for topic in range(self.topics)
        )
        return F.array(*(1 + INIT_SPREAD * sample for sample in noise))

    def _draw(
        self, binned: DataFrame, iterations: int, num_words: int | None = None
    ) -> DataFrame:
        params = self.topics, self.prior, iterations, num_words
        return binned.groupBy("bin").applyInArrow(
            lambda entries: fit_blocks(entries, *params), TABLE_SCHEMA
        )

    def _sums(self, plus: float = 0.0) -> Column:
        return F.array(
            *(F.sum(F.col("counts")[topic] + plus) for topic in range(self.topics))
        )

    def _totals(self, topic_counts: DataFrame) -> DataFrame:
        return topic_counts.groupBy("model").agg(
            self._sums(plus=self.prior).alias("totals")
        )


def _entries(documents: DataFrame) -> DataFrame:
    return terms.count_terms_per_document(
        documents, "bin", "model", "block", "document", "documents"
    )


def _partition_by_bin(entries: DataFrame, num_partitions: int) -> DataFrame:
    """Assign bins to partitions round-robin. Hash partitioning would overload some and leave others empty."""
    return entries.repartitionById(num_partitions, "bin")


def _empty_counts() -> Column:
    """Return an empty array to use instead of null, as Spark is very slow to pass long runs of null arrays to a task."""
    return F.array().cast("array<double>")


def _term_block_window() -> WindowSpec:
    return Window.partitionBy("term", "bin", "model", "block")


def _with_weights(entries: DataFrame, doc_count: Column) -> DataFrame:
    """Add a TF-IDF ``weight`` and keep the entries where it is positive.

    ``is_first`` flags one entry per term and block; only that entry needs to carry the counts.
    """
    weight = (F.col("term_count") * text.idf(F.col("documents"), doc_count)).alias(
        "weight"
    )
    is_first = (
        F.col("document")
        .eqNullSafe(F.min("document").over(_term_block_window()))
        .alias("is_first")
    )
    return entries.select(
        "bin", "model", "block", "document", "term", weight, is_first
    ).filter("weight > 0")
