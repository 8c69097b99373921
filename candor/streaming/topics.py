"""A topic model trained incrementally as reviews stream into the archive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from candor.models.topics import TOPICS, TopicModel, topic_vectors, write_words
from candor.operators import terms
from candor.session import run_concurrently
from candor.sources.tables import Tables
from candor.storage import folders
from candor.storage.scratch import materialize
from candor.storage.versions import VersionStore
from candor.streaming.runner import StreamJob


class IncrementalTopicModel(StreamJob):
    """Updates the term counts and topics with each micro-batch, and writes the top words to ``lda/<batch>``.

    Reviews are never reprocessed, so each is weighted by the IDF as of its own batch. The vocabulary
    is rebuilt for every batch, and each term carries over its per-topic counts.
    Every version in ``topic_model`` is a complete model that ``review_topic_mix`` can use.
    """

    inputs = ["review_archive"]

    def __init__(self, tables: Tables, folder: str | None = None, topics: int = TOPICS):
        super().__init__(tables, folder)
        self.topics = topics
        self.sizes = self._versions("corpus_sizes", "documents bigint")
        self.totals = self._versions(
            "terms", "term string, total_count bigint, doc_count bigint"
        )
        self.models = self._versions(
            "topic_model", "term string, slot bigint, idf double, counts array<double>"
        )
        self.words = self._versions(
            "words", "topic int, rank_no int, term string, probability double"
        )

    def writer(self, review_archive: DataFrame) -> DataStreamWriter:
        return self._handling(review_archive.select("review"), self._learn)

    def read(self) -> DataFrame:
        return self.words.latest()

    def _learn(self, batch_df: DataFrame, batch_id: int) -> None:
        vocabulary = self._vocabulary_after(batch_df, batch_id)
        previous_model = TopicModel.over(
            vocabulary, self.models.latest(before=batch_id), self.topics
        )
        model = previous_model.learn(topic_vectors(batch_df, vocabulary))
        self._add_all(
            batch_id, {self.models: model.table(), self.words: model.top_words()}
        )
        folders.write_atomically(
            self.spark,
            f"{self.folder}/lda/{batch_id:010d}",
            partial(write_words, self.words.latest()),
        )

    def _vocabulary_after(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        batch_counts = terms.aggregate_term_counts(
            terms.with_tokens(batch_df, self.tables["stop_words"])
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("total_count", "doc_count")]
        totals = (
            self.totals.latest(before=batch_id)
            .unionByName(batch_counts)
            .groupBy("term")
            .agg(*sum_exprs)
        )
        sizes = self.sizes.latest(before=batch_id).union(batch_df.agg(F.count("*")))
        self._add_all(
            batch_id,
            {
                self.totals: totals,
                self.sizes: sizes.agg(F.sum("documents").alias("documents")),
            },
        )
        num_documents = self.sizes.latest().first()[0]
        return materialize(
            terms.with_idf(terms.select_top_terms(self.totals.latest()), num_documents)
        )

    def _add_all(self, batch_id: int, updates: dict[VersionStore, DataFrame]) -> None:
        run_concurrently(
            self.spark,
            *(partial(store.add, batch_id, df) for store, df in updates.items()),
        )


def stream_topic_model(
    spark: SparkSession, data_dir: str, output: str | None = None, topics: int = TOPICS
) -> DataFrame:
    """Update the topic model as reviews stream in, and return each topic's top words after the last batch."""
    return IncrementalTopicModel(Tables(spark, data_dir), output, topics).catch_up()
