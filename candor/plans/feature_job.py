"""The feature job: build feature vectors, review texts and topic words from fetched pages and training files."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candor.models.topics import TopicModel, topic_vectors, write_words
from candor.operators import harvest, terms
from candor.operators.corpus import (
    DOCUMENT_KEY,
    build_request_corpus,
    select_request_texts,
)
from candor.operators.features import FeatureSpace
from candor.schemas import VECTOR
from candor.session import run_concurrently
from candor.sources import feature_files, training_files
from candor.sources.tables import Request, Tables
from candor.storage import folders
from candor.storage.review_texts import write_review_lines
from candor.storage.scratch import materialize, output_folder, write_table

DEFAULT_RUN = "batch"
OUTPUTS = ["training", "test", "reviews", "lda", "vocabulary", "rejected"]


class FeatureJobResult(NamedTuple):
    """Outputs of the feature job: the corpus, its feature space, and the training and test vectors."""

    corpus: DataFrame
    space: FeatureSpace
    training: DataFrame
    test: DataFrame

    def entries(self) -> DataFrame:
        """Return one row per document and non-zero feature."""
        entry = F.inline(F.arrays_zip(*VECTOR)).alias("slot", "weight")
        entries = self.training.unionByName(self.test).select(
            *DOCUMENT_KEY, "id", entry
        )
        return self.space.attach(entries, on="slot").select(
            *DOCUMENT_KEY, "id", "slot", "feature", "weight"
        )


def run_feature_job(
    tables: Tables,
    run: str,
    output: str,
    dense: bool = False,
    texts_by_request: bool = False,
) -> FeatureJobResult:
    """Featurize all requests' reviews and the training lines as one corpus, and fit a topic model on it.

    Writes these folders in ``output``, and fails before doing any work if one of them exists:

    - ``<run>-training`` and ``<run>-test``: tables of sparse vectors or, with ``dense``, the
      feature files that the scoring job reads
    - ``<run>-reviews``: the test reviews as ``id<TAB>text`` lines; with ``texts_by_request``,
      partitioned by request
    - ``<run>-lda``: the top twenty words for each of five topics
    - ``<run>-vocabulary``: the slot and IDF of each term
    - ``<run>-rejected``: the training lines that do not match the review schema, with the reason
    """
    spark = tables.spark
    paths = {name: f"{output}/{run}-{name}" for name in OUTPUTS}
    folders.require_paths_absent(spark, *paths.values())

    parsed_lines = training_files.parse(tables["training_lines"])
    documents = build_request_corpus(
        harvest.build_request_reviews(tables),
        training_files.select_valid_reviews(parsed_lines),
    )
    corpus, _ = run_concurrently(
        spark,
        lambda: materialize(documents, spread=True),
        lambda: training_files.rejected(parsed_lines).write.parquet(paths["rejected"]),
    )
    vocabulary, _ = run_concurrently(
        spark,
        lambda: write_table(
            terms.vocabulary(corpus, tables["stop_words"]), paths["vocabulary"]
        ),
        lambda: write_review_lines(
            select_request_texts(corpus), paths["reviews"], texts_by_request
        ),
    )
    space = FeatureSpace.of(vocabulary)

    def write_vectors(split: str) -> DataFrame:
        vectors = space.vectors(
            corpus.filter(F.col("is_training") == (split == "training")),
            *DOCUMENT_KEY,
            "id",
        )
        if not dense:
            return write_table(vectors, paths[split])
        vectors = materialize(vectors)
        feature_files.write(vectors, space.width, paths[split])
        return vectors

    training, test = run_concurrently(
        spark, partial(write_vectors, "training"), partial(write_vectors, "test")
    )
    write_words(
        TopicModel.blank(vocabulary).learn(training.unionByName(test)).top_words(),
        paths["lda"],
    )
    return FeatureJobResult(corpus, space, training, test)


def build_review_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: str = DEFAULT_RUN,
    dense: bool = False,
    request: Request | None = None,
    training: str | None = None,
    texts_by_request: bool = False,
) -> DataFrame:
    """Build features, review texts and topic words from fetched pages and training files.

    All open requests form one corpus, unless ``request`` specifies a single location, business and request.
    ``training`` is a path or glob of training files to use instead of the ``training_lines`` table.
    See ``run_feature_job`` for the outputs. Returns one row per document and non-zero feature.
    """
    tables = Tables(spark, data_dir).for_request(request).with_training_files(training)
    return run_feature_job(
        tables, run, output_folder(spark, output), dense, texts_by_request
    ).entries()


def discover_topic_words(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: str = DEFAULT_RUN,
    request: Request | None = None,
    training: str | None = None,
) -> DataFrame:
    """Fit only the topic model on fetched pages and training files; write twenty words per topic to ``<run>-lda``.

    Topics depend only on the review text, so no profile page is read. See ``build_review_features``
    for the options. Returns each top word with its ``probability`` in its topic.
    """
    tables = Tables(spark, data_dir).for_request(request).with_training_files(training)
    folder = f"{output_folder(spark, output)}/{run}-lda"
    folders.require_paths_absent(spark, folder)
    request_reviews = harvest.build_request_texts(
        harvest.get_valid_requests(tables["trust_requests"]), tables
    )
    training_reviews = training_files.select_valid_reviews(
        training_files.parse(tables["training_lines"])
    )
    corpus = materialize(
        request_reviews.select("review").union(training_reviews.select("review")),
        spread=True,
    )
    vocabulary = materialize(terms.vocabulary(corpus, tables["stop_words"]))
    top_words = (
        TopicModel.blank(vocabulary)
        .learn(topic_vectors(corpus, vocabulary))
        .top_words()
    )
    write_words(top_words, folder)
    return top_words
