"""Build corpora from training and unlabeled reviews, and deduplicate the review archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candor.operators.ordering import latest_per_key
from candor.schemas import NUMERIC_FEATURES, REVIEW_COLUMNS, require_review_columns

LOAD_ORDER = ["loaded_at", "row_id"]
DOCUMENT_KEY = ["is_training", "source_id", "page_offset", "block_no"]


def get_latest_reviews(review_archive: DataFrame) -> DataFrame:
    """Return the most recently loaded row for each review."""
    return latest_per_key(review_archive, ["id"], LOAD_ORDER)


def label_corpus_rows(
    reviews: DataFrame, is_training: bool, source_id_col: str, *columns: str
) -> DataFrame:
    """Select an ``is_training`` flag, ``source_id_col`` as ``source_id``, ``columns`` and the review columns."""
    return require_review_columns(reviews).select(
        F.lit(is_training).alias("is_training"),
        F.col(source_id_col).alias("source_id"),
        *columns,
        *REVIEW_COLUMNS,
    )


def select_request_texts(corpus: DataFrame) -> DataFrame:
    """Select the request ID, position, ``id`` and ``review`` of non-training rows from ``build_request_corpus``."""
    request_documents = corpus.filter(~F.col("is_training"))
    return request_documents.select(
        F.col("source_id").alias("request_id"),
        "page_offset",
        "block_no",
        "id",
        "review",
    )


def build_request_corpus(
    request_reviews: DataFrame, training_reviews: DataFrame
) -> DataFrame:
    """Union request and training reviews into feature inputs keyed by ``DOCUMENT_KEY``, keeping duplicates."""
    position_cols = ["page_offset", "block_no"]
    test_df = label_corpus_rows(request_reviews, False, "request_id", *position_cols)
    training_df = label_corpus_rows(
        training_reviews.withColumns(dict.fromkeys(position_cols, F.lit(0))),
        True,
        "line_id",
        *position_cols,
    )
    return test_df.unionByName(training_df).select(
        *DOCUMENT_KEY, "id", "review", *NUMERIC_FEATURES
    )
