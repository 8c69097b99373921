"""Tests that feature vectors match MLlib's, even when the vocabulary or stop word list is too large to broadcast."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    IDF,
    CountVectorizer,
    RegexTokenizer,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.sql import functions as F

from candor.functions import text
from candor.functions.numbers import finite_or_zero
from candor.operators import terms
from candor.operators.features import NUMERIC_NAMES, FeatureSpace
from candor.schemas import NUMERIC_FEATURES, require_review_columns
from candor.sources.tables import Tables
from candor.storage.scratch import materialize
from tests.support import assert_same_rows, executed_plan, collect_rows


@pytest.fixture(scope="module")
def tables(spark, odd_dir) -> Tables:
    return Tables(spark, odd_dir)


@pytest.fixture(scope="module")
def vocabulary(tables):
    return materialize(terms.vocabulary(tables["review_archive"], tables["stop_words"]))


def test_vectors_match_mllib_pipeline(tables, vocabulary):
    finite_columns = {name: finite_or_zero(F.col(name)) for name in NUMERIC_FEATURES}
    archive_df = (
        tables["review_archive"].fillna({"review": ""}).withColumns(finite_columns)
    )
    stop_words = [row.word for row in tables["stop_words"].collect()]
    stages = [
        RegexTokenizer(
            inputCol="review", outputCol="words", pattern=text.WORD, gaps=False
        ),
        StopWordsRemover(inputCol="words", outputCol="tokens", stopWords=stop_words),
        CountVectorizer(inputCol="tokens", outputCol="counts"),
        IDF(inputCol="counts", outputCol="tfidf"),
        VectorAssembler(inputCols=["tfidf", *NUMERIC_FEATURES], outputCol="vector"),
    ]
    model = Pipeline(stages=stages).fit(archive_df)
    feature_names = [*model.stages[2].vocabulary, *NUMERIC_NAMES]
    expected = [
        {
            "row_id": row_id,
            "feature": feature_names[slot],
            "weight": float(vector[int(slot)]),
        }
        for row_id, vector in model.transform(archive_df)
        .select("row_id", "vector")
        .collect()
        for slot in np.flatnonzero(vector.toArray())
    ]
    entries_df = FeatureSpace.of(vocabulary).entries(tables["review_archive"], "row_id")
    assert_same_rows(collect_rows(entries_df.drop("slot")), expected)


def test_broadcast_and_joined_vocabulary_produce_same_vectors(tables, vocabulary):
    broadcast_space = FeatureSpace.of(vocabulary)
    join_space = FeatureSpace.of(vocabulary, broadcast_bytes=0)
    broadcast_df, joined_df = (
        space.vectors(tables["review_archive"], "row_id")
        for space in (broadcast_space, join_space)
    )
    assert broadcast_space.is_small and not join_space.is_small
    assert "Exchange" not in executed_plan(broadcast_df)
    assert_same_rows(collect_rows(joined_df), collect_rows(broadcast_df))


def test_inlined_and_joined_stop_words_produce_same_tokens(tables):
    inlined_df, joined_df = (
        terms.with_tokens(tables["review_archive"], tables["stop_words"], limit)
        for limit in (100, 1)
    )
    assert_same_rows(
        collect_rows(joined_df.select("row_id", "tokens")),
        collect_rows(inlined_df.select("row_id", "tokens")),
    )


@pytest.mark.parametrize("size", [7, 10**6])
def test_vocabulary_truncation_is_independent_of_partitioning(tables, vocabulary, size):
    truncated_df = terms.vocabulary(
        tables["review_archive"].repartition(7), tables["stop_words"], size
    )
    assert_same_rows(
        collect_rows(truncated_df),
        collect_rows(vocabulary.filter(F.col("slot") < size)),
    )


def test_missing_stop_words_table_defaults_to_english(spark, tmp_path):
    review_df = spark.range(1).withColumn("review", F.lit("The room wasn't clean"))
    assert terms.with_tokens(
        review_df, Tables(spark, str(tmp_path))["stop_words"]
    ).first().tokens == ["room", "clean"]


def test_rejects_invalid_review_schema(tables):
    with pytest.raises(
        ValueError,
        match="uid should be string but is missing; rating should be double but is string",
    ):
        require_review_columns(
            tables["review_archive"].drop("uid").withColumn("rating", F.lit("5"))
        )
