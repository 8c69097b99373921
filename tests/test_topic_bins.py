"""Tests for the input rows passed to grouped LDA training tasks."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candor.models.grouped_topics import GroupedLDA
from candor.operators import terms


@pytest.mark.parametrize("characters_per_block", [10_000, 200])
def test_term_counts_are_sent_once_per_block(spark, monkeypatch, characters_per_block):
    reviews = ["clean room", "noisy room", "clean pool", "noisy street"] * 10
    documents_df = spark.createDataFrame(
        pa.table({"model": [7] * 40, "document": range(40), "review": reviews})
    )
    inputs, original_draw = [], GroupedLDA._draw
    monkeypatch.setattr(
        GroupedLDA,
        "_draw",
        lambda lda, df, *args: inputs.append(df) or original_draw(lda, df, *args),
    )
    lda = GroupedLDA(
        topics=2, iterations=1, words=3, characters_per_block=characters_per_block
    )

    assert lda.top_words(terms.with_words(documents_df)).count() == 6
    copy_count = F.count_if(F.size("counts") > 0).alias("copies")
    term_stats_df = (
        inputs[-1]
        .groupBy("block", "term")
        .agg(copy_count, F.count("*").alias("entries"))
    )
    assert tuple(
        term_stats_df.agg(F.min("copies"), F.max("copies"), F.sum("entries")).first()
    ) == (1, 1, 80)
