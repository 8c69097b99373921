"""Tests for tokenizing Arrow batches of text within a task."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candor.functions import text

TEXTS = [
    "skipped",
    "Don't STOP",
    "now",
    "",
    None,
    "café İzmir Kelvin 😀x",
    "4 u\t'\n",
    "!",
    "end",
]


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_tokenize_batch_matches_spark_tokenization(spark, kind):
    reviews_df = spark.createDataFrame(pa.table({"review": TEXTS}))
    lowercased, expected_words = (
        reviews_df.select(
            text.lowercase_text(F.col("review")), text.words(F.col("review"))
        )
        .toArrow()
        .columns
    )
    texts = pa.array(lowercased.to_pylist(), kind)
    for batch_slice in (slice(None), slice(1, -1), slice(3, 5), slice(0, 0)):
        assert (
            text.tokenize_batch(texts[batch_slice]).to_pylist()
            == expected_words.to_pylist()[batch_slice]
        )
