"""Helpers for processing Arrow batches in Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3_900_000


def prefer_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless the session already has a limit configured.

    Spark's default batch of 10,000 documents takes tens of megabytes, and the JVM and Python each hold several copies.
    """
    if not spark.conf.get(_BATCH_SETTING, None):
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_text_bytes: int, max_rows: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Yield slices of at most ``max_rows`` rows and ``max_text_bytes`` of ``text``. Oversized rows are yielded alone."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                int(np.searchsorted(offsets, offsets[start] + max_text_bytes, "right"))
                - 1
                - start
            )
            row_count = max(1, min(rows_within_limit, max_rows))
            yield batch.slice(start, row_count)
            start += row_count
    # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain the freed memory.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into a single array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
