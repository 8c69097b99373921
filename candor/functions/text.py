"""Per-row tokenization and term counts for review text."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from candor.functions.binding import bind_value

WORD = "[a-z']+"


def lowercase_text(text: Column) -> Column:
    return F.lower(F.coalesce(text, F.lit("")))


def words(text: Column) -> Column:
    """Tokenize the lowercased text into runs of letters and apostrophes, in order. Null yields an empty array."""
    return F.regexp_extract_all(lowercase_text(text), F.lit(WORD), 0)


def tokenize_batch(texts: pa.Array) -> pa.LargeListArray:
    """Tokenize like ``words``, but inside a task. The texts must already be normalized with ``lowercase_text``.

    Transferring whole texts to a task is much cheaper than transferring individual tokens. Tokens are ASCII,
    so they can be matched directly on the UTF-8 bytes.
    """
    _, offsets, data = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    in_token = np.array([bool(re.fullmatch(WORD, chr(byte))) for byte in range(256)])[
        data
    ]
    after_boundary = np.concatenate([[True], ~in_token])
    after_boundary[offsets] = True
    is_start = in_token & after_boundary[:-1]
    token_bytes = data[in_token]
    token_offsets = np.append(np.flatnonzero(is_start[in_token]), len(token_bytes))
    tokens = pa.LargeStringArray.from_buffers(
        len(token_offsets) - 1, pa.py_buffer(token_offsets), pa.py_buffer(token_bytes)
    )
    return pa.LargeListArray.from_arrays(
        np.searchsorted(np.flatnonzero(is_start), offsets), tokens
    )


def term_counts(tokens: Column) -> Column:
    """Return ``(term, term_count)`` for each distinct token, in code point order.

    Run-length encoding the sorted tokens avoids the shuffle that grouping by document and term would require.
    """

    def run_length_encode(sorted_tokens: Column) -> Column:
        positions = F.sequence(F.lit(0), F.size(sorted_tokens))
        return bind_value(
            F.filter(
                positions,
                lambda i: ~F.get(sorted_tokens, i).eqNullSafe(
                    F.get(sorted_tokens, i + 1)
                ),
            ),
            lambda run_ends: F.transform(
                run_ends,
                lambda end, i: F.struct(
                    F.get(sorted_tokens, end).alias("term"),
                    (end - F.coalesce(F.get(run_ends, i - 1), F.lit(-1))).alias(
                        "term_count"
                    ),
                ),
            ),
        )

    return bind_value(F.sort_array(tokens), run_length_encode)


def idf(total_docs: Column, doc_count: Column) -> Column:
    """Return the smoothed inverse document frequency of a term found in ``doc_count`` of ``total_docs`` documents."""
    return F.ln((total_docs + 1) / (doc_count + 1))
