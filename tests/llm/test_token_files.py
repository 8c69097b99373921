from __future__ import annotations

import itertools
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candor.llm import encoding, jobs
from candor.llm.token_files import Shard, read_token_files, write_token_files
from tests import support
from tests.llm.corpus import documents, edge_case_rows, random_text, sample_rows

WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Whitespace variants, punctuation, combining characters, contractions and a special token.
FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0'.,!<|>1\u0338\u0301\u1100\u1161\0\1éΣİ😀A",
    "it",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return encoding.Encoder(Path(WORD_BPE).read_text())


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        min_size=1,
    )
)
def test_cached_piecewise_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:stop].tolist() for start, stop in itertools.pairwise(offsets)
    ] == expected


def test_encoding_is_correct_after_cache_overflow(encoder, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_PIECES", 10)
    for text in (random_text(1, 50), random_text(2, 50), random_text(1, 50)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == encoder.tokenizer.encode(text).ids
        )


def test_piecewise_encoding_requires_tokenizer_that_drops_whitespace(encoder):
    assert encoder.by_piece
    assert not encoding.Encoder(Path(BYTE_BPE).read_text()).by_piece


@pytest.mark.parametrize(
    ("tokenizer_file", "end_id", "id_bytes"), [(WORD_BPE, 2, 2), (BYTE_BPE, 70_000, 4)]
)
def test_token_files_round_trip_all_rows_in_order(
    spark, tmp_path, tokenizer_file, end_id, id_bytes
):
    rows = [
        *edge_case_rows(),
        *((1000 - i, random_text(i, i % 40)) for i in range(200)),
    ]
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest_df = write_token_files(
            documents(spark, rows), str(tmp_path), tokenizer_file, end_id
        )
    shards = manifest_df.sort("shard").collect()
    token_rows = read_token_files(spark, str(tmp_path)).sort("start").collect()

    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = [
        (
            row[0],
            [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, end_id],
        )
        for row in rows
    ]
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in token_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert [row.doc_id for row in token_rows] == [
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in token_rows] == [
        0,
        *itertools.accumulate(row.n_tokens for row in token_rows),
    ][:-1]

    assert len(shards) > 1 and {shard.id_bytes for shard in shards} == {id_bytes}
    all_tokens = np.concatenate(
        [
            np.memmap(tmp_path / f"{shard.name}.tokens", f"<u{id_bytes}", "r")
            for shard in shards
        ]
    )
    assert all_tokens.tolist() == [token for _, ids in actual for token in ids]
    assert (
        Shard(str(tmp_path), shards[0].name, id_bytes).tokens(1, 2).tolist()
        == actual[1][1]
    )


def test_ignores_orphaned_shards_and_refuses_to_overwrite_completed_corpus(
    spark, tmp_path
):
    (tmp_path / "shard-of-a-lost-task.tokens").write_bytes(b"\1\2\3")
    docs_df = documents(spark, [(1, "one")])
    write_token_files(docs_df, str(tmp_path), WORD_BPE, 2)
    assert read_token_files(spark, str(tmp_path)).count() == 1
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), WORD_BPE, 2)


def test_empty_input_produces_empty_corpus(spark, tmp_path):
    assert (
        write_token_files(documents(spark, []), str(tmp_path), WORD_BPE, 2).count() == 0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_job_reports_offsets_and_checksums(spark, sample_dir):
    rows = sorted(sample_rows(sample_dir), key=lambda row: row["doc_id"])
    encoded_docs = Tokenizer.from_file(WORD_BPE).encode_batch(
        [row["text"] or "" for row in rows], add_special_tokens=False
    )
    expected, start = [], 0
    for row, encoded_doc in zip(rows, encoded_docs):
        ids = np.array([*encoded_doc.ids, 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert (
        sorted(map(tuple, jobs.tokenize_documents(spark, sample_dir).collect()))
        == expected
    )
