"""Tokenize texts within a Spark task, caching token ids so each distinct word is encoded only once."""

from __future__ import annotations

import itertools
import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from candor.llm.batches import lengths_to_offsets, concat_ranges

# Cache size limit, in pieces (about 100 MB).
REMEMBERED_PIECES = 1 << 21

# Brackets and pipes are excluded because they appear in special token names.
_CLOSING_MARKS = '!"#$%&)*,.:;?'
_SEPARATOR = " \x01 "
_SPACE, _LETTER, _MARK = 1, 2, 3
_BYTE_KINDS = np.zeros(256, np.uint8)
_BYTE_KINDS[list(string.whitespace.encode())] = _SPACE
_BYTE_KINDS[list(string.ascii_letters.encode())] = _LETTER
_BYTE_KINDS[list(_CLOSING_MARKS.encode())] = _MARK


class Encoder:
    """Encode texts with a tokenizer loaded from JSON, without truncating, padding or adding special tokens.

    If the tokenizer supports it (``by_piece``), texts are split into pieces at whitespace and between a letter
    and closing punctuation, and the token ids of each piece are cached. This is many times faster.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()
        self.by_piece = self._cuts_between_pieces()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        return (
            self._encode_pieces(texts) if self.by_piece else self._encode_whole(texts)
        )

    def _cuts_between_pieces(self) -> bool:
        """Check that every type of piece boundary preserves the token ids and that no added token is split."""
        samples = [
            f"the{letter}{mark} {mark}a"
            for letter in string.ascii_letters
            for mark in _CLOSING_MARKS
        ]
        samples += [
            f"{space}of{space}the{space * 3}1{space}2.{space}.é{space}"
            for space in string.whitespace
        ]
        samples += [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        texts = pa.array(samples)
        return all(
            map(np.array_equal, self._encode_pieces(texts), self._encode_whole(texts))
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        id_lists = []
        for start in range(0, len(texts), 32):
            encodings = self.tokenizer.encode_batch_fast(
                texts[start : start + 32].to_pylist(), False, False
            )
            id_lists += [encoding.ids for encoding in encodings]
        lengths = np.fromiter(map(len, id_lists), np.int64)
        return np.fromiter(
            itertools.chain.from_iterable(id_lists), np.uint32
        ), lengths_to_offsets(lengths)

    def _encode_joined(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_encode_whole``, but faster: join pieces with a separator, encode, then split on its token id."""
        words = pieces.to_numpy(zero_copy_only=False)
        texts = [
            _SEPARATOR.join(words[start : start + 256]) + _SEPARATOR
            for start in range(0, len(words), 256)
        ]
        ids, _ = self._encode_whole(pa.array(texts, pa.string()))
        separator_ids = self.tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
        ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) != 1 or len(ends) != len(pieces):
            return self._encode_whole(pieces)
        return np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))

    def _encode_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces, text_offsets = _split_into_pieces(texts)
        dict_encoded = pieces.dictionary_encode()
        cache_idx = self._remember(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        lengths = np.diff(self._offsets)[cache_idx]
        return (
            self._ids[concat_ranges(self._offsets[cache_idx], lengths)],
            lengths_to_offsets(lengths)[text_offsets],
        )

    def _remember(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct piece, encoding and caching any misses."""
        if len(self._pieces) > REMEMBERED_PIECES:
            self._forget()
        # Look up the cached pieces in the input so the hash table is built on the smaller side.
        matches = pc.index_in(self._pieces, pieces)
        cache_idx = np.full(len(pieces), -1)
        cache_idx[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = pieces.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._pieces) + np.arange(len(misses))
        ids, offsets = self._encode_joined(misses)
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._offsets = np.concatenate([self._offsets, offsets[1:] + len(self._ids)])
        self._ids = np.concatenate([self._ids, ids])
        return cache_idx

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_string())
        self._offsets = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)


def _split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the pieces of all texts as a flat array and each text's offset into it."""
    padded = pc.binary_join_element_wise(
        texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
    )
    text_starts = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    data = np.frombuffer(padded.buffers()[2], np.uint8, text_starts[-1])
    kinds = _BYTE_KINDS.take(data)
    prev_kinds = np.roll(kinds, 1)
    is_non_space = kinds != _SPACE
    is_piece_start = is_non_space & (
        (prev_kinds == _SPACE) | ((prev_kinds == _LETTER) & (kinds == _MARK))
    )
    piece_bytes = data[is_non_space]
    offsets = np.append(np.flatnonzero(is_piece_start[is_non_space]), len(piece_bytes))
    pieces = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(piece_bytes)
    )
    return pieces, np.searchsorted(np.flatnonzero(is_piece_start), text_starts)
