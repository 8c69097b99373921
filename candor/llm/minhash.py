"""Compute shingle sets and MinHash LSH band keys for a batch of texts within a task.

Signatures use one-permutation hashing (Li, Owen and Zhang, 2012): each shingle is hashed once and assigned
to one bin, which keeps its minimum hash. Empty bins are filled by optimal densification (Shrivastava, 2017),
so the probability that two signatures match in a bin equals the Jaccard similarity of their sets.
"""

from __future__ import annotations

import itertools
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from candor.llm.batches import lengths_to_offsets, concat_ranges

MAX_BINS = 320
# False negative rate: the probability that two sets at the threshold share no band. It drops sharply above it.
MISS_RATE = 1e-6

_EMPTY = np.uint64(2**64 - 1)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class Banding(NamedTuple):
    bands: int
    bins_per_band: int

    @classmethod
    def for_threshold(cls, threshold: float) -> Banding:
        """Choose the widest bands that meet ``MISS_RATE`` within ``MAX_BINS``, to minimize false positives."""
        for bins_per_band in range(32, 0, -1):
            num_bands = math.ceil(
                math.log(MISS_RATE)
                / math.log1p(-min(threshold**bins_per_band, 1 - MISS_RATE / 2))
            )
            if num_bands * bins_per_band <= MAX_BINS:
                break
        return cls(num_bands, bins_per_band)


class ShingleSets(NamedTuple):
    """Each text's distinct 64-bit shingle hashes, concatenated into one array, and the size of each set."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        word_hashes, word_counts = _hash_words(texts)
        shingle_counts = np.where(
            word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
        )
        # Zero-pad each text so that a short one still produces one full shingle.
        padded_offsets = lengths_to_offsets(word_counts + shingle_words)
        padded = np.zeros(padded_offsets[-1] + shingle_words, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes
        rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for shift in range(shingle_words):
            rolling_hashes *= _GOLDEN
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        hashes = _mix_bits(
            rolling_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
        )

        shingle_offsets = lengths_to_offsets(shingle_counts)
        for start, stop in itertools.pairwise(shingle_offsets.tolist()):
            hashes[start:stop].sort()
        is_first_occurrence = hashes != np.roll(hashes, 1)
        is_first_occurrence[shingle_offsets[:-1][shingle_counts > 0]] = True
        return cls(
            hashes[is_first_occurrence],
            np.diff(lengths_to_offsets(is_first_occurrence)[shingle_offsets]),
        )

    def digests(self) -> pa.Array:
        """Return a 16-byte digest per set. Identical sets have identical digests."""
        prefix_sums = (
            np.append(np.uint64(0), np.cumsum(hashes))
            for hashes in (self.hashes, _mix_bits(self.hashes))
        )
        digest_halves = [
            np.diff(sums[lengths_to_offsets(self.sizes)]) for sums in prefix_sums
        ]
        return pa.array(
            [row.tobytes() for row in np.column_stack(digest_halves)], pa.binary()
        )

    def signatures(self, num_bins: int) -> np.ndarray:
        """Return the MinHash signature matrix, with one row of ``num_bins`` hashes per set."""
        min_hashes = np.full((len(self.sizes), num_bins), _EMPTY)
        row_offsets = np.repeat(np.arange(len(self.sizes)) * num_bins, self.sizes)
        np.minimum.at(
            min_hashes.reshape(-1),
            row_offsets + (self.hashes % np.uint64(num_bins)).view(np.int64),
            self.hashes,
        )

        # Fill each empty bin from the first non-empty bin in its own random probe sequence, shared by all sets.
        densified = min_hashes.copy()
        rows, empty_bins = np.nonzero(
            (min_hashes == _EMPTY) & (self.sizes > 0)[:, None]
        )
        probes = _mix_bits(np.arange(1, num_bins + 1, dtype=np.uint64))
        while len(rows):
            probes += _GOLDEN
            probed_hashes = min_hashes[
                rows,
                (_mix_bits(probes) % np.uint64(num_bins)).view(np.int64)[empty_bins],
            ]
            densified[rows, empty_bins] = probed_hashes
            rows = rows[probed_hashes == _EMPTY]
            empty_bins = empty_bins[probed_hashes == _EMPTY]
        return densified

    def band_keys(self, banding: Banding) -> np.ndarray:
        """Return one row of LSH bucket keys per set, hashing each signature band together with its index."""
        bands = self.signatures(math.prod(banding)).reshape(len(self.sizes), *banding)
        keys = np.arange(banding.bands, dtype=np.uint64)
        for bin_index in range(banding.bins_per_band):
            keys = _mix_bits(keys * _GOLDEN + bands[:, :, bin_index])
        return keys.view(np.int64)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ASCII-lowercased words and the word count of each text."""
    tokenized = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = tokenized.flatten().cast(pa.binary())
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(words).to_numpy() > 0
    word_counts = np.diff(
        lengths_to_offsets(is_word)[
            lengths_to_offsets(pc.list_value_length(tokenized).to_numpy())
        ]
    )
    return hashes[encoded.indices.to_numpy()[is_word]], word_counts


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))
