"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random +1/-1 vector. A trigram's vector is the element-wise product of its
letter vectors, each rotated by its position, and a text's profile is the sum of its trigram vectors.
A language's prototype is the sum of its texts' profiles, so training is a single distributed integer sum.

A profile's concentration is its norm divided by its trigram count, and is high for short or repetitive texts.
A text's expected cosine similarity to its language is roughly the language's concentration divided by its own.
A text that scores far below that is in another language, even if it shares the alphabet and thus some trigrams.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candor.llm.batches import split_batches, prefer_small_batches
from candor.llm.tables import pack_rows, text_or_empty

UNDETERMINED = "und"
DIMENSIONS = 2048
# Prototypes are shipped to every task, so their number is capped.
MAX_LANGUAGES = 1024
# Unrelated profiles have cosine similarities around 0, with a standard deviation of 1 / sqrt(dimensions).
NOISE_DEVIATIONS = 3
# Minimum ratio of actual to expected cosine similarity for a long text. Other languages with the same alphabet reach
# about 0.25. For a text with n distinct trigrams, the ratio varies by about 1 / sqrt(n).
MIN_FIT = 0.5

_BLOCK_BYTES, _BLOCK_ROWS = 1 << 20, 256
_TRIGRAMS_AT_ONCE = 2048


class Profiles(NamedTuple):
    """Summed trigram vectors, one per row, with each row's total (``trigrams``) and ``distinct`` trigram counts."""

    sums: np.ndarray
    trigrams: np.ndarray
    distinct: np.ndarray

    def plausible_cosines(self, language_concentrations: np.ndarray) -> np.ndarray:
        """Return the minimum cosine similarity each text needs to match a language of the given concentration."""
        expected = np.minimum(
            language_concentrations * self.trigrams / _row_norms(self.sums), 1
        )
        return expected * (
            MIN_FIT - NOISE_DEVIATIONS / np.sqrt(np.maximum(self.distinct, 1))
        )


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-prototype classifier: languages sorted ascending, each with a unit-norm prototype and a concentration."""

    languages: list[str]
    prototypes: np.ndarray
    concentrations: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, dimensions: int = DIMENSIONS) -> LanguageModel:
        """Train on the full ``text`` of every row with a ``lang`` label. Rows are not deduplicated.

        Rows with no label or no letters are ignored. If no rows remain, the model has no languages.
        """
        if dimensions % 8:
            raise ValueError("dimensions must be a multiple of 8")
        prefer_small_batches(docs.sparkSession)

        def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = defaultdict(int)
            for batch in split_batches(batches, _BLOCK_BYTES):
                labels = batch["lang"].dictionary_encode()
                encoded = profiles(
                    batch["text"].to_pylist(), dimensions, labels.indices.to_numpy()
                )
                # Append the trigram count as an extra element so it is aggregated with the profile.
                sums_with_counts = np.column_stack([encoded.sums, encoded.trigrams])
                for language, profile in zip(
                    labels.dictionary.to_pylist(), sums_with_counts
                ):
                    sums[language] += profile.astype(np.int64)
            if sums:
                yield pa.record_batch(
                    {"lang": list(sums), "profile": list(sums.values())}
                )

        aggregated = (
            docs.select(F.col("lang").cast("string"), text_or_empty().alias("text"))
            .filter(F.isnotnull("lang"))
            .mapInArrow(sum_profiles, "lang string, profile array<bigint>")
            .select("lang", F.posexplode("profile"))
            .groupBy("lang", "pos")
            .agg(F.sum("col").alias("total"))
            .groupBy("lang")
            .agg(
                F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias(
                    "profile"
                )
            )
            .limit(MAX_LANGUAGES + 1)
            .toArrow()
        )
        if aggregated.num_rows > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        by_lang = {
            row["lang"]: row["profile"]
            for row in aggregated.sort_by("lang").to_pylist()
            if any(row["profile"])
        }
        totals = np.array(list(by_lang.values()), float).reshape(-1, dimensions + 1)
        sums = totals[:, :-1]
        trigram_counts = totals[:, -1]
        return cls(
            list(by_lang), _normalize_rows(sums), _row_norms(sums) / trigram_counts
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, nearest language ``lang_pred`` and cosine similarity ``score``, clipped at 0.

        ``plausible_score`` is the minimum score expected of a text in that language, given its length and diversity.
        Predictions depend only on the full text, so duplicate rows and null ids are scored like any other row.
        Null texts and texts without letters get ``und`` with scores of 0, as do all texts if the model is empty.
        Ties resolve to the first language in sort order. Empty input returns no rows. Other columns are ignored.
        """
        return docs.select(
            "doc_id", self.nearest(text_or_empty()).alias("nearest")
        ).select("doc_id", "nearest.*")

    def keep_known(
        self,
        docs: DataFrame,
        languages: Collection[str] | None = None,
        min_score: float | None = None,
    ) -> DataFrame:
        """Filter to rows that ``identify`` assigns to ``languages`` with at least ``min_score``, keeping all columns.

        By default, all trained languages are allowed and a score must reach both the noise floor and
        ``plausible_score``. This drops long texts in unseen languages but keeps short texts, repetitive texts and
        mixes of a few trained languages. Null texts and texts without letters are always dropped. A model with no
        languages keeps all other rows.
        """
        if not self.languages:
            return docs.filter(text_or_empty().rlike(r"\p{L}"))
        noise_floor = NOISE_DEVIATIONS / self.prototypes.shape[1] ** 0.5
        default_threshold = F.greatest(F.lit(noise_floor), "nearest.plausible_score")
        meets_threshold = F.col("nearest.score") >= (
            default_threshold if min_score is None else min_score
        )
        is_allowed = F.col("nearest.lang_pred").isin(
            list(self.languages if languages is None else languages)
        )
        scored = pack_rows(docs, nearest=self.nearest(text_or_empty()))
        return scored.filter(is_allowed & meets_threshold).select("row.*")

    def nearest(self, text: Column) -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``plausible_score``. ``text`` must not be null."""
        labels = pa.array([UNDETERMINED, *self.languages])
        prototypes = self.prototypes
        concentrations = np.append(0, self.concentrations)

        @F.arrow_udf("lang_pred string, score double, plausible_score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            label_indices = [np.zeros(0, np.int64)]
            scores = [np.zeros(0)]
            thresholds = [np.zeros(0)]
            for batch in split_batches(
                [pa.record_batch({"text": texts})], _BLOCK_BYTES, _BLOCK_ROWS
            ):
                encoded = profiles(batch["text"].to_pylist(), prototypes.shape[1])
                # Column 0 ("und") is the argmax only if the text has no letters or the model has no languages.
                cosines = np.column_stack(
                    [
                        np.where(encoded.trigrams, -2, 0),
                        _normalize_rows(encoded.sums) @ prototypes.T,
                    ]
                )
                label_indices.append(cosines.argmax(axis=1))
                scores.append(cosines.max(axis=1))
                thresholds.append(
                    encoded.plausible_cosines(concentrations[label_indices[-1]])
                )
            score_columns = (
                np.concatenate(parts).clip(0, 1).round(9)
                for parts in (scores, thresholds)
            )
            columns = [labels.take(np.concatenate(label_indices)), *score_columns]
            return pa.StructArray.from_arrays(
                columns, ["lang_pred", "score", "plausible_score"]
            )

        return predict_language(text)


def profiles(
    texts: list[str], dimensions: int, groups: np.ndarray | None = None
) -> Profiles:
    """Sum trigram vectors per text, or per group if ``groups`` gives each text a 0-based group index."""
    groups = np.arange(len(texts)) if groups is None else groups.astype(np.int64)
    alphabet, trigrams, trigram_counts = _extract_trigrams(texts)
    dict_encoded = pa.array(trigrams).dictionary_encode()
    columns = dict_encoded.indices.to_numpy()
    rows = np.repeat(groups, trigram_counts)

    # A set bit represents -1, so the element-wise product of vectors is their XOR.
    digests = b"".join(
        hashlib.shake_128(letter.encode()).digest(dimensions // 8)
        for letter in alphabet
    )
    letter_bits = np.frombuffer(digests, np.uint8).reshape(len(alphabet), -1)
    letter_indices = np.unravel_index(
        dict_encoded.dictionary.to_numpy(), (len(alphabet),) * 3
    )

    sums = np.zeros((groups.max() + 1, dimensions))
    distinct_counts = np.zeros(groups.max() + 1)
    for start in range(0, len(dict_encoded.dictionary), _TRIGRAMS_AT_ONCE):
        chunk = slice(start, start + _TRIGRAMS_AT_ONCE)
        bits = np.bitwise_xor.reduce(
            [
                np.roll(letter_bits, pos, 1)[letter_indices[pos][chunk]]
                for pos in range(3)
            ]
        )
        chunk_indices = np.flatnonzero(
            (columns >= chunk.start) & (columns < chunk.stop)
        )
        flat_indices = rows[chunk_indices] * len(bits) + (
            columns[chunk_indices] - start
        )
        counts = np.bincount(flat_indices, minlength=len(sums) * len(bits)).reshape(
            len(sums), -1
        )
        distinct_counts += np.count_nonzero(counts, axis=1)
        # float32 is twice as fast, and exact for integers below 2 ** 24.
        dtype = np.float32 if len(flat_indices) < 1 << 24 else np.float64
        sums += counts.sum(axis=1, keepdims=True) - 2 * (
            counts.astype(dtype) @ np.unpackbits(bits, 1).astype(dtype)
        )
    return Profiles(sums, np.bincount(groups, trigram_counts), distinct_counts)


def _extract_trigrams(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the alphabet, all trigrams encoded as base-``len(alphabet)`` integers, and the trigram count per text.

    Letters are lowercased, each text is padded with spaces, and runs of non-letters collapse to a single space.
    """
    code_points = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), np.uint32
    )
    unique_points = np.flatnonzero(np.bincount(code_points))
    normalized_chars = [
        char.lower()[0] if char.isalpha() else " " for char in map(chr, unique_points)
    ]
    alphabet, alphabet_indices = np.unique(normalized_chars, return_inverse=True)
    symbol_lookup = np.zeros(
        unique_points[-1] + 1, np.int64 if len(alphabet) ** 3 >= 1 << 31 else np.int32
    )
    symbol_lookup[unique_points] = alphabet_indices
    symbols = symbol_lookup.take(code_points)

    # Collapse consecutive spaces (symbol 0), but keep the leading space of each text.
    text_starts = np.cumsum([0, *(len(text) + 2 for text in texts[:-1])])
    keep_mask = (symbols > 0) | np.roll(symbols > 0, 1)
    keep_mask[text_starts] = True
    symbols = symbols[keep_mask]
    lengths = np.add.reduceat(keep_mask, text_starts)

    # No trigram starts at the last two symbols of a text.
    is_trigram_start = np.ones(len(symbols), bool)
    is_trigram_start[np.cumsum(lengths) - 1] = is_trigram_start[
        np.cumsum(lengths) - 2
    ] = False
    trigram_ids = (symbols[:-2] * len(alphabet) + symbols[1:-1]) * len(
        alphabet
    ) + symbols[2:]
    return (
        alphabet.tolist(),
        trigram_ids[is_trigram_start[:-2]],
        np.maximum(lengths - 2, 0),
    )


def _row_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each integer-valued row, or 1 for an all-zero row."""
    return np.maximum(np.linalg.norm(vectors, axis=1), 1)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / _row_norms(vectors)[:, None]
