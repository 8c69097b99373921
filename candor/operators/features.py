"""Build feature vectors: TF-IDF weights in the vocabulary's slots, followed by the seven numeric features."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candor.functions import text
from candor.functions.numbers import finite_or_zero
from candor.functions.text import tokenize_batch
from candor.operators import terms
from candor.operators.joins import skew_join
from candor.schemas import NUMERIC_FEATURES, VECTOR
from candor.storage.scratch import materialize

# Numeric features share a namespace with terms. The "#" prefix prevents name collisions.
NUMERIC_NAMES = [f"#{name}" for name in NUMERIC_FEATURES]

BROADCAST_BYTES = 64 << 20
BYTES_PER_FEATURE = 32


@dataclass(frozen=True)
class FeatureSpace:
    """Maps documents to vectors. A feature's weight is its raw value in the document times its ``factor``.

    ``features`` holds ``(feature, slot, factor)``. If its measured size is within the broadcast threshold
    (``is_small``), it is broadcast to avoid shuffling the documents. Otherwise a skew join is used.
    """

    features: DataFrame
    term_slots: int
    is_small: bool
    has_numerics: bool = True

    @classmethod
    def of(
        cls, vocabulary: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> FeatureSpace:
        """Build a feature space from a stored ``(term, slot, idf)`` table. Numeric features follow its last slot."""
        max_slot, size_bytes = vocabulary.agg(
            F.max("slot"), F.sum(F.octet_length("term") + BYTES_PER_FEATURE)
        ).first()
        term_slots = 0 if max_slot is None else max_slot + 1
        numeric_features = vocabulary.sparkSession.range(
            len(NUMERIC_NAMES), numPartitions=1
        ).select(
            F.lit(NUMERIC_NAMES)[F.col("id")], F.col("id") + term_slots, F.lit(1.0)
        )
        features = (
            vocabulary.select("term", "slot", "idf")
            .union(numeric_features)
            .toDF("feature", "slot", "factor")
        )
        return cls(features, term_slots, (size_bytes or 0) <= broadcast_bytes)

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        stop_words: DataFrame,
        vocab_size: int = terms.VOCABULARY_SIZE,
    ) -> FeatureSpace:
        return cls.of(materialize(terms.vocabulary(documents, stop_words, vocab_size)))

    @property
    def width(self) -> int:
        return self.term_slots + len(NUMERIC_NAMES)

    def terms_only(self) -> FeatureSpace:
        """Return a copy without numeric features, so documents only need a ``review`` column."""
        return replace(self, has_numerics=False)

    def divided_by(self, divisors: DataFrame) -> FeatureSpace:
        """Return a copy with each feature's ``factor`` divided by its ``divisor``."""
        factor = (F.col("factor") / F.col("divisor")).alias("factor")
        return replace(
            self,
            features=self.features.join(divisors, "feature").select(
                "feature", "slot", factor
            ),
        )

    def attach(
        self,
        df: DataFrame,
        lookup_df: DataFrame | None = None,
        on: str = "feature",
        how: str = "inner",
    ) -> DataFrame:
        """Join ``df`` with ``features``, or with another lookup table that has at most one row per feature."""
        lookup_df = self.features if lookup_df is None else lookup_df
        return (
            df.join(F.broadcast(lookup_df), on, how)
            if self.is_small
            else skew_join(df, lookup_df, [on], how)
        )

    def entries(self, documents: DataFrame, *columns: str) -> DataFrame:
        """Return one row per document and non-zero feature, with ``columns``, ``slot``, ``feature`` and ``weight``."""
        return (
            self.attach(
                self._inputs(documents).select(
                    *columns, F.inline(amounts(text.words(F.col("review"))))
                )
            )
            .select(
                *columns,
                "slot",
                "feature",
                (F.col("amount") * F.col("factor")).alias("weight"),
            )
            .filter(F.col("weight") != 0)
        )

    def vectors(self, documents: DataFrame, *columns: str) -> DataFrame:
        """Return ``columns`` and a sparse vector per document: its non-zero ``slots`` (ascending) and ``weights``."""
        if self.is_small:
            vector = self._vectorize(
                text.lowercase_text(F.col("review")), _numeric_features()
            )
            return (
                self._inputs(documents)
                .select(*columns, vector.alias("_vector"))
                .select(*columns, "_vector.*")
            )

        documents_with_id = materialize(
            documents.withColumn("_document", F.monotonically_increasing_id())
        )
        entries_by_document = (
            self.entries(documents_with_id, "_document")
            .groupBy("_document")
            .agg(
                F.sort_array(F.collect_list(F.struct("slot", "weight"))).alias(
                    "_entries"
                )
            )
        )
        return documents_with_id.join(entries_by_document, "_document", "left").select(
            *columns,
            F.coalesce("_entries.slot", F.array()).alias("slots"),
            F.coalesce("_entries.weight", F.array()).alias("weights"),
        )

    def _inputs(self, documents: DataFrame) -> DataFrame:
        return (
            documents
            if self.has_numerics
            else documents.withColumns(dict.fromkeys(NUMERIC_FEATURES, F.lit(0.0)))
        )

    @cached_property
    def _vectorize(self):
        """Arrow UDF that builds sparse vectors, needed because Spark's built-ins have no hash lookup within a row."""
        # Broadcast a plain tuple, because a broadcast does not ship this package's class definitions.
        lookup_broadcast = self.features.sparkSession.sparkContext.broadcast(
            tuple(_FeatureLookup.of(self.features.toArrow()))
        )

        @F.arrow_udf("slots array<bigint>, weights array<double>")
        def vectorize(texts: pa.Array, numeric_features: pa.Array) -> pa.Array:
            return _build_sparse_vectors(
                _FeatureLookup(*lookup_broadcast.value),
                tokenize_batch(texts),
                numeric_features,
            )

        return vectorize


def max_abs_weights(vocabulary: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each feature's maximum absolute weight as ``(feature, divisor)``, omitting all-zero features.

    The vocabulary must have been fitted on ``documents``, since its counts are reused to avoid rescanning the text.
    """
    term_maxima = vocabulary.select("term", F.col("max_count") * F.col("idf"))
    max_abs_values = F.array(
        *(F.max(F.abs(finite_or_zero(F.col(name)))) for name in NUMERIC_FEATURES)
    )
    numeric_maxima = documents.agg(
        F.arrays_zip(F.lit(NUMERIC_NAMES), max_abs_values).alias("pairs")
    ).select(F.inline("pairs"))
    return (
        term_maxima.union(numeric_maxima)
        .toDF("feature", "divisor")
        .filter(F.col("divisor") > 0)
    )


def amounts(tokens: Column) -> Column:
    """Return a document's ``(feature, amount)`` pairs: term counts followed by the seven numeric features."""
    parts = text.term_counts(tokens), F.arrays_zip(
        F.lit(NUMERIC_NAMES), _numeric_features()
    )
    return F.concat(
        *(part.cast("array<struct<feature: string, amount: double>>") for part in parts)
    )


def _numeric_features() -> Column:
    return F.array(*(finite_or_zero(F.col(name)) for name in NUMERIC_FEATURES))


class _FeatureLookup(NamedTuple):
    """In-memory feature lookup, built once on the driver and deserialized once per worker."""

    position: dict[str, int]
    factor: np.ndarray
    slots: np.ndarray
    slot_of_feature: np.ndarray

    @classmethod
    def of(cls, features: pa.Table) -> _FeatureLookup:
        index_by_name = {
            name: idx for idx, name in enumerate(features["feature"].to_numpy())
        }
        return cls(
            index_by_name,
            features["factor"].to_numpy(),
            *np.unique(features["slot"], return_inverse=True),
        )


def _build_sparse_vectors(
    lookup: _FeatureLookup, tokens: pa.Array, numeric_features: pa.Array
) -> pa.StructArray:
    """Look up a batch's tokens and numeric features, and sum their weights by document and slot."""

    def get_feature_indices(names: pa.Array) -> np.ndarray:
        encoded = names.dictionary_encode()
        indices = [
            lookup.position.get(name, -1)
            for name in encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        return np.array(indices, np.int64)[encoded.indices.to_numpy()]

    doc_range = np.arange(len(tokens))
    token_doc_idx = np.repeat(doc_range, tokens.value_lengths().to_numpy())
    doc_idx = np.concatenate([token_doc_idx, np.repeat(doc_range, len(NUMERIC_NAMES))])
    feature_idx = np.concatenate(
        [
            get_feature_indices(tokens.flatten()),
            np.tile(get_feature_indices(pa.array(NUMERIC_NAMES)), len(tokens)),
        ]
    )
    raw_values = np.concatenate(
        [np.ones(len(token_doc_idx)), numeric_features.flatten().to_numpy()]
    )
    doc_idx, raw_values, feature_idx = (
        array[feature_idx >= 0] for array in (doc_idx, raw_values, feature_idx)
    )

    slots = lookup.slots
    doc_slot_keys, inverse_idx = np.unique(
        doc_idx * len(slots) + lookup.slot_of_feature[feature_idx], return_inverse=True
    )
    weights = np.bincount(
        inverse_idx,
        raw_values * lookup.factor[feature_idx],
        minlength=len(doc_slot_keys),
    )
    doc_idx, slot_idx = np.divmod(doc_slot_keys[weights != 0], max(len(slots), 1))

    offsets = pa.array(np.searchsorted(doc_idx, np.arange(len(tokens) + 1)), pa.int32())
    columns = (
        pa.array(slots[slot_idx], pa.int64()),
        pa.array(weights[weights != 0], pa.float64()),
    )
    list_arrays = [pa.ListArray.from_arrays(offsets, column) for column in columns]
    return pa.StructArray.from_arrays(list_arrays, VECTOR)
