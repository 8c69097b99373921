"""Exact kernel sums for multiple models that train on and score subsets of the same rows.

Such models, e.g. cross-validation folds, share most of their support vectors. A single pass therefore
computes each kernel value once and accumulates the sums of all models for all rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candor.models.expansion import (
    SUPPORT_COLUMNS,
    KernelExpansion,
    assign_single_model,
    merge_duplicate_support,
)
from candor.models.kernels import Kernel
from candor.models.sparse import SparseRows
from candor.schemas import VECTOR
from candor.storage.scratch import materialize, scratch_folder, write_table

_KEY = ["model", "point", "_vector_hash"]


class JointKernelSums:
    """Computes kernel sums of the given models for all ``points``, which need a ``point`` ID and a vector.

    Sums are linear in the alphas, so the first result is cached and later calls only need to evaluate changed alphas.
    """

    def __init__(self, points: DataFrame, model_ids: Sequence[int], kernel: Kernel):
        self._points = materialize(
            assign_single_model(
                _with_vector_hash(points.select("point", *VECTOR).distinct())
            ),
            spread=True,
        )
        self._models = sorted(set(model_ids))
        self._kernel = kernel
        # Allocate the folder up front, because scratch tables created during a sweep do not outlive it.
        self._folder = scratch_folder(points.sparkSession)
        self._first: tuple[DataFrame, DataFrame] | None = None

    def of(self, support: DataFrame) -> PrecomputedKernelSums:
        """Compute the kernel sums over all vectors in ``support``."""
        support = merge_duplicate_support(support).select(*SUPPORT_COLUMNS)
        if self._first is None:
            support = write_table(support, f"{self._folder}/support")
            self._first = support, write_table(
                _aggregate_partial_sums(self._partial_sums(support)),
                f"{self._folder}/sums",
            )
            return PrecomputedKernelSums(self._first[1])
        support, (baseline_support, baseline_sums) = materialize(support), self._first
        negated_baseline = baseline_support.withColumn("alpha", -F.col("alpha"))
        deltas = materialize(
            merge_duplicate_support(support.unionByName(negated_baseline)).filter(
                "alpha != 0"
            )
        )
        use_deltas = deltas.count() < support.count()
        partial_sums = (
            baseline_sums.unionByName(self._partial_sums(deltas))
            if use_deltas
            else self._partial_sums(support)
        )
        return PrecomputedKernelSums(materialize(_aggregate_partial_sums(partial_sums)))

    def _partial_sums(self, support: DataFrame) -> DataFrame:
        """Compute the kernel sum per model and point, as multiple partial sums if the support is tiled."""
        kernel, model_ids = self._kernel, self._models

        def evaluate(points: pa.Table, support_tile: pa.Table) -> pa.Table:
            alphas = np.asarray(pc.list_flatten(support_tile["alpha"])).reshape(
                -1, len(model_ids)
            )
            sums = kernel.sums(
                SparseRows.from_arrow(points),
                SparseRows.from_arrow(support_tile),
                alphas,
            )
            keys = points.select(_KEY[1:]).take(
                np.repeat(np.arange(len(points)), len(model_ids))
            )
            keys = keys.add_column(
                0, "model", pa.array(np.tile(model_ids, len(points)), pa.int64())
            )
            return keys.append_column("kernel_sum", pa.array(sums.ravel()))

        model_alphas = F.array(
            *(
                F.sum(F.when(F.col("model") == model_id, F.col("alpha")).otherwise(0.0))
                for model_id in model_ids
            )
        )
        joint_support = materialize(
            support.groupBy(*VECTOR).agg(
                F.min("point").alias("point"), model_alphas.alias("alpha")
            )
        )
        schema = "model bigint, point bigint, _vector_hash bigint, kernel_sum double"
        return KernelExpansion.vector_by_vector(
            assign_single_model(joint_support), kernel
        ).meet(self._points, evaluate, schema)


@dataclass(frozen=True)
class PrecomputedKernelSums:
    """Provides kernel sums like a ``KernelExpansion``, but looks them up in a precomputed table."""

    table: DataFrame

    def sums(self, points: DataFrame) -> DataFrame:
        return self.with_sums(points, "kernel_sum").drop(*VECTOR)

    def with_sums(self, points: DataFrame, output_col: str) -> DataFrame:
        return (
            _with_vector_hash(points)
            .join(self.table.withColumnRenamed("kernel_sum", output_col), _KEY)
            .select(*points.columns, output_col)
        )


def _with_vector_hash(points: DataFrame) -> DataFrame:
    """Add a hash to distinguish different vectors that share a point ID."""
    return points.withColumn("_vector_hash", F.xxhash64(*VECTOR))


def _aggregate_partial_sums(partial_sums: DataFrame) -> DataFrame:
    return partial_sums.groupBy(*_KEY).agg(F.sum("kernel_sum").alias("kernel_sum"))
