"""Estimate sigmoid kernel sums by sampling, for the quick baseline. Not used for fitting or by stored models.

Exact sums cost O(rows * support vectors), and both factors grow with the data. Sigmoid values lie in
[-1, 1], however, so an estimate converges well before all terms are evaluated. Support vectors are processed
in random order, and each row stops early once its own confidence interval is narrow enough.

Only a prefix of that order, the *head* sample, is sent to the tasks. It is large enough for any row whose kernel
values share a sign. Rows that do not converge on the sample fall back to exact sums over all support vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candor.models.expansion import SUPPORT_COLUMNS, KernelExpansion, exact_sums
from candor.models.kernels import Kernel
from candor.models.sparse import SparseRows
from candor.operators.joins import semi_join, skew_join
from candor.schemas import VECTOR
from candor.storage.scratch import materialize

# Error tolerance for a kernel sum, as a fraction of the sum of the alphas.
SIGMOID_ERROR = 0.007

# Confidence interval half-width in standard errors; the failure probability is below one in a million.
STANDARD_ERRORS = 5.0

# The sample is processed in STEPS batches. Models that fit in EXACT_STEPS batches are summed exactly.
STEPS = 16
EXACT_STEPS = 4

# Use exact sums if the error tolerance requires a larger sample than this, which would not fit in one task.
MAX_SAMPLE_SIZE = 500_000


def choose_kernel_evaluator(
    support: DataFrame, kernel: Kernel, error: float
) -> KernelExpansion | KernelSumEstimator:
    """Return the cheapest evaluator whose kernel sums are accurate to within ``error * sum(abs(alpha))``.

    Sums are always exact for non-sigmoid kernels.
    """
    can_estimate = (
        kernel.name == "sigmoid"
        and error > 0
        and required_sample_size(error) <= MAX_SAMPLE_SIZE
    )
    if can_estimate and support.count() > _exact_size_threshold(error):
        return KernelSumEstimator(support, kernel, error)
    return KernelExpansion.exact(support, kernel)


def required_sample_size(error: float) -> int:
    """Return the sample size for an interval half-width of ``error``, given worst-case variance of values in [0, 1]."""
    return math.ceil(
        (STANDARD_ERRORS * (1 + math.sqrt(1 + 16 * error)) / (4 * error)) ** 2
    )


def _exact_size_threshold(error: float) -> int:
    return required_sample_size(error) * EXACT_STEPS // STEPS


class KernelSumEstimator:
    """Sampling-based counterpart of ``KernelExpansion`` that falls back to exact sums for unconverged rows."""

    def __init__(self, support: DataFrame, kernel: Kernel, error: float):
        self.support = support
        self.kernel = kernel
        # Each task needs a model's entire sample; this leaves room for both signs of alpha.
        support_per_tile = 4 * MAX_SAMPLE_SIZE
        self.head = KernelExpansion(
            materialize(_sample_support(support, error)),
            partial(_estimate_sums, kernel, error),
            support_per_tile,
        )

    def sums(self, points: DataFrame) -> DataFrame:
        return self._in_two_passes(
            points, "kernel_sum", lambda expansion, df: expansion.sums(df)
        )

    def with_sums(self, points: DataFrame, output_col: str) -> DataFrame:
        return self._in_two_passes(
            points,
            output_col,
            lambda expansion, df: expansion.with_sums(df, output_col),
        )

    def _in_two_passes(
        self, points: DataFrame, output_col: str, compute_sums: Callable
    ) -> DataFrame:
        estimates = materialize(compute_sums(self.head, points))
        join_key = F.xxhash64(*points.drop(*VECTOR).columns).alias("_identity")
        unconverged = estimates.filter(F.isnan(output_col)).select(join_key)
        if unconverged.isEmpty():
            return estimates
        converged = skew_join(
            estimates.select("*", join_key), unconverged, ["_identity"], "left_anti"
        )
        exact = compute_sums(
            KernelExpansion.exact(self.support, self.kernel),
            semi_join(points.select("*", join_key), unconverged),
        )
        return converged.unionByName(exact).drop("_identity")


def _sample_support(support: DataFrame, error: float) -> DataFrame:
    """Sample support vectors stratified by model and sign of alpha, adding each stratum's ``total`` and ``size``."""
    stratum_keys = ["model", "is_positive"]
    signed = support.select(
        *SUPPORT_COLUMNS, (F.col("alpha") > 0).alias("is_positive")
    ).filter(F.col("alpha") != 0)
    strata = materialize(
        signed.groupBy(*stratum_keys).agg(
            F.sum("alpha").alias("total"), F.count("*").alias("size")
        )
    )
    randomized = skew_join(signed, strata, stratum_keys).withColumn(
        "place", F.hash("point") / 2**32 + 0.5
    )
    return randomized.filter(
        F.col("place") * F.col("size") < required_sample_size(error)
    )


def _estimate_sums(
    kernel: Kernel, error: float, points: SparseRows, head: pa.Table
) -> np.ndarray:
    """Estimate each point's kernel sum from one model's sample, returning NaN where it does not converge."""
    sums = np.zeros(len(points))
    for is_positive in pc.unique(head["is_positive"]):
        stratum = head.filter(pc.equal(head["is_positive"], is_positive)).sort_by(
            "place"
        )
        population_size = stratum["size"][0].as_py()
        total_alpha = stratum["total"][0].as_py()
        if population_size <= _exact_size_threshold(error):
            sums += exact_sums(kernel, points, stratum)
        else:
            sums += total_alpha * _estimate_weighted_means(
                kernel, error, points, stratum, population_size
            )
    return sums


def _estimate_weighted_means(
    kernel: Kernel,
    error: float,
    points: SparseRows,
    head: pa.Table,
    population_size: int,
) -> np.ndarray:
    """Estimate each point's alpha-weighted mean kernel value, stopping at the first batch that is within ``error``.

    Uses the confidence interval of a ratio estimator, widened as in Bernstein's inequality for rare unseen values.
    """
    support = SparseRows.from_arrow(head)
    alpha = np.abs(np.asarray(head["alpha"]))
    means = np.full(len(points), np.nan)
    unconverged = np.arange(len(points))
    moments = np.zeros((len(points), 3))
    batch_size = math.ceil(required_sample_size(error) / STEPS)
    for start in range(0, len(alpha), batch_size):
        n_seen = min(start + batch_size, len(alpha))
        weights = alpha[start:n_seen]
        strips = kernel.strips(
            points.take(unconverged), support.take(np.arange(start, n_seen))
        )
        moments += np.vstack(
            [
                np.column_stack([k @ weights, k @ weights**2, k**2 @ weights**2])
                for k in strips
            ]
        )

        weight_sum = alpha[:n_seen].sum()
        sq_weight_sum = (alpha[:n_seen] ** 2).sum()
        mean = moments[:, 0] / weight_sum
        variance = (
            moments[:, 2] - 2 * mean * moments[:, 1] + mean**2 * sq_weight_sum
        ).clip(0) / weight_sum**2
        half_width = (
            STANDARD_ERRORS * np.sqrt(variance)
            + STANDARD_ERRORS**2 * sq_weight_sum / weight_sum**2
        )
        has_converged = half_width * math.sqrt(1 - n_seen / population_size) <= error
        means[unconverged[has_converged]] = mean[has_converged]
        unconverged = unconverged[~has_converged]
        moments = moments[~has_converged]
        if not len(unconverged):
            break
    return means
