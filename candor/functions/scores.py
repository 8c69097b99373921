"""Expressions that map a decision value to a trust band, a fake flag and a predicted label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from candor.functions.numbers import is_finite

# Trust bands from best to worst, and the absolute score threshold for the two outer bands.
BANDS = ["highly trustable", "trustable", "unreliable", "highly unreliable"]
BAND_THRESHOLD = 0.05

# Relative tolerance for rounding errors caused by floating-point summation order.
SUM_TOLERANCE = 1e-12


def sanitize_score(score: Column) -> Column:
    """Normalize -0.0 to 0.0 and replace non-finite scores with null."""
    return F.when(is_finite(score), score + 0.0)


def band(score: Column) -> Column:
    """Return the trust band, or null for a missing or non-finite score."""
    highly_trustable, trustable, unreliable, highly_unreliable = BANDS
    return F.when(
        is_finite(score),
        F.when(score > BAND_THRESHOLD, highly_trustable)
        .when(score >= 0, trustable)
        .when(score > -BAND_THRESHOLD, unreliable)
        .otherwise(highly_unreliable),
    )


def is_fake(score: Column) -> Column:
    """Return whether reports flag the review as fake, or null for a missing or non-finite score."""
    return F.when(is_finite(score), score < 0)


def prediction(score: Column) -> Column:
    """Return 1 for an inlier and -1 for an outlier. A score of exactly 0 is an outlier but is not flagged as fake."""
    return F.when(is_finite(score), F.when(score > 0, 1).otherwise(-1))


def decision_value(kernel_sum: Column, offset: Column) -> Column:
    """Return the kernel sum minus the offset, rounding floating-point noise at the decision boundary to exactly 0."""
    value = kernel_sum - offset
    return F.when(F.abs(value) <= SUM_TOLERANCE * F.abs(offset), 0.0).otherwise(value)
