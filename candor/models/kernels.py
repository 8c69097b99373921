"""One-class SVM kernels, evaluated between two blocks of vectors within a task."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np

from candor.models.sparse import DotIndex, SparseRows, iter_dot_product_tiles

KERNEL_NAMES = ("sigmoid", "linear", "rbf", "poly")
DEGREE = 3

# Keep kernel matrix strips small, and cap their width so they have enough rows for a fast matrix product.
CELLS_PER_STRIP = 1 << 18
COLUMNS_PER_STRIP = 2_048

# exp() is effectively 0 at this exponent, and many times slower when its result underflows.
MIN_EXPONENT = -300.0

# Above this squared norm, squared distances below this fraction of it are lost to rounding error in the dot product.
LARGE_NORM_THRESHOLD = 1e9
CANCELLATION_RATIO = 1e-9

# The tanh() lookup table has this many points per unit, up to where tanh() rounds to 1.
TANH_POINTS = 1_024
TANH_END = 20
# Apply the lookup table in chunks of this many values so they stay in the CPU cache.
CELLS_PER_CHUNK = 1 << 15

# tanh(u) = 1 - 2 / (1 + 2^(u * TANH_EXPONENT)), which loses precision to cancellation when u is near zero.
TANH_EXPONENT = 2 / np.log(2)
SMALL_VALUE_THRESHOLD = 0.01
# Larger powers of 2 and their reciprocals leave the normal range of a double and are many times slower.
MAX_POWER = 900.0
# Support vectors per batch, to bound the size of temporary copies.
SUPPORT_AT_ONCE = 32_768


@dataclass(frozen=True)
class Kernel:
    """A kernel function of two vectors x and y. With u = gamma x.y + coef0, the options are:

    ``sigmoid``: tanh(u). ``poly``: u^3. ``linear``: x.y. ``rbf``: exp(-gamma |x - y|^2).
    """

    name: str = "sigmoid"
    gamma: float = 0.1
    coef0: float = 0.0
    _tanh: Callable | None = field(default=None, repr=False, compare=False)

    def __post_init__(self) -> None:
        if self.name not in KERNEL_NAMES:
            raise ValueError(
                f"kernel must be one of {', '.join(KERNEL_NAMES)}, not {self.name!r}"
            )

    def __str__(self) -> str:
        return self.name

    def strips(self, rows: SparseRows, support: SparseRows) -> Iterator[np.ndarray]:
        """Yield the kernel matrix in strips (batches of ``rows``), with one column per ``support`` vector."""
        scale = self.gamma if self.name == "sigmoid" else 1.0
        index = DotIndex(replace(support, weights=support.weights * scale))
        support_sq_norms = support.squared_norms()
        rows_per_strip = max(1, CELLS_PER_STRIP // max(*index.dense.shape, 1))
        for start, values in zip(
            range(0, len(rows), rows_per_strip), index.dots(rows, rows_per_strip)
        ):
            if self.name == "sigmoid":
                if self.coef0:
                    values += self.coef0
                (self._tanh or np.tanh)(values, out=values)
            elif self.name == "poly":
                values = (self.gamma * values + self.coef0) ** DEGREE
            elif self.name == "rbf":
                values = _dots_to_squared_distances(
                    values,
                    rows.take(start + np.arange(len(values))),
                    support,
                    support_sq_norms,
                )
                values *= -self.gamma
                np.exp(np.clip(values, MIN_EXPONENT, 0, out=values), out=values)
            yield values

    def matrix(self, rows: SparseRows) -> np.ndarray:
        return np.vstack(list(self.strips(rows, rows)))

    def sums(
        self, rows: SparseRows, support: SparseRows, alpha: np.ndarray
    ) -> np.ndarray:
        """Return each row's alpha-weighted sum of kernel values over ``support``.

        If ``alpha`` has one column per model, so does the result.
        """
        active_idx = np.unique(alpha.nonzero()[0])
        if self.name != "sigmoid" or len(active_idx) <= COLUMNS_PER_STRIP:
            return self._sums_in_strips(rows, support, alpha, active_idx)
        # Upper bound on each row's scaled dot products. Sort by it so rows with similar bounds share tiles.
        dot_bound = (
            abs(self.gamma)
            * np.sqrt(rows.squared_norms())
            * np.sqrt(support.squared_norms()[active_idx].max())
        )
        order = np.argsort(dot_bound, kind="stable")
        sums = np.zeros((len(rows), *alpha.shape[1:]))
        use_fast_path = (np.isfinite(dot_bound) & (dot_bound > SMALL_VALUE_THRESHOLD))[
            order
        ]
        fast_idx = order[use_fast_path]
        fallback_idx = order[~use_fast_path]
        fast_rows = rows.take(fast_idx)
        for batch_idx in np.array_split(
            active_idx, math.ceil(len(active_idx) / SUPPORT_AT_ONCE)
        ):
            sums[fast_idx] += self._sigmoid_sums(
                fast_rows, support.take(batch_idx), alpha[batch_idx]
            )
        if len(fallback_idx):
            sums[fallback_idx] = self._sums_in_strips(
                rows.take(fallback_idx), support, alpha, active_idx
            )
        return sums

    def _sigmoid_sums(
        self, rows: SparseRows, support: SparseRows, alpha: np.ndarray
    ) -> np.ndarray:
        """Compute sigmoid kernel sums with one ``exp2`` and one reciprocal per pair, exact up to rounding.

        The remaining affine part of tanh is applied after summation.
        """
        scaled = replace(
            support, weights=support.weights * (self.gamma * TANH_EXPONENT)
        )
        row_norms = np.sqrt(rows.squared_norms())
        support_norms = np.sqrt(scaled.squared_norms())
        shift = self.coef0 * TANH_EXPONENT
        reciprocal_sums = np.zeros((len(rows), *alpha.shape[1:]))
        for support_slice, row_slice, values in iter_dot_product_tiles(scaled, rows):
            if shift:
                values += shift
            if (
                support_norms[support_slice].max() * row_norms[row_slice].max()
                + abs(shift)
                > MAX_POWER
            ):
                values.clip(-MAX_POWER, MAX_POWER, out=values)
            np.exp2(values, out=values)
            values += 1
            reciprocal_sums[row_slice] += (
                np.reciprocal(values, out=values).T @ alpha[support_slice]
            )
        return alpha.sum(axis=0) - 2 * reciprocal_sums

    def _sums_in_strips(
        self,
        rows: SparseRows,
        support: SparseRows,
        alpha: np.ndarray,
        active_idx: np.ndarray,
    ) -> np.ndarray:
        sums = np.zeros((len(rows), *alpha.shape[1:]))
        if self.name == "linear" and alpha.ndim == 1:
            support, alpha, active_idx = (
                support.take(active_idx).weighted_sum(alpha[active_idx]),
                np.ones(1),
                np.arange(1),
            )
        # Building the lookup table is only worthwhile with many support vectors.
        use_lookup_table = (
            self.name == "sigmoid" and len(active_idx) > COLUMNS_PER_STRIP
        )
        kernel = replace(self, _tanh=tabulated_tanh()) if use_lookup_table else self
        for start in range(0, len(active_idx) if len(rows) else 0, COLUMNS_PER_STRIP):
            batch_idx = active_idx[start : start + COLUMNS_PER_STRIP]
            weights = alpha[batch_idx]
            sums += np.concatenate(
                [
                    strip @ weights
                    for strip in kernel.strips(rows, support.take(batch_idx))
                ]
            )
        return sums


def tabulated_tanh() -> Callable:
    """Build a lookup-table implementation of ``np.tanh`` for matrices.

    It matches ``np.tanh`` up to rounding and is much faster on CPUs without AVX-512. With a as the nearest
    table point, tanh(a + r) = (tanh a + tanh r) / (1 + tanh a tanh r). The residual r is small enough
    that r - r^3 / 3 is within 4e-18 of tanh r.
    """
    max_index = TANH_END * TANH_POINTS
    table = np.tanh(np.arange(-max_index, max_index + 1) / TANH_POINTS)
    # Adding this constant rounds to the nearest table point and leaves that point's index in the low bits.
    shift = np.float64(1.5 * 2**52 / TANH_POINTS)
    index_offset = shift.view(np.int64) - max_index

    def tanh(values: np.ndarray, out: np.ndarray) -> None:
        chunk_rows = max(1, CELLS_PER_CHUNK // values.shape[1])
        for start in range(0, len(values), chunk_rows):
            residual = values[start : start + chunk_rows].clip(
                -TANH_END, TANH_END, out=out[start : start + chunk_rows]
            )
            buffer = residual + shift
            table_values = table.take(buffer.view(np.int64) - index_offset, mode="clip")
            buffer -= shift
            residual -= buffer
            np.square(residual, out=buffer)
            buffer *= -1 / 3
            buffer += 1
            residual *= buffer
            np.multiply(table_values, residual, out=buffer)
            buffer += 1
            residual += table_values
            residual /= buffer

    return tanh


def _dots_to_squared_distances(
    dots: np.ndarray,
    rows: SparseRows,
    support: SparseRows,
    support_sq_norms: np.ndarray,
) -> np.ndarray:
    """Convert dot products to squared distances in place.

    Nearby vectors with large norms are subtracted directly to avoid catastrophic cancellation.
    """
    row_sq_norms = rows.squared_norms()[:, None]
    distances = np.multiply(dots, -2, out=dots)
    distances += row_sq_norms
    distances += support_sq_norms
    if row_sq_norms.max() > LARGE_NORM_THRESHOLD:
        row_idx, col_idx = np.nonzero(
            (row_sq_norms > LARGE_NORM_THRESHOLD)
            & ~(distances > CANCELLATION_RATIO * row_sq_norms)
        )
        distances[row_idx, col_idx] = rows.take(row_idx).squared_distances(
            support.take(col_idx)
        )
    return distances


SIGMOID, LINEAR, RBF, POLY = (Kernel(name) for name in KERNEL_NAMES)
