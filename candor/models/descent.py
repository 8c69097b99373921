"""Per-task solver for the one-class SVM, which optimizes the alphas within a single block.

It minimizes ``gradient . d + d'Kd / 2`` over updates ``d`` that sum to 0 and keep every alpha in
[0, 1], using the SMO steps of Fan, Chen and Lin (2005) and periodic Newton steps.

Each task runs a bounded number of iterations. Model convergence is checked afterwards, in Spark.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from candor.models.kernels import Kernel
from candor.models.sparse import SparseRows

# Number of rows whose kernel matrix is held in memory at once. The working set is reselected at most
# often enough for each pair of rows to have shared one MAX_WORKING_SET_ROUNDS times.
WORKING_SET = 1536
MAX_WORKING_SET_ROUNDS = 8
STEPS_PER_ROW = 20
MAX_RESTARTS = 8
PROBE_ROWS = 64
NEWTON_INTERVAL = 50
NEWTON_ROWS = 128

# Descent stops when the KKT violation falls below this fraction of the support vectors' mean absolute gradient.
KERNEL_TOLERANCES = {"sigmoid": 1e-5, "linear": 1e-5, "poly": 1e-5, "rbf": 5e-5}
FLOAT_TOLERANCE = 1e-14


def solve(kernel: Kernel, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Fit the block as a standalone model and return its alphas and kernel sums."""
    rows = SparseRows.from_arrow(block)
    alpha = _initialize_alpha(rows, kernel, round(np.asarray(block["nu"]).sum(), 9))
    sums = kernel.sums(rows, rows, alpha)
    # Recompute the sums on restart: zeroing a large-norm row's alpha leaves only rounding error in the running sums.
    for _ in range(MAX_RESTARTS):
        prev_alpha, (alpha, _) = alpha, _descend(rows, kernel, alpha, sums)
        if np.array_equal(alpha, prev_alpha):
            break
        sums = kernel.sums(rows, rows, alpha)
    return alpha, sums


def propose(kernel: Kernel, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the alpha update for one block of a larger model, and its isolated effect on the block's kernel sums."""
    damping = np.minimum(np.asarray(block["_stiffness"]), np.asarray(block["_blocks"]))
    alpha = np.asarray(block["alpha"])
    gradient = np.asarray(block["kernel_sum"]) / damping
    rows = SparseRows.from_arrow(block)
    new_alpha, new_gradient = _descend(rows, kernel, alpha, gradient)
    return new_alpha - alpha, new_gradient - gradient


def _initialize_alpha(
    rows: SparseRows, kernel: Kernel, total_weight: float
) -> np.ndarray:
    """Assign ``total_weight`` to the rows least similar to the others, which will retain most of it."""
    sample_idx = np.arange(0, len(rows), max(1, len(rows) // PROBE_ROWS))
    similarity = kernel.sums(rows, rows.take(sample_idx), np.ones(len(sample_idx)))
    alpha = np.empty(len(rows))
    alpha[np.argsort(similarity, kind="stable")] = np.clip(
        total_weight - np.arange(len(rows)), 0, 1
    )
    return alpha


def _kkt_violation(alpha: np.ndarray, gradient: np.ndarray) -> float:
    """Return the gradient gap of the maximal violating pair, which is 0 at the optimum."""
    return max(
        0.0,
        gradient[alpha > 0].max(initial=-np.inf)
        - gradient[alpha < 1].min(initial=np.inf),
    )


def _descend(
    rows: SparseRows, kernel: Kernel, alpha: np.ndarray, gradient: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Optimize successive working sets and return the resulting alphas and gradient."""
    alpha, gradient = alpha.copy(), gradient.copy()
    noise_floor = FLOAT_TOLERANCE * np.abs(gradient[alpha > 0]).max(initial=1)
    for _ in range(MAX_WORKING_SET_ROUNDS * math.ceil(len(rows) / WORKING_SET) ** 2):
        abs_gradient = np.abs(gradient[alpha > 0])
        tolerance = max(
            KERNEL_TOLERANCES[kernel.name]
            * abs_gradient.sum()
            / max(len(abs_gradient), 1),
            noise_floor,
        )
        if _kkt_violation(alpha, gradient) <= tolerance:
            break
        active = _select_working_set(alpha, gradient)
        active_rows = rows.take(active)
        new_alpha = _run_smo_steps(
            kernel.matrix(active_rows), alpha[active], gradient[active], tolerance
        )
        gradient += kernel.sums(rows, active_rows, new_alpha - alpha[active])
        alpha[active] = new_alpha
    return alpha, gradient


def _select_working_set(alpha: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Select the lowest-gradient rows whose alpha can increase and the highest-gradient rows where it can decrease."""
    order = np.argsort(gradient, kind="stable")
    half = WORKING_SET // 2
    return np.union1d(order[alpha[order] < 1][:half], order[alpha[order] > 0][-half:])


def _run_smo_steps(
    gram: np.ndarray, alpha: np.ndarray, gradient: np.ndarray, tolerance: float
) -> np.ndarray:
    """Repeatedly move weight to the lowest-gradient row ``i`` from the row ``j`` that reduces the objective most."""
    diagonal = gram.diagonal().copy()
    for step in range(1, STEPS_PER_ROW * len(alpha) + NEWTON_INTERVAL):
        if step % NEWTON_INTERVAL == 0:
            _run_newton_steps(gram, alpha, gradient)
        i = np.where(alpha < 1, gradient, np.inf).argmin()
        slope = np.where(alpha > 0, gradient - gradient[i], 0).clip(0)
        if not slope.max() > tolerance:
            break
        # The sigmoid kernel is not positive definite. With negative curvature, the step extends to its bound.
        curvature = np.fmax(diagonal + diagonal[i] - 2 * gram[i], 1e-12)
        j = (slope * slope / curvature).argmax()
        step_size = min(slope[j] / curvature[j], 1 - alpha[i], alpha[j])
        alpha[i] += step_size
        alpha[j] -= step_size
        gradient += step_size * (gram[i] - gram[j])
    return alpha


def _run_newton_steps(
    gram: np.ndarray, alpha: np.ndarray, gradient: np.ndarray
) -> None:
    """Update all free alphas (``0 < alpha < 1``) jointly and in place, if there are at most ``NEWTON_ROWS``.

    Pairwise steps alone zigzag indefinitely when feature scales differ by orders of magnitude. Each step stops
    when the first alpha reaches a bound, and optimization continues with the remaining free alphas.
    """
    free = np.flatnonzero((alpha > 0) & (alpha < 1))
    if len(free) > NEWTON_ROWS or not np.isfinite(gram[free]).all():
        return
    norms = np.sqrt(np.abs(gram.diagonal()) + FLOAT_TOLERANCE)
    free = free[np.argsort(norms[free], kind="stable")]
    while len(free) > 2:
        # Pair each row with the smallest-norm row and scale by its own norm, so large-norm rows do not dominate.
        basis = (
            np.vstack([-np.ones(len(free) - 1), np.eye(len(free) - 1)])
            / norms[free[1:]]
        )
        eigvals, eigvecs = np.linalg.eigh(basis.T @ gram[np.ix_(free, free)] @ basis)
        slopes = (gradient[free[1:]] - gradient[free[0]]) / norms[free[1:]]
        direction = -basis @ (
            eigvecs
            @ (slopes @ eigvecs / (np.abs(eigvals) + FLOAT_TOLERANCE * len(free)))
        )
        overshoot = np.abs(direction) / np.where(
            direction > 0, 1 - alpha[free], alpha[free]
        )
        new_alpha = np.clip(alpha[free] + direction / max(1.0, overshoot.max()), 0, 1)
        blocking_idx = overshoot.argmax()
        if overshoot[blocking_idx] >= 1:
            new_alpha[blocking_idx] = direction[blocking_idx] > 0
        gradient += (new_alpha - alpha[free]) @ gram[free]
        alpha[free] = new_alpha
        free = np.delete(free, blocking_idx) if overshoot[blocking_idx] >= 1 else []
