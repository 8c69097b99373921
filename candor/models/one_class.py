"""Fit any number of one-class SVMs of any size in one Spark job.

Each model minimises ``a'Ka / 2`` with every alpha in [0, 1] and the alphas summing to nu times
its row count (Schoelkopf et al. 2001).

1. Each model's rows are hash-partitioned into blocks of bounded size, and each block is solved independently.
2. Spark computes the exact kernel sums and checks every model, regardless of size, against the same
   convergence criterion. Most rows now lie on the side of the boundary implied by their alpha. The few
   that violate these KKT conditions form the *working set*.
3. A sweep partitions the working sets of the unconverged models into blocks. Each block proposes an update
   based on the exact sums, and Spark then updates the sums of all rows. One or two sweeps usually suffice.

Because all blocks in a sweep update in parallel, each scales its local curvature by a damping factor,
``_stiffness`` (Ma et al. 2015). The factor adapts to the curvature observed in the previous sweep
(Duenner et al. 2018), and a line search ensures that every sweep is a descent step.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from candor.functions.scores import decision_value
from candor.models.descent import propose, solve
from candor.models.expansion import KernelExpansion, assign_single_model
from candor.models.joint import JointKernelSums, PrecomputedKernelSums
from candor.models.kernels import DEGREE, SIGMOID, Kernel
from candor.models.pieces import PLACEMENT_COLUMNS, by_piece
from candor.operators.joins import skew_join
from candor.operators.ordering import rank_within, top_k
from candor.storage.scratch import materialize, spread_across_cores, scratch_folder
from candor.storage.stages import StageStore

# The fraction of training rows that may fall outside the boundary.
NU = 0.1

BLOCK_ROWS = 8_192
MAX_SWEEPS = 60

# An alpha this close to 0 or 1 is treated as being at its bound.
BOUND_TOLERANCE = 0.005

# Convergence tolerances. Sigmoid: the KKT violation relative to the sum of the alphas. RBF: the KKT violation
# relative to the offset. Linear and polynomial: an upper bound on the distance to the optimal weight vector,
# relative to its norm.
SIGMOID_KKT_TOLERANCE = 0.005
RBF_KKT_TOLERANCE = 0.05
LINEAR_DISTANCE_TOLERANCE = 0.019
GAP_TOLERANCE = 1e-12
# Rounding error bound for a kernel sum, relative to the row's norm times the weighted sum of support vector norms.
ROUNDING_TOLERANCE = 1e-14


class ConvergenceError(RuntimeError):
    """Raised when a fit does not converge. Rerun with the same folder and a higher ``max_sweeps`` to resume."""


@dataclass(frozen=True)
class OneClassSVM:
    """A distributed one-class SVM estimator.

    Every support vector contributes to every kernel sum, so a non-linear fit costs O(rows * support vectors).
    ``max_training_rows`` caps that cost: each model trains on at most that many rows, sampled by a hash
    of ``point``, and the remaining rows are excluded from the result. By default all rows are used.

    Models that share rows can also share kernel values: set ``joint`` to compute all their sums together.
    """

    kernel: Kernel = SIGMOID
    max_training_rows: int | None = None
    block_rows: int = BLOCK_ROWS
    max_sweeps: int = MAX_SWEEPS
    joint: JointKernelSums | None = None

    def fit(self, points: DataFrame, checkpoint_dir: str | None = None) -> DataFrame:
        """Fit the models and return the training points with ``alpha`` and ``kernel_sum`` added.

        ``points`` needs ``model``, a ``point`` ID that is unique per model, ``slots``, ``weights``
        and ``nu``, the row's contribution to the sum of the alphas. Every sweep is saved to ``checkpoint_dir``,
        and rerunning with the same directory resumes after the last one. Unconverged models are
        never returned: ``ConvergenceError`` is raised after ``max_sweeps``.
        """
        stages = StageStore(
            points.sparkSession, checkpoint_dir or scratch_folder(points.sparkSession)
        )
        solution_cols = ["alpha", "kernel_sum"]
        state = stages.table(
            "blocks",
            lambda: self._by_block(
                self._training_rows(points), 0, solve, solution_cols
            ),
        )
        if not state.filter("_blocks > 1").isEmpty():
            multi_block = spread_across_cores(
                state.filter("_blocks > 1"), stages.path("blocks")
            ).drop("kernel_sum")
            with_exact_sums = stages.table(
                "sweep-0",
                lambda: self.expansion(multi_block).with_sums(
                    multi_block, "kernel_sum"
                ),
            )
            state = state.filter("_blocks = 1").unionByName(with_exact_sums)
        solutions = [
            df.select(*points.columns, *solution_cols)
            for df in self._settle(stages, state)
        ]
        return (
            materialize(reduce(DataFrame.union, solutions))
            if len(solutions) > 1
            else solutions[0]
        )

    def expansion(self, solution: DataFrame) -> KernelExpansion | PrecomputedKernelSums:
        """Return the fitted models' kernel expansion, for computing the kernel sums of other points."""
        support = solution.filter(F.col("alpha") != 0)
        return (
            self.joint.of(support)
            if self.joint
            else KernelExpansion.exact(support, self.kernel)
        )

    def _training_rows(self, points: DataFrame) -> DataFrame:
        if self.max_training_rows is None:
            return points
        return top_k(
            points, ["model"], [F.xxhash64("point"), "point"], self.max_training_rows
        ).drop("rank_no")

    def _settle(self, stages: StageStore, state: DataFrame) -> list[DataFrame]:
        """Run sweeps until all models converge and return their final rows. Converged models skip later sweeps."""
        state = state.withColumn(
            "_stiffness",
            F.sqrt("_blocks") if self.kernel.name == "rbf" else F.col("_blocks"),
        )
        state, converged = state.drop("_blocks"), []
        for sweep in itertools.count(1):
            unconverged = stages.table(
                f"unsettled-{sweep}", partial(self._unsettled, state)
            )
            if unconverged.isEmpty():
                return [*converged, state]
            if sweep > self.max_sweeps:
                examples = [row.model for row in unconverged.take(5)]
                raise ConvergenceError(
                    f"models such as {examples} need more than {self.max_sweeps} sweeps: {stages.folder}"
                )
            converged.append(skew_join(state, unconverged, ["model"], "left_anti"))
            proposed = stages.table(
                f"sweep-{sweep}", partial(self._propose, state, unconverged, sweep)
            )
            state = _apply_steps(
                proposed,
                stages.table(f"steps-{sweep}", partial(_line_search, proposed)),
            )

    def _unsettled(self, state: DataFrame) -> DataFrame:
        """Return the unconverged models, with the ``_low`` and ``_high`` kernel sum bounds of their working sets."""
        alpha = F.col("alpha")
        kernel_sum = F.col("kernel_sum")
        alpha_sum = F.sum(alpha)
        objective = F.sum(alpha * kernel_sum)
        violation = _max_support_sum() - _min_sum_below_upper_bound()
        if self.kernel.name == "sigmoid":
            is_unconverged = violation > SIGMOID_KKT_TOLERANCE * alpha_sum
        elif self.kernel.name == "rbf":
            is_unconverged = violation * alpha_sum > RBF_KKT_TOLERANCE * objective
        else:
            # For any offset, this duality gap bounds the squared distance from the optimal weight vector.
            free_weight = alpha * (1 - alpha)
            rho = F.coalesce(
                F.try_divide(F.sum(free_weight * kernel_sum), F.sum(free_weight)),
                _max_support_sum(),
            )
            weighted_norm_sum = F.sum(F.when(alpha > 0, alpha * self._length()))
            state = skew_join(
                state,
                state.groupBy("model").agg(
                    rho.alias("rho"), weighted_norm_sum.alias("reach")
                ),
                ["model"],
            )
            score = kernel_sum - F.col("rho")
            rounding_error = ROUNDING_TOLERANCE * F.col("reach") * self._length()
            gap = F.sum(
                F.greatest(
                    alpha * (score - rounding_error),
                    (alpha - 1) * (score + rounding_error),
                    F.lit(0.0),
                )
            )
            # The weight vector's squared norm is also a bound, since the optimum has the minimum norm.
            is_unconverged = (
                F.least(gap, F.abs(objective))
                > LINEAR_DISTANCE_TOLERANCE**2 * objective + GAP_TOLERANCE
            )
        bounds = _min_sum_below_upper_bound(0).alias("_low"), _max_support_sum(0).alias(
            "_high"
        )
        return (
            state.groupBy("model")
            .agg(is_unconverged.alias("is_open"), *bounds)
            .filter("is_open")
            .drop("is_open")
        )

    def _length(self) -> Column:
        """Return a row's feature-space norm, sqrt(K(x, x)), for the linear or polynomial kernel."""
        sq_norm = F.aggregate(
            "weights", F.lit(0.0), lambda acc, weight: acc + weight * weight
        )
        if self.kernel.name == "poly":
            sq_norm = F.abs(self.kernel.gamma * sq_norm + self.kernel.coef0) ** DEGREE
        return F.sqrt(sq_norm)

    def _propose(
        self, state: DataFrame, unconverged: DataFrame, sweep: int
    ) -> DataFrame:
        """Return the unconverged models' rows with proposed deltas for alpha (``_change``) and kernel sum (``_effect``)."""
        alpha = F.col("alpha")
        kernel_sum = F.col("kernel_sum")
        update_cols = ["_change", "_own_effect"]
        points = skew_join(state, unconverged, ["model"], "inner")
        in_working_set = ((alpha > 0) & (kernel_sum >= F.col("_low"))) | (
            (alpha < 1) & (kernel_sum <= F.col("_high"))
        )
        updates = materialize(
            self._by_block(
                points.filter(in_working_set), sweep, propose, update_cols
            ).filter("_change != 0")
        )
        joined = points.drop("_low", "_high").join(
            updates.select("model", "point", *update_cols), ["model", "point"], "left"
        )
        delta_expansion = self.expansion(updates.withColumn("alpha", F.col("_change")))
        return delta_expansion.with_sums(joined.fillna(0.0, update_cols), "_effect")

    def _by_block(
        self, points: DataFrame, seed: int, solver: Callable, output_cols: list[str]
    ) -> DataFrame:
        """Hash-partition each model's rows into ``_blocks`` of bounded size and append the columns ``solver`` returns."""
        kernel = self.kernel

        def solve_block(block: pa.Table) -> pa.Table:
            block = block.drop_columns(PLACEMENT_COLUMNS).sort_by("point")
            for name, values in zip(output_cols, solver(kernel, block)):
                block = block.append_column(name, pa.array(values))
            return block

        block_counts = points.groupBy("model").agg(
            F.ceil(F.count("*") / self.block_rows).alias("_blocks")
        )
        joined = skew_join(points, materialize(block_counts), ["model"])
        blocks = by_piece(
            joined, F.pmod(F.xxhash64("point", F.lit(seed)), "_blocks"), joined.columns
        )
        output_fields = [StructField(name, DoubleType()) for name in output_cols]
        return blocks.applyInArrow(
            solve_block, StructType([*joined.schema, *output_fields])
        )


def _line_search(proposed: DataFrame) -> DataFrame:
    """Compute each model's optimal ``_step`` along the proposed update and its observed curvature ratio, ``_seen``."""
    slope, curvature, local_curvature = (
        F.sum(F.col("_change") * F.col(name))
        for name in ("kernel_sum", "_effect", "_own_effect")
    )
    return proposed.groupBy("model").agg(
        F.when((slope < 0) & (curvature > -slope), -slope / curvature)
        .otherwise(1.0)
        .alias("_step"),
        F.try_divide(curvature, local_curvature).alias("_seen"),
    )


def _apply_steps(proposed: DataFrame, steps: DataFrame) -> DataFrame:
    """Apply the proposed updates, scaled by each model's step size."""
    alpha = F.col("alpha") + F.col("_step") * F.col("_change")
    updates = {
        "alpha": F.least(F.greatest(alpha, F.lit(0.0)), F.lit(1.0)),
        "kernel_sum": F.col("kernel_sum") + F.col("_step") * F.col("_effect"),
        "_stiffness": F.greatest("_seen", F.lit(1.0)),
    }
    updated = skew_join(proposed, steps, ["model"]).withColumns(updates)
    return updated.drop("_change", "_own_effect", "_effect", "_step", "_seen")


def _max_support_sum(tolerance: float = BOUND_TOLERANCE) -> Column:
    return F.max(F.when(F.col("alpha") > tolerance, F.col("kernel_sum")))


def _min_sum_below_upper_bound(tolerance: float = BOUND_TOLERANCE) -> Column:
    return F.min(F.when(F.col("alpha") < 1 - tolerance, F.col("kernel_sum")))


def validate_nu(nu: float) -> float:
    if not 0 < nu <= 1:
        raise ValueError(f"nu must be above 0 and at most 1, not {nu}")
    return float(nu)


def to_training_points(
    vectors: DataFrame, point_col: str, model_col: str | None = None, nu: float = NU
) -> DataFrame:
    """Add the columns that ``fit`` requires. Without ``model_col``, all rows train a single model."""
    with_model = (
        vectors.withColumn("model", F.col(model_col))
        if model_col
        else assign_single_model(vectors)
    )
    return with_model.withColumns(
        {"point": F.col(point_col), "nu": F.lit(validate_nu(nu))}
    )


def boundary_offsets(solution: DataFrame) -> DataFrame:
    """Return ``(model, rho)``, where rho is the kernel sum that separates support vectors from the other rows."""
    high = _max_support_sum()
    low = _min_sum_below_upper_bound()
    return materialize(
        solution.groupBy("model").agg(
            F.coalesce((high + low) / 2, high, low).alias("rho")
        )
    )


def quantile_offsets(solution: DataFrame) -> DataFrame:
    """Return ``(model, training_rows, rho)``, where rho is the ceil(nu * training_rows)-th smallest kernel sum."""
    quantile_rank = (
        F.ceil(F.max("nu").cast("decimal(10, 9)") * F.count("*")).cast("bigint") - 1
    )
    target_ranks = solution.groupBy("model").agg(
        F.count("*").alias("training_rows"), quantile_rank.alias("rank_no")
    )
    ranked = rank_within(
        solution.select("model", "point", "kernel_sum"),
        ["model"],
        ["kernel_sum", "point"],
    )
    quantiles = ranked.join(target_ranks, ["model", "rank_no"])
    return materialize(
        quantiles.select("model", "training_rows", F.col("kernel_sum").alias("rho"))
    )


def with_scores(kernel_sums: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add each row's offset and its ``ranking_score``, which is positive inside the boundary."""
    joined = skew_join(kernel_sums, offsets, ["model"], "inner")
    return joined.withColumn(
        "ranking_score", decision_value(F.col("kernel_sum"), F.col("rho"))
    )
