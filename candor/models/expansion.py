"""Kernel sums on Spark: f(x) = sum of alpha * K(s, x) over the support vectors s of x's model.

Vectors are rows with ``slots`` and ``weights``, and belong to a ``model``. Support vectors also
have an ``alpha`` and a ``point`` id that is unique within their model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from candor.models.kernels import Kernel
from candor.models.pieces import by_piece
from candor.models.sparse import SparseRows
from candor.operators.joins import skew_join
from candor.schemas import VECTOR
from candor.session import cpu_bound_partition_count, partition_count_for
from candor.storage.scratch import materialize

# Per-task callbacks over a subset of one model's points and support vectors. They return any table or kernel sums.
EvaluateFn = Callable[[pa.Table, pa.Table], pa.Table]
KernelSumFn = Callable[[SparseRows, pa.Table], np.ndarray]

SUPPORT_COLUMNS = ["model", "point", "alpha", *VECTOR]

# Size limits for broadcasting the support vectors.
BROADCAST_ENTRIES = 4_000_000
BROADCAST_MODELS = 32

# Tiles start small so that a medium-sized model uses every core. Once all cores are busy, tiles grow by up
# to a factor of TILE_GROWTH, because each tile needs its own copy of the support vectors.
POINTS_PER_TILE = 4_096
TILE_GROWTH = 16
SUPPORT_PER_TILE = 131_072

# Each task computes about PAIRS_PER_TASK kernel values, or one tile. With at most LIGHT_SUPPORT support
# vectors, evaluating a point costs little more than reading it, so the points are not repartitioned.
PAIRS_PER_TASK = 2_000_000_000
LIGHT_SUPPORT = 4_096


def assign_single_model(vectors: DataFrame) -> DataFrame:
    """Assign all vectors to the same ``model``."""
    return vectors.withColumn("model", F.lit(0))


class KernelExpansion:
    """Compute kernel sums for any number of models.

    Support vectors are broadcast if small enough. Otherwise they are cogrouped with the points in bounded tiles.
    In both cases, vector pairs are never materialized as rows, and more pairs mean more tasks, not longer ones.
    """

    def __init__(
        self,
        support: DataFrame,
        sum_fn: KernelSumFn,
        support_per_tile: int,
        broadcast_entries: int = BROADCAST_ENTRIES,
    ):
        self.support = support
        self._add_up = sum_fn
        self._support_per_tile = support_per_tile
        size_aggs = (
            F.approx_count_distinct("model"),
            F.count("*"),
            F.sum(F.size("slots") + 1),
        )
        n_models, self._vectors, n_entries = support.agg(*size_aggs).first()
        can_broadcast = (
            n_models <= BROADCAST_MODELS and (n_entries or 0) <= broadcast_entries
        )
        self._shared = (
            support.sparkSession.sparkContext.broadcast(support.toArrow())
            if can_broadcast
            else None
        )

    @classmethod
    def exact(
        cls,
        support: DataFrame,
        kernel: Kernel,
        broadcast_entries: int = BROADCAST_ENTRIES,
    ) -> KernelExpansion:
        """Build an exact expansion, first merging duplicate vectors or collapsing each linear model to one vector."""
        support = (
            materialize(_collapse_linear_support(support))
            if kernel.name == "linear"
            else merge_duplicate_support(support)
        )
        return cls.vector_by_vector(support, kernel, broadcast_entries)

    @classmethod
    def vector_by_vector(
        cls,
        support: DataFrame,
        kernel: Kernel,
        broadcast_entries: int = BROADCAST_ENTRIES,
    ) -> KernelExpansion:
        """Build an exact expansion without merging, for callers of ``meet`` that need each support vector's id."""
        return cls(
            support.select(*SUPPORT_COLUMNS),
            partial(exact_sums, kernel),
            SUPPORT_PER_TILE,
            broadcast_entries,
        )

    def sums(self, points: DataFrame) -> DataFrame:
        """Replace each point's vector with its ``kernel_sum``. The remaining columns must form a unique key."""
        keys = points.drop(*VECTOR)
        sums = self.meet(points, *self._summing(keys.schema, "kernel_sum"))
        return (
            sums
            if self._shared
            else sums.groupBy(*keys.columns).agg(
                F.sum("kernel_sum").alias("kernel_sum")
            )
        )

    def with_sums(self, points: DataFrame, output_col: str) -> DataFrame:
        """Add each point's kernel sum as ``output_col``. ``model`` and ``point`` must form a unique key."""
        if self._shared:
            return self.meet(points, *self._summing(points.schema, output_col))
        sums = self.sums(points.select("model", "point", *VECTOR)).withColumnRenamed(
            "kernel_sum", output_col
        )
        return points.join(sums, ["model", "point"])

    def meet(
        self, points: DataFrame, evaluate: EvaluateFn, schema: StructType | str
    ) -> DataFrame:
        """Run ``evaluate`` on batches covering each model's (point, support vector) pairs once; union the results."""
        if not self._shared:
            return self._meet_in_tiles(points, evaluate, schema)
        support_broadcast = self._shared

        def evaluate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tables = pa.Table.from_batches([batch]), support_broadcast.value
                for model in pc.unique(batch["model"]):
                    yield from evaluate(
                        *(tbl.filter(pc.equal(tbl["model"], model)) for tbl in tables)
                    ).to_batches()

        return self._in_bounded_tasks(points).mapInArrow(evaluate_batches, schema)

    def _in_bounded_tasks(self, points: DataFrame) -> DataFrame:
        """Repartition by pair count if needed, since Spark sizes tasks by bytes and ignores the cost per point."""
        n_pairs = points.count() * self._vectors if self._vectors > LIGHT_SUPPORT else 0
        if n_pairs <= PAIRS_PER_TASK:
            return points
        return points.repartition(
            partition_count_for(points.sparkSession, n_pairs, PAIRS_PER_TASK)
        )

    def _meet_in_tiles(
        self, points: DataFrame, evaluate: EvaluateFn, schema: StructType | str
    ) -> DataFrame:
        """Partition each model's points into grid rows and its support into grid columns, and evaluate every tile."""
        tagged = points.select("model", F.lit(True).alias("is_point")).union(
            self.support.select("model", F.lit(False))
        )
        n_small_tiles = F.count_if("is_point") / POINTS_PER_TILE
        n_tasks = cpu_bound_partition_count(points.sparkSession)
        grids = tagged.groupBy("model").agg(
            F.ceil(
                F.least(
                    n_small_tiles,
                    F.greatest(n_small_tiles / TILE_GROWTH, F.lit(4 * n_tasks)),
                )
            ).alias("_lines"),
            F.ceil(
                F.greatest(F.count_if(~F.col("is_point")), F.lit(1))
                / self._support_per_tile
            ).alias("_columns"),
            (
                F.count_if("is_point").cast("double") * F.count_if(~F.col("is_point"))
            ).alias("_pairs"),
        )
        grids = materialize(grids.filter(F.col("_lines") > 0))
        n_tiles, n_pairs = grids.agg(
            F.sum(F.col("_lines") * F.col("_columns")), F.sum("_pairs")
        ).first()
        min_tasks = min(
            n_tiles or 1,
            partition_count_for(points.sparkSession, n_pairs or 0, PAIRS_PER_TASK),
        )

        def group_by_tile(
            df: DataFrame, row_hash: Column, partition_axis: str, replication_axis: str
        ) -> GroupedData:
            """Hash-partition rows along ``partition_axis`` and replicate them along ``replication_axis``."""
            tiled = (
                skew_join(df, grids, ["model"], "inner")
                .withColumn(partition_axis, F.pmod(row_hash, f"{partition_axis}s"))
                .withColumn(
                    replication_axis,
                    F.explode(F.sequence(F.lit(0), F.col(f"{replication_axis}s") - 1)),
                )
            )
            return by_piece(
                tiled,
                F.col("_line") * F.col("_columns") + F.col("_column"),
                df.columns,
                min_tasks,
            )

        point_groups = group_by_tile(
            points, F.xxhash64(*points.drop(*VECTOR).columns), "_line", "_column"
        )
        support_groups = group_by_tile(
            self.support, F.hash("point"), "_column", "_line"
        )
        return point_groups.cogroup(support_groups).applyInArrow(evaluate, schema)

    def _summing(
        self, passthrough_schema: StructType, output_col: str
    ) -> tuple[EvaluateFn, StructType]:
        """Return a function that appends kernel sums to the points' passthrough columns, and its output schema."""
        sum_fn = self._add_up
        passthrough_cols = passthrough_schema.names

        def evaluate(points: pa.Table, support: pa.Table) -> pa.Table:
            sums = sum_fn(SparseRows.from_arrow(points), support)
            return points.select(passthrough_cols).append_column(
                output_col, pa.array(sums)
            )

        return evaluate, passthrough_schema.toNullable().add(output_col, DoubleType())


def exact_sums(kernel: Kernel, points: SparseRows, support: pa.Table) -> np.ndarray:
    return kernel.sums(
        points, SparseRows.from_arrow(support), np.asarray(support["alpha"])
    )


def linear_weights(support: DataFrame) -> DataFrame:
    """Return each model's alpha-weighted sum of support vectors as ``(model, slot, weight)`` rows."""
    entries = support.select(
        "model", "alpha", F.inline(F.arrays_zip(*VECTOR)).alias("slot", "value")
    )
    return entries.groupBy("model", "slot").agg(
        F.sum(F.col("alpha") * F.col("value")).alias("weight")
    )


def merge_duplicate_support(support: DataFrame) -> DataFrame:
    """Deduplicate each model's support vectors, summing their alphas.

    Duplicates are common because reviews without text or history share the same features and are outliers.
    """
    return support.groupBy("model", *VECTOR).agg(
        F.min("point").alias("point"), F.sum("alpha").alias("alpha")
    )


def _collapse_linear_support(support: DataFrame) -> DataFrame:
    """Collapse each model to one support vector of its ``linear_weights``. The vocabulary size bounds its length."""
    entries = F.sort_array(F.collect_list(F.struct("slot", "weight")))
    vector = [entries["slot"].alias("slots"), entries["weight"].alias("weights")]
    return (
        linear_weights(support)
        .groupBy("model")
        .agg(F.lit(0).alias("point"), F.lit(1.0).alias("alpha"), *vector)
    )
