"""Mix sources to target weights with a cap on epochs per source. Uses built-in expressions only."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candor.llm.expressions import SPACED_WORD
from candor.llm.tables import MaterializedTable, join_by_size, pack_rows, text_or_empty
from candor.operators.ordering import rank_within
from candor.storage.scratch import materialize

_DRAW_BITS = 62
# Low bits of the sampling hash ignored at each level. A stratum spans a source, 1/256, 1/65,536, then one hash.
_STRATUM_BITS = (_DRAW_BITS, _DRAW_BITS - 8, _DRAW_BITS - 16, 0)


class TrainingMix:
    """Computes how many times each document is sampled for training. ``docs`` also needs a ``source`` column.

    A total of ``budget`` times the corpus word count is allocated to sources by ``weights`` (``source``,
    ``weight``). A source that would exceed ``max_epochs`` is capped, and the excess is redistributed to the
    others by weight until none exceeds the cap. Each document is included once per full epoch of its source.
    The fractional epoch samples documents in seeded hash order until the target is met, so a source misses
    its target by at most half a document, and results are deterministic regardless of partitioning.

    A null or empty text has size 0, and texts are never truncated. A null source is treated as its own source.
    Sources without a positive weight are excluded, and duplicate weights are summed. Rows with the same id
    (null or not) and text tie in the sampling order: they all count and get the same number of copies. Empty
    input returns an empty mix. Other columns are ignored, but passed through by ``documents``.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budget: float,
        max_epochs: float,
        seed: int = 0,
    ):
        if budget < 0 or max_epochs <= 0:
            raise ValueError(
                "the budget must not be negative, and max_epochs must be positive"
            )
        sampling_hash = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "doc_id", text_or_empty()), 64 - _DRAW_BITS
        )
        word_count = F.regexp_count(text_or_empty(), F.lit(SPACED_WORD)).cast("bigint")
        self._docs = pack_rows(docs, origin=_null_safe_source_key(), draw=sampling_hash)
        self._sizes = materialize(
            docs.select(
                "doc_id",
                _null_safe_source_key(),
                word_count.alias("size"),
                sampling_hash.alias("draw"),
            )
        )
        self._plan = MaterializedTable(_plan(self._sizes, weights, budget, max_epochs))

    def allocation(self) -> DataFrame:
        """Return each row's ``size`` in words, its source's size and ``target``, its ``copies`` and words ``taken``."""
        return self._plan.join_to(self._sizes, ["origin"], "inner").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (_copy_count() * F.col("size")).alias("taken"),
            _copy_count().alias("copies"),
            "origin.source",
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled copy, with all input columns. Copies keep their ``doc_id``."""
        docs_with_plan = self._plan.join_to(self._docs, ["origin"], "inner")
        return docs_with_plan.withColumn(
            "copy", F.explode(F.array_repeat(F.lit(0), _copy_count()))
        ).select("row.*")


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling ``pattern`` over the sources of ``docs`` in code point order, nulls last."""
    ranked = rank_within(
        docs.select("source").distinct(), [], [F.asc_nulls_last("source")]
    )
    weight = F.lit([float(value) for value in pattern])[
        (F.col("rank_no") % len(pattern)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def _null_safe_source_key() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _copy_count() -> Column:
    return (F.col("epochs") + (F.col("draw") < F.col("cutoff")).cast("int")).cast("int")


def _plan(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's size, target, full ``epochs`` and sampling hash ``cutoff`` for the fractional epoch."""
    valid_weights = weights.filter((F.col("weight") > 0) & ~F.isnan("weight"))
    sources = MaterializedTable(
        doc_sizes.select("origin", "size", F.lit(0.0).alias("weight"))
        .unionByName(
            valid_weights.select(
                _null_safe_source_key(),
                F.lit(0).alias("size"),
                F.col("weight").cast("double"),
            )
        )
        .groupBy("origin")
        .agg(F.sum("size").alias("source_size"), F.sum("weight").alias("weight")),
        words=F.sum("source_size"),
    )
    word_cap = F.col("source_size") * float(max_epochs)
    words_per_weight = _solve_words_per_weight(
        sources.rows, word_cap, budget * (sources.measures["words"] or 0)
    )
    targets = (
        sources.rows.withColumn(
            "target", F.least(word_cap, F.col("weight") * words_per_weight)
        )
        .withColumn(
            "epochs",
            F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)),
        )
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    cutoffs = _compute_sampling_cutoffs(
        doc_sizes, targets.select("origin", "rest"), sources.bytes
    )
    sampling_plan = join_by_size(targets, cutoffs, sources.bytes, ["origin"], "left")
    return sampling_plan.select(
        "origin",
        "source_size",
        "target",
        "epochs",
        F.coalesce("cutoff", F.lit(0)).alias("cutoff"),
    )


def _solve_words_per_weight(
    sources: DataFrame, word_cap: Column, word_budget: float
) -> float:
    """Solve for the words per unit of weight that allocate ``word_budget``, or as much as the caps allow.

    Uses water-filling: each iteration caps the sources that reached their limit and redistributes the remainder.
    """
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight >= word_cap
        capped_count, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, word_cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return words_per_weight
        words_per_weight = (word_budget - (capped_words or 0)) / uncapped_weight
        prev_capped_count = capped_count


def _compute_sampling_cutoffs(
    doc_sizes: DataFrame, remainders: DataFrame, source_bytes: int
) -> DataFrame:
    """Find each source's sampling hash cutoff, below which documents total as close to ``rest`` words as possible.

    Cumulative word counts locate the stratum containing the cutoff. Only that stratum is subdivided, until it
    spans a single hash value. The boundary document is included if more than half of its words are needed.
    """
    preceding_words = F.sum("words").over(
        Window.partitionBy("origin").orderBy("stratum")
    ) - F.col("words")
    boundary_strata = remainders.filter("rest > 0").withColumn(
        "stratum", F.lit(0).cast("bigint")
    )
    for coarse_shift, fine_shift in itertools.pairwise(_STRATUM_BITS):
        stratified = doc_sizes.withColumn("stratum", F.shiftright("draw", coarse_shift))
        boundary_strata = (
            join_by_size(
                stratified,
                boundary_strata.drop("words"),
                source_bytes,
                ["origin", "stratum"],
                "inner",
            )
            .groupBy(
                "origin", "rest", F.shiftright("draw", fine_shift).alias("stratum")
            )
            .agg(F.sum("size").alias("words"))
            .withColumn("rest", F.col("rest") - preceding_words)
            .filter("rest >= 0 AND rest < words")
        )
    include_boundary = (F.col("rest") > F.col("words") / 2).cast("int")
    return boundary_strata.select(
        "origin", (F.col("stratum") + include_boundary).alias("cutoff")
    )
