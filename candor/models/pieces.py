"""Distribute bounded-size pieces of many models across partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from candor.session import cpu_bound_partition_count

PLACEMENT_COLUMNS = ["_task", "_piece"]


def by_piece(
    df: DataFrame, piece_id: Column, columns: list[str], min_partitions: int = 1
) -> GroupedData:
    """Select ``columns``, add ``PLACEMENT_COLUMNS``, and group by ``model`` and ``piece_id``.

    Each model's pieces are assigned to partitions round-robin. Hash partitioning would give some
    partitions several pieces of a large model and others none.
    """
    num_partitions = max(min_partitions, cpu_bound_partition_count(df.sparkSession))
    partition_id = F.pmod(
        F.hash("model") + piece_id.cast("bigint"), F.lit(num_partitions)
    ).cast("int")
    # Re-alias the columns so both sides of a cogroup can derive from the same DataFrame.
    assigned = df.select(
        *(F.col(name).alias(name) for name in columns),
        partition_id.alias("_task"),
        piece_id.alias("_piece"),
    )
    return assigned.repartitionById(num_partitions, "_task").groupBy(
        "model", *PLACEMENT_COLUMNS
    )
