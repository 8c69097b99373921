"""Connected components by repeated hooking and path halving (Liu and Tarjan, 2019)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candor.llm.tables import MaterializedTable, join_by_size


def connected_components(edges_df: DataFrame) -> MaterializedTable:
    """Map each ``node`` to the minimum node id in its ``component``, omitting the minimum node itself.

    ``edges_df`` has the integer columns ``high`` and ``low``. In each iteration, a node's smallest neighbour
    is its parent: the edge to the parent is redirected to the grandparent, and every other edge is redirected
    to the parents of its endpoints. The edge count never grows, high-degree nodes are only aggregated or
    looked up, and each iteration is materialized. Even long paths converge quickly, as each iteration halves them.
    """
    edges = _stored(edges_df, F.col("high"), F.col("low"), F.lit(True))
    while edges.measures["moved"]:
        parents_df = edges.rows.groupBy("high").agg(F.min("low").alias("parent"))
        joined_df = join_by_size(edges.rows, parents_df, edges.bytes, ["high"], "left")
        joined_df = join_by_size(
            joined_df, parents_df.toDF("low", "beyond"), edges.bytes, ["low"], "left"
        )
        is_parent_edge = F.col("low") == F.col("parent")
        edges = _stored(
            joined_df,
            F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent")),
            F.coalesce("beyond", "low"),
            ~is_parent_edge | F.isnotnull("beyond"),
        )
    return MaterializedTable(
        edges.rows.select(
            F.col("high").alias("node"), F.col("low").alias("component")
        ).distinct()
    )


def _stored(
    df: DataFrame, src: Column, dst: Column, is_changed: Column
) -> MaterializedTable:
    edges_df = df.select(
        F.greatest(src, dst).alias("high"),
        F.least(src, dst).alias("low"),
        is_changed.alias("moved"),
    )
    return MaterializedTable(edges_df.filter("high > low"), moved=F.count_if("moved"))
