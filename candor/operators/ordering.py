"""Skew-resistant ranking and window operations that avoid sending a whole group to one task.

A window partitioned by a key puts all of that key's rows in one task. These functions either
limit each group before the shuffle, or sort it across many range partitions ("slices") and
combine the results using one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candor.session import cpu_bound_partition_count
from candor.storage.scratch import materialize

Order = Sequence[Column | str]

# The largest rank filter that Spark applies on the map side (spark.sql.optimizer.windowGroupLimitThreshold).
MAP_SIDE_LIMIT = 1000

# For k up to MERGE_LIMIT, a global top-k selects rows in at most PICKERS tasks and merges them in a single task.
PICKERS = 64
MERGE_LIMIT = 300_000

_SLICE_KEY = ["_group", "_slice"]


def top_k(df: DataFrame, keys: Sequence[str], order_by: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows per group with a zero-based ``rank_no``. Empty ``keys`` gives a global top-k.

    For small ``k``, each task shuffles at most ``k`` rows per group. Otherwise all rows are ranked.
    """
    if k > (MAP_SIDE_LIMIT if keys else MERGE_LIMIT):
        ranked_df = rank_within(df, keys, order_by).filter(F.col("rank_no") < k)
        return ranked_df.withColumn("rank_no", F.col("rank_no").cast("int"))
    if not keys:
        df = (
            df.repartition(min(PICKERS, cpu_bound_partition_count(df.sparkSession)))
            .orderBy(*order_by)
            .limit(k)
        )
    numbered_df = df.withColumn(
        "rank_no", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return numbered_df.filter(F.col("rank_no") <= k).withColumn(
        "rank_no", F.col("rank_no") - 1
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by`` values."""
    return top_k(df, keys, [F.desc(name) for name in order_by], 1).drop("rank_no")


def rank_within(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str = "rank_no"
) -> DataFrame:
    """Add a zero-based row number per group in the given order. Without keys, all rows form one group."""
    return _add_row_numbers(_range_partition_and_sort(df, keys, order_by), output_col)


def number_in_read_order(
    df: DataFrame, group_key: Column, slice_id: Column, output_col: str
) -> DataFrame:
    """Add a zero-based row number per group in read order, without sorting the rows.

    ``slice_id`` orders the parts of a group that different tasks read, such as the splits of a file.
    """
    return _add_row_numbers(_materialize_slices(df, group_key, slice_id), output_col)


def forward_fill(
    df: DataFrame, keys: Sequence[str], order_by: Order, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value_col`` among the preceding rows of the same group."""
    sliced_df = _range_partition_and_sort(df, keys, order_by)
    last_value = F.max_by(value_col, F.when(F.isnotnull(value_col), F.col("_position")))
    preceding_values = (
        sliced_df.groupBy(*_SLICE_KEY)
        .agg(last_value.alias("_last"))
        .select(
            *_SLICE_KEY,
            F.last("_last", ignorenulls=True)
            .over(_preceding_rows_window(["_group"], "_slice"))
            .alias("_inherited"),
        )
        .filter(F.isnotnull("_inherited"))
    )
    return (
        sliced_df.withColumn(
            output_col,
            F.last(value_col, ignorenulls=True).over(
                _preceding_rows_window(_SLICE_KEY, "_position")
            ),
        )
        .join(preceding_values, _SLICE_KEY, "left")
        .select(*df.columns, F.coalesce(output_col, "_inherited").alias(output_col))
    )


def running_total(
    df: DataFrame, order_by: Order, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the cumulative sum of the integer ``value_col``, excluding the current row."""
    sliced_df = _range_partition_and_sort(df, [], order_by)
    slice_totals = sliced_df.groupBy(*_SLICE_KEY).agg(F.sum(value_col).alias("_total"))
    preceding_totals = slice_totals.select(
        *_SLICE_KEY,
        F.sum("_total")
        .over(_preceding_rows_window(["_group"], "_slice"))
        .alias("_inherited"),
    )
    return (
        sliced_df.withColumn(
            "_own",
            F.sum(value_col).over(_preceding_rows_window(_SLICE_KEY, "_position")),
        )
        .join(preceding_totals, _SLICE_KEY)
        .select(
            *df.columns,
            (F.zeroifnull("_inherited") + F.zeroifnull("_own")).alias(output_col),
        )
    )


def _preceding_rows_window(keys: Sequence[str], order_by: str):
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _materialize_slices(
    df: DataFrame, group_key: Column, slice_id: Column
) -> DataFrame:
    """Materialize rows with their group, slice and position, since recomputation could partition them differently."""
    position_cols = {
        "_group": group_key,
        "_slice": slice_id,
        "_position": F.monotonically_increasing_id(),
    }
    return materialize(df.withColumns(position_cols))


def _range_partition_and_sort(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    return _materialize_slices(
        sorted_df, F.struct(*keys) if keys else F.lit(0), F.spark_partition_id()
    )


def _add_row_numbers(sliced_df: DataFrame, output_col: str) -> DataFrame:
    slice_stats = sliced_df.groupBy(*_SLICE_KEY).agg(
        F.count("*").alias("_rows"), F.min("_position").alias("_first")
    )
    preceding_count = F.coalesce(
        F.sum("_rows").over(_preceding_rows_window(["_group"], "_slice")), F.lit(0)
    )
    slice_offsets = slice_stats.select(
        *_SLICE_KEY, (preceding_count - F.col("_first")).alias("_shift")
    )
    numbered_df = sliced_df.join(slice_offsets, _SLICE_KEY).withColumn(
        output_col, F.col("_position") + F.col("_shift")
    )
    return numbered_df.drop(*_SLICE_KEY, "_position", "_shift")
