"""Input table helpers, and materialized side tables whose measured size determines the join strategy."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, NumericType, StructField

from candor.operators.joins import skew_join
from candor.storage.scratch import materialize, spread_across_cores

BROADCAST_BYTES = 32 << 20
# Per-row hash table overhead in bytes, excluding the row's values.
_ROW_OVERHEAD = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``, repartitioning a single small file across all cores."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    return spread_across_cores(df, path) if len(df.inputFiles()) == 1 else df


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_key() -> Column:
    """Return the 16-byte MD5 hash of a row's text."""
    return F.unhex(F.md5(text_or_empty()))


def pack_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct and add ``columns``. ``select("row.*")`` restores the input."""
    return docs.select(
        F.struct("*").alias("row"),
        *(expr.alias(name) for name, expr in columns.items()),
    )


class MaterializedTable:
    """A DataFrame materialized to shared storage, with its row count and estimated size observed during the write.

    ``totals`` are additional aggregates to compute in the same pass; their values are available in ``measures``.
    """

    def __init__(self, rows: DataFrame, **totals: Column):
        observation = Observation()
        row_bytes = sum(
            (_estimate_field_bytes(field) for field in rows.schema),
            F.lit(_ROW_OVERHEAD).cast("bigint"),
        )
        metrics = {
            "count": F.count("*"),
            "bytes": F.coalesce(F.sum(row_bytes), F.lit(0)),
            **totals,
        }
        self.rows = materialize(
            rows.observe(
                observation, *(expr.alias(name) for name, expr in metrics.items())
            )
        )
        self.measures = observation.get
        self.count, self.bytes = self.measures["count"], self.measures["bytes"]

    def join_to(
        self, df: DataFrame, join_keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        return join_by_size(df, self.rows, self.bytes, join_keys, how)

    def broadcast_blocks(self, key: str) -> list[DataFrame]:
        """Hash-partition the table on ``key`` into blocks that are each small enough to broadcast."""
        n_blocks = max(1, math.ceil(self.bytes / BROADCAST_BYTES))
        return [
            F.broadcast(self.rows.filter(F.pmod(F.hash(key), F.lit(n_blocks)) == i))
            for i in range(n_blocks)
        ]


def join_by_size(
    left: DataFrame,
    right: DataFrame,
    right_bytes: int,
    join_keys: Sequence[str],
    how: str,
) -> DataFrame:
    """Broadcast ``right`` if its size bound ``right_bytes`` is small enough; otherwise shuffle, splitting hot keys."""
    if right_bytes <= BROADCAST_BYTES:
        return left.join(F.broadcast(right), list(join_keys), how)
    return skew_join(left, right, join_keys, how)


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (NumericType, BooleanType)):
        return F.lit(8)
    value = F.col(field.name)
    serialized = (
        value if isinstance(field.dataType, BinaryType) else value.cast("string")
    )
    return F.coalesce(F.octet_length(serialized), F.lit(0)) + 16
