"""Join helpers that keep tasks balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candor.operators.ordering import forward_fill

# Up to LISTED_KEYS keys use an IN filter for file skipping. Larger sets are broadcast as at most KEY_HASHES hashes.
LISTED_KEYS = 1_000
KEY_HASHES = 1 << 22


def skew_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution can always split hot keys across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. An input that was just aggregated by the same keys
    breaks the first condition, and a later operation on those keys breaks the second. Adding a
    hash of the keys to the join condition forces dedicated shuffles. A table below Spark's
    broadcast threshold is still broadcast.
    """
    key_hash = F.hash(*join_keys).alias("_key_hash")
    joined_df = left_df.select("*", key_hash).join(
        right_df.select("*", key_hash), [*join_keys, "_key_hash"], how
    )
    left_cols = left_df.columns
    return joined_df.select(
        *left_cols,
        *(
            name
            for name in joined_df.columns
            if name not in left_cols and name != "_key_hash"
        ),
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``keys_df`` on all of its columns."""
    return skew_join(df, keys_df.distinct(), keys_df.columns, "left_semi")


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df``, without shuffling it, by the single integer or string column of ``keys_df``.

    The result may contain false positives. Apply this before expensive per-row work, then do the exact join.
    """
    (key_col,) = keys_df.columns
    distinct_keys = keys_df.dropna().distinct()
    key_values = distinct_keys.limit(LISTED_KEYS + 1).toArrow()[key_col].to_pylist()
    if len(key_values) <= LISTED_KEYS:
        # Building one SQL string is much faster than creating a literal Column per key.
        literals = (
            (
                f"CAST(X'{key.encode().hex()}' AS STRING)"
                if isinstance(key, str)
                else f"{key}L"
            )
            for key in key_values
        )
        return df.filter(
            f"`{key_col}` IN ({', '.join(literals)})" if key_values else "false"
        )
    key_hash = F.pmod(F.xxhash64(key_col), F.lit(KEY_HASHES))
    hashes = F.broadcast(keys_df.select(key_hash.alias("_key_hash")).distinct())
    return df.join(hashes, key_hash == F.col("_key_hash"), "left_semi")


def forward_asof_join(
    df: DataFrame, events: DataFrame, key: str, time: str, value: str
) -> DataFrame:
    """Add the ``value`` of the first event with the same ``key`` at or after each row's ``time``.

    Ties on time resolve to the smallest value, and rows with no matching event get null. Both inputs
    are unioned into one timeline to avoid joining each row to every event for its key.
    """
    timeline = df.unionByName(
        events.select(key, time, F.col(value).alias("_event")), allowMissingColumns=True
    )
    # The hash lets rows with the same key and timestamp be split across range partitions.
    descending_order = [F.desc(time), F.desc_nulls_last("_event"), F.hash(*df.columns)]
    return (
        forward_fill(timeline, [key], descending_order, "_event", value)
        .filter(F.isnull("_event"))
        .drop("_event")
    )
