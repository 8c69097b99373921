"""Update archived reviews from newly ingested pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candor.operators.harvest import EMPTY_PROFILE
from candor.operators.joins import skew_join
from candor.schemas import PROFILE_COLUMNS, REVIEW_TYPES

# Schema of the merged archive, with one row per review. ``loaded_at`` records how fresh a row's values are.
MERGED_TYPES = {
    **REVIEW_TYPES,
    "location_id": "bigint",
    "business_id": "bigint",
    "is_training": "boolean",
    "loaded_at": "timestamp",
}


def upsert_reviews(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` (one row per review) and add an ``outcome``: ``inserted``, ``updated`` or ``kept``.

    Vetted training rows are never updated. Upserted rows use their page's fetch time as ``loaded_at``,
    so merging the same pages again is idempotent.
    """
    value_cols = [name for name in MERGED_TYPES if name != "id"]
    source = updates.withColumns(
        {"is_training": F.lit(False), "loaded_at": F.col("fetched_at")}
    )
    joined = target.select("id", F.struct(*value_cols).alias("stored")).join(
        source.select("id", F.struct(*value_cols).alias("seen")), "id", "full"
    )
    should_update = ~F.col("stored.is_training") & (
        F.col("seen.loaded_at") > F.col("stored.loaded_at")
    )
    outcome = (
        F.when(F.isnull("stored"), "inserted")
        .when(should_update, "updated")
        .otherwise("kept")
    )
    merged_row = F.when(outcome == "kept", F.col("stored")).otherwise(F.col("seen"))
    return joined.select(
        "id", merged_row.alias("winner"), outcome.alias("outcome")
    ).select("id", "winner.*", "outcome")


def refresh_profiles(
    review_archive: DataFrame, latest_profiles: DataFrame
) -> DataFrame:
    """Update profile columns from pages fetched after the row was loaded, and add a ``refreshed`` flag.

    Pages with no profile data, such as private profiles or bot checks, never overwrite existing values.
    """
    empty_profile = F.struct(
        *(F.lit(value).alias(name) for name, value in EMPTY_PROFILE.items())
    )
    non_empty_profiles = latest_profiles.filter(
        F.struct(*PROFILE_COLUMNS) != empty_profile
    ).select(
        F.col("uid").alias("_author"),
        F.struct("fetched_at", *PROFILE_COLUMNS).alias("_page"),
    )
    should_refresh = F.coalesce(
        F.col("_page.fetched_at") > F.col("loaded_at"), F.lit(False)
    )
    updates = {
        name: F.when(should_refresh, F.col(f"_page.{name}")).otherwise(F.col(name))
        for name in PROFILE_COLUMNS
    }
    joined = skew_join(
        review_archive.withColumn("_author", F.upper("uid")),
        non_empty_profiles,
        ["_author"],
    )
    return joined.withColumns({**updates, "refreshed": should_refresh}).drop(
        "_author", "_page"
    )
