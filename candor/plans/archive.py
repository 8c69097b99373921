"""Jobs that maintain the review archive and its derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candor.functions.dates import utc_quarter
from candor.operators import archive, corpus, harvest, pages
from candor.operators.ordering import latest_per_key
from candor.operators.term_statistics import TermStatistics
from candor.schemas import PROFILE_COLUMNS, REVIEW_COLUMNS, to_ddl
from candor.sources import training_files
from candor.sources.tables import Tables
from candor.storage.scratch import output_folder, write_table
from candor.storage.versions import VersionStore


def merge_reviews_into_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert reviews from the fetched pages into ``archive``, one row per review, leaving training rows unchanged.

    The first run initializes the table from the latest rows of the review archive. Each merge writes a
    full new version, so an interrupted run leaves either the old table or the new one.
    """
    tables = Tables(spark, data_dir)
    schema = to_ddl({**archive.MERGED_TYPES, "outcome": "string"})
    versions = VersionStore(spark, f"{output_folder(spark, output)}/archive", schema)
    if not versions.numbers():
        versions.add(
            0,
            corpus.get_latest_reviews(tables.scan("review_archive")).withColumn(
                "outcome", F.lit("kept")
            ),
        )

    latest_blocks = latest_per_key(
        pages.current_blocks(tables["list_pages"]),
        ["id"],
        [*pages.FETCH_ORDER, "block_no"],
    )
    versions.add(
        versions.numbers()[-1] + 1,
        archive.upsert_reviews(
            versions.latest(), harvest.enrich_blocks(latest_blocks, tables)
        ),
    )
    return versions.latest().select(
        *REVIEW_COLUMNS, "business_id", "is_training", "outcome"
    )


def refresh_archive_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the author columns of archived reviews from newer profile pages, and write ``review_archive.parquet``.

    Profile counts go stale as authors post more reviews. A row is ``refreshed`` if its author's latest
    profile page is non-empty and was fetched after the row was loaded. All other rows and columns are
    unchanged.
    """
    tables = Tables(spark, data_dir)
    refreshed_df = archive.refresh_profiles(
        tables.scan("review_archive"), pages.current_profiles(tables["profile_pages"])
    )
    stored_df = write_table(
        refreshed_df, f"{output_folder(spark, output)}/review_archive.parquet"
    )
    return stored_df.select("row_id", "id", "refreshed", *PROFILE_COLUMNS)


def union_training_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union the archive's non-training reviews and the training files into ``corpus``, flagged by ``is_training``.

    Both inputs are validated against the fifteen review columns. ``source_id`` is the archive's ``row_id``
    or the training ``line_id``. Rows are not deduplicated or cleaned, so a review present in both inputs
    appears twice.
    """
    tables = Tables(spark, data_dir)
    unlabeled_reviews = tables.scan("review_archive").filter(~F.col("is_training"))
    training_reviews = training_files.select_valid_reviews(
        training_files.parse(tables["training_lines"])
    )
    corpus_df = corpus.label_corpus_rows(
        unlabeled_reviews, False, "row_id"
    ).unionByName(corpus.label_corpus_rows(training_reviews, True, "line_id"))
    return write_table(corpus_df, f"{output_folder(spark, output)}/corpus")


def update_term_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update ``term_statistics`` from the archive one quarter at a time, subtracting the counts of replaced reviews.

    A quarter applied by an earlier run is skipped unless it has gained rows since. In that case it is
    reapplied, counting only the rows that are newer than the stored ones.
    """
    tables = Tables(spark, data_dir)
    statistics = TermStatistics(
        spark, f"{output_folder(spark, output)}/term_statistics"
    )
    loaded_at_micros = F.unix_micros("loaded_at")
    by_quarter = tables.scan("review_archive").groupBy(utc_quarter(F.col("loaded_at")))
    for quarter, row_count, *time_bounds in sorted(
        by_quarter.agg(
            F.count("*"), F.min(loaded_at_micros), F.max(loaded_at_micros)
        ).collect()
    ):
        in_quarter = F.col("loaded_at").between(
            *(F.timestamp_micros(F.lit(bound)) for bound in time_bounds)
        )
        statistics.apply(
            f"{quarter}-{row_count}",
            tables["review_archive"].filter(in_quarter),
            tables["stop_words"],
        )
    return statistics.current()
