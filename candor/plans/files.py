"""Jobs that load, validate and export the text files used to exchange reviews and features."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candor.operators import harvest
from candor.operators.corpus import get_latest_reviews
from candor.operators.features import FeatureSpace
from candor.operators.joins import skew_join
from candor.schemas import REVIEW_COLUMNS
from candor.session import run_concurrently
from candor.sources import feature_files, training_files
from candor.sources.lines import read_lines
from candor.sources.tables import Tables
from candor.storage import folders
from candor.storage.review_texts import ReviewExport
from candor.storage.scratch import (
    materialize,
    output_folder,
    scratch_folder,
    write_table,
)

DENSE_VOCABULARY_SIZE = 100
REQUESTS_PER_WAVE = 100_000


def load_training_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load tab-separated training files into the typed table ``training``, with invalid lines in ``quarantine``.

    ``files`` is a path or glob. If omitted, the files are first rebuilt from the ``training_lines`` table.
    """
    output = output_folder(spark, output)
    if files:
        lines = training_files.read(spark, files)
    else:
        training_files.lay_out(
            Tables(spark, data_dir).scan("training_lines"), f"{output}/files"
        )
        lines = training_files.read_laid_out(spark, f"{output}/files")
    parsed = training_files.parse(lines)
    reviews = training_files.select_valid_reviews(parsed).select(
        "file_name", *REVIEW_COLUMNS
    )
    return _write_with_quarantine(
        reviews,
        f"{output}/training",
        training_files.rejected(parsed),
        f"{output}/quarantine",
    )


def _write_with_quarantine(
    valid_df: DataFrame, table_path: str, rejected_df: DataFrame, quarantine_path: str
) -> DataFrame:
    spark = valid_df.sparkSession
    folders.require_paths_absent(spark, table_path, quarantine_path)
    written_df, _ = run_concurrently(
        spark,
        lambda: write_table(valid_df, table_path),
        lambda: rejected_df.write.parquet(quarantine_path),
    )
    return written_df


def audit_training_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each training file's valid, duplicate and invalid lines by cause, to validate the files before fitting.

    Returns one row per file and ``verdict``, with its first occurrence in ``first_line_no``. A valid line
    is ``repeated_id`` if an earlier valid line of any file has the same review id.
    """
    parsed = training_files.parse(Tables(spark, data_dir)["training_lines"])
    validation_results = materialize(
        parsed.select("file_name", "line_no", "line_id", "id", "verdict")
    )
    is_valid = F.col("verdict") == "good"
    first_occurrences = (
        validation_results.filter(is_valid)
        .groupBy("id")
        .agg(F.min("line_id").alias("first_use"))
    )
    verdict = F.when(
        is_valid & (F.col("line_id") > F.col("first_use")), "repeated_id"
    ).otherwise(F.col("verdict"))
    return (
        skew_join(validation_results, first_occurrences, ["id"])
        .groupBy("file_name", verdict.alias("verdict"))
        .agg(F.count("*").alias("line_count"), F.min("line_no").alias("first_line_no"))
    )


def export_training_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the archive's training reviews to ``training_files``, and return them as the feature job will read them.

    A review is written if its latest row is a training row. The format has no quoting, so tabs and line breaks
    in texts become spaces, and empty strings and non-finite numbers are read back as null.
    """
    folder = f"{output_folder(spark, output)}/training_files"
    # Test rows are only needed to supersede older rows, so null out their text to avoid shuffling it.
    archive = Tables(spark, data_dir).scan("review_archive")
    pruned_archive = archive.withColumn(
        "review", F.when(F.col("is_training"), F.col("review"))
    )
    training_files.write(
        get_latest_reviews(pruned_archive).filter("is_training"), folder
    )
    return training_files.select_valid_reviews(
        training_files.parse(training_files.read(spark, folder))
    ).select(*REVIEW_COLUMNS)


def load_feature_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load feature files of unknown width into the table ``vectors``, with invalid lines in ``quarantine``.

    ``files`` is a folder partitioned as ``request_id=<id>/is_training=<flag>``. If omitted, the files are
    first rebuilt from the ``feature_lines`` table.
    """
    output = output_folder(spark, output)
    if not files:
        files = f"{output}/files"
        feature_files.write_partitioned_files(
            Tables(spark, data_dir).scan("feature_lines"), files
        )
    parsed = feature_files.parse(feature_files.read_partitioned_files(spark, files))
    vectors = feature_files.select_valid_vectors(parsed).select(
        "request_id", "is_training", "id", "features"
    )
    return _write_with_quarantine(
        vectors,
        f"{output}/vectors",
        feature_files.rejected(parsed),
        f"{output}/quarantine",
    )


def export_dense_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run: str = "archive",
    vocabulary_size: int = DENSE_VOCABULARY_SIZE,
) -> DataFrame:
    """Write the archive's features as dense files, ``<run>-training`` and ``<run>-test``, and read both back.

    Each line holds a review's id and every value of its vector, including zeros, as the scoring job
    expects. The vocabulary is kept small because the format is dense.
    """
    tables = Tables(spark, data_dir)
    output = output_folder(spark, output)
    training_folder = f"{output}/{run}-training"
    test_folder = f"{output}/{run}-test"
    folders.require_paths_absent(spark, training_folder, test_folder)
    space = FeatureSpace.fit(
        tables["review_archive"], tables["stop_words"], vocabulary_size
    )

    def export_split(is_training: bool, folder: str) -> DataFrame:
        reviews = tables["review_archive"].filter(F.col("is_training") == is_training)
        feature_files.write(space.vectors(reviews, "id"), space.width, folder)
        lines = feature_files.split_fields(read_lines(spark, folder))
        return lines.select(F.lit(is_training).alias("is_training"), "id", "features")

    training, test = run_concurrently(
        spark,
        lambda: export_split(True, training_folder),
        lambda: export_split(False, test_folder),
    )
    return training.union(test)


def export_review_texts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    requests_per_wave: int = REQUESTS_PER_WAVE,
    stop_after_waves: int | None = None,
) -> DataFrame:
    """Write each request's reviews as ``id<TAB>text`` lines, resuming from where an earlier run stopped.

    Completed requests are skipped, so rerunning a completed export writes nothing.
    ``stop_after_waves`` ends a run early, to split a large export across several runs. Returns all
    lines exported so far.
    """
    export = ReviewExport(spark, output_folder(spark, output))
    run_review_export(
        Tables(spark, data_dir), export, requests_per_wave, stop_after_waves
    )
    return export.lines()


def run_review_export(
    tables: Tables,
    export: ReviewExport,
    requests_per_wave: int,
    stop_after_waves: int | None = None,
) -> None:
    """Append the pending requests to ``export`` in batches (waves), assigned by a hash of the request id."""
    pending_requests = harvest.get_valid_requests(tables["trust_requests"]).join(
        export.finished(), "request_id", "left_anti"
    )
    num_waves = math.ceil(pending_requests.count() / requests_per_wave)
    if num_waves:
        request_wave = F.pmod(F.xxhash64("request_id"), F.lit(num_waves))
        reviews = harvest.build_request_texts(pending_requests, tables).withColumn(
            "wave", request_wave
        )
        reviews = write_table(
            reviews, f"{scratch_folder(tables.spark)}/reviews", "wave"
        )
        for wave in range(num_waves)[:stop_after_waves]:
            export.add_wave(
                pending_requests.filter(request_wave == wave),
                reviews.filter(F.col("wave") == wave),
            )
