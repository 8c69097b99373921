"""Read and write feature files: headerless TSV with a review id and its dense feature vector on each line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candor.functions.binding import evaluate_once
from candor.functions.numbers import DECIMAL, INTEGER, is_finite
from candor.operators.joins import semi_join, skew_join
from candor.operators.ordering import number_in_read_order
from candor.sources.lines import (
    read_lines,
    read_partitioned_lines,
    write_partitioned_lines,
)
from candor.storage.scratch import materialize

# Use a possessive quantifier because Java's regex engine would otherwise recurse once per field.
VALID_LINE_PATTERN = rf"\A{INTEGER}(?:\t{DECIMAL})++\z"


def read_training_and_test_files(
    spark: SparkSession, training_path: str, test_path: str, request_id: int
) -> DataFrame:
    """Read one request's training and test files, each given as a path or glob, into a table of feature lines.

    ``line_id`` starts at 0 and runs through the training files and then the test files, in file name order.
    """

    def read_files(path: str, is_training: bool) -> DataFrame:
        split_key = F.struct(
            F.lit(not is_training), "_metadata.file_path", "_metadata.file_block_start"
        )
        return read_lines(spark, path).withColumns(
            {"is_training": F.lit(is_training), "_piece": split_key}
        )

    lines = number_in_read_order(
        read_files(training_path, True).union(read_files(test_path, False)),
        F.lit(0),
        F.col("_piece"),
        "line_id",
    )
    return lines.select(
        "line_id",
        F.lit(request_id).cast("bigint").alias("request_id"),
        "is_training",
        "line_text",
    )


def write(vectors: DataFrame, num_features: int, folder: str) -> None:
    """Write each ``id`` with its sparse vector expanded to a dense vector of length ``num_features``."""

    def zeros(after_index: Column, before_index: Column) -> Column:
        return F.repeat(
            F.lit("\t0.0"),
            (before_index - F.coalesce(after_index, F.lit(-1)) - 1).cast("int"),
        )

    padded_values = F.transform(
        "slots",
        lambda index, i: F.concat(
            zeros(F.get("slots", i - 1), index),
            F.lit("\t"),
            F.get("weights", i).cast("string"),
        ),
    )
    line = F.concat(
        F.col("id").cast("string"),
        F.array_join(padded_values, ""),
        zeros(F.array_max("slots"), F.lit(num_features)),
    )
    vectors.select(line).write.text(folder)


def write_partitioned_files(lines: DataFrame, folder: str) -> None:
    """Write feature lines partitioned as ``request_id=<id>/is_training=<flag>``; large requests span several files.

    Embedded line feeds are replaced with carriage returns, so a malformed line remains a single record.
    """
    text = F.translate(F.coalesce("line_text", F.lit("")), "\n", "\r")
    write_partitioned_lines(
        lines.withColumn("line_text", text), folder, "request_id", "is_training"
    )


def read_partitioned_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_partitioned_files`` as ``line_text``, ``request_id`` and ``is_training``."""
    return read_partitioned_lines(
        spark, folder, "request_id bigint, is_training boolean"
    )


def split_fields(lines: DataFrame) -> DataFrame:
    """Add each line's ``id`` and ``features``; both are null unless all of its fields are numeric."""
    text = F.col("line_text")
    return lines.withColumn(
        "_fields",
        evaluate_once(F.when(text.rlike(VALID_LINE_PATTERN), F.split(text, "\t"))),
    ).select(
        *lines.columns,
        F.get("_fields", 0).try_cast("bigint").alias("id"),
        F.slice("_fields", 2, F.array_size("_fields"))
        .cast("array<double>")
        .alias("features"),
    )


def parse(lines: DataFrame) -> DataFrame:
    """Add ``id``, ``features`` and a ``verdict`` to each line: ``blank``, ``malformed``, ``wrong_width`` or ``good``.

    The files do not declare their vector width, so it is inferred per request as the most common width
    among well-formed lines. Ties go to the larger width.
    """
    is_well_formed = (
        F.isnotnull("id")
        & is_finite(F.array_min("features"))
        & is_finite(F.array_max("features"))
    )
    parsed = materialize(
        split_fields(lines).withColumn(
            "_width", F.when(is_well_formed, F.size("features"))
        )
    )
    expected_widths = (
        parsed.filter(F.isnotnull("_width"))
        .groupBy("request_id", "_width")
        .count()
        .groupBy("request_id")
        .agg(F.max_by("_width", F.struct("count", "_width")).alias("_expected"))
    )
    verdict = (
        F.when(F.col("_width") == F.col("_expected"), "good")
        .when(F.isnotnull("_width"), "wrong_width")
        .when(F.col("line_text") != "", "malformed")
        .otherwise("blank")
    )
    validated = skew_join(
        parsed, materialize(expected_widths), ["request_id"]
    ).withColumn("verdict", verdict)
    return validated.drop("_width", "_expected")


def select_valid_vectors(parsed: DataFrame) -> DataFrame:
    """Return the valid lines as ids and feature vectors."""
    return parsed.filter(F.col("verdict") == "good").drop("line_text", "verdict")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines to quarantine, with their request and rejection ``reason``."""
    return (
        parsed.filter(F.col("verdict") != "good")
        .drop("id", "features")
        .withColumnRenamed("verdict", "reason")
    )


def line_counts(parsed: DataFrame) -> DataFrame:
    """Count valid ``training_lines`` and ``test_lines`` per request; ``has_both`` is true if both are non-zero."""
    is_valid = F.col("verdict") == "good"
    is_training = F.col("is_training")
    counts = parsed.groupBy("request_id").agg(
        F.count_if(is_valid & is_training).alias("training_lines"),
        F.count_if(is_valid & ~is_training).alias("test_lines"),
    )
    return counts.withColumn("has_both", F.least("training_lines", "test_lines") > 0)


def filter_scorable_lines(parsed: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the valid lines of requests that have both training and test lines according to ``line_counts``."""
    return semi_join(
        select_valid_vectors(parsed), counts.filter("has_both").select("request_id")
    )


def to_sparse_vectors(dense_vectors: DataFrame) -> DataFrame:
    """Convert dense ``features`` to the models' sparse format: indices (``slots``) and non-zero values (``weights``)."""
    indices = F.filter(
        F.sequence(F.lit(0), F.size("features") - 1),
        lambda index: F.get("features", index) != 0,
    )
    return dense_vectors.withColumns(
        {"slots": indices, "weights": F.array_remove("features", 0.0)}
    ).drop("features")
