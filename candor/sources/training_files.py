"""Training files: unquoted TSV with a header row and the fifteen review columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candor.functions.binding import evaluate_once
from candor.functions.numbers import finite_or_null, parse_number
from candor.schemas import REVIEW_COLUMNS, REVIEW_TYPES, require_review_columns
from candor.sources.lines import read_lines, read_partitioned_lines, with_line_numbers

HEADER = "\t".join(REVIEW_COLUMNS)
LINES_PER_PART = 1_000_000


def read(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Read the files under a path or glob as lines: ``line_id``, ``file_name``, ``line_no``, ``line_text``."""
    source_columns = {
        "line_id": F.monotonically_increasing_id(),
        "file_name": F.col("_metadata.file_name"),
    }
    return with_line_numbers(
        read_lines(spark, path, line_sep).withColumns(source_columns)
    )


def write(reviews: DataFrame, folder: str) -> None:
    """Write reviews as training files. Tabs and line breaks become spaces; non-finite numbers are left empty."""

    def sanitize_field(name: str, data_type: str) -> Column:
        return (
            F.translate(name, "\t\r\n", "   ")
            if data_type == "string"
            else finite_or_null(F.col(name))
        )

    fields = [
        sanitize_field(name, data_type).alias(name)
        for name, data_type in REVIEW_TYPES.items()
    ]
    require_review_columns(reviews).select(*fields).write.csv(
        folder,
        sep="\t",
        header=True,
        quote="",
        escapeQuotes=False,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        lineSep="\n",
    )


def lay_out(
    lines: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write training lines as text files partitioned by ``file=<name>/part=<n>``, each starting with a header.

    An embedded line feed is written as a carriage return, so the record remains a single malformed line.
    """
    keyed_lines = lines.select(
        F.url_encode("file_name").alias("file"),
        F.floor(F.greatest("line_no", F.lit(0)) / lines_per_part).alias("part"),
        "line_no",
        F.translate(F.coalesce("line_text", F.lit("")), "\n", "\r").alias("line_text"),
    )
    is_header = F.col("line_no") <= 1
    headers = keyed_lines.groupBy("file", "part").agg(
        F.lit(1).alias("line_no"),
        F.coalesce(F.max(F.when(is_header, F.col("line_text"))), F.lit(HEADER)).alias(
            "line_text"
        ),
    )
    parts = headers.unionByName(keyed_lines.filter(~is_header)).repartition(
        "file", "part"
    )
    parts.sortWithinPartitions("file", "part", "line_no").drop(
        "line_no"
    ).write.partitionBy("file", "part").text(folder)


def read_laid_out(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``lay_out`` as ``file_name``, ``line_no`` (within the part) and ``line_text``."""
    lines = with_line_numbers(
        read_partitioned_lines(
            spark, folder, "file string, part bigint", "file=*/part=*"
        )
    )
    return lines.select(
        F.coalesce(F.url_decode("file"), F.lit("")).alias("file_name"),
        "line_no",
        "line_text",
    )


def parse(lines: DataFrame) -> DataFrame:
    """Parse each line, adding the fifteen review columns and a validation status, ``verdict``.

    The status is the first match among ``header``, ``blank``, ``bad_shape``, ``bad_id``,
    ``bad_number`` and ``good``. Fields are mapped by position, and empty fields become null.
    """
    text = F.col("line_text")
    fields = {
        name: F.nullif(F.get("_fields", i), F.lit(""))
        for i, name in enumerate(REVIEW_COLUMNS)
    }
    numbers = {
        name: parse_number(fields[name], data_type)
        for name, data_type in REVIEW_TYPES.items()
        if data_type != "string"
    }
    record = F.struct(
        *(numbers.get(name, fields[name]).alias(name) for name in REVIEW_COLUMNS)
    )
    parse_failures = F.array(
        *(fields[name].isNotNull() & F.isnull(f"_record.{name}") for name in numbers)
    )
    status = (
        F.when(F.col("line_no") <= 1, "header")
        .when(text.isNull() | (text == ""), "blank")
        .when(
            text.contains("\r")
            | text.contains("\n")
            | (F.size("_fields") != len(fields)),
            "bad_shape",
        )
        .when(F.isnull("_record.id"), "bad_id")
        .when(F.array_contains(parse_failures, True), "bad_number")
        .otherwise("good")
    )
    parsed = lines.withColumn("_fields", evaluate_once(F.split(text, "\t"))).withColumn(
        "_record", evaluate_once(record)
    )
    return parsed.select(*lines.columns, "_record.*", status.alias("verdict"))


def select_valid_reviews(parsed: DataFrame) -> DataFrame:
    """Return the reviews from lines that passed validation."""
    return parsed.filter(F.col("verdict") == "good").drop("line_text", "verdict")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their file name, line number and rejection ``reason``."""
    invalid_lines = parsed.filter(~F.col("verdict").isin("good", "header"))
    return invalid_lines.select(
        "file_name", "line_no", F.col("verdict").alias("reason"), "line_text"
    )
