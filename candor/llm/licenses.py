"""Detect the licence of every file in a tree, from its own text or from the nearest ancestor licence file.

Uses built-in expressions only. Texts are read once, and only licence-related passages are passed downstream.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candor.functions.binding import bind_value
from candor.llm import license_texts
from candor.llm.tables import MaterializedTable, text_or_empty
from candor.storage.scratch import materialize

MIN_SIMILARITY = 0.7
# Titles below this similarity, such as "BSD License", are too ambiguous to take precedence over the body.
TITLE_SIMILARITY = 0.9
# SPDX value for a licence file that matches no template.
UNRECOGNISED = "NOASSERTION"

LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][^/.]*)?(\.(txt|md|rst|lesser))?$"
)
LICENSE_KEYWORDS = (
    "(?i)licen[sc]|copyright|rights reserved|public domain|(?:released|distributed) under"
    r"|creative commons|cc[ -]by|cc0|gpl v|mpl \d"
)

# Delimiters for comment blocks, paragraphs and sentences. A licence header can be any of the three.
_PARAGRAPH_END = r"\n[ \t\r#/*;%-]*+\n"
_PASSAGE_ENDS = [
    r"\n(?![ \t]*+(?:#|//|/?\*|--|;|%))",
    _PARAGRAPH_END,
    r"(?<=[.!?])\s+(?!\d)|\n",
]


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return the detected ``license`` and its evidence for each row of ``doc_id``, ``path`` and ``text``.

    Whole licence files, and any comment block, paragraph or sentence matching ``LICENSE_KEYWORDS``, are
    compared with ``templates`` (pairs of licence name and text) by TF-IDF cosine similarity. A passage
    matches its most similar template if the score is at least ``min_similarity``. Within a file, the match
    with the highest term overlap wins, and "all rights reserved" is used only if nothing else matches.
    A licence file's title takes precedence, because its body may cite or bundle other licences. A file
    with no match inherits from the nearest licence file in its own or an ancestor directory.

    The result has ``doc_id``, ``path``, ``license``, ``similarity``, ``inherited`` and ``stated_in``, the path
    of the file that declares the licence. The last four are null if no licence applies. A licence file that
    matches no template gets ``NOASSERTION``, which is inherited too, since it still overrides ancestor licences.

    Texts are searched in full. A null or empty text matches nothing, and a null path inherits nothing. Ties
    are broken by licence name, then by path. Duplicate rows and null ids are processed like any other row,
    and empty input returns no rows. Other columns are ignored.
    """
    path = F.col("path").cast("string")
    is_license_file = F.coalesce(path.rlike(LICENSE_FILE), F.lit(False))
    scanned = materialize(
        files.select(
            "doc_id",
            path.alias("path"),
            is_license_file.alias("is_license_file"),
            _extract_passages(text_or_empty(), is_license_file).alias("passages"),
            F.when(is_license_file, _first_paragraph(text_or_empty())).alias("title"),
        ).withColumn(
            "notice",
            F.when(F.size("passages") > 0, F.xxhash64("passages", F.isnull("title"))),
        )
    )
    notice_matches = MaterializedTable(
        _match_license_notices(
            scanned, templates or license_texts.get_license_templates(), min_similarity
        )
    )
    declared_license = F.coalesce(
        "license", F.when(F.col("is_license_file"), UNRECOGNISED)
    )
    direct_match = F.struct(
        F.coalesce("weakness", F.lit(1.0)).alias("weakness"),
        declared_license.alias("license"),
        F.col("path").alias("stated_in"),
        "similarity",
    )
    classified_files = notice_matches.join_to(scanned, ["notice"]).select(
        "doc_id",
        "path",
        "is_license_file",
        F.regexp_extract("path", "(?s)^.*/", 0).alias("directory"),
        F.when(declared_license.isNotNull(), direct_match).alias("own"),
    )
    effective_match = F.coalesce("own", "above")
    return (
        MaterializedTable(_nearest_license_files(classified_files))
        .join_to(classified_files, ["directory"])
        .select(
            "doc_id",
            "path",
            effective_match["license"].alias("license"),
            effective_match["similarity"].alias("similarity"),
            F.when(effective_match.isNotNull(), F.isnull("own")).alias("inherited"),
            effective_match["stated_in"].alias("stated_in"),
        )
    )


def _extract_passages(text: Column, is_license_file: Column) -> Column:
    keyword_passages = F.filter(
        F.concat(*(F.split(text, delimiter) for delimiter in _PASSAGE_ENDS)),
        lambda passage: passage.rlike(LICENSE_KEYWORDS),
    )
    passages = F.when(text.rlike(LICENSE_KEYWORDS), keyword_passages).otherwise(
        F.array()
    )
    return F.array_distinct(
        F.when(is_license_file, F.array_append(passages, text)).otherwise(passages)
    )


def _first_paragraph(text: Column) -> Column:
    return F.get(
        F.filter(
            F.split(text, _PARAGRAPH_END), lambda paragraph: paragraph.rlike(r"\p{L}")
        ),
        0,
    )


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Return one row per unigram or bigram in each ``text``, with its sublinear term frequency ``tf``."""

    def append_bigrams(words: Column) -> Column:
        return F.concat(
            words,
            F.transform(
                words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
            ),
        )

    normalized_text = F.replace(F.lower("text"), F.lit("licenc"), F.lit("licens"))
    terms = bind_value(
        F.regexp_extract_all(normalized_text, F.lit(r"\p{L}+|\d+(?:\.\d+)?"), 0),
        append_bigrams,
    )
    return (
        texts.select(*keys, F.explode(terms).alias("term"))
        .filter(F.isnotnull("term"))
        .groupBy(*keys, "term")
        .agg((1 + F.log(F.count("*"))).alias("tf"))
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]], num_licenses: int
) -> DataFrame:
    """Build an inverted index from each ``term`` to its licence count and L2-normalized weight per template."""
    rows = [
        F.struct(F.lit(name).alias("license"), F.lit(text).alias("text"))
        for name, text in templates
    ]
    template_texts = spark.range(1, numPartitions=1).select(
        F.posexplode(F.array(*rows)).alias("template", "row")
    )
    document_frequency = F.size(
        F.collect_set("license").over(Window.partitionBy("term"))
    )
    weight = F.col("tf") * _idf(num_licenses)
    unit_weight = weight / F.sqrt(
        F.sum(weight * weight).over(Window.partitionBy("template"))
    )
    return (
        _term_frequencies(
            template_texts.select("template", "row.*"), "template", "license"
        )
        .withColumn("users", document_frequency)
        .withColumn("unit_weight", unit_weight)
        .groupBy("term", "users")
        .agg(
            F.collect_list(F.struct("template", "license", "unit_weight")).alias(
                "postings"
            )
        )
    )


def _idf(num_licenses: int) -> Column:
    """Return the inverse document frequency. Out-of-vocabulary terms are weighted as if every licence used them."""
    return F.log1p(num_licenses / F.coalesce("users", F.lit(num_licenses)))


def _match_license_notices(
    scanned: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the best ``license`` per ``notice`` (a file's list of passages), scoring each distinct passage once."""
    num_licenses = len({name for name, _ in templates})
    index = MaterializedTable(
        _build_template_index(scanned.sparkSession, templates, num_licenses)
    )
    passages = scanned.withColumn("text", F.explode("passages")).select(
        "notice",
        "text",
        F.xxhash64("text").alias("passage"),
        F.expr("text = title").alias("is_title"),
    )
    terms = _term_frequencies(
        passages.groupBy("passage").agg(F.min("text").alias("text")), "passage"
    )

    weight = F.col("tf") * _idf(num_licenses)
    dot_product = F.sum(weight * F.col("unit_weight"))
    best_matches = (
        index.join_to(terms, ["term"])
        .withColumn(
            "length", F.sqrt(F.sum(weight * weight).over(Window.partitionBy("passage")))
        )
        .select("passage", "length", "tf", "users", F.inline("postings"))
        .groupBy("passage", "template", "license")
        .agg(
            F.round(dot_product / F.max("length"), 9).alias("similarity"),
            F.round(dot_product, 9).alias("overlap"),
        )
        .filter(F.col("similarity") >= min_similarity)
        .groupBy("passage")
        .agg(
            F.min(
                F.struct(-F.col("similarity"), "license", "similarity", "overlap")
            ).alias("best")
        )
        .select("passage", "best.license", "best.similarity", "best.overlap")
    )
    sort_key = (
        F.when(F.col("license") == license_texts.ALL_RIGHTS_RESERVED, 0.0)
        .when(F.col("is_title") & (F.col("similarity") >= TITLE_SIMILARITY), -math.inf)
        .otherwise(-F.col("overlap"))
    )
    return (
        MaterializedTable(best_matches)
        .join_to(passages.drop("text"), ["passage"], "inner")
        .groupBy("notice")
        .agg(
            F.min(F.struct(sort_key.alias("weakness"), "license", "similarity")).alias(
                "best"
            )
        )
        .select("notice", "best.*")
    )


def _nearest_license_files(classified_files: DataFrame) -> DataFrame:
    """Return the nearest licence file's match as ``above``, for each ``directory`` with one in it or an ancestor."""
    directory_licenses = MaterializedTable(
        classified_files.filter("is_license_file")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.min("own").alias("above"))
    )
    # A directory ends in a slash or is empty, so its last path segment is empty.
    segments = F.split("directory", "(?<=/)")
    ancestors = F.transform(
        segments, lambda _, depth: F.concat_ws("", F.slice(segments, 1, depth))
    )
    directory_ancestors = (
        classified_files.select("directory")
        .distinct()
        .withColumn("ancestor", F.explode(ancestors))
    )
    return (
        directory_licenses.join_to(directory_ancestors, ["ancestor"], "inner")
        .groupBy("directory")
        .agg(F.max_by("above", F.length("ancestor")).alias("above"))
    )
