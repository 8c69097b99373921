"""Jobs that run the operators on the tables in a data directory, using the corpus build settings."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candor.llm import fingerprints, licenses, secrets
from candor.llm.decontamination import find_contamination
from candor.llm.language import LanguageModel
from candor.llm.mixing import TrainingMix, assign_cyclic_weights
from candor.llm.near_duplicates import NearDuplicates
from candor.llm.pseudonyms import pseudonymize
from candor.llm.tables import read_table
from candor.llm.token_files import read_token_files, write_token_files
from candor.llm.web_archives import convert_arc_files
from candor.storage.scratch import output_folder

log = logging.getLogger(__name__)

TOKENIZER = "word_bpe_49k.json"
END_ID = 2

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

FOLDS = 5

# Spark redacts config values from its logs when the key contains "secret".
KEY_SETTING = "spark.candor.pseudonyms.secret"
TRIAL_KEY = "a public key for trial runs"


def tokenize_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents as token files and return each document's offset, token count and token id checksum."""
    return write_and_verify_tokens(read_table(spark, data_dir, "documents"), output)


def write_and_verify_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and return the result of running ``verify_tokens`` on them.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    folder = output_folder(spark, output)
    write_token_files(
        docs,
        folder,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER),
        END_ID,
    )
    return verify_tokens(spark, folder)


def verify_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files back and return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` for each document."""
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def report_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count known-pattern secrets per document and list their spans, along with those of high-entropy strings.

    ``base_sha256`` covers only the known patterns, so it stays stable when entropy thresholds are tuned.
    """
    kinds = [shape.kind for shape in secrets.SHAPES]

    def filter_findings(*selected_kinds: str) -> Column:
        return F.filter(
            "findings", lambda finding: finding["kind"].isin(*selected_kinds)
        )

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(spans, ",")

    return secrets.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_findings(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words that overlap a benchmark passage and the benchmark items matched."""
    matches = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return matches.select(
        "doc_id",
        F.col("n_words").cast("bigint"),
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Label each document with the minimum id in its near-duplicate group and flag the one to keep."""
    return NearDuplicates(threshold).groups(read_table(spark, data_dir, "documents"))


def allocate_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    return source_mix(read_table(spark, data_dir, "documents")).allocation()


def source_mix(docs: DataFrame) -> TrainingMix:
    return TrainingMix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in every document, using the key from the Spark config entry ``KEY_SETTING``.

    If it is unset, a publicly known key is used. Anyone can reverse those pseudonyms, so use it only for trial runs.
    """
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so these pseudonyms can be reversed by anyone", KEY_SETTING
        )
    pseudonymized = pseudonymize(
        read_table(spark, data_dir, "documents"), key or TRIAL_KEY
    )
    return pseudonymized.select(
        "doc_id", "text", F.size("spans").cast("bigint").alias("n_replaced"), "spans"
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the documents and predict the language of all, holding out the rest to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    predictions = LanguageModel.fit(docs.filter(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def report_licenses(
    spark: SparkSession, data_dir: str, min_similarity: float = licenses.MIN_SIMILARITY
) -> DataFrame:
    """Detect the license that each file in a directory tree declares or inherits.

    The tree is read from the ``files`` table, with columns ``doc_id``, ``path`` and ``text``.
    """
    return licenses.scan_licenses(
        read_table(spark, data_dir, "files"), min_similarity=min_similarity
    )


def report_overlap(
    spark: SparkSession,
    data_dir: str,
    corpus: str,
    fraction: float = fingerprints.FRACTION,
) -> DataFrame:
    """Estimate each document's containment in the documents of another data directory, ``corpus``."""
    doc_fingerprints, corpus_fingerprints = (
        fingerprints.fingerprint_documents(
            read_table(spark, folder, "documents"), fraction
        )
        for folder in (data_dir, corpus)
    )
    return fingerprints.estimate_containment(doc_fingerprints, corpus_fingerprints)


def convert_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the ARC files under ``data_dir`` to WARC files in ``output`` and return per-file record counts."""
    return convert_arc_files(spark, data_dir, output_folder(spark, output))
