"""Pipeline that converts raw documents into token files for a training run.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns,
including any extra ones. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from candor.llm import jobs
from candor.llm.decontamination import drop_contaminated
from candor.llm.language import LanguageModel
from candor.llm.near_duplicates import NearDuplicates
from candor.llm.tables import read_table
from candor.session import build_session
from candor.storage import folders
from candor.storage.scratch import output_folder
from candor.storage.stages import StageStore


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identification model on the labelled documents and filter to known languages.

    Rows are dropped if their text is null, contains no letters or is in an unknown language. Rows are not
    dropped for a missing or incorrect label, and duplicates are retained.
    """
    return LanguageModel.fit(docs).keep_known(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest ID per cluster.

    Exact duplicate rows are reduced to one. Rows with no words or no ID are not clustered and are retained.
    """
    return NearDuplicates().keep_one(docs)


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full.

    Each row is filtered on its text only. Rows with null or empty text are retained.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source weights, including each document at most twice.

    Copies keep their ``doc_id``. A null source is treated as a separate source, and null text as zero words.
    """
    return jobs.source_mix(docs).documents()


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token files, then read them back and return each row's position and token ID checksum.

    Every copy of a document is written. Null or empty text is encoded as just the end-of-document token.
    """
    return jobs.write_and_verify_tokens(docs, output)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir`` and return the final stage's result.

    Each stage writes a Parquet table under ``output`` for the next stage to read. Token files are written to the
    ``tokens`` subdirectory. An interrupted run resumes after its last completed stage, unless the inputs changed.
    """
    input_fingerprint = folders.fingerprint(
        spark, f"{sf_dir}/documents.parquet", f"{sf_dir}/benchmark.parquet"
    )
    stage_store = StageStore(
        spark, output_folder(spark, output), inputs=input_fingerprint
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stage_store.table(name, partial(stage, spark, docs, sf_dir))
    name, last_stage = STAGES[-1]
    tokens_dir = stage_store.files("tokens", partial(last_stage, spark, docs, sf_dir))
    return stage_store.table(name, partial(jobs.verify_tokens, spark, tokens_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to the token files of a training run."
    )
    parser.add_argument(
        "data_dir", help="the folder of the tables documents and benchmark"
    )
    parser.add_argument(
        "output", help="the folder for the stages' tables and the token files"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output).show()
