"""End-to-end job that processes a single request and writes all of its customer-facing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candor.models.kernels import SIGMOID, Kernel
from candor.models.one_class import (
    NU,
    OneClassSVM,
    to_training_points,
    boundary_offsets,
    validate_nu,
    with_scores,
)
from candor.operators import scores
from candor.operators.corpus import select_request_texts
from candor.plans.feature_job import run_feature_job
from candor.schemas import VECTOR
from candor.session import run_concurrently
from candor.sources.tables import Request, Tables
from candor.storage import folders, reports
from candor.storage.scratch import materialize, output_folder, scratch_folder

ANSWER_SCHEMA = """request_id bigint, is_training boolean, entry_no bigint, id bigint, alpha double, ranking_score double,
    band string, review string"""
POSITION_COLUMNS = ["page_offset", "block_no"]


def answer_one_request(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    request: Request | None = None,
    training: str | None = None,
    nu: float = NU,
    kernel: Kernel = SIGMOID,
) -> DataFrame:
    """Process one request end to end, producing its features, review texts, topic words and three reports.

    ``request`` specifies the location, business and request; it defaults to the oldest valid request.
    ``training`` is a path or glob of training files to use instead of the ``training_lines`` table.

    Writes the outputs of ``build_review_features``, with the request id as the run name, and the files
    ``top_10_fake_reviews.json``, ``top_10_genuine_reviews.json`` and ``total_testing_reviews.json``. Each is one
    JSON object mapping rank to id, score and band. If any output exists, the job fails before doing any work.

    Returns the training lines with their ``alpha``, and the full report as read back, with each review's text.
    ``entry_no`` is the line's id or the review's rank. The result is empty if there is no request or no training data.
    """
    tables = Tables(spark, data_dir)
    output = output_folder(spark, output)
    nu = validate_nu(nu)
    empty_df = spark.read.schema(ANSWER_SCHEMA).parquet()
    request = request or _get_oldest_request(tables["trust_requests"])
    if request is None:
        return empty_df
    tables = tables.for_request(request).with_training_files(training)
    request_id = tables.request.request_id
    folders.require_paths_absent(spark, *reports.plain_paths(output))
    features = run_feature_job(tables, str(request_id), output)

    svm = OneClassSVM(kernel)
    solution = svm.fit(to_training_points(features.training, "source_id", nu=nu))
    test_points = features.test.select(
        F.lit(0).alias("model"),
        F.col("source_id").alias("request_id"),
        *POSITION_COLUMNS,
        "id",
        *VECTOR,
    )
    kernel_sums, offsets = run_concurrently(
        spark,
        lambda: svm.expansion(solution).sums(test_points),
        lambda: boundary_offsets(solution),
    )
    ranking = scores.rank_within_groups(
        materialize(with_scores(kernel_sums, offsets)), [], POSITION_COLUMNS
    )

    staging_folder = scratch_folder(spark)
    reports.write(ranking, tables["trust_requests"], staging_folder)
    reports.write_plain(spark, staging_folder, request_id, output)

    texts = ranking.join(
        select_request_texts(features.corpus).select(*POSITION_COLUMNS, "review"),
        POSITION_COLUMNS,
    ).select("rank_no", "review")
    full_report = reports.read_plain(spark, reports.plain_paths(output)[-1]).join(
        texts, "rank_no"
    )
    test_rows = full_report.withColumnRenamed("rank_no", "entry_no").withColumn(
        "is_training", F.lit(False)
    )
    training_rows = with_scores(solution, offsets).withColumnRenamed(
        "source_id", "entry_no"
    )
    result = test_rows.unionByName(training_rows, allowMissingColumns=True)
    return result.withColumn("request_id", F.lit(request_id).cast("bigint")).select(
        *empty_df.columns
    )


def _get_oldest_request(trust_requests: DataFrame) -> Request | None:
    valid_requests = trust_requests.dropna(subset=list(Request._fields))
    oldest_row = (
        valid_requests.orderBy("requested_at", "request_id")
        .select(*Request._fields)
        .first()
    )
    return oldest_row and Request(*oldest_row)
