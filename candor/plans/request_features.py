"""Feature job with one corpus per request: the hotel's reviews plus all training lines.

A term's document frequency in such a corpus is the sum of its document frequencies in the training
lines and in the hotel's reviews. Training counts are therefore computed once and never replicated per
request, and hotel counts are computed once no matter how often the hotel was requested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candor.functions import markup, text
from candor.operators import features, harvest, terms
from candor.operators.joins import skew_join
from candor.session import run_concurrently
from candor.sources import training_files
from candor.sources.tables import Request, Tables
from candor.storage.scratch import materialize, output_folder, write_table

POSITION_COLUMNS = ["page_offset", "block_no", "id"]
FEATURE_COUNT_COLUMNS = ["feature", "amount", "doc_count"]

# Number of consecutive list pages of a hotel whose reviews share one document frequency lookup map.
PAGES_PER_MAP = 50


def run_request_feature_job(tables: Tables, output: str) -> DataFrame:
    """Compute feature weights within each request's corpus and write ``test_features``, clustered by request.

    The other tables in ``output`` let ``training_features`` weight the training documents for any
    single request. Returns one row per request, review and non-zero feature.
    """
    requests = harvest.get_valid_requests(tables["trust_requests"])

    def extract_raw_features(documents: DataFrame, *columns: str) -> DataFrame:
        tokenized = terms.with_tokens(documents, tables["stop_words"])
        return tokenized.select(
            *columns, features.amounts(F.col("tokens")).alias("amounts")
        )

    def compute_training_counts() -> tuple[DataFrame, int]:
        valid_reviews = training_files.select_valid_reviews(
            training_files.parse(tables["training_lines"])
        )
        documents = write_table(
            extract_raw_features(valid_reviews, "line_id", "id"),
            f"{output}/training_documents",
        )
        counts = (
            documents.select(F.inline("amounts"))
            .groupBy("feature")
            .agg(F.count("*").alias("training_count"))
        )
        return write_table(counts, f"{output}/training_doc_counts"), documents.count()

    def extract_hotel_reviews() -> DataFrame:
        blocks = harvest.extract_listed_blocks(
            tables["list_pages"], requests.select("business_id").distinct()
        )
        reviews = materialize(
            extract_raw_features(
                harvest.enrich_blocks(blocks, tables), "business_id", *POSITION_COLUMNS
            )
        )
        return reviews.withColumn(
            "run", F.floor(F.col("page_offset") / (PAGES_PER_MAP * markup.PAGE_STEP))
        )

    (training_counts, training_size), reviews = run_concurrently(
        tables.spark, compute_training_counts, extract_hotel_reviews
    )

    corpus_size = (F.coalesce("count", F.lit(0)) + training_size).alias("documents")
    requests_with_counts = skew_join(
        requests, reviews.groupBy("business_id").count(), ["business_id"]
    )
    raw_features = reviews.select("business_id", "run", F.inline("amounts"))
    aggs = F.count("*").alias("hotel_count"), F.collect_set("run").alias("runs")
    corpora, doc_counts = run_concurrently(
        tables.spark,
        lambda: write_table(
            requests_with_counts.select("request_id", "business_id", corpus_size),
            f"{output}/requests",
        ),
        lambda: materialize(
            skew_join(
                raw_features.groupBy("business_id", "feature").agg(*aggs),
                training_counts,
                ["feature"],
            )
        ),
    )
    doc_counts.drop("runs").write.parquet(f"{output}/hotel_doc_counts")

    # Keep one row per review through every shuffle; explode to one row per feature only on write.
    columns = ["request_id", *POSITION_COLUMNS, "documents"]
    request_reviews = harvest.join_to_hotels(
        _with_doc_counts(reviews, doc_counts), corpora
    ).select(*columns, *FEATURE_COUNT_COLUMNS)
    clustered = request_reviews.hint("rebalance", "request_id").sortWithinPartitions(
        "request_id"
    )
    exploded = clustered.select(
        *columns,
        F.inline_outer(F.arrays_zip(*FEATURE_COUNT_COLUMNS)).alias(
            *FEATURE_COUNT_COLUMNS
        ),
    )
    return write_table(
        _compute_weights(exploded, "request_id", *POSITION_COLUMNS),
        f"{output}/test_features",
    )


def _with_doc_counts(reviews: DataFrame, doc_counts: DataFrame) -> DataFrame:
    """Return each review with the ``FEATURE_COUNT_COLUMNS`` as parallel arrays."""
    join_keys = ["business_id", "run"]
    # Map lookups are linear scans, so put the most frequent features first.
    sorted_entries = (
        doc_counts.select(
            "business_id",
            F.explode("runs").alias("run"),
            "feature",
            _doc_count().alias("doc_count"),
        )
        .groupBy(*join_keys)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("doc_count", "feature")), asc=False
            ).alias("entries")
        )
    )
    maps = sorted_entries.select(
        *join_keys,
        F.map_from_arrays("entries.feature", "entries.doc_count").alias("doc_counts"),
    )
    feature_arrays = (
        F.col("amounts")[name].alias(name) for name in ("feature", "amount")
    )
    count_array = F.transform(
        "amounts", lambda entry: F.col("doc_counts")[entry["feature"]]
    )
    return reviews.join(maps, join_keys).select(
        "business_id",
        *POSITION_COLUMNS,
        *feature_arrays,
        count_array.alias("doc_count"),
    )


def _doc_count() -> Column:
    return F.coalesce("training_count", F.lit(0)) + F.coalesce("hotel_count", F.lit(0))


def training_features(spark: SparkSession, output: str, request_id: int) -> DataFrame:
    """Compute ``(line_id, id, feature, weight)`` for one request's training documents from the job's output."""
    request = (
        spark.read.parquet(f"{output}/requests")
        .filter(F.col("request_id") == request_id)
        .first()
    )
    if request is None:
        raise ValueError(f"{output} holds no features for request {request_id}")
    hotel_counts = spark.read.parquet(f"{output}/hotel_doc_counts").filter(
        F.col("business_id") == request.business_id
    )
    training_counts = spark.read.parquet(f"{output}/training_doc_counts")
    doc_counts = training_counts.join(
        hotel_counts.drop("training_count"), "feature", "left"
    )
    raw_features = spark.read.parquet(f"{output}/training_documents").select(
        "line_id", "id", F.inline("amounts")
    )
    joined = skew_join(raw_features, doc_counts, ["feature"]).withColumn(
        "documents", F.lit(request.documents).cast("bigint")
    )
    return _compute_weights(
        joined.withColumn("doc_count", _doc_count()), "line_id", "id"
    )


def _compute_weights(raw_features: DataFrame, *columns: str) -> DataFrame:
    """Compute non-zero weights from raw feature values, corpus size (``documents``) and ``doc_count``."""
    idf = text.idf(F.col("documents"), F.col("doc_count"))
    weight = F.col("amount") * F.when(
        F.col("feature").isin(features.NUMERIC_NAMES), 1.0
    ).otherwise(idf)
    return raw_features.select(*columns, "feature", weight.alias("weight")).filter(
        F.col("weight") != 0
    )


def build_request_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    request: Request | None = None,
) -> DataFrame:
    """Build features for each request, using its hotel's reviews plus the training files as the corpus.

    If ``request`` is given, only that location, business and request are processed.
    """
    return run_request_feature_job(
        Tables(spark, data_dir).for_request(request), output_folder(spark, output)
    )
