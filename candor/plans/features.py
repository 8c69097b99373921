"""Jobs that turn archived reviews into tokens, term weights and feature vectors."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candor.functions import text
from candor.operators import terms
from candor.operators.corpus import get_latest_reviews
from candor.operators.features import FeatureSpace, max_abs_weights
from candor.operators.joins import skew_join
from candor.operators.ordering import top_k
from candor.session import partition_count_for
from candor.sources import feature_files
from candor.sources.tables import Tables
from candor.storage.scratch import materialize, output_folder, write_table

KEYWORD_COUNT = 20
TEXT_BYTES_PER_TASK = 16 << 20
WEIGHTS_PER_TASK = 500_000
HASH_SLOTS = 262_144

# Threshold for a frequent term and the maximum undercount of its estimate, both as shares of all tokens.
FREQUENT_SHARE = 0.001
MAX_UNDERCOUNT_SHARE = 0.0004

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_PRECISION = 14


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each archived review, count its words and remove stop words.

    A word is a run of the letters a to z and the apostrophe in the lower-cased text. ``word_count``
    includes stop words; ``tokens`` excludes them and preserves order and duplicates.
    """
    tables = Tables(spark, data_dir)
    tokenized = terms.with_tokens(tables["review_archive"], tables["stop_words"])
    return tokenized.select(
        "row_id",
        "id",
        F.size(text.words(F.col("review"))).alias("word_count"),
        "tokens",
    )


def fit_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    vocabulary_size: int = terms.VOCABULARY_SIZE,
) -> DataFrame:
    """Fit the ``vocabulary`` and its IDF weights on training and test reviews together, and write it.

    Slots are assigned from 0 by descending frequency, with ties broken by term, so the result is
    deterministic. Every archive row is a document, including empty and duplicate rows.
    """
    tables = Tables(spark, data_dir)
    vocabulary = terms.vocabulary(
        tables["review_archive"], tables["stop_words"], vocabulary_size
    )
    return write_table(
        vocabulary.drop("max_count"), f"{output_folder(spark, output)}/vocabulary"
    )


def tfidf_weights(
    spark: SparkSession, data_dir: str, vocabulary_size: int = terms.VOCABULARY_SIZE
) -> DataFrame:
    """Compute the count and TF-IDF weight of each vocabulary term in each archived review.

    The ``weight`` is ``term_count * ln((N + 1) / (df + 1))`` for a term found in ``df`` of the ``N``
    archive rows. Weights are not normalised, and a term found in every row is listed with weight 0.
    """
    tables = Tables(spark, data_dir)
    space = FeatureSpace.fit(
        tables["review_archive"], tables["stop_words"], vocabulary_size
    )
    counts = terms.count_terms_per_document(
        terms.with_words(tables["review_archive"]), "row_id"
    ).withColumn("feature", F.col("term"))
    weight = (F.col("term_count") * F.col("factor")).alias("weight")
    return space.attach(counts).select("row_id", "term", "term_count", weight)


def assemble_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assemble each archived review's TF-IDF weights and seven numeric features into one sparse vector.

    Writes ``vectors``, partitioned by ``is_training``.
    """
    tables = Tables(spark, data_dir)
    space = FeatureSpace.fit(tables["review_archive"], tables["stop_words"])
    reviews = tables["review_archive"].withColumn("vector_size", F.lit(space.width))
    vectors = space.vectors(reviews, "row_id", "id", "is_training", "vector_size")
    vectors = vectors.withColumn("slots", F.col("slots").cast("array<int>"))
    return write_table(
        vectors, f"{output_folder(spark, output)}/vectors", "is_training"
    )


def scale_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply max-abs scaling to every feature, so that large counts don't saturate the kernel.

    Writes the ``vocabulary`` and the ``divisors``, so the same scaling can be applied to new reviews.
    """
    tables = Tables(spark, data_dir)
    output = output_folder(spark, output)
    vocabulary = write_table(
        terms.vocabulary(tables["review_archive"], tables["stop_words"]),
        f"{output}/vocabulary",
    )
    divisors = write_table(
        max_abs_weights(vocabulary, tables.scan("review_archive")), f"{output}/divisors"
    )
    space = FeatureSpace.of(vocabulary)
    entries = space.attach(space.entries(tables["review_archive"], "row_id"), divisors)
    return entries.select(
        "row_id", "feature", (F.col("weight") / F.col("divisor")).alias("scaled")
    )


def featurize_from_training(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Featurize test reviews with a ``vocabulary`` fitted on training reviews, and count out-of-vocabulary tokens.

    Unlike a vocabulary fitted on all reviews, this makes each review's ``terms`` and ``weights``
    independent of the other test reviews. A high ``unknown_tokens`` count means that the training
    reviews no longer cover what guests write about.
    """
    tables = Tables(spark, data_dir)
    archive = tables["review_archive"]
    stop_words = tables["stop_words"]
    vocabulary = terms.vocabulary(archive.filter("is_training"), stop_words)
    space = FeatureSpace.of(
        write_table(vocabulary, f"{output_folder(spark, output)}/vocabulary")
    )

    test_reviews = terms.with_tokens(archive.filter(~F.col("is_training")), stop_words)
    counts = test_reviews.select(
        "row_id",
        F.inline_outer(text.term_counts(F.col("tokens"))).alias(
            "feature", "term_count"
        ),
    )
    in_vocabulary = F.isnotnull("factor")
    entry = F.struct("feature", (F.col("term_count") * F.col("factor")).alias("weight"))
    reviews = (
        space.attach(counts, how="left")
        .groupBy("row_id")
        .agg(
            F.sort_array(F.collect_list(F.when(in_vocabulary, entry))).alias("known"),
            F.sum(F.when(~in_vocabulary, F.col("term_count")))
            .cast("int")
            .alias("unknown_tokens"),
        )
    )
    feature_columns = [
        F.col("known.feature").alias("terms"),
        F.col("known.weight").alias("weights"),
    ]
    return reviews.select("row_id", *feature_columns, "unknown_tokens").fillna(
        {"unknown_tokens": 0}
    )


def business_keywords(
    spark: SparkSession, data_dir: str, keywords: int = KEYWORD_COUNT
) -> DataFrame:
    """Return each hotel's top terms by TF-IDF: the term count in its reviews times the corpus-wide IDF.

    Uses the latest row of each review. ``rank_no`` starts at 0, by descending weight with ties broken by
    term. Texts and weights are repartitioned by measured size, so the task count scales with the archive.
    """
    tables = Tables(spark, data_dir)
    archive = tables.scan("review_archive")
    review_sizes = archive.groupBy("id").agg(
        F.max(F.octet_length("review")).alias("bytes")
    )
    num_documents, text_bytes = review_sizes.agg(F.count("*"), F.sum("bytes")).first()
    reviews = get_latest_reviews(archive).repartition(
        partition_count_for(spark, text_bytes or 0, TEXT_BYTES_PER_TASK), "id"
    )
    hotel_term_counts = materialize(
        terms.aggregate_term_counts(
            terms.with_tokens(reviews, tables["stop_words"]), ["business_id"]
        )
    )
    doc_counts = hotel_term_counts.groupBy("term").agg(
        F.sum("doc_count").alias("doc_count")
    )
    # A shuffle hash join holds only a partition's terms in memory; a sort-merge join would sort all its rows.
    idf = (
        terms.with_idf(doc_counts, num_documents)
        .select("term", "idf")
        .hint("shuffle_hash")
    )
    weights = skew_join(
        hotel_term_counts.filter(F.isnotnull("business_id")), idf, ["term"], "inner"
    ).select(
        "business_id", "term", (F.col("total_count") * F.col("idf")).alias("weight")
    )
    # Range partitioning splits a large hotel and keeps a small one in a single task, which emits only its top terms.
    weights = weights.repartitionByRange(
        partition_count_for(spark, hotel_term_counts.count(), WEIGHTS_PER_TASK),
        "business_id",
        "term",
    )
    top_terms = top_k(
        weights, ["business_id"], [F.round("weight", 9).desc(), "term"], keywords
    )
    return top_terms.select("business_id", "rank_no", "term", "weight")


def hashed_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights using feature hashing into a fixed number of slots, without fitting a vocabulary.

    A term's slot depends only on its hash, so slots are consistent across runs. Colliding terms share
    their slot's document frequency; a term with no collision gets its exact TF-IDF.
    """

    def hash_to_slot(term: Column) -> Column:
        return F.pmod(F.xxhash64(term), F.lit(HASH_SLOTS))

    tables = Tables(spark, data_dir)
    tokenized = terms.with_tokens(tables["review_archive"], tables["stop_words"])
    slots = tokenized.select(
        F.explode(F.array_distinct(F.transform("tokens", hash_to_slot))).alias("slot")
    )
    doc_counts = slots.groupBy("slot").agg(F.count("*").alias("doc_count"))
    # Safe to broadcast: at most HASH_SLOTS numeric rows, regardless of corpus size.
    idf = F.broadcast(terms.with_idf(doc_counts, tables.scan("review_archive").count()))
    counts = terms.count_terms_per_document(tokenized, "row_id").withColumn(
        "slot", hash_to_slot(F.col("term"))
    )
    weight = (F.col("term_count") * F.col("idf")).alias("weight")
    return counts.join(idf, "slot").select(
        "row_id", "term", "term_count", "slot", weight
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent terms in the training and test splits, as stop word candidates.

    Each batch of reviews emits only the terms above ``MAX_UNDERCOUNT_SHARE`` of its own tokens. The
    long tail is never shuffled, and no term is undercounted by more than that share of all tokens.
    """
    tables = Tables(spark, data_dir)
    tokenized = terms.with_tokens(
        tables["review_archive"], tables["stop_words"]
    ).select("is_training", "tokens")
    batch_counts = tokenized.mapInArrow(
        _count_frequent_terms_per_batch,
        "is_training boolean, term string, count bigint",
    )
    counts = materialize(
        batch_counts.groupBy("is_training", "term").agg(
            F.sum("count").alias("estimated_count")
        )
    )
    totals = counts.groupBy("is_training").agg(
        F.sum("estimated_count").alias("total_tokens")
    )
    may_be_frequent = F.col("estimated_count") >= (
        FREQUENT_SHARE - MAX_UNDERCOUNT_SHARE
    ) * F.col("total_tokens")
    return skew_join(counts, totals, ["is_training"], "inner").filter(
        F.isnotnull("term") & may_be_frequent
    )


def _count_frequent_terms_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield frequent term counts per batch and split, with all remaining tokens counted under a null term."""
    for batch in batches:
        for is_training in (True, False):
            tokens = (
                batch["tokens"]
                .filter(pc.equal(batch["is_training"], is_training))
                .flatten()
            )
            term_counts = pc.value_counts(tokens)
            frequent = term_counts.filter(
                pc.greater(
                    term_counts.field("counts"), MAX_UNDERCOUNT_SHARE * len(tokens)
                )
            )
            frequent_terms = frequent.field("values").to_pylist()
            counts = frequent.field("counts").to_pylist()
            columns = {
                "term": pa.array([*frequent_terms, None], pa.string()),
                "count": [*counts, len(tokens) - sum(counts)],
            }
            yield pa.record_batch(
                {"is_training": [is_training] * (len(frequent_terms) + 1), **columns}
            )


def approx_feature_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct terms and reviewers per location, to size its feature vectors and profile crawl.

    Both counts come from HyperLogLog sketches, which are accurate to a few percent and shuffle one small
    sketch per location and task instead of every distinct term.
    """

    def estimate_distinct_count(values: Column) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(
                F.when(values.isNotNull(), F.xxhash64(values)), SKETCH_PRECISION
            )
        )

    tables = Tables(spark, data_dir)
    has_location = F.isnotnull("location_id")
    reviewer_counts = (
        tables.scan("review_archive")
        .filter(has_location)
        .groupBy("location_id")
        .agg(
            F.count("*").alias("row_count"),
            estimate_distinct_count(F.lower("uid")).alias("distinct_reviewers"),
        )
    )
    vocabulary_sizes = (
        terms.with_tokens(
            tables["review_archive"].filter(has_location), tables["stop_words"]
        )
        .select("location_id", F.explode_outer("tokens").alias("term"))
        .groupBy("location_id")
        .agg(estimate_distinct_count(F.col("term")).alias("distinct_terms"))
    )
    location_stats = reviewer_counts.join(vocabulary_sizes, "location_id")
    return location_stats.select(
        "location_id", "row_count", "distinct_terms", "distinct_reviewers"
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-slot drift between each request's training and test features, as a check on its scores.

    Returns one row per slot of each request that has both training and test lines. ``test_outside`` counts
    the test values outside the training range, where the model can only extrapolate.
    """
    valid_vectors = feature_files.select_valid_vectors(
        feature_files.parse(Tables(spark, data_dir)["feature_lines"])
    )
    values = valid_vectors.select(
        "request_id", "is_training", F.posexplode("features").alias("slot", "value")
    )
    join_keys = ["request_id", "slot"]
    aggregations = {
        "training_mean": F.avg,
        "training_min": F.min,
        "training_max": F.max,
    }
    training_stats = (
        values.filter("is_training")
        .groupBy(*join_keys)
        .agg(*(agg_fn("value").alias(name) for name, agg_fn in aggregations.items()))
    )
    is_out_of_range = ~F.col("value").between(
        F.col("training_min"), F.col("training_max")
    )
    return (
        skew_join(
            values.filter(~F.col("is_training")), training_stats, join_keys, "inner"
        )
        .groupBy(*join_keys, *aggregations)
        .agg(
            F.avg("value").alias("test_mean"),
            F.count_if(is_out_of_range).alias("test_outside"),
        )
        .withColumn("slot", F.col("slot").cast("bigint"))
    )
