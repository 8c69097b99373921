"""Reporting jobs that build trust bands, rankings and moderator summaries from the score log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candor.functions.dates import written_month
from candor.functions.markup import HISTOGRAM_LABELS
from candor.functions.numbers import finite_or_null, finite_or_zero
from candor.functions.scores import band, is_fake, prediction
from candor.operators import scores, terms
from candor.operators.corpus import get_latest_reviews
from candor.operators.joins import skew_join, prefilter_by_keys
from candor.operators.ordering import forward_fill, rank_within
from candor.sources.tables import Tables
from candor.storage import folders, reports
from candor.storage.scratch import materialize, output_folder

PERCENTILES = [1, 10, 25, 50, 75, 90, 99]
QUANTILE_ACCURACY = 10_000


def _review_counts() -> list[Column]:
    return [F.count("*").alias("reviews"), F.count_if("is_fake").alias("fake_reviews")]


def _fake_share() -> Column:
    return (F.count_if("is_fake") / F.count("*")).alias("fake_share")


def publish_trust_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write three JSON reports per request from the score log, then read back and return their entries.

    ``fake`` lists the ten lowest negative scores, ``genuine`` the ten highest non-negative scores, and
    ``total`` all scores in descending order, nulls last. Ties are broken by ascending review id.
    """
    score_log = Tables(spark, data_dir)["score_log"]
    output = output_folder(spark, output)
    folders.require_paths_absent(spark, *reports.paths(output))
    unique_scores = scores.deduplicate_scores(score_log).select(
        "request_id", "id", "ranking_score", "score_id"
    )
    ranking = scores.rank_within_groups(unique_scores, ["request_id"], ["score_id"])
    reports.write(ranking, score_log.select("request_id").distinct(), output)
    return reports.read(spark, output)


def rate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the trust band, fake flag and predicted label to every logged score.

    A score of exactly 0 is on the decision boundary: it is not fake, but its ``prediction`` is -1. Rows
    with a missing or non-finite score are kept, with nulls in the added columns.
    """
    score = F.col("ranking_score")
    unique_scores = scores.deduplicate_scores(
        Tables(spark, data_dir)["score_log"]
    ).select("score_id", "request_id", "id", score)
    return unique_scores.withColumns(
        {
            "band": band(score),
            "is_fake": is_fake(score),
            "prediction": prediction(score),
        }
    )


def inlier_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's inlier rate and flag requests whose scores are all identical.

    A model should accept about ``1 - nu`` of genuine reviews. ``is_flat`` indicates a saturated kernel,
    which makes the ranking meaningless.
    """
    score = F.col("ranking_score")
    scored_count = F.count(score)
    outlier_count = F.count_if(prediction(score) == -1)
    return (
        scores.deduplicate_scores(Tables(spark, data_dir)["score_log"])
        .groupBy("request_id")
        .agg(
            scored_count.alias("scored"),
            F.count_if(score.isNull()).alias("unscored"),
            outlier_count.alias("outliers"),
            (1 - F.try_divide(outlier_count, scored_count)).alias("inlier_rate"),
            ((scored_count > 1) & (F.min(score) == F.max(score))).alias("is_flat"),
        )
    )


def top_reviews_with_text(
    spark: SparkSession, data_dir: str, top_n: int = scores.REPORT_SIZE
) -> DataFrame:
    """Return each hotel's top fake and top genuine reviews for moderation, with text where available.

    Uses each review's latest score and the text of its latest archive row.
    """
    tables = Tables(spark, data_dir)
    archive = tables.scan("review_archive")
    top_reviews = scores.top_fake_and_genuine_scores(
        scores.get_latest_scores(tables["score_log"]), ["business_id"], top_n
    )
    # Select rows using narrow columns first, so only the selected rows' text is shuffled.
    top_reviews = materialize(
        top_reviews.join(
            get_latest_reviews(archive).select("id", "row_id"), "id", "left"
        )
    )
    texts = prefilter_by_keys(archive, top_reviews.select("row_id")).select(
        "row_id", "uid", "rating", "review"
    )
    return skew_join(top_reviews, texts, ["row_id"]).select(
        "business_id",
        "report",
        "rank_no",
        "id",
        "ranking_score",
        "uid",
        "rating",
        "review",
    )


def rank_all_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank all reviews globally by latest score, most trustworthy first, and write ``ranking`` as JSON Lines.

    ``rank_no`` is consecutive from 0, with ties broken by ascending review id. Reviews that never
    received a finite score are excluded.
    """
    latest_scores = scores.get_latest_scores(
        Tables(spark, data_dir)["score_log"]
    ).select("id", "business_id", "ranking_score")
    ranking = scores.rank_within_groups(latest_scores, [])
    path = f"{output_folder(spark, output)}/ranking"
    ranking.write.json(path)
    return spark.read.json(path, ranking.schema, mode="FAILFAST")


def business_trust_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hotels in each location by mean rating, excluding fake reviews.

    Uses each review's latest archive row and latest score. A ``mean_rating`` well above the
    ``genuine_rating`` suggests paid positive reviews. Hotels without a genuine rating rank last.
    """
    tables = Tables(spark, data_dir)
    hotel_key = ["location_id", "business_id"]
    rating = finite_or_null(F.col("rating"))
    hotels = (
        scores.join_reviews_with_scores(
            tables.scan("review_archive"), tables["score_log"]
        )
        .dropna(subset=hotel_key)
        .groupBy(*hotel_key)
        .agg(
            *_review_counts(),
            F.avg(rating).alias("mean_rating"),
            F.avg(F.when(~F.col("is_fake"), rating)).alias("genuine_rating"),
        )
    )
    return rank_within(
        hotels,
        ["location_id"],
        [F.round("genuine_rating", 9).desc_nulls_last(), "business_id"],
    )


def reviewer_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scores per author across hotels to find accounts that repeatedly post fake reviews.

    Author ids are lowercased before grouping. ``businesses_hit`` counts the hotels with a fake review
    from the author, and ``worst_id`` is the author's lowest-scoring review.
    """
    tables = Tables(spark, data_dir)
    worst_review = F.min(F.struct("ranking_score", "id"))
    return (
        scores.join_reviews_with_scores(
            tables.scan("review_archive"), tables["score_log"]
        )
        .filter(F.isnotnull("uid"))
        .groupBy(F.lower("uid").alias("uid"))
        .agg(
            *_review_counts(),
            _fake_share(),
            F.count_distinct(F.when(F.col("is_fake"), F.col("business_id"))).alias(
                "businesses_hit"
            ),
            worst_review["ranking_score"].alias("lowest_score"),
            worst_review["id"].alias("worst_id"),
        )
    )


def monthly_fake_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hotel's share of fake reviews by month written, to detect fake review campaigns.

    ``written_month`` is ``YYYY-MM``, or ``unknown`` if the review's month or year cannot be parsed.
    """
    tables = Tables(spark, data_dir)
    return (
        scores.join_reviews_with_scores(
            tables.scan("review_archive"), tables["score_log"]
        )
        .filter(F.isnotnull("business_id"))
        .groupBy(
            "business_id",
            written_month(F.col("review_month"), F.col("review_year")).alias(
                "written_month"
            ),
        )
        .agg(*_review_counts(), _fake_share())
    )


def fake_share_by_review_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of reviews flagged as fake by star rating and data completeness.

    A review whose detail or profile page was never fetched has a nearly empty vector, which a one-class
    model treats as anomalous. This shows how many flags reflect missing data rather than the review itself.
    """
    tables = Tables(spark, data_dir)
    dimensions = {
        "rating": finite_or_null(F.col("rating")),
        "has_text": F.coalesce(F.col("review") != "", F.lit(False)),
        "has_history": F.greatest(
            *(finite_or_zero(F.col(name)) for name in HISTOGRAM_LABELS)
        )
        > 0,
    }
    # Compute the flags before the join to avoid shuffling review text.
    archive = tables.scan("review_archive").withColumns(dimensions)
    return (
        scores.join_reviews_with_scores(archive, tables["score_log"])
        .groupBy(*dimensions)
        .agg(*_review_counts(), _fake_share())
    )


def band_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count band transitions when a later request rescores a review, to measure prediction stability.

    Uses the latest score per review and request. ``mean_shift`` is the mean absolute score change for
    each transition.
    """
    request_scores = scores.get_latest_scores(
        Tables(spark, data_dir)["score_log"], ["id", "request_id"]
    )
    history = request_scores.select("id", *scores.SCORE_ORDER, "ranking_score")
    previous_score = F.col("earlier_score")
    current_score = F.col("ranking_score")
    return (
        forward_fill(
            history, ["id"], scores.SCORE_ORDER, "ranking_score", "earlier_score"
        )
        .filter(previous_score.isNotNull())
        .groupBy(
            band(previous_score).alias("from_band"),
            band(current_score).alias("to_band"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.avg(F.abs(current_score - previous_score)).alias("mean_shift"),
        )
    )


def fake_leaning_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's smoothed ``lift`` to find terms more common in fake reviews than in genuine ones.

    Lift is the share of fake reviews containing a term divided by the share of genuine reviews
    containing it. Laplace (add-one) smoothing of both shares prevents infinite lift for rare terms.
    """
    tables = Tables(spark, data_dir)
    reviews = scores.join_reviews_with_scores(
        tables.scan("review_archive"), tables["score_log"]
    )
    count_exprs = [
        F.count_if("is_fake").alias("fake_reviews"),
        F.count_if(~F.col("is_fake")).alias("genuine_reviews"),
    ]
    fake_total, genuine_total = reviews.agg(*count_exprs).first()
    lift = ((F.col("fake_reviews") + 1) / (fake_total + 2)) / (
        (F.col("genuine_reviews") + 1) / (genuine_total + 2)
    )
    return (
        terms.with_tokens(reviews, tables["stop_words"])
        .select("is_fake", F.explode(F.array_distinct("tokens")).alias("term"))
        .groupBy("term")
        .agg(*count_exprs)
        .withColumn("lift", lift)
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score quantiles per request, to check that the fixed band thresholds suit its scale.

    Each ``quantile_score`` is an actual score from the request, with a relative rank error of at most
    1/10,000.
    """
    quantiles = F.percentile_approx(
        "ranking_score", [percent / 100 for percent in PERCENTILES], QUANTILE_ACCURACY
    )
    request_quantiles = (
        scores.drop_missing_scores(Tables(spark, data_dir)["score_log"])
        .dropDuplicates(["score_id"])
        .groupBy("request_id")
        .agg(F.count("*").alias("scored"), quantiles.alias("quantiles"))
    )
    points = F.inline(F.arrays_zip(F.lit(PERCENTILES), "quantiles")).alias(
        "pct", "quantile_score"
    )
    return request_quantiles.select("request_id", "scored", points).select(
        "request_id", "pct", "scored", "quantile_score"
    )
