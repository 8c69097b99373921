"""Read the score log and rank scored reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candor.functions.scores import is_fake, sanitize_score
from candor.operators.corpus import get_latest_reviews
from candor.operators.ordering import latest_per_key, rank_within, top_k

SCORE_ORDER = ["scored_at", "score_id"]
REPORT_SIZE = 10


def _nullify_invalid_scores(score_log: DataFrame) -> DataFrame:
    return score_log.withColumn("ranking_score", sanitize_score(F.col("ranking_score")))


def deduplicate_scores(score_log: DataFrame) -> DataFrame:
    """Deduplicate the score log by ``score_id`` and set invalid scores to null."""
    return _nullify_invalid_scores(score_log).dropDuplicates(["score_id"])


def drop_missing_scores(score_log: DataFrame) -> DataFrame:
    """Drop rows with a null or invalid score, keeping duplicates."""
    return _nullify_invalid_scores(score_log).filter(F.isnotnull("ranking_score"))


def get_latest_scores(score_log: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Return the latest score for each review, ignoring missing scores."""
    return latest_per_key(drop_missing_scores(score_log), keys, SCORE_ORDER)


def join_reviews_with_scores(
    review_archive: DataFrame, score_log: DataFrame
) -> DataFrame:
    """Inner join each review's latest archive row with its latest ``ranking_score`` and ``is_fake`` flag."""
    predictions = get_latest_scores(score_log).select(
        "id", "ranking_score", is_fake(F.col("ranking_score")).alias("is_fake")
    )
    return get_latest_reviews(review_archive).join(predictions, "id")


def rank_within_groups(
    scores: DataFrame, keys: Sequence[str], tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank_no`` per group by descending score, nulls last, breaking ties by ``id`` and then ``tiebreakers``."""
    return rank_within(
        scores, keys, [F.desc_nulls_last("ranking_score"), "id", *tiebreakers]
    )


def top_fake_scores(
    scores: DataFrame, keys: Sequence[str], k: int = REPORT_SIZE
) -> DataFrame:
    """Return the ``k`` lowest negative scores per group, with ``rank_no``."""
    return top_k(
        scores.filter(is_fake(F.col("ranking_score"))), keys, ["ranking_score", "id"], k
    )


def top_fake_and_genuine_scores(
    scores: DataFrame, keys: Sequence[str], k: int = REPORT_SIZE
) -> DataFrame:
    """Return each group's top ``k`` fake and top ``k`` genuine scores in one pass, with ``report`` and ``rank_no``."""
    labeled_scores = scores.withColumn(
        "report", F.when(is_fake(F.col("ranking_score")), "fake").otherwise("genuine")
    )
    return top_k(
        labeled_scores, [*keys, "report"], [F.abs("ranking_score").desc(), "id"], k
    )
