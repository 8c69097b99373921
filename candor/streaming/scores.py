"""Streaming jobs over the score log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from candor.functions.dates import utc_date
from candor.functions.scores import band
from candor.operators import scores
from candor.operators.joins import semi_join
from candor.sources.tables import Tables
from candor.streaming.runner import StreamJob

REVIEW_KEY = ["business_id", "id"]


class BandCounts(StreamJob):
    """Counts scores per UTC day and trust band, using stateful deduplication and aggregation."""

    inputs = ["score_log"]

    def __init__(self, tables: Tables, folder: str | None = None):
        super().__init__(tables, folder)
        schema = "scored_on date, band string, scores bigint, lowest_score double, highest_score double"
        self.counts = self._table("counts", schema, ["scored_on", "band"])

    def writer(self, score_log: DataFrame) -> DataStreamWriter:
        score = F.col("ranking_score")
        counts = (
            scores.deduplicate_scores(score_log)
            .withColumn("scored_on", utc_date(F.col("scored_at")))
            .withColumn("band", F.coalesce(band(score), F.lit("unscored")))
            .groupBy("scored_on", "band")
            .agg(
                F.count("*").alias("scores"),
                F.min(score).alias("lowest_score"),
                F.max(score).alias("highest_score"),
            )
        )
        return self._upserting(counts, self.counts)

    def read(self) -> DataFrame:
        return self.counts.read()


class TopFake(StreamJob):
    """Maintains each hotel's top ten most likely fake reviews.

    Every review's latest score is stored, because any review may enter the top ten when a listed review
    is rescored. Only then is a hotel's list recomputed from all its reviews; otherwise the previous list
    and the batch's reviews are the only candidates.
    """

    inputs = ["score_log"]

    def __init__(self, tables: Tables, folder: str | None = None):
        super().__init__(tables, folder)
        scores_schema = "business_id bigint, id bigint, ranking_score double, scored_at timestamp, score_id bigint"
        lists_schema = "business_id bigint, entries array<struct<rank_no: int, id: bigint, ranking_score: double>>"
        self.standing = self._table(
            "standing_scores", scores_schema, REVIEW_KEY, scores.SCORE_ORDER
        )
        self.lists = self._table("lists", lists_schema, ["business_id"])

    def writer(self, score_log: DataFrame) -> DataStreamWriter:
        return self._upserting(
            scores.drop_missing_scores(score_log), self.standing, self._rebuild_lists
        )

    def read(self) -> DataFrame:
        return self.lists.read().select("business_id", F.inline("entries"))

    def _rebuild_lists(self, batch: DataFrame, batch_id: int) -> None:
        batch_keys = batch.select(*REVIEW_KEY)
        affected_hotels = batch.select("business_id").distinct()
        prev_top = self.lists.read(affected_hotels).select(
            "business_id", F.explode("entries.id").alias("id")
        )
        rescored = semi_join(prev_top, batch_keys).select("business_id")
        candidates = (
            self.standing.read(batch_keys.union(prev_top))
            .union(self.standing.read(rescored))
            .dropDuplicates(REVIEW_KEY)
        )
        top_reviews = scores.top_fake_scores(candidates, ["business_id"])
        entries = top_reviews.select(
            "business_id", F.struct("rank_no", "id", "ranking_score").alias("entry")
        )
        by_hotel = entries.unionByName(
            affected_hotels, allowMissingColumns=True
        ).groupBy("business_id")
        self.lists.upsert(
            batch_id,
            by_hotel.agg(F.sort_array(F.collect_list("entry")).alias("entries")),
        )


def stream_band_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally count scores per day and trust band.

    Each score is counted once, on the UTC date of ``scored_at``, regardless of late or duplicate delivery.
    Missing scores are assigned the band ``unscored``.
    """
    return BandCounts(Tables(spark, data_dir), output).catch_up()


def stream_top_fake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each hotel's top ten most likely fake reviews as new and updated scores arrive.

    Reviews are ranked by their latest finite score. A review rescored as genuine is removed from the list
    and the next-ranked review moves up.
    """
    return TopFake(Tables(spark, data_dir), output).catch_up()
