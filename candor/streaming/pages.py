"""Streaming jobs over crawled pages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from candor.functions import markup
from candor.operators import harvest, pages
from candor.operators.joins import skew_join, forward_asof_join
from candor.operators.ordering import forward_fill, latest_per_key, rank_within
from candor.schemas import (
    BLOCK_COLUMNS,
    BLOCK_TYPES,
    PROFILE_COLUMNS,
    PROFILE_TYPES,
    to_ddl,
)
from candor.sources.tables import Tables
from candor.storage.scratch import materialize
from candor.streaming.runner import StreamJob

MAX_DETAIL_DELAY = timedelta(hours=24)
FETCH_SCHEMA = "fetched_at timestamp, fetch_id bigint"


def _min_fetched_at(batch: DataFrame) -> Column:
    """Return the batch's earliest ``fetched_at`` as a literal, so predicate pushdown can skip older files."""
    micros = batch.agg(F.min(F.unix_micros("fetched_at"))).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


class ReviewUpserts(StreamJob):
    """Tracks each review's latest record and the number of fetches containing it, using a stateful aggregation."""

    inputs = ["list_pages"]

    def __init__(self, tables: Tables, folder: str | None = None):
        super().__init__(tables, folder)
        types = {
            "id": "bigint",
            "fetch_id": "bigint",
            "business_id": "bigint",
            **BLOCK_TYPES,
            "fetches": "bigint",
        }
        self.reviews = self._table("reviews", to_ddl(types), ["id"])

    def writer(self, list_pages: DataFrame) -> DataStreamWriter:
        fetches = pages.distinct(pages.parse_lists(list_pages))
        records = pages.block_rows(
            fetches.withColumn("ids", F.transform("blocks", markup.block_id))
        )
        record = F.struct("fetch_id", "business_id", *BLOCK_COLUMNS[1:])
        is_first_on_page = F.array_position("ids", F.col("id")) == F.col("block_no") + 1
        reviews = records.groupBy("id").agg(
            F.max_by(record, F.struct(*pages.FETCH_ORDER, "block_no")).alias("latest"),
            F.count_if(is_first_on_page).alias("fetches"),
        )
        return self._upserting(
            reviews.select("id", "latest.*", "fetches"), self.reviews
        )

    def read(self) -> DataFrame:
        return self.reviews.read()


class CrawlProgress(StreamJob):
    """Tracks whether all of each hotel's expected list pages have been fetched.

    State is stored as one row per page rather than one set per hotel, so a large hotel cannot overload a task.
    """

    inputs = ["list_pages"]

    def __init__(self, tables: Tables, folder: str | None = None):
        super().__init__(tables, folder)
        attempts_schema = f"business_id bigint, page_offset int, is_landed boolean, {FETCH_SCHEMA}, last_offset int"
        progress_schema = "business_id bigint, pages_announced bigint, pages_landed bigint, next_offset int, is_ready boolean"
        self.tried = self._table(
            "pages",
            attempts_schema,
            pages.LIST_PAGE_KEY,
            ["is_landed", *pages.FETCH_ORDER],
        )
        self.progress = self._table("progress", progress_schema, ["business_id"])

    def writer(self, list_pages: DataFrame) -> DataStreamWriter:
        last_offset = F.when(
            F.col("page_offset") == 0, markup.last_offset(F.col("html"))
        )
        fetches = list_pages.withColumns(
            {"is_landed": F.isnotnull("html"), "last_offset": last_offset}
        )
        return self._upserting(fetches, self.tried, self._recount)

    def read(self) -> DataFrame:
        return self.progress.read()

    def _recount(self, batch: DataFrame, batch_id: int) -> None:
        """Recompute crawl progress for the hotels in the batch.

        The first missing page is at offset 0 or follows an attempted page, so other offsets need not be enumerated.
        """
        attempts = self.tried.read(batch.select("business_id"))
        offset = F.col("page_offset").cast("bigint")
        last_offset = F.col("last_offset")
        stack_args = [
            offset,
            F.col("is_landed"),
            offset + markup.PAGE_STEP,
            F.lit(False),
            offset * 0,
            F.lit(False),
        ]
        candidates = (
            attempts.select(
                "business_id",
                F.stack(F.lit(3), *stack_args).alias("page_offset", "is_landed"),
            )
            .groupBy(*pages.LIST_PAGE_KEY)
            .agg(F.bool_or("is_landed").alias("is_landed"))
        )
        progress = (
            harvest.with_last_offset(
                candidates,
                attempts.filter(offset == 0).select("business_id", "last_offset"),
            )
            .filter(markup.is_listed_offset(offset, last_offset))
            .groupBy("business_id")
            .agg(
                markup.page_count(F.max(last_offset)).alias("pages_announced"),
                F.count_if("is_landed").alias("pages_landed"),
                F.min(F.when(~F.col("is_landed"), offset))
                .cast("int")
                .alias("next_offset"),
                F.bool_and("is_landed").alias("is_ready"),
            )
        )
        self.progress.upsert(batch_id, progress)


class TextBackfill(StreamJob):
    """Backfills each truncated review with the first full text fetched in the following 24 hours.

    A stream-stream join would need a watermark, and would pair every occurrence of a review with
    every fetch of its detail page. Instead, both streams are upserted into one timeline table, and each batch
    rematches the occurrences it could affect, looking back only 24 hours before its earliest row.
    """

    inputs = ["list_pages", "detail_pages"]

    def __init__(self, tables: Tables, folder: str | None = None):
        super().__init__(tables, folder)
        timeline_schema = f"id bigint, {FETCH_SCHEMA}, block_no int, detail_text string"
        texts_schema = "fetch_id bigint, block_no int, id bigint, detail_fetch_id bigint, review string"
        self.timeline = self._table(
            "timeline", timeline_schema, ["id", *pages.FETCH_ORDER, "block_no"]
        )
        self.texts = self._table("texts", texts_schema, ["fetch_id", "block_no"])

    def writer(
        self, list_pages: DataFrame, detail_pages: DataFrame
    ) -> DataStreamWriter:
        truncated = pages.block_rows(pages.parse_lists(list_pages)).filter("is_cut")
        details = (
            pages.parse_details(detail_pages)
            .filter("detail_text != ''")
            .withColumnRenamed("review_id", "id")
        )
        return self._upserting(
            truncated.unionByName(details, allowMissingColumns=True),
            self.timeline,
            self._match,
        )

    def read(self) -> DataFrame:
        return self.texts.read()

    def _match(self, batch: DataFrame, batch_id: int) -> None:
        fetch_time = F.unix_micros("fetched_at")
        max_delay = MAX_DETAIL_DELAY // timedelta(microseconds=1)
        lookback_start = F.timestamp_micros(
            F.unix_micros(_min_fetched_at(batch)) - max_delay
        )
        recent = self.timeline.read(batch.select("id")).filter(
            F.col("fetched_at") >= lookback_start
        )
        time_ranges = batch.groupBy("id").agg(
            (F.min(fetch_time) - max_delay).alias("since"),
            F.max(fetch_time).alias("until"),
        )
        truncated = skew_join(
            recent.filter(F.isnotnull("block_no")), time_ranges, ["id"]
        )
        affected = truncated.filter(
            fetch_time.between(F.col("since"), F.col("until"))
        ).drop("detail_text", "since", "until")
        detail_struct = F.struct(fetch_time.alias("at"), "fetch_id", "detail_text")
        details = recent.filter(F.isnull("block_no")).withColumn(
            "detail", detail_struct
        )

        detail = F.when(F.col("detail.at") - fetch_time <= max_delay, F.col("detail"))
        matched = forward_asof_join(
            affected, details, "id", "fetched_at", "detail"
        ).withColumns(
            {
                "detail_fetch_id": detail["fetch_id"],
                "review": F.coalesce(detail["detail_text"], F.lit("")),
            }
        )
        self.texts.upsert(batch_id, matched)


class ProfileHistory(StreamJob):
    """Maintains an SCD Type 2 history of author profiles, adding a version only when a value changes.

    Every fetch's values are stored, because a late-arriving fetch can split an existing version. Each batch rebuilds
    its authors' histories from the version in effect at its earliest fetch. A fetch can never
    reduce an author's version count, so upserting by version number leaves no stale rows.
    """

    inputs = ["profile_pages"]

    def __init__(self, tables: Tables, folder: str | None = None):
        super().__init__(tables, folder)
        version_schema = "uid string, version_no int, fetch_id bigint, valid_from timestamp, valid_to timestamp"
        self.visits = self._table(
            "visits",
            f"uid string, {FETCH_SCHEMA}, {to_ddl(PROFILE_TYPES)}",
            ["uid", *pages.FETCH_ORDER],
        )
        self.history = self._table(
            "history",
            f"{version_schema}, {to_ddl(PROFILE_TYPES)}",
            ["uid", "version_no"],
        )

    def writer(self, profile_pages: DataFrame) -> DataStreamWriter:
        return self._upserting(
            pages.parse_profiles(profile_pages), self.visits, self._rebuild_histories
        )

    def read(self) -> DataFrame:
        return self.history.read()

    def _rebuild_histories(self, batch: DataFrame, batch_id: int) -> None:
        authors = batch.select("uid")
        batch_start = _min_fetched_at(batch)
        earlier = self.history.read(authors).filter(F.col("valid_from") < batch_start)
        baseline = materialize(
            latest_per_key(earlier, ["uid"], ["version_no"]).withColumnRenamed(
                "valid_from", "fetched_at"
            )
        )
        recent = self.visits.read(authors).filter(F.col("fetched_at") >= batch_start)
        fetches = recent.unionByName(baseline.select(*recent.columns))

        profiles = fetches.select(
            "uid", *pages.FETCH_ORDER, F.struct(*PROFILE_COLUMNS).alias("profile")
        )
        with_previous = forward_fill(
            profiles, ["uid"], pages.FETCH_ORDER, "profile", "before"
        )
        changes = with_previous.filter(
            ~F.col("profile").eqNullSafe(F.col("before"))
        ).drop("before")
        ranked = rank_within(changes, ["uid"], pages.FETCH_ORDER)
        with_baseline = skew_join(ranked, baseline.select("uid", "version_no"), ["uid"])
        version_no = (F.coalesce("version_no", F.lit(0)) + F.col("rank_no")).cast("int")
        versions = with_baseline.withColumns(
            {"version_no": version_no, "valid_from": F.col("fetched_at")}
        )
        end_times = versions.select("uid", F.col("version_no") - 1, "valid_from").toDF(
            "uid", "version_no", "valid_to"
        )
        self.history.upsert(
            batch_id,
            versions.join(end_times, ["uid", "version_no"], "left").select(
                "*", "profile.*"
            ),
        )


def stream_review_upserts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract reviews from the list page stream and upsert the latest record for each review.

    Records are ordered by fetch time, not arrival time. ``fetches`` counts the
    distinct fetches that contained the review.
    """
    return ReviewUpserts(Tables(spark, data_dir), output).catch_up()


def stream_crawl_progress(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally track which hotels have all their expected list pages and are ready for scoring.

    Returns one row per hotel seen. ``next_offset`` is the first missing page. A newer fetch of the first page
    can raise or lower the expected page count, so a hotel can stop being ready.
    """
    return CrawlProgress(Tables(spark, data_dir), output).catch_up()


def stream_backfill_texts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join truncated reviews to detail pages fetched in the following 24 hours, keeping unmatched reviews.

    Returns one row per truncated review per list fetch. If no full text was fetched in that window,
    ``detail_fetch_id`` is null and ``review`` is empty.
    """
    return TextBackfill(Tables(spark, data_dir), output).catch_up()


def stream_profile_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of each author's profile from the profile page stream.

    Returns one row per version, valid from the fetch that first observed it until the next
    version. Reverting to earlier values creates a new version.
    """
    return ProfileHistory(Tables(spark, data_dir), output).catch_up()
