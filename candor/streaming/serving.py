"""Streaming jobs that score reviews with a saved model.

Parsed lookup pages are persisted in the job's folder. On startup, only files that arrived since the
previous run are parsed, and each micro-batch reads only the pages it needs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from candor.functions import markup
from candor.functions.scores import BANDS, band, is_fake
from candor.models.trust_model import Scorer, TrustModel
from candor.operators import harvest, pages, scores
from candor.schemas import TABLE_SCHEMAS, to_ddl
from candor.session import run_concurrently
from candor.sources.tables import Tables
from candor.storage import folders, reports
from candor.storage.scratch import materialize
from candor.storage.versions import UpsertTable
from candor.streaming.runner import StreamJob

BAND_COLUMNS = {name.replace(" ", "_"): name for name in BANDS}


class ParsedPageTable(StreamJob):
    """Parses a fetch log into a table that holds the latest fetch of each page and supports lookups by key."""

    def __init__(
        self,
        tables: Tables,
        folder: str,
        log_name: str,
        parse: Callable[[DataFrame], DataFrame],
        keys: list[str],
    ):
        # A single-file source can be replaced but not appended to, so each version is parsed into its own table.
        self.is_file = folders.is_file(tables.spark, tables.path(log_name))
        version_suffix = (
            f"-{folders.fingerprint(tables.spark, tables.path(log_name))}"
            if self.is_file
            else ""
        )
        super().__init__(tables, f"{folder}/parsed/{log_name}{version_suffix}")
        self.inputs, self.parse = [log_name], parse
        self.pages = self._table(
            "pages",
            to_ddl(dict(parse(tables.scan(log_name)).dtypes)),
            keys,
            pages.FETCH_ORDER,
        )

    def writer(self, fetches: DataFrame) -> DataStreamWriter:
        return self._upserting(self.parse(fetches), self.pages)

    def read(self) -> DataFrame:
        return self.pages.read()

    def refreshed(self) -> UpsertTable:
        """Parse any files that arrived since the last run and return the updated table."""
        (log_name,) = self.inputs
        if not self.is_file:
            self.catch_up()
        elif not self.pages.changes.numbers():
            self.pages.upsert(0, self.parse(self.tables[log_name]))
        return self.pages


class BlockScorer:
    """Enriches review blocks with their full text and latest profile, then scores them."""

    def __init__(self, tables: Tables, model: TrustModel, folder: str):
        self.details, self.profiles, self.scorer = run_concurrently(
            tables.spark,
            ParsedPageTable(
                tables, folder, "detail_pages", pages.parse_details, ["review_id"]
            ).refreshed,
            ParsedPageTable(
                tables, folder, "profile_pages", pages.parse_profiles, ["uid"]
            ).refreshed,
            lambda: Scorer(model),
        )

    def score(self, blocks: DataFrame, *columns: str) -> DataFrame:
        """Return ``columns`` and the score for each materialized block, reading only the required pages."""
        details = self.details.read(harvest.required_detail_keys(blocks))
        profiles = self.profiles.read(harvest.required_profile_keys(blocks))
        return self.scorer.score(
            harvest.with_profiles(harvest.with_full_text(blocks, details), profiles),
            *columns,
        )


def _parse_lists_with_last_offset(list_pages: DataFrame) -> DataFrame:
    last_offset = F.when(F.col("page_offset") == 0, markup.last_offset(F.col("html")))
    return pages.parse_lists(list_pages.withColumn("last_offset", last_offset))


class FakeAlerts(StreamJob):
    """Emits an alert for each fetched review scored as fake. Stateful deduplication drops redelivered fetches."""

    inputs = ["list_pages"]

    def __init__(self, tables: Tables, model: TrustModel, folder: str | None = None):
        super().__init__(tables, folder)
        block_schema = (
            "fetch_id bigint, block_no int, business_id bigint, id bigint, uid string"
        )
        self.alerts = self._versions(
            "alerts", f"{block_schema}, ranking_score double, band string"
        )
        self.scorer = BlockScorer(tables, model, self.folder)

    def writer(self, list_pages: DataFrame) -> DataStreamWriter:
        return self._handling(
            pages.distinct_fetch_blocks(list_pages), self._raise_alerts
        )

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _raise_alerts(self, blocks: DataFrame, batch_id: int) -> None:
        scored = self.scorer.score(
            blocks, "fetch_id", "block_no", "business_id", "id", "uid"
        )
        score = F.col("ranking_score")
        self.alerts.add(
            batch_id, scored.filter(is_fake(score)).withColumn("band", band(score))
        )


class RequestService(StreamJob):
    """Processes each request once: extracts the hotel's reviews, scores them and writes ``reports/<batch>``."""

    inputs = ["trust_requests"]

    def __init__(self, tables: Tables, model: TrustModel, folder: str | None = None):
        super().__init__(tables, folder)
        column_types = dict.fromkeys(
            ["request_id", "business_id", "reviews", *BAND_COLUMNS], "bigint"
        )
        self.served = self._versions(
            "served", f"{to_ddl(column_types)}, lowest_score double"
        )
        self.invalid = self._versions(
            "invalid_requests", f"{TABLE_SCHEMAS['trust_requests']}, reason string"
        )
        self.lists, self.scorer = run_concurrently(
            self.spark,
            ParsedPageTable(
                tables,
                self.folder,
                "list_pages",
                _parse_lists_with_last_offset,
                pages.LIST_PAGE_KEY,
            ).refreshed,
            lambda: BlockScorer(tables, model, self.folder),
        )

    def writer(self, trust_requests: DataFrame) -> DataStreamWriter:
        return self._handling(
            trust_requests.dropDuplicates(["request_id"]), self._serve
        )

    def read(self) -> DataFrame:
        return self.served.read()

    def _announced_blocks(self, requests: DataFrame) -> DataFrame:
        latest_pages = self.lists.read(requests.select("business_id"))
        last_offsets = latest_pages.filter(F.col("page_offset") == 0).select(
            "business_id", "last_offset"
        )
        return pages.block_rows(
            harvest.join_listed_pages(
                latest_pages.select(*pages.LIST_PAGE_KEY, "blocks"), last_offsets
            )
        )

    def _serve(self, batch_df: DataFrame, batch_id: int) -> None:
        requests = harvest.get_valid_requests(batch_df)
        position_cols = ["page_offset", "block_no"]
        score = F.col("ranking_score")
        scores_by_hotel = self.scorer.score(
            materialize(self._announced_blocks(requests)),
            "business_id",
            "id",
            *position_cols,
        )
        scored = materialize(
            harvest.join_to_hotels(scores_by_hotel, requests).select(
                "request_id", "id", *position_cols, score
            )
        )
        summaries = scored.groupBy("request_id").agg(
            F.count("*").alias("reviews"),
            *(
                F.count_if(band(score) == name).alias(column)
                for column, name in BAND_COLUMNS.items()
            ),
            F.min(score).alias("lowest_score"),
        )

        def write_reports(path: str) -> None:
            reports.write(
                scores.rank_within_groups(scored, ["request_id"], position_cols),
                requests,
                path,
            )

        run_concurrently(
            self.spark,
            lambda: self.invalid.add(batch_id, harvest.invalid_requests(batch_df)),
            lambda: folders.write_atomically(
                self.spark, f"{self.folder}/reports/{batch_id:010d}", write_reports
            ),
        )
        self.served.add(
            batch_id,
            requests.join(summaries, "request_id", "left").fillna(
                0, ["reviews", *BAND_COLUMNS]
            ),
        )


def stream_fake_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score reviews with the saved model as their pages arrive, and emit an alert for each suspected fake.

    Alerts are appended to ``alerts``. A review that appears in two fetches produces two alerts; a
    redelivered fetch is deduplicated.
    """
    return FakeAlerts(
        Tables(spark, data_dir), TrustModel.read(spark, model or data_dir), output
    ).catch_up()


def stream_serve_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Serve incoming requests: extract the hotel's reviews, score them with the saved model and write a report.

    Returns one row per served request, with its review count per band and its lowest score.
    """
    return RequestService(
        Tables(spark, data_dir), TrustModel.read(spark, model or data_dir), output
    ).catch_up()
