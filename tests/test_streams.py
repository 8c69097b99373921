"""Tests that streaming results are unaffected by row arrival order and restarts."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from candor import definitions
from candor.sources.tables import Tables
from candor.storage.versions import VersionStore
from candor.streaming.scores import BandCounts
from candor.streaming.serving import stream_serve_requests
from candor.streaming.topics import stream_topic_model
from tests import odd_data
from tests.support import (
    arrow_table,
    assert_matches_sql,
    assert_same_rows,
    query,
    collect_rows,
)

STREAMED_TABLES = {
    "stream_review_upserts": ["list_pages"],
    "stream_crawl_progress": ["list_pages"],
    "stream_fake_alerts": ["list_pages"],
    "stream_backfill_texts": ["list_pages", "detail_pages"],
    "stream_profile_history": ["profile_pages"],
    "stream_serve_requests": ["trust_requests"],
    "stream_band_counts": ["score_log"],
    "stream_top_fake": ["score_log"],
}


class IncrementalDataFolder:
    """Input folder whose streamed tables land in three roughly time-ordered batches with late and duplicate rows."""

    def __init__(self, folder: Path, streamed_tables: list[str]):
        self.folder = folder
        self.parts = {}
        rng = random.Random(11)
        folder.mkdir()
        for name, rows in odd_data.tables().items():
            if name not in streamed_tables:
                pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
                continue
            (folder / f"{name}.parquet").mkdir()
            timestamp_col = next(column for column in rows[0] if column.endswith("_at"))
            self.parts[name] = batches = [[], [], []]
            for i, row in enumerate(sorted(rows, key=lambda row: row[timestamp_col])):
                batch_id = 3 * i // len(rows)
                batches[min(batch_id + (rng.random() < 0.3), 2)].append(row)
                if name != "review_archive" and rng.random() < 0.3:
                    batches[min(batch_id + 1, 2)].append(row)

    def land(self, batch_id: int) -> str:
        for name, batches in self.parts.items():
            pq.write_table(
                arrow_table(name, batches[batch_id]),
                self.folder / f"{name}.parquet" / f"{batch_id}.parquet",
            )
        return str(self.folder)


def fail_after_first_write(patch: pytest.MonkeyPatch) -> None:
    """Inject a failure after a micro-batch writes its first table, before Spark commits the batch."""
    original_add = VersionStore.add

    def add_then_fail(*args):
        original_add(*args)
        raise InterruptedError

    patch.setattr(VersionStore, "add", add_then_fail)


def test_all_streaming_jobs_with_exact_results_are_covered():
    assert set(STREAMED_TABLES) == {
        name for name in definitions.job_names() if name.startswith("stream_")
    }


def test_topic_stream_counts_reviews_exactly_once_after_restart(
    spark, odd_dir, tmp_path, monkeypatch
):
    source = IncrementalDataFolder(tmp_path / "in", ["review_archive"])
    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        fail_after_first_write(patch)
        stream_topic_model(spark, source.land(0), str(output_dir))
    source.land(1)
    assert stream_topic_model(spark, source.land(2), str(output_dir)).count() == 5 * 20

    counts_df = spark.read.parquet(str(max((output_dir / "terms").glob("0*"))))
    assert_same_rows(
        collect_rows(counts_df),
        query(odd_dir, "SELECT term, total_count, doc_count FROM archive_vocabulary"),
    )


def test_running_stream_processes_new_files(spark, odd_dir, tmp_path):
    source = IncrementalDataFolder(tmp_path / "in", ["score_log"])
    job = BandCounts(Tables(spark, str(source.folder)), str(tmp_path / "out"))
    streaming_query = job.start(every="1 second")
    try:
        for batch_id in range(3):
            source.land(batch_id)
            streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert_matches_sql(job.catch_up(), "stream_band_counts", odd_dir)
