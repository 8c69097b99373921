"""Page fetchers. A ``Site`` is a callable that adds ``html`` and ``fetched_at`` to rows with a ``url_path``."""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from http import HTTPStatus

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampType

from candor.operators.joins import prefilter_by_keys
from candor.operators.ordering import latest_per_key

Site = Callable[[DataFrame], DataFrame]

PAGES_PER_BATCH = 100


@dataclass(frozen=True)
class SnapshotSite:
    """Serves the latest copy of each URL from a ``(copy_id, url_path, html)`` snapshot, or null if it is missing."""

    copies: DataFrame

    def __call__(self, requested: DataFrame) -> DataFrame:
        latest_pages = latest_per_key(
            prefilter_by_keys(self.copies, requested.select("url_path")),
            ["url_path"],
            ["copy_id"],
        )
        fetched = requested.join(
            latest_pages.select("url_path", "html"), "url_path", "left"
        )
        return fetched.withColumn("fetched_at", F.current_timestamp())


@dataclass(frozen=True)
class HttpSite:
    """Fetches pages on the executors with rate limiting: ``connections`` tasks, each pausing after every request.

    A page that cannot be fetched gets null ``html``, so a dead link never fails the crawl.
    """

    base_url: str
    connections: int = 8
    timeout_seconds: float = 5.0
    pause_seconds: float = 0.2
    attempts: int = 3
    proxy: str | None = None

    def __call__(self, requested: DataFrame) -> DataFrame:
        schema = (
            StructType(list(requested.schema))
            .add("html", StringType())
            .add("fetched_at", TimestampType())
        )
        return requested.repartition(self.connections, "url_path").mapInArrow(
            self._fetch_all, schema
        )

    def _fetch_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proxies = {"http": self.proxy, "https": self.proxy} if self.proxy else None
        opener = urllib.request.build_opener(urllib.request.ProxyHandler(proxies))
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_PER_BATCH):
                chunk = batch.slice(start, PAGES_PER_BATCH)
                html, fetched_at = [], []
                for path in chunk["url_path"].to_pylist():
                    html.append(self.fetch(opener, path))
                    fetched_at.append(datetime.now(timezone.utc))
                fetched = chunk.append_column("html", pa.array(html, pa.string()))
                yield fetched.append_column(
                    "fetched_at", pa.array(fetched_at, pa.timestamp("us", "UTC"))
                )

    def fetch(self, opener: urllib.request.OpenerDirector, path: str) -> str | None:
        """Fetch one page, or return ``None`` on failure.

        Timeouts, connection errors, HTTP 429 and 5xx responses are retried with exponential backoff.
        Other HTTP errors are not retried.
        """
        for attempt in range(self.attempts):
            try:
                with opener.open(
                    self.base_url.rstrip("/") + path, timeout=self.timeout_seconds
                ) as response:
                    return _decode(
                        response.read(), response.headers.get_content_charset("utf-8")
                    )
            except urllib.error.HTTPError as error:
                if (
                    error.code < HTTPStatus.INTERNAL_SERVER_ERROR
                    and error.code != HTTPStatus.TOO_MANY_REQUESTS
                ):
                    return None
            except (OSError, http.client.HTTPException):
                continue
            finally:
                time.sleep(self.pause_seconds * 2**attempt)
        return None


def _decode(body: bytes, charset: str) -> str:
    try:
        return body.decode(charset, errors="replace")
    except LookupError:
        return body.decode("utf-8", errors="replace")
