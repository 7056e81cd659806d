"""Sources of archives and pages: recorded responses or live HTTP requests."""

import hashlib
import uuid
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dateline.operators import pages
from dateline.operators.joins import filter_by_values
from dateline.runtime import new_work_folder
from dateline.sources.folders import Folder, publish_rows, version_name
from dateline.sources.http import REQUEST_SECONDS, Fetcher, http_get, request_all
from dateline.sources.tables import Tables

_MANIFEST_TIMEOUT_SECONDS = 600.0


class Web(Protocol):
    """Fetches responses for DataFrames of URLs. A URL with no result row counts as not requested."""

    max_steps: int | None
    """The maximum number of steps a job should use, if each step has a fixed overhead."""

    def archives(self, urls: DataFrame) -> DataFrame:
        """Return ``export_archives`` rows for the given ``archive_url`` values."""

    def fetches(self, urls: DataFrame) -> DataFrame:
        """Return ``page_fetches`` rows for the given ``source_url`` values, and possibly others."""

    def page_texts(self, urls: DataFrame) -> DataFrame:
        """Return the text that ``pages.page_texts`` scrapes from the fetched pages."""

    def for_step(self, step: str) -> "Web":
        """Return this source scoped to a named job step, which may be retried after a crash."""


class RecordedWeb:
    """Replays recorded responses from the ``export_archives`` and ``page_fetches`` tables."""

    # Every step scans the recorded tables, so the step count must not grow with table size.
    max_steps = 8

    def __init__(self, tables: Tables, spread: bool = True):
        self.tables, self.spread = tables, spread
        self._fetch_files: set[str] | None = None
        self._all_texts: DataFrame | None = None

    def archives(self, urls: DataFrame) -> DataFrame:
        recorded = self.tables.read("export_archives", self.spread)
        return filter_by_values(recorded, urls, "archive_url", exactly=True)

    def fetches(self, urls: DataFrame) -> DataFrame:
        # Scraping some unrequested pages is cheaper than shuffling all page bodies.
        return filter_by_values(
            self.tables.read("page_fetches", self.spread), urls, "source_url"
        )

    def page_texts(self, urls: DataFrame) -> DataFrame:
        """Return page texts. The second call materializes all of them in a narrow table, as more
        calls are likely. Page bodies are then not read again until the recorded files change.
        """
        recorded = self.tables.read("page_fetches", self.spread)
        if (files := set(recorded.inputFiles())) != self._fetch_files:
            self._fetch_files, self._all_texts = files, None
            return pages.page_texts(self.fetches(urls))
        if self._all_texts is None:
            folder = new_work_folder(recorded.sparkSession)
            self._all_texts = publish_rows(pages.page_texts(recorded), folder)
        return filter_by_values(self._all_texts, urls, "source_url")

    def for_step(self, step: str) -> Web:
        return self


@dataclass(frozen=True)
class LiveWeb:
    """Fetches over HTTP. Requests have a timeout and are not retried, and failures are non-fatal.

    Responses are persisted under ``crawl_dir`` before they are read, so a recomputed task sees the
    same responses without sending the requests again. They are also reused when the same ``step``
    requests the same URLs after a crash.
    """

    crawl_dir: str
    fetcher: Fetcher = http_get
    seconds: float = REQUEST_SECONDS
    step: str | None = None

    max_steps = None

    def archives(self, urls: DataFrame) -> DataFrame:
        responses = self._request(
            urls.select("archive_url"), "archives", False, self.seconds
        )
        return responses.select(
            F.col("url").alias("archive_url"), F.col("body").alias("zip_bytes")
        )

    def fetches(self, urls: DataFrame) -> DataFrame:
        return self._request(
            urls.select("source_url"), "pages", True, self.seconds
        ).select(
            F.col("request_id").alias("fetch_id"),
            F.col("url").alias("source_url"),
            F.col("requested_at").alias("fetched_at"),
            "http_status",
            F.col("body").alias("html"),
        )

    def page_texts(self, urls: DataFrame) -> DataFrame:
        return pages.page_texts(self.fetches(urls))

    def for_step(self, step: str) -> Web:
        return replace(self, step=step)

    def manifest(self, spark: SparkSession, url: str) -> DataFrame:
        """Download the master list and return its lines. Unlike a page fetch, a failure raises."""
        urls = spark.range(1).select(F.lit(url))
        response = self._request(urls, "manifests", True, _MANIFEST_TIMEOUT_SECONDS)
        if response.filter(F.col("http_status") == 200).isEmpty():
            raise ConnectionError(f"The master list at {url} could not be downloaded.")
        return response.select(F.explode(F.split("body", "\n")).alias("line"))

    def _request(
        self, urls: DataFrame, kind: str, as_text: bool, timeout_seconds: float
    ) -> DataFrame:
        urls = urls.toDF("url")
        folder = Folder(
            urls.sparkSession, f"{self.crawl_dir}/{kind}/{self._folder_name(urls)}"
        )
        if version := folder.latest_version():
            return urls.sparkSession.read.parquet(folder / version_name(version))
        responses = request_all(
            urls, self.fetcher, as_text, timeout_seconds
        ).withColumns(
            {
                "request_id": F.monotonically_increasing_id(),
                "requested_at": F.current_timestamp(),
            }
        )
        return publish_rows(responses, folder.path)

    def _folder_name(self, urls: DataFrame) -> str:
        if self.step is None:
            return uuid.uuid4().hex
        count, digest = (
            urls.distinct().agg(F.count("*"), F.bit_xor(F.xxhash64("url"))).first()
        )
        return hashlib.sha256(f"{self.step} {count} {digest}".encode()).hexdigest()[:32]
