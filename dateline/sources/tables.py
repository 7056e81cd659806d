"""The input tables: one Parquet file or folder each, named ``<table>.parquet``."""

import logging
from itertools import islice

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from dateline.runtime import collect_at_most
from dateline.sources.folders import FILES_PER_TRIGGER, Folder, file_stream

log = logging.getLogger(__name__)

SCHEMAS = {
    "feed_manifest": "line_no bigint, line string",
    "feed_polls": "poll_id bigint, polled_at timestamp, body string",
    "export_archives": "archive_url string, zip_bytes binary",
    "export_lines": "file_name string, row_idx bigint, line string",
    "page_fetches": (
        "fetch_id bigint, source_url string, fetched_at timestamp, http_status int, html string"
    ),
    "staged_lines": (
        "read_id bigint, file_name string, line_no bigint, record_tag string, line string"
    ),
    "article_messages": "msg_offset bigint, sent_at timestamp, payload binary",
    "indexed_articles": (
        "article_id bigint, title string, description string, publish_date string, "
        "category string, source_url string, country_name string, country_code string, "
        "location array<double>, host string"
    ),
    "labelled_news": (
        "record_id bigint, link string, headline string, category string, "
        "short_description string, authors string, published string"
    ),
    "war_news": (
        "record_id bigint, headlines string, summary string, press string, published string"
    ),
    "corpus_files": "file_name string, file_text string",
    "stop_words": "word string",
}

MAX_STOP_WORDS = 100_000

# Each row group is read by a single task, so tables with few row groups are repartitioned if they
# are large enough to justify the shuffle.
_FEW_ROW_GROUPS = 4
_MIN_BYTES_TO_SPREAD = 4 << 20
_TASKS_PER_ROW_GROUP = 16


def english_stop_words() -> tuple[str, ...]:
    """Return Spark's default English stop words."""
    return tuple(sorted(StopWordsRemover.loadDefaultStopWords("english")))


def collect_stop_words(words: DataFrame) -> tuple[str, ...]:
    """Collect a one-column DataFrame of stop words into a tuple that can be saved with a model."""
    return tuple(
        sorted(word for (word,) in collect_at_most(words, MAX_STOP_WORDS, "stop words"))
    )


class Tables:
    """Reader for the input tables in one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.data_dir}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return Folder(self.spark, self.path(name)).exists()

    def read(self, name: str, spread: bool = False) -> DataFrame:
        """Read a table with its declared schema.

        Set ``spread`` before expensive per-row work to repartition a table that has too few row
        groups to use all cores. A large table is never shuffled for this.
        """
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        return self.spread(df, name) if spread else df

    def stream(
        self,
        name: str,
        spread: bool = False,
        files_per_trigger: int | None = FILES_PER_TRIGGER,
    ) -> DataFrame:
        """Read a table as a stream: existing files first, then new files as they arrive."""
        reader = file_stream(self.spark, files_per_trigger).schema(SCHEMAS[name])
        # The streaming file source rejects a plain path to a single file, but accepts it as a glob.
        df = reader.parquet(self.path(f"{{{name}}}"))
        return self.spread(df, name) if spread else df

    def stop_words(self) -> tuple[str, ...]:
        """Load the ``stop_words`` table for the text jobs, falling back to Spark's English list."""
        if not self.has("stop_words"):
            log.warning(
                "%s is absent, so Spark's English stop words apply",
                self.path("stop_words"),
            )
            return english_stop_words()
        return collect_stop_words(self.read("stop_words"))

    def spread(self, df: DataFrame, name: str) -> DataFrame:
        """Repartition ``df`` if the named table has few row groups and is worth shuffling."""
        row_groups = Folder(self.spark, self.path(name)).row_group_sizes(
            _MIN_BYTES_TO_SPREAD
        )
        sizes = list(islice(row_groups, _FEW_ROW_GROUPS + 1))
        if len(sizes) > _FEW_ROW_GROUPS or sum(sizes) < _MIN_BYTES_TO_SPREAD:
            return df
        parallelism = self.spark.sparkContext.defaultParallelism
        return df.repartition(min(parallelism, _TASKS_PER_ROW_GROUP * len(sizes)))
