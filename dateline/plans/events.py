"""Queries that clean event lines and scrape their pages."""

from pyspark.sql import DataFrame, SparkSession

from dateline.jobs.ingest import store_pages
from dateline.operators import events, pages
from dateline.sources.tables import Tables
from dateline.sources.web import RecordedWeb, Web
from dateline.sources.workspace import Workspace


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the place, coordinates and article URL from each event line and drop duplicates."""
    return _read_parsed_events(spark, data_dir).distinct()


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first complete event with plausible coordinates per article URL and batch."""
    return events.clean(_read_parsed_events(spark, data_dir))


def batch_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's event lines as kept, incomplete, invalid location or duplicate URL."""
    return events.count_drop_reasons(_read_parsed_events(spark, data_dir))


def fetch_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    web: Web | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Fetch and store the pages of the cleaned events, requesting each URL once.

    Uses recorded responses unless a ``LiveWeb`` is passed as ``web``.
    """
    web = web or RecordedWeb(Tables(spark, data_dir), spread=False)
    return store_pages(
        clean_events(spark, data_dir), web, Workspace(spark, output_dir) / "pages"
    )


def extract_page_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw title and description from the HTML head of each fetched page."""
    metadata = pages.extract_metadata(
        Tables(spark, data_dir).read("page_fetches", spread=True)
    )
    return metadata.select("fetch_id", "source_url", "title", "description")


def clean_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL's latest cleaned title, description and text, or the failure reason."""
    return pages.page_texts(Tables(spark, data_dir).read("page_fetches", spread=True))


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cleaned events with their page text, using placeholders for failed scrapes."""
    return pages.enrich(clean_events(spark, data_dir), clean_page_text(spark, data_dir))


def scrape_outcomes_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize scrape successes and failure reasons per publisher."""
    return pages.outcomes_by_host(clean_page_text(spark, data_dir))


def scrape_yield_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that produced an article in each batch, to detect scraper degradation."""
    return pages.outcomes_by_batch(enrich_events(spark, data_dir))


def _read_parsed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.parse_lines(Tables(spark, data_dir).read("export_lines", spread=True))
