"""Dashboard queries. Counts cover every stored row, including replayed duplicates.

Queries read ``indexed_articles``, or the workspace's article table if ``data_dir`` is a workspace.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from dateline.functions.places import MapView
from dateline.functions.stamps import as_utc
from dateline.models import country_families, themes
from dateline.operators import coverage, maps, search, similarity, sketches, trends
from dateline.sources.folders import publish_rows
from dateline.sources.tables import Tables
from dateline.sources.workspace import Workspace

NORTH_ATLANTIC = MapView(west=-125, east=45, south=20, north=70)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's article count and share of the total."""
    return coverage.category_counts(_read_articles(spark, data_dir))


def top_category_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's most frequent category, for the top-category map."""
    return coverage.top_category_per_country(_read_articles(spark, data_dir))


def top_crime_countries(
    spark: SparkSession, data_dir: str, *, category: str = "CRIME", k: int = 20
) -> DataFrame:
    """Return the top ``k`` countries by article count in ``category``, for the choropleth map."""
    return coverage.top_countries(_read_articles(spark, data_dir), category, k)


def country_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of a country's articles and its lift over the global share."""
    return coverage.country_category_shares(_read_articles(spark, data_dir))


def top_hosts(spark: SparkSession, data_dir: str, *, k: int = 50) -> DataFrame:
    """Return the top ``k`` publishers by article count."""
    return coverage.top_hosts(_read_articles(spark, data_dir), k)


def top_hosts_per_country(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Return the top ``k`` publishers by article count for each country."""
    return coverage.top_hosts_per_country(_read_articles(spark, data_dir), k)


def publisher_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each publisher's volume, reach, top category and country, and active period."""
    return coverage.publisher_profiles(_read_articles(spark, data_dir))


def coverage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary counts overall and by day, country and category."""
    return coverage.coverage_totals(_read_articles(spark, data_dir, spread=True))


def similar_countries(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Return the ``k`` most similar countries for each country, by category distribution."""
    return similarity.similar_countries(_read_articles(spark, data_dir), k)


def cluster_countries(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Cluster countries by category distribution."""
    return country_families.cluster_countries(_read_articles(spark, data_dir), k)


def articles_over_time(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = datetime(2024, 1, 1),
    end: datetime = datetime(2024, 2, 26),
    bucket: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Count articles per time bucket (hourly by default) over a UTC time range."""
    days = as_utc(start).date(), as_utc(end).date()
    return trends.articles_over_time(
        _read_articles(spark, data_dir, days=days), start, end, bucket
    )


def category_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily counts per country and category with the prior week to detect breaking news."""
    return trends.category_spikes(_read_articles(spark, data_dir))


def weekly_leading_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top category per week and flag when it changes."""
    return trends.weekly_leading_category(_read_articles(spark, data_dir))


def recurring_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs counted in multiple batches, since deduplication only applies within a batch."""
    return trends.recurring_urls(_read_articles(spark, data_dir))


def article_map_points(
    spark: SparkSession, data_dir: str, *, view: MapView = NORTH_ATLANTIC
) -> DataFrame:
    """Return the articles in a bounding box with their coordinates, category and popup details."""
    return maps.points_in_view(_read_articles(spark, data_dir), view).select(
        "article_id",
        "longitude",
        "latitude",
        "category",
        "title",
        "description",
        "source_url",
        "country_name",
        "publish_date",
    )


def map_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, centroid and top category per one-degree cell, for the zoomed-out map."""
    return maps.aggregate_grid_cells(_read_articles(spark, data_dir))


def map_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent high-volume grid cells into hotspots, which may cross country borders."""
    return maps.find_hotspots(_read_articles(spark, data_dir))


def latest_articles_per_place(
    spark: SparkSession, data_dir: str, *, k: int = 3
) -> DataFrame:
    """Return the latest ``k`` distinct articles per place, for the detail view."""
    return maps.latest_per_place(_read_articles(spark, data_dir), k)


def search_articles(
    spark: SparkSession,
    data_dir: str,
    *,
    words: Sequence[str] = ("election", "ceasefire", "flood"),
) -> DataFrame:
    """Return the articles whose title or description contains any of ``words``."""
    return search.search(_read_articles(spark, data_dir), words).select(
        "article_id",
        "title",
        "source_url",
        "publish_date",
        "country_code",
        "category",
        "n_matched",
    )


def search_facets(
    spark: SparkSession, data_dir: str, *, words: Sequence[str] = ("police", "court")
) -> DataFrame:
    """Count the articles containing all of ``words`` by country, category, publisher and day."""
    return search.facets(
        search.search(_read_articles(spark, data_dir), words, match_all=True)
    )


def top_title_terms(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent title terms per country, for a word cloud."""
    stop_words = Tables(spark, data_dir).stop_words()
    return search.top_title_terms(
        _read_articles(spark, data_dir, spread=True), stop_words, k
    )


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Estimate frequent term counts per category, to within 0.1% of its total term count."""
    stop_words = Tables(spark, data_dir).stop_words()
    return sketches.frequent_terms(
        _read_articles(spark, data_dir, spread=True), stop_words, min_share
    )


def approx_distinct_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct articles and hosts per country."""
    daily_sketches = sketches.daily_coverage_sketches(_read_articles(spark, data_dir))
    path = Workspace(spark, output_dir) / "summaries/coverage_sketches"
    stored_sketches = publish_rows(
        daily_sketches.sortWithinPartitions("publish_day"), path
    )
    return sketches.estimate_coverage(stored_sketches, first_day, last_day)


def discover_subtopics(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 6,
    num_buckets: int = themes.ThemeSearchConfig.num_buckets,
    tolerance: float = themes.ThemeSearchConfig.tolerance,
    max_passes: int = themes.ThemeSearchConfig.max_passes,
) -> DataFrame:
    """Cluster each category's articles into up to ``k`` themes to suggest new classes."""
    articles = _read_articles(spark, data_dir, True)
    stop_words = Tables(spark, data_dir).stop_words()
    config = themes.ThemeSearchConfig(num_buckets, tolerance, max_passes)
    return themes.discover_themes(articles, stop_words, k, config)


def _read_articles(
    spark: SparkSession,
    data_dir: str,
    spread: bool = False,
    days: tuple[date, date] | None = None,
) -> DataFrame:
    """Read articles. The inclusive ``days`` range is a pruning hint; other rows may be returned."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, data_dir)
    if not tables.has("indexed_articles") and workspace.articles.folder.exists():
        return workspace.articles.for_dashboards(days)
    return tables.read("indexed_articles", spread)
