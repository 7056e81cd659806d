"""The typed table of classified articles that backs the dashboards."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dateline.functions.stamps import stamp_day, stamp_time
from dateline.operators.articles import ARTICLE_COLUMNS, ARTICLE_KEY
from dateline.operators.ranking import last_per_key
from dateline.sources.versioned_table import VersionedTable

_SCHEMA = (
    "title string, description string, publish_date string, category string, source_url string, "
    "country_name string, country_code string, location array<double>, host string, "
    "article_id bigint, msg_offset bigint, archive_url string, old_category string, "
    "publish_ts timestamp, publish_day date"
)

# Provenance columns. Each job populates those it has values for and leaves the rest null.
_ORIGIN_COLUMNS = ("article_id", "msg_offset", "archive_url", "old_category")

# Higher message offsets take precedence, and any message supersedes a batch-loaded row.
_RECENCY_COLUMNS = ("msg_offset", "article_id")


def as_table_rows(articles_df: DataFrame) -> DataFrame:
    """Add ``publish_ts``, ``publish_day`` and nulls for any missing provenance columns."""
    raw_ts = F.col("publish_date")
    null_cols = {
        name: F.lit(None) for name in _ORIGIN_COLUMNS if name not in articles_df.columns
    }
    return articles_df.withColumns(
        {
            **null_cols,
            "publish_ts": stamp_time(raw_ts),
            "publish_day": stamp_day(raw_ts),
        }
    )


class ArticleTable(VersionedTable):
    """Articles partitioned by ``publish_day``, which is null for invalid timestamps."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _SCHEMA, day_column="publish_day")

    def for_dashboards(self, date_range: tuple[date, date] | None = None) -> DataFrame:
        """Read articles with the ``indexed_articles`` schema, filling missing IDs with a hash.

        If an inclusive ``date_range`` is given, files for other dates are pruned.
        """
        hashed_id = F.xxhash64(*ARTICLE_KEY, "msg_offset", "archive_url")
        article_id = F.coalesce("article_id", hashed_id).alias("article_id")
        df = self.read().filter(
            F.col("publish_day").between(*date_range) if date_range else F.lit(True)
        )
        return df.select(article_id, *ARTICLE_COLUMNS)

    def merge(self, articles_df: DataFrame) -> None:
        """Upsert articles, keeping the latest row per key regardless of arrival order.

        An article that is updated by a message keeps its ``article_id``.
        """
        order_cols = [name for name in _RECENCY_COLUMNS if name in articles_df.columns]
        latest_df = as_table_rows(last_per_key(articles_df, ARTICLE_KEY, order_cols))
        self.upsert(latest_df, ARTICLE_KEY, choose=_filter_newer_than_stored)


def _filter_newer_than_stored(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    recency = F.struct(
        *(F.col(name).cast("long").alias(name) for name in _RECENCY_COLUMNS)
    )
    stored_recency_df = stored.groupBy(*ARTICLE_KEY).agg(F.max(recency).alias("rival"))
    candidates_df = incoming.join(
        stored_recency_df, list(ARTICLE_KEY), "left"
    ).withColumn("article_id", F.coalesce("article_id", "rival.article_id"))
    return candidates_df.filter(
        F.col("rival").isNull() | (recency > F.col("rival"))
    ).drop("rival")
