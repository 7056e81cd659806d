"""Streaming deduplication of articles, which the forwarder may deliver more than once.

A duplicate can arrive arbitrarily late, so ``dropDuplicates`` would need unbounded state. Because
an article's key includes its day, a lookup in that day partition of the output is enough.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dateline.functions.stamps import stamp_day
from dateline.operators import messages
from dateline.operators.articles import ARTICLE_KEY
from dateline.operators.ranking import first_per_key
from dateline.runtime import cached
from dateline.sources.versioned_table import MicroBatch, VersionedTable
from dateline.streaming.runner import start_foreach_batch

_SCHEMA = (
    "publish_date string, source_url string, msg_offset bigint, country_code string, "
    "title string, description string, text string, publish_day date"
)


def unique_articles_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the output table for ``start_deduplication_stream``."""
    return VersionedTable(spark, path, _SCHEMA, day_column="publish_day")


def start_deduplication_stream(
    raw_messages: DataFrame,
    table: VersionedTable,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that appends only the first accepted message for each article."""

    def append_new_articles(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(
            first_per_key(batch_df, ARTICLE_KEY, ["msg_offset"])
        ) as deduplicated_df:
            table.append(table.missing(deduplicated_df, ARTICLE_KEY), batch)

    publish_day = stamp_day(F.col("publish_date"))
    articles = messages.filter_accepted(raw_messages).withColumn(
        "publish_day", publish_day
    )
    return start_foreach_batch(
        articles.select(*table.schema.names), append_new_articles, checkpoint_dir, every
    )
