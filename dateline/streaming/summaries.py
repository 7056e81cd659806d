"""Summary tables that are updated incrementally as articles and messages arrive.

Rows can arrive arbitrarily late, so no watermark could close a window and a streaming aggregation's
state would grow without bound. Instead, each micro-batch is aggregated separately and merged into
the affected day partitions. The table is the only state, and it records the last committed
micro-batch, so a restart does not double-count rows.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dateline.functions.stamps import BATCH_SECONDS, utc_day
from dateline.models.scoring import Classifier
from dateline.operators import messages
from dateline.operators.articles import with_valid_publish_time
from dateline.operators.ranking import count_articles, most_frequent
from dateline.sources.versioned_table import MicroBatch, VersionedTable
from dateline.sources.workspace import Workspace
from dateline.streaming.runner import start_foreach_batch


@dataclass(frozen=True)
class Summary:
    """An incremental aggregation: ``summarise`` aggregates new rows, ``combine`` merges by key."""

    name: str
    schema: str
    day_column: str | None
    summarise: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]

    def table(self, workspace: Workspace) -> VersionedTable:
        """Return the table that stores this summary in the workspace."""
        path = workspace / f"summaries/{self.name}"
        return VersionedTable(workspace.spark, path, self.schema, self.day_column)

    def keep_current(
        self, stream_df: DataFrame, workspace: Workspace, every: str | None = None
    ) -> StreamingQuery:
        """Start a query that aggregates each input row into the summary table exactly once."""
        table = self.table(workspace)

        def accumulate_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
            table.accumulate(self.summarise(batch_df), self.combine, batch)

        return start_foreach_batch(
            stream_df, accumulate_batch, workspace.checkpoint(self.name), every
        )


def daily_counts() -> Summary:
    """Summarise articles: the count and latest timestamp per day, country and category."""

    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy("publish_day", "country_code", "category").agg(
            F.sum("n_articles").alias("n_articles"), F.max("last_ts").alias("last_ts")
        )

    def summarise(articles: DataFrame) -> DataFrame:
        row_metrics = {"n_articles": F.lit(1), "last_ts": F.col("publish_ts")}
        return combine(with_valid_publish_time(articles).withColumns(row_metrics))

    schema = (
        "publish_day date, country_code string, category string, n_articles bigint, "
        "last_ts timestamp"
    )
    return Summary("daily_counts", schema, "publish_day", summarise, combine)


def hourly_country_counts() -> Summary:
    """Summarise messages: counts per country in one-hour windows sliding by the batch interval."""

    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy(
            "window_day", "window_start", "window_end", "country_code"
        ).agg(F.sum("n_articles").alias("n_articles"))

    def summarise(raw_messages: DataFrame) -> DataFrame:
        window = F.window("publish_ts", "1 hour", f"{BATCH_SECONDS} seconds")
        windowed_df = with_valid_publish_time(
            messages.filter_accepted(raw_messages)
        ).select(window, "country_code")
        summary_columns = {
            "window_day": utc_day(F.col("window.start")),
            "window_start": F.col("window.start"),
            "window_end": F.col("window.end"),
            "n_articles": F.lit(1),
        }
        return combine(windowed_df.withColumns(summary_columns))

    schema = (
        "window_start timestamp, window_end timestamp, country_code string, n_articles bigint, "
        "window_day date"
    )
    return Summary("hourly_country_counts", schema, "window_day", summarise, combine)


def batch_delays() -> Summary:
    """Summarise messages: send times per batch, and the count sent after the next batch was due."""

    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy("publish_day", "publish_ts").agg(
            F.sum("n_messages").alias("n_messages"),
            F.min("first_sent").alias("first_sent"),
            F.max("last_sent").alias("last_sent"),
            F.sum("n_overdue").alias("n_overdue"),
        )

    def summarise(raw_messages: DataFrame) -> DataFrame:
        next_batch_ts = F.timestamp_seconds(
            F.unix_seconds("publish_ts") + BATCH_SECONDS
        )
        row_metrics = {
            "n_messages": F.lit(1),
            "first_sent": F.col("sent_at"),
            "last_sent": F.col("sent_at"),
            "n_overdue": (F.col("sent_at") > next_batch_ts).cast("long"),
        }
        return combine(
            with_valid_publish_time(messages.filter_accepted(raw_messages)).withColumns(
                row_metrics
            )
        )

    schema = (
        "publish_ts timestamp, n_messages bigint, first_sent timestamp, last_sent timestamp, "
        "n_overdue bigint, publish_day date"
    )
    return Summary("batch_delays", schema, "publish_day", summarise, combine)


def country_leaders(classifier: Classifier) -> Summary:
    """Summarise messages: each country's top category, with all category counts for re-ranking."""

    def get_top_categories(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("country_code").agg(
            most_frequent("category").alias("category"),
            F.max("n_articles").alias("n_articles"),
            F.sum("n_articles").alias("country_total"),
            F.map_from_entries(
                F.collect_list(F.struct("category", "n_articles"))
            ).alias("counts"),
        )

    def combine(df: DataFrame) -> DataFrame:
        counts_df = df.select(
            "country_code", F.explode("counts").alias("category", "n")
        )
        by_category = counts_df.groupBy("country_code", "category")
        return get_top_categories(by_category.agg(F.sum("n").alias("n_articles")))

    def summarise(raw_messages: DataFrame) -> DataFrame:
        classified_df = classifier.classify(messages.filter_accepted(raw_messages))
        return get_top_categories(
            count_articles(classified_df, "country_code", "category")
        )

    schema = (
        "country_code string, category string, n_articles bigint, country_total bigint, "
        "counts map<string, bigint>"
    )
    return Summary("country_leaders", schema, None, summarise, combine)
