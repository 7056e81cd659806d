"""Queries over staged lines and the messages produced from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dateline.functions.stamps import stamp_time
from dateline.operators import messages, sketches
from dateline.sources.folders import FILES_PER_TRIGGER
from dateline.sources.quarantine import quarantine_rows
from dateline.sources.tables import Tables
from dateline.sources.workspace import Workspace
from dateline.streaming import serving, summaries, unique
from dateline.streaming.runner import await_all_queries


def profile_staged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged file's row count and its value and blank counts per field."""
    return messages.profile_staged_files(
        Tables(spark, data_dir).read("staged_lines", spread=True)
    )


def forward_staged_files(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_trigger: int | None = FILES_PER_TRIGGER,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish each staged line as a JSON message and read the messages back from the topic."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    lines = tables.stream(
        "staged_lines", spread=True, files_per_trigger=files_per_trigger
    )
    await_all_queries(
        *serving.forward(
            lines, workspace.topic, workspace.checkpoint("serving/forwarder")
        )
    )
    return messages.parse(workspace.topic.read(spark)).select(
        F.col("msg_offset").alias("read_id"),
        F.col("_c0").alias("row_idx"),
        *messages.FIELDS[1:],
        F.col("payload").cast("string").alias("message"),
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's ten fields, dropping header, malformed and incomplete messages."""
    return messages.filter_accepted(
        Tables(spark, data_dir).read("article_messages", spread=True)
    )


def rejected_messages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine messages the scorer rejects, with their raw payloads, and return the reasons."""
    rejected_df = messages.filter_rejected(
        Tables(spark, data_dir).read("article_messages", spread=True)
    )
    quarantined_df = quarantine_rows(
        rejected_df, Workspace(spark, output_dir).quarantine("messages"), "messages"
    )
    return quarantined_df.select("msg_offset", "reason", "missing_fields")


def locate_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted message's location, host and batch timestamp, or null where invalid."""
    publish_ts = stamp_time(F.col("publish_date")).alias("publish_ts")
    enriched_df = messages.with_location_and_host(decode_messages(spark, data_dir))
    return enriched_df.select(
        "msg_offset", "source_url", "location", "host", publish_ts
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail latency from batch timestamp to message arrival."""
    return sketches.delay_quantiles(decode_messages(spark, data_dir))


def stream_unique_articles(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_trigger: int | None = FILES_PER_TRIGGER,
    output_dir: str | None = None,
) -> DataFrame:
    """Deduplicate articles in the message stream, regardless of how late duplicates arrive."""
    workspace = Workspace(spark, output_dir)
    table = unique.unique_articles_table(spark, workspace / "unique_articles")
    stream = _read_message_stream(spark, data_dir, files_per_trigger)
    await_all_queries(
        unique.start_deduplication_stream(stream, table, workspace.checkpoint("unique"))
    )
    return table.read().drop("publish_day")


def stream_hourly_country_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_trigger: int | None = FILES_PER_TRIGGER,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain message counts per country over a one-hour window that slides every 15 minutes."""
    summary = summaries.hourly_country_counts()
    workspace = Workspace(spark, output_dir)
    await_all_queries(
        summary.keep_current(
            _read_message_stream(spark, data_dir, files_per_trigger), workspace
        )
    )
    return summary.table(workspace).read().drop("window_day")


def stream_batch_delay(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_trigger: int | None = FILES_PER_TRIGGER,
    output_dir: str | None = None,
) -> DataFrame:
    """Monitor whether each batch reaches the message topic before the next one is due."""
    summary = summaries.batch_delays()
    workspace = Workspace(spark, output_dir)
    await_all_queries(
        summary.keep_current(
            _read_message_stream(spark, data_dir, files_per_trigger), workspace
        )
    )
    return summary.table(workspace).read().drop("publish_day")


def _read_message_stream(
    spark: SparkSession, data_dir: str, files_per_trigger: int | None
) -> DataFrame:
    tables = Tables(spark, data_dir)
    return tables.stream(
        "article_messages", spread=True, files_per_trigger=files_per_trigger
    )
