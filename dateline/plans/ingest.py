"""Queries that stage batches. Each reads its result back from the staging directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dateline.jobs import end_to_end, ingest
from dateline.plans.inputs import build_text_features, load_training_set
from dateline.sources.folders import FILES_PER_TRIGGER
from dateline.sources.tables import Tables
from dateline.sources.web import RecordedWeb
from dateline.sources.workspace import Workspace
from dateline.streaming import feed
from dateline.streaming.runner import await_all_queries

ALL_HISTORY = "20"
"""Period filter that matches every timestamp in this century."""


def backfill_history(
    spark: SparkSession,
    data_dir: str,
    *,
    period: str = ALL_HISTORY,
    archives_per_commit: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill a period from the manifest: unpack archives, clean, scrape and stage the results."""
    tables = Tables(spark, data_dir)
    staging = Workspace(spark, output_dir).staging
    manifest = tables.read("feed_manifest")
    web = RecordedWeb(tables)
    ingest.backfill(manifest, web, staging, period, archives_per_commit)
    return staging.articles().withColumnRenamed("batch_id", "archive_url")


def follow_live_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_trigger: int | None = FILES_PER_TRIGGER,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage each export announced in the poll stream exactly once."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    polls = tables.stream("feed_polls", files_per_trigger=files_per_trigger)
    await_all_queries(
        feed.follow_polls(
            polls, RecordedWeb(tables), workspace.staging, workspace.checkpoint("polls")
        )
    )
    return workspace.staging.articles().withColumnRenamed("batch_id", "archive_url")


def backfill_and_follow(
    spark: SparkSession,
    data_dir: str,
    *,
    period: str = "2023",
    archives_per_commit: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage a backfill and the live feed in one directory and summarize each non-empty batch."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    manifest = tables.read("feed_manifest")
    polls = tables.stream("feed_polls")
    ingest_args = (
        manifest,
        polls,
        RecordedWeb(tables),
        workspace.staging,
        workspace.checkpoint("polls"),
    )
    await_all_queries(
        feed.backfill_and_follow(
            *ingest_args, period, archives_per_commit=archives_per_commit
        )
    )
    return (
        workspace.staging.batches()
        .filter(F.col("n_rows") > 0)
        .select(
            F.col("batch_id").alias("archive_url"),
            "publish_date",
            F.array_contains("origins", ingest.BACKFILL).alias("in_backfill"),
            F.array_contains("origins", ingest.LIVE).alias("in_live"),
            "n_rows",
            "n_scraped",
        )
    )


def stream_new_batches(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stage each landed file's successfully scraped articles once, even if it arrives late."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    # A landed file must arrive in one micro-batch; a per-trigger Parquet file limit could split it.
    lines = tables.stream("export_lines", spread=True, files_per_trigger=None)
    web = RecordedWeb(tables)
    await_all_queries(
        feed.follow_landed_files(
            lines, web, workspace.staging, workspace.checkpoint("landing")
        )
    )
    staged_df = workspace.staging.articles().withColumnRenamed("batch_id", "file_name")
    leading_cols = ["file_name", "row_idx", "publish_date"]
    return staged_df.select(
        *leading_cols, *(name for name in staged_df.columns if name not in leading_cols)
    )


def feed_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    period: str = ALL_HISTORY,
    archives_per_commit: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full pipeline on the raw feed and corpora and return each country's top category."""
    tables = Tables(spark, data_dir)
    return end_to_end.run_end_to_end(
        tables.read("feed_manifest"),
        RecordedWeb(tables),
        Workspace(spark, output_dir),
        period,
        load_training_set(tables),
        build_text_features(tables),
        archives_per_commit,
    )
