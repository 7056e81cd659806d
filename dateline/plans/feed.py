"""Queries over the feed manifest, feed polls and downloaded archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dateline.operators import archives, feed
from dateline.sources.folders import publish_rows
from dateline.sources.quarantine import quarantine_rows
from dateline.sources.tables import Tables
from dateline.sources.workspace import Workspace


def list_exports(
    spark: SparkSession, data_dir: str, *, period: str = "2023"
) -> DataFrame:
    """List the manifest's exports with their batch timestamp and flag those in ``period``."""
    return feed.build_export_catalogue(
        Tables(spark, data_dir).read("feed_manifest"), period
    )


def latest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently announced export and whether it is in the manifest yet."""
    tables = Tables(spark, data_dir)
    return feed.get_latest_announcement(
        tables.read("feed_polls"), tables.read("feed_manifest")
    )


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the manifest's sequence of 15-minute batches."""
    return feed.find_batch_gaps(Tables(spark, data_dir).read("feed_manifest"))


def reconcile_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify exports that live ingestion missed or that need to be downloaded again."""
    tables = Tables(spark, data_dir)
    return feed.reconcile(
        tables.read("feed_manifest"),
        tables.read("feed_polls"),
        tables.read("export_archives", spread=True),
    )


def unpack_archives(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Extract numbered lines from the downloaded exports and quarantine unreadable archives."""
    workspace = Workspace(spark, output_dir)
    blocks = archives.read_balanced_blocks(
        Tables(spark, data_dir).read("export_archives", spread=True)
    )
    stored_blocks = publish_rows(blocks, workspace / "unpacked")
    unreadable_df = archives.explode_lines(
        stored_blocks.filter(F.col("status") != archives.OK)
    )
    quarantine = workspace.quarantine("archives")
    quarantine_rows(
        archives.archive_statuses(unreadable_df), quarantine, "unreadable archives"
    )
    return archives.numbered_lines(archives.explode_lines(stored_blocks))
