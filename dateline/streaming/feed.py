"""Streaming feed ingestion: stage exports as they are announced or as their files land.

The staging reports track which batches are complete. The streams are therefore stateless, replayed
micro-batches are idempotent, and it does not matter which job processes a batch first.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dateline.functions.stamps import today
from dateline.jobs import ingest
from dateline.operators.feed import parse_announcements, exports_in_period
from dateline.sources.folders import Folder, version_name
from dateline.sources.staging import StagingFolder
from dateline.sources.versioned_table import MicroBatch
from dateline.sources.web import Web
from dateline.streaming.runner import POLL_INTERVAL, start_foreach_batch, stop_when_idle


def follow_polls(
    polls: DataFrame,
    web: Web,
    staging: StagingFolder,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Stage each archive announced in a stream of polls exactly once."""

    def stage_batch(urls: DataFrame, _: MicroBatch) -> None:
        ingest.stage_archives(urls.distinct(), web, staging, ingest.LIVE)

    return start_foreach_batch(
        parse_announcements(polls).select("archive_url"),
        stage_batch,
        checkpoint_dir,
        trigger_interval,
    )


def backfill_and_follow(
    manifest: DataFrame,
    polls: DataFrame,
    web: Web,
    staging: StagingFolder,
    checkpoint_dir: str,
    period: str | None = None,
    trigger_interval: str | None = None,
    archives_per_commit: int | None = None,
) -> StreamingQuery:
    """Backfill a period's missing batches (default: today), consuming polls during and afterwards.

    A poll returns only the latest export, so polling must not wait for the backfill. While it runs,
    the stream only queues announced exports, which are staged between backfill commits.
    """
    queue = _AnnouncementQueue(Folder(staging.spark, f"{checkpoint_dir}/announced"))
    urls = parse_announcements(polls).select("archive_url")
    enqueue_query = start_foreach_batch(
        urls, queue.note, checkpoint_dir, trigger_interval or POLL_INTERVAL
    )

    def stage_queued_archives() -> None:
        if (queued_urls := queue.take()) is not None:
            ingest.stage_archives(queued_urls, web, staging, ingest.LIVE)

    try:
        exports = exports_in_period(manifest, period or today())
        for _ in ingest.commit_archive_groups(
            exports, web, staging, ingest.BACKFILL, 1, archives_per_commit
        ):
            if not enqueue_query.isActive:
                break
            stage_queued_archives()
    finally:
        stop_when_idle(enqueue_query)
    stage_queued_archives()
    return follow_polls(polls, web, staging, checkpoint_dir, trigger_interval)


def follow_landed_files(
    lines: DataFrame,
    web: Web,
    staging: StagingFolder,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Stage the scraped articles of each landed file exactly once. Files must arrive complete."""

    def stage_batch(landed_lines: DataFrame, _: MicroBatch) -> None:
        ingest.stage_landed_files(landed_lines, web, staging)

    return start_foreach_batch(lines, stage_batch, checkpoint_dir, trigger_interval)


class _AnnouncementQueue:
    """A durable queue that passes announced URLs from the stream to the staging job."""

    def __init__(self, folder: Folder):
        self._folder, self._taken = folder, 0

    def note(self, urls: DataFrame, _: MicroBatch) -> None:
        with self._folder.publish() as draft:
            urls.distinct().write.parquet(draft.path)

    def take(self) -> DataFrame | None:
        """Return the distinct URLs queued since the last call, or None if no batch was queued."""
        versions = range(self._taken + 1, self._folder.latest_version() + 1)
        self._taken += len(versions)
        paths = [self._folder / version_name(version) for version in versions]
        return self._folder.spark.read.parquet(*paths).distinct() if paths else None
