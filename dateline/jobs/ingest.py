"""Ingestion job: clean exported events, scrape their pages and stage them in batches."""

import hashlib
import logging
import math
from collections.abc import Callable, Collection, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dateline.functions.stamps import today
from dateline.operators import archives, events, feed, pages
from dateline.operators.joins import broadcast_if_small
from dateline.runtime import cached
from dateline.sources.folders import Folder, publish_rows, version_name
from dateline.sources.staging import (
    ALREADY_STAGED,
    STAGED,
    StagingFolder,
    batch_day,
    count_batches_by_day,
)
from dateline.sources.web import Web

log = logging.getLogger(__name__)

# Batch origins, as recorded in the staging reports.
BACKFILL = "backfill"
LIVE = "live"
LANDING = "landing"

ARCHIVES_PER_COMMIT = 960
"""Ten days of the feed. Bounds both the data cached at a time and the work lost in a crash."""


def backfill(
    manifest: DataFrame,
    web: Web,
    staging: StagingFolder,
    period: str | None = None,
    archives_per_commit: int | None = None,
    after_commit: Callable[[int], object] = lambda version: None,
) -> None:
    """Stage the manifest's exports whose URL contains ``period`` (default: today's ``yyyyMMdd``).

    A rerun overwrites only that period's batches. If the period's previous run did not finish, it
    resumes from its last commit instead. ``after_commit`` is called at least once for each version
    of the run: committed versions are replayed after a crash in case it missed them.
    """
    period = period or today()
    run = _BackfillRun(staging, period)
    for version in range(run.first_version, staging.next_version()):
        after_commit(version)
    urls = feed.exports_in_period(manifest, period)
    for version in commit_archive_groups(
        urls, web, staging, BACKFILL, run.first_version, archives_per_commit
    ):
        after_commit(version)
    run.finish()


def stage_archives(
    urls: DataFrame, web: Web, staging: StagingFolder, origin: str
) -> list[int]:
    """Stage any archives that are not yet staged and return the committed versions."""
    return list(commit_archive_groups(urls, web, staging, origin))


def commit_archive_groups(
    urls: DataFrame,
    web: Web,
    staging: StagingFolder,
    origin: str,
    min_version: int = 1,
    archives_per_commit: int | None = None,
) -> Iterator[int]:
    """Stage one batch per distinct ``archive_url``, commit in groups and yield each new version.

    Batches staged in ``min_version`` or later are skipped. Failed scrapes are kept with
    placeholders. A missing or unreadable archive is only reported, and is retried the next time it
    is requested. A group interrupted by a crash is staged from its previously stored responses.

    If ``archives_per_commit`` is not set, the group size is ``ARCHIVES_PER_COMMIT``, increased as
    needed to stay within ``web.max_steps``.
    """
    with cached(urls.select(F.col("archive_url").alias("batch_id"))) as batches:
        for group, days in _group_batches_by_day(
            batches, archives_per_commit, web.max_steps
        ):
            version = staging.next_version()
            web = web.for_step(staging.report_path(version))
            with cached(
                _get_pending_requests(group, days, staging, origin, min_version)
            ) as requests:
                if requests.isEmpty():
                    continue
                unstaged_urls = requests.filter("NOT is_staged").selectExpr(
                    "batch_id AS archive_url"
                )
                with cached(
                    events.parse_lines(archives.unpack(web.archives(unstaged_urls)))
                ) as parsed:
                    statuses = _build_archive_report(requests, parsed, origin)
                    articles = _scrape_events(
                        parsed.withColumnRenamed("archive_url", "batch_id"), web
                    )
                    report = staging.publish(articles, statuses, days, version)
            _log_report(report, staging.report_path(version))
            yield version


def stage_landed_files(lines: DataFrame, web: Web, staging: StagingFolder) -> None:
    """Stage the successfully scraped events of each ``file_name`` that is not staged yet.

    A file with a non-null value in the optional ``problem`` column is reported as unreadable.
    """
    version = staging.next_version()
    web = web.for_step(staging.report_path(version))
    problem = (
        F.max("problem") if "problem" in lines.columns else F.lit(None).cast("string")
    )
    with cached(
        events.parse_lines(lines).withColumnRenamed("file_name", "batch_id")
    ) as parsed:
        files = parsed.groupBy("batch_id", "publish_date").agg(problem.alias("problem"))
        days = count_batches_by_day(files)
        with cached(_get_pending_requests(files, days, staging, LANDING)) as requests:
            if requests.isEmpty():
                return
            status = F.when(F.col("problem").isNull(), STAGED).otherwise(
                archives.UNREADABLE
            )
            statuses = requests.withColumns(
                {"origin": F.lit(LANDING), "status": status}
            )
            new_files = broadcast_if_small(requests.select("batch_id"))
            enriched = _scrape_events(
                parsed.join(new_files, "batch_id", "left_semi"), web
            )
            report = staging.publish(
                pages.filter_scraped(enriched), statuses, days, version
            )
    _log_report(report, staging.report_path(version))


def store_pages(cleaned_events: DataFrame, web: Web, path: str) -> DataFrame:
    """Fetch each event page once, write the responses to ``path`` and return the stored rows."""
    with cached(cleaned_events.select("source_url").distinct()) as urls:
        return publish_rows(pages.get_latest_responses(urls, web.fetches(urls)), path)


class _BackfillRun:
    """Records a backfill's first version and its completion in a journal in the staging folder."""

    def __init__(self, staging: StagingFolder, period: str):
        period_hash = hashlib.sha256(period.encode()).hexdigest()[:16]
        self._journal = Folder(
            staging.spark, staging.folder / f"_backfills/{period_hash}"
        )
        journal_version = self._journal.latest_version()
        last_state = (
            self._journal.read_json(f"{version_name(journal_version)}/run.json")
            if journal_version
            else {}
        )
        self.first_version = last_state.get("open_since") or staging.next_version()
        self._note({"period": period, "open_since": self.first_version})

    def finish(self) -> None:
        self._note({"open_since": None})

    def _note(self, state: dict) -> None:
        with self._journal.publish() as draft:
            draft.write_json("run.json", state)


def _group_batches_by_day(
    batches: DataFrame, group_size: int | None, max_groups: int | None
) -> Iterator[tuple[DataFrame, list[str]]]:
    """Group whole days, oldest first, with up to ``group_size`` batches unless one day has more."""
    daily_counts = count_batches_by_day(batches)
    if group_size is None:
        group_size = _min_group_size(daily_counts.values(), max_groups)
    day_groups, current_size = [], group_size
    for day, n_batches in sorted(daily_counts.items()):
        if current_size + n_batches > group_size:
            day_groups.append([])
            current_size = 0
        day_groups[-1].append(day)
        current_size += n_batches
    for days in day_groups:
        yield batches.filter(batch_day().between(days[0], days[-1])), days


def _min_group_size(daily_counts: Collection[int], max_groups: int | None) -> int:
    """Return a group size of at least ``ARCHIVES_PER_COMMIT`` that stays within ``max_groups``.

    Days are never split, so a group may be underfilled by up to one day's batch count minus one.
    """
    if max_groups is None or not daily_counts:
        return ARCHIVES_PER_COMMIT
    return max(
        ARCHIVES_PER_COMMIT,
        math.ceil(sum(daily_counts) / max_groups) + max(daily_counts) - 1,
    )


def _get_pending_requests(
    batches: DataFrame,
    days: Collection[str],
    staging: StagingFolder,
    origin: str,
    min_version: int = 1,
) -> DataFrame:
    """Return the batches pending for ``origin``, flagging those staged by another origin."""
    reports = staging.reports(staging.versions_on(days, min_version))
    completed = reports.filter(F.col("status").isin(STAGED, ALREADY_STAGED))
    by_batch = completed.groupBy("batch_id").agg(
        F.bool_or(F.col("origin") == origin).alias("own")
    )
    return (
        batches.join(by_batch, "batch_id", "left")
        .filter(~F.col("own").eqNullSafe(True))
        .withColumn("is_staged", F.col("own").isNotNull())
    )


def _build_archive_report(
    requests: DataFrame, unpacked: DataFrame, origin: str
) -> DataFrame:
    archive_statuses = archives.archive_statuses(unpacked).withColumnRenamed(
        "archive_url", "batch_id"
    )
    status = (
        F.when(F.col("is_staged"), ALREADY_STAGED)
        .when(F.col("status") == archives.OK, STAGED)
        .otherwise(F.coalesce("status", F.lit(archives.ABSENT)))
    )
    report = requests.join(archive_statuses, "batch_id", "left")
    return report.withColumns({"status": status, "origin": F.lit(origin)})


def _scrape_events(parsed: DataFrame, web: Web) -> DataFrame:
    """Clean each batch's events and enrich them with the scraped page text."""
    projected = parsed.select(
        "batch_id", "row_idx", "publish_date", *events.EVENT_FIELD_POSITIONS
    )
    texts = web.page_texts(events.usable(projected).select("source_url"))
    return pages.enrich(events.clean(projected, batch="batch_id"), texts)


def _log_report(report: DataFrame, path: str) -> None:
    if log.isEnabledFor(logging.INFO):
        for batch in report.toLocalIterator():
            log.info("Batch report: %s", batch.asDict())
    totals = report.groupBy("status").agg(F.count("*"), F.sum("n_rows"))
    for status, n_batches, n_rows in totals.collect():
        level = logging.INFO if status in (STAGED, ALREADY_STAGED) else logging.WARNING
        log.log(
            level, "%d batches %s, %d rows; see %s", n_batches, status, n_rows, path
        )
