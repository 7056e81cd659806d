"""Parse the feed's master list and last-update polls to find available and missing exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dateline.functions.stamps import BATCH_SECONDS, stamp_from_url, stamp_time, utc_day
from dateline.functions.text import split_at_white_space
from dateline.operators.archives import ABSENT, read_archive_blocks
from dateline.operators.timeline import (
    distinct_times,
    interval_from_previous_day,
    intervals_within_day,
)

EXPORT_URL_MARKER = "export"
"""URL substring that identifies the events file among the three files in a batch."""


def parse_manifest_exports(manifest: DataFrame) -> DataFrame:
    """Extract export URLs from the manifest's ``line`` column, keeping duplicates."""
    tokens = manifest.select(
        F.explode(split_at_white_space(F.col("line"))).alias("archive_url")
    )
    return _filter_export_urls(tokens)


def exports_in_period(manifest: DataFrame, period: str) -> DataFrame:
    """Return the distinct export URLs that contain ``period``, such as a year, month or day."""
    return (
        parse_manifest_exports(manifest)
        .filter(F.col("archive_url").contains(period))
        .distinct()
    )


def parse_announcements(polls: DataFrame) -> DataFrame:
    """Extract the third token of ``body`` as ``archive_url``, dropping polls without one."""
    announced_url = F.get(split_at_white_space(F.col("body")), 2)
    return (
        polls.withColumn("archive_url", announced_url)
        .drop("body")
        .dropna(subset="archive_url")
    )


def build_export_catalogue(manifest: DataFrame, period: str) -> DataFrame:
    """Return one row per export with its listing count, publish time and ``in_period`` flag."""
    url = F.col("archive_url")
    return (
        parse_manifest_exports(manifest)
        .groupBy("archive_url")
        .agg(F.count("*").alias("n_listed"))
        .withColumn("publish_date", stamp_from_url(url))
        .withColumn("publish_ts", stamp_time(F.col("publish_date")))
        .withColumn("in_period", url.contains(period))
    )


def get_latest_announcement(polls: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the latest poll announcing an export, flagging whether the manifest lists it."""
    newest_first = [F.desc("polled_at"), F.desc("poll_id")]
    latest = (
        _filter_export_urls(parse_announcements(polls)).orderBy(*newest_first).limit(1)
    )
    latest_url = latest.select("archive_url").scalar()
    listings = parse_manifest_exports(manifest).filter(
        F.col("archive_url") == latest_url
    )
    return latest.withColumn("listed", listings.agg(F.count("*")).scalar() > 0)


def find_batch_gaps(manifest: DataFrame) -> DataFrame:
    """Find consecutive manifest timestamps that are more than one batch interval apart."""
    batch_time = stamp_time(F.col("publish_date")).alias("time")
    exports = parse_manifest_exports(manifest).withColumn(
        "publish_date", stamp_from_url(F.col("archive_url"))
    )
    daily_times = (
        exports.select(batch_time)
        .dropna()
        .groupBy(utc_day(F.col("time")))
        .agg(distinct_times("time").alias("times"))
    )
    intervals = daily_times.select(
        F.explode(intervals_within_day(F.col("times"))).alias("step")
    ).union(daily_times.select(interval_from_previous_day(F.col("times"))))
    gap_seconds = F.unix_seconds("step.later") - F.unix_seconds("step.earlier")
    return intervals.filter(gap_seconds > BATCH_SECONDS).select(
        F.col("step.earlier").alias("last_before"),
        F.col("step.later").alias("first_after"),
        (F.ceil(gap_seconds / BATCH_SECONDS) - 1).alias("n_missing"),
    )


def reconcile(manifest: DataFrame, polls: DataFrame, archives: DataFrame) -> DataFrame:
    """Reconcile the manifest, polls and downloaded archives into one row per export URL.

    A union followed by an aggregation needs one shuffle, whereas outer joins would need three.
    """
    listed = parse_manifest_exports(manifest).withColumn("listed", F.lit(True))
    announced = _filter_export_urls(parse_announcements(polls)).select(
        "archive_url", F.lit(True).alias("announced")
    )
    archive_blocks = read_archive_blocks(archives).select(
        "archive_url", "status", F.array_size("lines").alias("n_lines")
    )
    return (
        listed.unionByName(announced, allowMissingColumns=True)
        .unionByName(archive_blocks, allowMissingColumns=True)
        .groupBy("archive_url")
        .agg(
            (F.count("listed") > 0).alias("listed"),
            (F.count("announced") > 0).alias("announced"),
            F.coalesce(F.max("status"), F.lit(ABSENT)).alias("status"),
            F.sum("n_lines").alias("n_lines"),
        )
    )


def _filter_export_urls(urls: DataFrame) -> DataFrame:
    return urls.filter(F.col("archive_url").contains(EXPORT_URL_MARKER))
