"""Coverage trends over time. Articles without a valid publish timestamp are excluded."""

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dateline.functions.stamps import as_utc, format_stamp
from dateline.operators.articles import with_valid_publish_time
from dateline.operators.coverage import top_category_per_group
from dateline.operators.joins import broadcast_if_small
from dateline.operators.ranking import count_articles
from dateline.operators.timeline import (
    distinct_times,
    interval_from_previous_day,
    intervals_within_day,
)
from dateline.runtime import materialize

_DAYS_PER_WEEK = 7


def articles_over_time(
    articles: DataFrame, start: datetime, end: datetime, bucket_size: timedelta
) -> DataFrame:
    """Count articles per time bucket in ``[start, end)``, including empty buckets."""
    origin = int(as_utc(start).timestamp())
    width = int(bucket_size.total_seconds())
    if width < 1:
        raise ValueError("A bucket must last at least one second.")
    # Compare timestamps as strings to enable Parquet predicate pushdown.
    publish_date = F.col("publish_date")
    in_range = with_valid_publish_time(
        articles.filter(
            (publish_date >= format_stamp(start)) & (publish_date < format_stamp(end))
        )
    )
    bucket_index = F.floor((F.unix_seconds("publish_ts") - origin) / width).alias(
        "number"
    )
    n_buckets = max(0, math.ceil((as_utc(end).timestamp() - origin) / width))
    empty_buckets = articles.sparkSession.range(n_buckets).withColumn(
        "n_articles", F.lit(0)
    )
    return (
        count_articles(in_range, bucket_index)
        .union(empty_buckets)
        .groupBy(
            F.timestamp_seconds(F.col("number") * width + origin).alias("bucket_start")
        )
        .agg(F.sum("n_articles").alias("n_articles"))
    )


def category_spikes(articles: DataFrame) -> DataFrame:
    """Compare daily article counts per country and category with the previous seven days' mean.

    Add-one smoothing on both values keeps the ratio finite after a week with no articles.
    """
    counts = count_articles(
        with_valid_publish_time(articles), "country_code", "category", "publish_day"
    )
    trailing_window = (
        Window.partitionBy("country_code", "category")
        .orderBy(F.unix_date("publish_day"))
        .rangeBetween(-_DAYS_PER_WEEK, -1)
    )
    n_week_before = F.coalesce(F.sum("n_articles").over(trailing_window), F.lit(0))
    ratio = (
        _DAYS_PER_WEEK
        * (F.col("n_articles") + 1)
        / (F.col("n_week_before") + _DAYS_PER_WEEK)
    )
    return counts.withColumn("n_week_before", n_week_before).withColumn(
        "spike_ratio", ratio
    )


def weekly_leading_category(articles: DataFrame) -> DataFrame:
    """Return each country's top category per week, compared with its previous non-empty week."""
    week_start = F.trunc("publish_day", "week").alias("week_start")
    counts = count_articles(
        with_valid_publish_time(articles), "country_code", week_start, "category"
    )
    previous = F.lag("category").over(
        Window.partitionBy("country_code").orderBy("week_start")
    )
    changed = F.coalesce(F.col("previous_category") != F.col("category"), F.lit(False))
    return (
        top_category_per_group(counts, "country_code", "week_start")
        .drop("total")
        .withColumn("previous_category", previous)
        .withColumn("changed", changed)
    )


def recurring_urls(articles: DataFrame) -> DataFrame:
    """Return counts, time span and longest gap for URLs with multiple publish timestamps.

    Most URLs occur once and are filtered out by a cheap pass over their hashes. The rest are
    pre-aggregated to one row per URL and day, which keeps groups small even for hot keys.
    """
    hashed = with_valid_publish_time(articles).withColumn(
        "url_hash", F.xxhash64("source_url")
    )
    is_recurring = (F.min("publish_ts") < F.max("publish_ts")).alias("returns")
    candidates = materialize(
        hashed.groupBy("url_hash").agg(is_recurring).filter("returns").drop("returns")
    )
    daily_stats = (
        hashed.join(broadcast_if_small(candidates), "url_hash", "left_semi")
        .groupBy("source_url", "publish_day")
        .agg(
            F.count("*").alias("n_rows"),
            distinct_times("publish_ts").alias("times"),
            F.collect_set("country_code").alias("countries"),
            F.collect_set("category").alias("categories"),
        )
    )
    times = F.col("times")
    intervals = F.array_append(
        intervals_within_day(times), interval_from_previous_day(times, ["source_url"])
    )
    gap_seconds = F.transform(
        intervals,
        lambda interval: F.unix_seconds(interval["later"])
        - F.unix_seconds(interval["earlier"]),
    )
    return (
        daily_stats.withColumn("longest_gap", F.array_max(gap_seconds))
        .groupBy("source_url")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(F.size(times)).alias("n_batches"),
            F.min(F.element_at(times, 1)).alias("first_ts"),
            F.max(F.element_at(times, -1)).alias("last_ts"),
            F.max("longest_gap").alias("longest_gap_seconds"),
            _size_of_union("countries").alias("n_countries"),
            _size_of_union("categories").alias("n_categories"),
        )
        .filter(F.col("n_batches") > 1)
    )


def _size_of_union(array_col: str) -> Column:
    return F.size(F.array_distinct(F.flatten(F.collect_list(array_col)))).cast("long")
