"""Approximate aggregations using sketches whose size does not grow with the input row count."""

import math
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dateline.functions.text import terms
from dateline.operators.articles import with_valid_publish_time, with_text

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
_HLL_LOG_REGISTERS = 14

# A frequent-items sketch tracking 5,000 terms has a count error below 0.05% of all occurrences.
_TRACKED_TERMS = 5_000
_TERM_COUNT_ERROR = 0.0005
_SKETCHES_PER_MERGE = 1_000

# The relative rank error of a quantile is at most 1 / 2,000.
_QUANTILE_ACCURACY = 2_000
_DELAY_PERCENTILES = (50, 90, 99)


def daily_coverage_sketches(articles: DataFrame) -> DataFrame:
    """Compute article counts and HyperLogLog sketches of URLs and hosts per day and country."""

    def build_hll_sketch(col_name: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        hashed = F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name))
        return F.hll_sketch_agg(hashed, _HLL_LOG_REGISTERS)

    return (
        with_valid_publish_time(articles)
        .groupBy("publish_day", "country_code")
        .agg(
            F.count("*").alias("n_articles"),
            build_hll_sketch("source_url").alias("urls"),
            build_hll_sketch("host").alias("hosts"),
        )
    )


def estimate_coverage(
    sketches: DataFrame, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Merge daily sketches to estimate distinct URLs and hosts per country. Dates are inclusive."""
    if first_day:
        sketches = sketches.filter(F.col("publish_day") >= first_day)
    if last_day:
        sketches = sketches.filter(F.col("publish_day") <= last_day)
    return sketches.groupBy("country_code").agg(
        F.sum("n_articles").alias("n_articles"),
        F.hll_sketch_estimate(F.hll_union_agg("urls")).alias("approx_urls"),
        F.hll_sketch_estimate(F.hll_union_agg("hosts")).alias("approx_hosts"),
    )


def frequent_terms(
    articles: DataFrame, stop_words: Iterable[str], min_share: float
) -> DataFrame:
    """Return all terms that make up at least ``min_share`` of their category's term occurrences.

    Terms less than 0.1 percentage points below ``min_share`` may also be included.

    Each task shuffles one sketch per category instead of its whole vocabulary. Sketches are merged
    in two stages so that no single task has to read a sketch from every partition.
    """
    threshold = min_share - _TERM_COUNT_ERROR
    if threshold < _TERM_COUNT_ERROR:
        raise ValueError(f"min_share must be at least {2 * _TERM_COUNT_ERROR}.")
    max_frequent_terms = math.ceil(1 / threshold)

    occurrences = with_text(articles).select(
        "category",
        F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE).alias("merge_group"),
        F.explode(terms("text", stop_words)).alias("term"),
    )
    partial_sketches = occurrences.groupBy("category", "merge_group").agg(
        F.expr(f"approx_top_k_accumulate(term, {_TRACKED_TERMS})").alias("sketch"),
        F.count("*").alias("n_terms"),
    )
    merged_sketches = partial_sketches.groupBy("category").agg(
        F.expr(f"approx_top_k_combine(sketch, {_TRACKED_TERMS})").alias("sketch"),
        F.sum("n_terms").alias("total_terms"),
    )
    estimates = F.expr(f"approx_top_k_estimate(sketch, {max_frequent_terms})")
    return merged_sketches.select(
        "category", F.inline(estimates).alias("term", "approx_uses"), "total_terms"
    ).filter(F.col("approx_uses") >= threshold * F.col("total_terms"))


def delay_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate daily quantiles of the delay from batch time to ``sent_at``, in whole seconds."""
    probabilities = [percentile / 100 for percentile in _DELAY_PERCENTILES]
    delay = F.unix_seconds("sent_at") - F.unix_seconds("publish_ts")
    daily_stats = (
        with_valid_publish_time(messages)
        .withColumn("delay", delay)
        .groupBy("publish_day")
        .agg(
            F.count("*").alias("n_messages"),
            F.percentile_approx("delay", probabilities, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
            F.max("delay").alias("max_seconds"),
        )
    )
    quantile_cols = (
        F.get("quantiles", index).alias(f"p{percentile}_seconds")
        for index, percentile in enumerate(_DELAY_PERCENTILES)
    )
    return daily_stats.select(
        "publish_day", "n_messages", *quantile_cols, "max_seconds"
    )
