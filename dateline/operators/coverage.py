"""News coverage aggregations by country, topic and publisher.

Articles are always counted first, using map-side aggregation. Windows and rankings operate only on
the counts, so skew towards one country or publisher adds no cost.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dateline.functions.stamps import stamp_day_text, stamp_time
from dateline.operators.ranking import (
    count_articles,
    grand_total,
    most_frequent,
    top_overall,
    top_per_group,
)


def category_counts(articles: DataFrame) -> DataFrame:
    """Return each category's article count and share of the total."""
    counts = count_articles(articles, "category")
    return counts.withColumn("share", F.col("n_articles") / grand_total(counts))


def top_category_per_group(counts: DataFrame, *group_keys: str) -> DataFrame:
    """Reduce per-category counts to each group's top category, its count and the group total."""
    return counts.groupBy(*group_keys).agg(
        most_frequent("category").alias("category"),
        F.max("n_articles").alias("n_articles"),
        F.sum("n_articles").alias("total"),
    )


def top_category_per_country(articles: DataFrame) -> DataFrame:
    """Return each country's most frequent category."""
    counts = count_articles(articles, "country_code", "category")
    return top_category_per_group(counts, "country_code").withColumnRenamed(
        "total", "country_total"
    )


def top_countries(articles: DataFrame, category: str, k: int) -> DataFrame:
    """Return the top ``k`` countries by article count in ``category``."""
    counts = count_articles(
        articles.filter(F.col("category") == category), "country_code"
    )
    return top_overall(counts, [F.desc("n_articles"), "country_code"], k)


def country_category_shares(articles: DataFrame) -> DataFrame:
    """Return each category's per-country and worldwide share, and their ratio as ``lift``."""
    counts = count_articles(articles, "country_code", "category")
    country_total = F.sum("n_articles").over(Window.partitionBy("country_code"))
    category_total = F.sum("n_articles").over(Window.partitionBy("category"))
    return (
        counts.withColumn("share", F.col("n_articles") / country_total)
        .withColumn("world_share", category_total / grand_total(counts))
        .withColumn("lift", F.col("share") / F.col("world_share"))
    )


def top_hosts(articles: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` publishers by article count."""
    counts = count_articles(_filter_with_host(articles), "host")
    return top_overall(counts, [F.desc("n_articles"), "host"], k)


def top_hosts_per_country(articles: DataFrame, k: int) -> DataFrame:
    """Return each country's top ``k`` publishers and their share of its articles that have a host.

    Totals are joined after ranking, because computing them with a window would shuffle all of a
    country's publishers into one task.
    """
    counts = count_articles(_filter_with_host(articles), "country_code", "host")
    totals = counts.groupBy("country_code").agg(F.sum("n_articles").alias("total"))
    ranked_hosts = top_per_group(
        counts, ["country_code"], [F.desc("n_articles"), "host"], k
    )
    share = (F.col("n_articles") / F.col("total")).alias("share")
    return ranked_hosts.join(totals, "country_code").select(
        "country_code", "rank", "host", "n_articles", share
    )


def publisher_profiles(articles: DataFrame) -> DataFrame:
    """Return per-publisher counts, top category and country, and first and last valid timestamp."""
    articles_with_host = _filter_with_host(articles)
    publish_ts = stamp_time(F.col("publish_date"))
    activity = articles_with_host.groupBy("host").agg(
        F.count("*").alias("n_articles"),
        F.count_distinct("source_url").alias("n_urls"),
        F.min(publish_ts).alias("first_ts"),
        F.max(publish_ts).alias("last_ts"),
    )
    # Count by country and by category in one pass; each row populates one of the two count columns.
    grouping_sets = [["host", "country_code"], ["host", "category"]]
    is_country_row = F.grouping("category") == 1
    counts = articles_with_host.groupingSets(
        grouping_sets, "host", "country_code", "category"
    ).agg(
        F.when(is_country_row, F.count("*")).alias("in_country"),
        F.when(~is_country_row, F.count("*")).alias("in_category"),
    )
    coverage = counts.groupBy("host").agg(
        F.count("in_country").alias("n_countries"),
        most_frequent("category", "in_category").alias("top_category"),
        most_frequent("country_code", "in_country").alias("top_country"),
    )
    return activity.join(coverage, "host").select(
        "host",
        "n_articles",
        "n_urls",
        "n_countries",
        "top_category",
        "top_country",
        "first_ts",
        "last_ts",
    )


def coverage_totals(articles: DataFrame) -> DataFrame:
    """Count articles and distinct URLs, hosts and places, overall and by country, category and day.

    Distinct counts are exact. Each distinct value is shuffled once, with the set of facets it
    occurs in, and then counted once per facet. That set is no larger than the result.
    """
    day = F.coalesce(stamp_day_text(F.col("publish_date")), F.lit("invalid"))
    with_facets = articles.withColumns({"country": F.col("country_code"), "day": day})
    overall_facet = F.struct(
        F.lit("all").alias("facet"), F.lit("all").alias("facet_value")
    )
    facets = {
        name: F.struct(F.lit(name).alias("facet"), F.col(name).alias("facet_value"))
        for name in ("country", "category", "day")
    }
    article_counts = count_articles(with_facets, *facets)
    article_counts = article_counts.select(
        "n_articles", F.inline(F.array(overall_facet, *facets.values()))
    )

    metrics = {"n_urls": "source_url", "n_hosts": "host", "n_places": "country_name"}
    unpivoted = with_facets.select(
        *facets, F.posexplode(F.array(*metrics.values())).alias("kind", "value")
    )
    value_facets = F.concat(
        F.array(overall_facet), *map(F.collect_set, facets.values())
    ).alias("facets")
    distinct_values = (
        unpivoted.dropna(subset="value").groupBy("kind", "value").agg(value_facets)
    )

    distinct_counts = (
        F.count_if(F.col("kind") == idx).alias(name) for idx, name in enumerate(metrics)
    )
    return (
        article_counts.unionByName(
            distinct_values.select("kind", F.inline("facets")), allowMissingColumns=True
        )
        .groupBy("facet", "facet_value")
        .agg(F.sum("n_articles").alias("n_articles"), *distinct_counts)
    )


def summarize_purge(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return per-country removed and remaining counts, and the top category before and after."""
    columns = ["country_code", "category"]
    combined = before.select(*columns, F.lit(False).alias("left")).union(
        after.select(*columns, F.lit(True))
    )
    counts = combined.groupBy(*columns).agg(
        F.count_if(~F.col("left")).alias("n_before"),
        F.count_if("left").alias("n_after"),
    )
    return counts.groupBy("country_code").agg(
        F.sum(F.col("n_before") - F.col("n_after")).alias("n_removed"),
        F.sum("n_after").alias("n_left"),
        most_frequent("category", "n_before").alias("top_before"),
        most_frequent("category", "n_after").alias("top_after"),
    )


def _filter_with_host(articles: DataFrame) -> DataFrame:
    return articles.filter(F.col("host").isNotNull())
