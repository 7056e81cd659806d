"""Keyword search, facet counts and top title terms for stored articles."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dateline.functions.reuse import once
from dateline.functions.stamps import stamp_day_text
from dateline.functions.text import has_word, join_text, terms
from dateline.operators.ranking import count_articles, top_per_group


def search(
    articles: DataFrame, keywords: Iterable[str], match_all: bool = False
) -> DataFrame:
    """Return articles whose title or description match any or all keywords, with ``n_matched``.

    Matching is whole-word and case-insensitive, without stemming.
    """
    query_terms = sorted({word.lower() for word in keywords})
    matches = (has_word(F.col("searched"), word).cast("int") for word in query_terms)
    return (
        articles.withColumn(
            "searched", once(F.lower(join_text("title", "description")))
        )
        .withColumn("n_matched", sum(matches, F.lit(0)))
        .filter(F.col("n_matched") >= (len(query_terms) if match_all else 1))
        .drop("searched")
    )


def facets(articles: DataFrame) -> DataFrame:
    """Count articles for the country, category, host and day facets in a single pass."""
    day = stamp_day_text(F.col("publish_date")).alias("day")
    facet_values = articles.select(
        F.col("country_code").alias("country"), "category", "host", day
    )
    unpivoted = facet_values.unpivot(
        [], facet_values.columns, "facet", "facet_value"
    ).dropna()
    return count_articles(unpivoted, "facet", "facet_value")


def top_title_terms(
    articles: DataFrame, stop_words: Iterable[str], k: int
) -> DataFrame:
    """Return the top ``k`` title terms for each country by document frequency."""
    title_terms = F.explode(F.array_distinct(terms("title", stop_words))).alias("term")
    counts = count_articles(
        articles.select("country_code", title_terms), "country_code", "term"
    )
    top_terms = top_per_group(
        counts, ["country_code"], [F.desc("n_articles"), "term"], k
    )
    return top_terms.select("country_code", "rank", "term", "n_articles")
