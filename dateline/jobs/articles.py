"""Batch jobs that populate and maintain the article table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dateline.functions.text import is_blank
from dateline.models.scoring import Classifier
from dateline.operators import messages
from dateline.operators.articles import (
    ARTICLE_KEY,
    is_failed_scrape,
    rejection_reason,
    with_text,
)
from dateline.operators.joins import anti_join_history
from dateline.operators.ranking import first_per_key
from dateline.runtime import cached, materialize
from dateline.sources.article_table import ArticleTable, as_table_rows
from dateline.sources.quarantine import quarantine_rows


def load(articles: DataFrame, table: ArticleTable, quarantine_dir: str) -> None:
    """Merge the valid row with the highest ``article_id`` per article; quarantine invalid rows."""
    table.create()
    validated_df = articles.withColumn("reason", rejection_reason())
    quarantine_rows(
        validated_df.filter(F.col("reason").isNotNull()),
        quarantine_dir,
        "invalid articles",
    )
    table.merge(validated_df.filter(F.col("reason").isNull()).drop("reason"))


def index_staged(
    staged_df: DataFrame, classifier: Classifier, table: ArticleTable
) -> None:
    """Classify and upsert the staged rows that have a title and a description.

    Existing rows with the same key are replaced, so reruns are idempotent.
    """
    table.create()
    scraped_df = staged_df.filter(
        ~is_blank(F.col("title")) & ~is_blank(F.col("description"))
    )
    classified_df = classifier.classify(
        scraped_df.withColumnRenamed("batch_id", "archive_url")
    )
    table.upsert(
        as_table_rows(messages.with_location_and_host(classified_df)), ARTICLE_KEY
    )


def classify_new_articles(
    raw_messages: DataFrame,
    model_dir: str,
    table: ArticleTable,
    history: DataFrame | None = None,
) -> DataFrame:
    """Classify and insert the first message for each new article, and return the inserted rows.

    An article is new if it is in neither the table nor the optional external ``history``.
    """
    classifier = Classifier.load(table.spark, model_dir)
    table.create()
    deduplicated_df = first_per_key(
        messages.filter_accepted(raw_messages), ARTICLE_KEY, ["msg_offset"]
    )
    with cached(as_table_rows(deduplicated_df)) as candidates:
        new_df = table.missing(candidates, ARTICLE_KEY)
        if history is not None:
            new_df = anti_join_history(new_df, history, ARTICLE_KEY)
        classified_df = materialize(
            messages.with_location_and_host(classifier.classify(new_df)).drop("text")
        )
    table.upsert(classified_df, ARTICLE_KEY)
    return classified_df


def reclassify(table: ArticleTable, model_dir: str) -> None:
    """Reclassify all articles and publish the result as a new table version."""
    table.rewrite(lambda df: reclassify_articles(df, model_dir))


def reclassify_articles(articles: DataFrame, model_dir: str) -> DataFrame:
    """Classify articles with the saved model, keeping the previous topic in ``old_category``."""
    classifier = Classifier.load(articles.sparkSession, model_dir)
    return classifier.classify(
        with_text(articles).withColumn("old_category", F.col("category"))
    )


def purge_failed_scrapes(table: ArticleTable) -> None:
    """Publish a new table version without failed scrapes."""
    table.rewrite(without_blanks)


def without_blanks(articles: DataFrame) -> DataFrame:
    """Drop failed scrapes. The model assigns them the majority class, which distorts all counts."""
    return articles.filter(~is_failed_scrape())


def publish_snapshot(articles: DataFrame, path: str) -> DataFrame:
    """Write articles as a new full snapshot of a separate table at ``path``, and read it back."""
    snapshot_table = ArticleTable(articles.sparkSession, path)
    snapshot_table.rewrite(lambda _: as_table_rows(articles))
    return snapshot_table.read()
