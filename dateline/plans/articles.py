"""Queries that classify messages and maintain the article table.

Queries that need a model load it from ``output_dir``, training one first if none exists.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dateline.jobs import articles
from dateline.models.scoring import Classifier
from dateline.operators import coverage, messages
from dateline.operators.articles import ARTICLE_COLUMNS
from dateline.plans.inputs import get_or_train_serving_model
from dateline.sources.folders import FILES_PER_TRIGGER
from dateline.sources.tables import Tables
from dateline.sources.workspace import Workspace
from dateline.streaming import serving, summaries
from dateline.streaming.runner import await_all_queries


def prediction_confidence(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return each message's category, runner-up and confidence for filtering weak predictions."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    classifier = Classifier.load(spark, get_or_train_serving_model(tables, workspace))
    accepted = messages.filter_accepted(tables.read("article_messages", spread=True))
    scored = classifier.classify_with_confidence(accepted)
    return scored.select("msg_offset", "category", "runner_up", "score", "confidence")


def classify_message_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_trigger: int | None = FILES_PER_TRIGGER,
    output_dir: str | None = None,
) -> DataFrame:
    """Classify the message stream, add location and host, and append to the article table."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    stream = tables.stream(
        "article_messages", spread=True, files_per_trigger=files_per_trigger
    )
    model_dir = get_or_train_serving_model(tables, workspace)
    await_all_queries(
        serving.append_articles(
            stream, model_dir, workspace.articles, workspace.checkpoint("append")
        )
    )
    return workspace.articles.read().select("msg_offset", *ARTICLE_COLUMNS)


def staged_files_to_index(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_trigger: int | None = FILES_PER_TRIGGER,
    output_dir: str | None = None,
) -> DataFrame:
    """Convert staged lines to messages, classify them and write a deduplicated article table."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    lines = tables.stream(
        "staged_lines", spread=True, files_per_trigger=files_per_trigger
    )
    model_dir = get_or_train_serving_model(tables, workspace)
    topic = replace(workspace.topic, files_per_trigger=files_per_trigger)
    await_all_queries(
        *serving.serve(
            lines, topic, model_dir, workspace.articles, workspace.checkpoint("serving")
        )
    )
    return workspace.articles.read().select(*ARTICLE_COLUMNS)


def stream_top_category(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_trigger: int | None = FILES_PER_TRIGGER,
    output_dir: str | None = None,
) -> DataFrame:
    """Classify the message stream and incrementally update each country's top category."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    summary = summaries.country_leaders(
        Classifier.load(spark, get_or_train_serving_model(tables, workspace))
    )
    stream = tables.stream(
        "article_messages", spread=True, files_per_trigger=files_per_trigger
    )
    await_all_queries(summary.keep_current(stream, workspace))
    return summary.table(workspace).read().drop("counts")


def load_article_table(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the typed article table, excluding duplicates and invalid timestamps or locations."""
    workspace = Workspace(spark, output_dir)
    stored = Tables(spark, data_dir).read("indexed_articles")
    articles.load(stored, workspace.articles, workspace.quarantine("articles"))
    return workspace.articles.read().select(
        "article_id", *ARTICLE_COLUMNS, "publish_ts", "publish_day"
    )


def upsert_articles(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_trigger: int | None = FILES_PER_TRIGGER,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the message stream into the stored articles, keeping the latest scrape of each."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    stream = tables.stream(
        "article_messages", spread=True, files_per_trigger=files_per_trigger
    )
    model_dir = get_or_train_serving_model(tables, workspace)
    workspace.articles.merge(tables.read("indexed_articles"))
    await_all_queries(
        serving.merge_articles(
            stream, model_dir, workspace.articles, workspace.checkpoint("merge")
        )
    )
    merge_action = (
        F.when(F.col("msg_offset").isNull(), "kept")
        .when(F.col("article_id").isNull(), "inserted")
        .otherwise("updated")
    )
    return workspace.articles.read().select(
        *ARTICLE_COLUMNS, merge_action.alias("merge_action")
    )


def classify_unseen_articles(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Classify, save and return only the messages whose article is not already stored."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    new_articles = articles.classify_new_articles(
        tables.read("article_messages", spread=True),
        get_or_train_serving_model(tables, workspace),
        workspace.articles,
        history=tables.read("indexed_articles"),
    )
    return new_articles.select("msg_offset", *ARTICLE_COLUMNS)


def reclassify_stored_articles(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Rescore all stored articles with the current model and flag category changes.

    Writes a snapshot of the ``reclassified_articles`` table and leaves the serving table unchanged.
    Raises an error if ``model_dir`` is given but contains no model.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    stored = tables.read("indexed_articles", spread=True)
    rescored = articles.reclassify_articles(
        stored, model_dir or get_or_train_serving_model(tables, workspace)
    )
    snapshot = articles.publish_snapshot(rescored, workspace / "reclassified_articles")
    changed = (F.col("category") != F.col("old_category")).alias("changed")
    return snapshot.select("article_id", "old_category", "category", changed)


def purge_blank_articles(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Filter out failed scrapes and report their effect on each country's coverage.

    Writes a snapshot of the ``purged_articles`` table and leaves the serving table unchanged.
    """
    path = Workspace(spark, output_dir) / "purged_articles"
    stored = Tables(spark, data_dir).read("indexed_articles")
    snapshot = articles.publish_snapshot(articles.without_blanks(stored), path)
    return coverage.summarize_purge(before=stored, after=snapshot)


def refresh_daily_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_trigger: int | None = FILES_PER_TRIGGER,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update article counts per day, country and category, including late data."""
    summary = summaries.daily_counts()
    workspace = Workspace(spark, output_dir)
    stream = Tables(spark, data_dir).stream(
        "indexed_articles", files_per_trigger=files_per_trigger
    )
    await_all_queries(summary.keep_current(stream, workspace))
    return summary.table(workspace).read()
