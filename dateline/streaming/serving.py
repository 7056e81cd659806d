"""Serving: the forwarder publishes staged lines as messages, and the scorer classifies them."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dateline.models.scoring import Classifier
from dateline.models.store import require_model
from dateline.operators import messages
from dateline.operators.articles import ARTICLE_COLUMNS
from dateline.runtime import cached
from dateline.sources.article_table import ArticleTable, as_table_rows
from dateline.sources.search_index import SearchIndex
from dateline.sources.staging import StagedFiles
from dateline.sources.topics import Topic
from dateline.sources.versioned_table import MicroBatch
from dateline.streaming.runner import start_foreach_batch, await_all_queries


def forward(
    lines: DataFrame | StagedFiles,
    topic: Topic,
    checkpoint_dir: str,
    every: str | None = None,
    console: Callable[[str], object] = print,
) -> list[StreamingQuery]:
    """Publish every article line as a JSON message, and print all other records as JSON.

    ``lines`` is a stream like ``staged_lines``, or ``StagingFolder.follow()``. Non-article records
    are printed on the driver one partition at a time, in blocks of lines. Spark's console sink
    would collect the whole micro-batch to the driver and show only its first rows.
    """
    source = (
        lines
        if isinstance(lines, StagedFiles)
        else StagedFiles(lines, lambda df, _: df)
    )

    def forward_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        is_article = messages.is_article_line()
        with cached(batch_df):
            lines_df = source.lines(batch_df, topic.next_offset(batch_df.sparkSession))
            max_article_id = F.max(F.when(is_article, F.coalesce("read_id", F.lit(-1))))
            last_id, n_non_articles = lines_df.agg(
                max_article_id, F.count_if(~is_article)
            ).first()
            if n_non_articles:
                _print_as_json(lines_df.filter(~is_article), console)
            if last_id is not None:
                encoded_df = messages.encode(
                    messages.split_staged_lines(lines_df.filter(is_article))
                )
                topic.publish(encoded_df, last_id, batch)

    return [start_foreach_batch(source.stream, forward_batch, checkpoint_dir, every)]


def classified_articles(raw_messages: DataFrame, classifier: Classifier) -> DataFrame:
    """Return accepted messages as articles with category, location, host and ``msg_offset``."""
    classified_df = classifier.classify(messages.filter_accepted(raw_messages))
    return messages.with_location_and_host(classified_df).select(
        "msg_offset", *ARTICLE_COLUMNS
    )


def append_articles(
    raw_messages: DataFrame,
    model_dir: str,
    table: ArticleTable,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append every accepted message to the table exactly once, without deduplicating articles."""
    classifier = Classifier.load(table.spark, model_dir)
    table.create()

    def append_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        table.append(as_table_rows(classified_articles(batch_df, classifier)), batch)

    return start_foreach_batch(raw_messages, append_batch, checkpoint_dir, every)


def merge_articles(
    raw_messages: DataFrame,
    model_dir: str,
    table: ArticleTable,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert articles into the table, keeping the message with the highest offset for each."""
    classifier = Classifier.load(table.spark, model_dir)
    table.create()

    def upsert_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        table.merge(classified_articles(batch_df, classifier))

    return start_foreach_batch(raw_messages, upsert_batch, checkpoint_dir, every)


def index_articles(
    raw_messages: DataFrame,
    model_dir: str,
    index: SearchIndex,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Write every accepted message directly to a search index instead of the article table."""
    classifier = Classifier.load(raw_messages.sparkSession, model_dir)

    def index_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        index.write(classified_articles(batch_df, classifier))

    return start_foreach_batch(raw_messages, index_batch, checkpoint_dir, every)


def serve(
    lines: DataFrame | StagedFiles,
    topic: Topic,
    model_dir: str,
    table: ArticleTable,
    checkpoint_dir: str,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Start the forwarder and scorer. They share only the topic, so each resumes independently."""
    require_model(table.spark, model_dir)
    forwarder = forward(lines, topic, f"{checkpoint_dir}/forwarder", every)
    if not every:
        await_all_queries(*forwarder)
    raw_messages = topic.stream(table.spark)
    scorer = merge_articles(
        raw_messages, model_dir, table, f"{checkpoint_dir}/scorer", every
    )
    return [*forwarder, scorer]


def _print_as_json(df: DataFrame, console: Callable[[str], object]) -> None:
    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"block": ["\n".join(batch[0].to_pylist())]})

    json_df = df.select(F.to_json(F.struct("*")).alias("json")).hint("rebalance")
    for (block,) in json_df.mapInArrow(concat_lines, "block string").toLocalIterator():
        console(block)
