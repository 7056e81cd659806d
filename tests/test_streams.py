"""Test that streaming queries are independent of input order and batching, and recover from failures."""

import json
import os
import random
import shutil
import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from dateline.models.naive_bayes import TopicModel
from dateline.models.scoring import Classifier
from dateline.models.store import ModelNotFoundError
from dateline.operators import messages as message_operators
from dateline.operators.articles import rejection_reason
from dateline.plans import articles, ingest, messages
from dateline.plans.inputs import get_or_train_serving_model
from dateline.sources import search_index
from dateline.sources.http import Response
from dateline.sources.landing import stream_landing_folder, read_landing_folder
from dateline.sources.tables import Tables
from dateline.sources.topics import KafkaTopic
from dateline.sources.web import RecordedWeb
from dateline.sources.workspace import Workspace
from dateline.streaming import feed, serving, summaries
from dateline.streaming.runner import start, await_all_queries
from tests.support.awkward import URLS
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import (
    event_line,
    read_table,
    staged_line,
    write_table,
    make_zip,
)

# (streaming query, source table, column that groups rows into the same input batch)
STREAMS = [
    (ingest.follow_live_feed, "feed_polls", "poll_id"),
    (ingest.backfill_and_follow, "feed_polls", "poll_id"),
    (ingest.stream_new_batches, "export_lines", "file_name"),
    (messages.stream_unique_articles, "article_messages", "msg_offset"),
    (messages.stream_hourly_country_counts, "article_messages", "msg_offset"),
    (messages.stream_batch_delay, "article_messages", "msg_offset"),
    (articles.classify_message_stream, "article_messages", "msg_offset"),
    (articles.stream_top_category, "article_messages", "msg_offset"),
    (articles.upsert_articles, "article_messages", "msg_offset"),
    (articles.staged_files_to_index, "staged_lines", "read_id"),
    (articles.refresh_daily_counts, "indexed_articles", "article_id"),
]


def deliveries(
    source: str, target: Path, table: str, key_column: str, n_parts: int = 2
):
    """Copy the other tables, then append ``table`` in random batches, yielding after each."""
    shutil.copytree(source, target, ignore=shutil.ignore_patterns(f"{table}.parquet"))
    rows = read_table(source, table)
    keys = sorted({row[key_column] for row in rows})
    random.Random(11).shuffle(keys)
    for part in range(n_parts):
        write_table(
            target,
            table,
            [row for row in rows if row[key_column] in keys[part::n_parts]],
        )
        yield


def inject_failure_before_commit(monkeypatch):
    """Patch ``foreachBatch`` to fail after writing a micro-batch but before Spark commits it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("crash staged by the test")

        return original_foreach_batch(writer, process_and_fail)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


@pytest.mark.parametrize(("query", "table", "unit"), STREAMS)
def test_stream_tolerates_reordering_and_crashes(
    spark, awkward, tmp_path, query, table, unit
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    for _ in deliveries(awkward, data_dir, table, unit):
        with pytest.MonkeyPatch.context() as patch:
            inject_failure_before_commit(patch)
            with pytest.raises(
                StreamingQueryException, match="crash staged by the test"
            ):
                query(spark, data_dir, output_dir=output_dir)
        incremental_df = query(spark, data_dir, output_dir=output_dir)

    expected_df = query(spark, awkward)
    # The message that deduplication retains for an article depends on arrival order.
    is_order_dependent = query is messages.stream_unique_articles
    stable_columns = (
        ["publish_date", "source_url"] if is_order_dependent else expected_df.columns
    )
    assert_same_rows(
        incremental_df.select(*stable_columns), expected_df.select(*stable_columns)
    )


def test_forwarder_resumes_without_data_loss_or_duplicates(spark, awkward, tmp_path):
    for _ in deliveries(awkward, tmp_path / "data", "staged_lines", "read_id"):
        for _ in range(2):
            result_df = messages.forward_staged_files(
                spark, tmp_path / "data", output_dir=tmp_path
            )
    assert_same_rows(result_df, messages.forward_staged_files(spark, awkward))


def test_single_run_processes_multiple_micro_batches(spark, awkward, tmp_path):
    list(
        deliveries(
            awkward, tmp_path / "data", "indexed_articles", "article_id", n_parts=4
        )
    )
    stream = Tables(spark, tmp_path / "data").stream(
        "indexed_articles", files_per_trigger=1
    )
    summary = summaries.daily_counts()
    workspace = Workspace(spark, tmp_path)
    query = summary.keep_current(stream, workspace)
    await_all_queries(query)
    assert len(query.recentProgress) == 4
    assert_same_rows(
        summary.table(workspace).read(), articles.refresh_daily_counts(spark, awkward)
    )


def test_files_per_trigger_defers_input_without_data_loss(spark, awkward, tmp_path):
    data_dir = tmp_path / "data"
    list(deliveries(awkward, data_dir, "staged_lines", "read_id", n_parts=3))
    result_df = messages.forward_staged_files(
        spark, data_dir, files_per_trigger=1, output_dir=tmp_path
    )
    assert len(list(tmp_path.glob("topics/articles/version=*"))) == 3
    assert_same_rows(result_df, messages.forward_staged_files(spark, awkward))


def test_non_article_records_are_written_to_console_as_json(spark, awkward, tmp_path):
    console_path = tmp_path / "screen.txt"

    def capture_output(text):
        with console_path.open("a") as file:
            file.write(f"{text}\n")

    workspace = Workspace(spark, tmp_path)
    stream = Tables(spark, awkward).stream("staged_lines")
    await_all_queries(
        *serving.forward(
            stream,
            workspace.topic,
            workspace.checkpoint("forwarder"),
            console=capture_output,
        )
    )
    lines_by_tag = {
        r["record_tag"]: r["line"]
        for r in map(json.loads, console_path.read_text().splitlines())
    }
    assert lines_by_tag == {
        "agent.warn": 'flush of "articles" took 5 s',
        "App.news": staged_line(),
    }


def test_serving_requires_saved_model(spark, awkward, tmp_path):
    tables = Tables(spark, awkward)
    workspace = Workspace(spark, tmp_path)
    with pytest.raises(ModelNotFoundError):
        serving.append_articles(
            tables.stream("article_messages"),
            workspace.model_dir,
            workspace.articles,
            "c",
        )
    with pytest.raises(ModelNotFoundError):
        serving.serve(
            tables.stream("staged_lines"),
            workspace.topic,
            workspace.model_dir,
            workspace.articles,
            "c",
        )
    assert not spark.streams.active and not any(tmp_path.iterdir())


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 27, 0])
def test_classifier_supports_streaming_dataframes(
    spark, awkward, tmp_path, max_broadcast_bytes
):
    tables = Tables(spark, awkward)
    workspace = Workspace(spark, tmp_path)
    classifier = Classifier(
        TopicModel.load(spark, get_or_train_serving_model(tables, workspace)),
        max_broadcast_bytes,
    )
    stream = serving.classified_articles(tables.stream("article_messages"), classifier)
    writer = stream.writeStream.format("parquet").option("path", workspace / "scored")
    await_all_queries(start(writer, workspace.checkpoint("scored"), every=None))
    batch_df = serving.classified_articles(tables.read("article_messages"), classifier)
    assert_same_rows(spark.read.parquet(workspace / "scored"), batch_df)


def test_running_stream_loads_staged_files_into_article_table(spark, sample, tmp_path):
    workspace = Workspace(spark, tmp_path)
    model_dir = get_or_train_serving_model(Tables(spark, sample), workspace)
    active_queries = serving.serve(
        workspace.staging.follow(),
        workspace.topic,
        model_dir,
        workspace.articles,
        workspace.checkpoint("s"),
        "1 second",
    )
    try:
        staged_rows = collect_rows(
            ingest.backfill_history(spark, sample, output_dir=tmp_path)
        )
        columns = ["publish_date", "source_url", "title", "description", "country_name"]
        complete_rows = [
            row for row in staged_rows if row["title"] and row["description"]
        ]
        expected = [{name: row[name] for name in columns} for row in complete_rows]
        deadline = time.monotonic() + 120
        while (
            workspace.articles.read().count() < len(expected)
            and time.monotonic() < deadline
        ):
            time.sleep(1)
    finally:
        for query in active_queries:
            query.stop()
    assert_same_rows(workspace.articles.read().select(*columns), expected)


def test_late_arriving_files_are_staged_exactly_once(spark, awkward, tmp_path):
    workspace = Workspace(spark, tmp_path)
    landing_dir = tmp_path / "landing"
    web = RecordedWeb(Tables(spark, awkward))

    def ingest_pending_files():
        stream = stream_landing_folder(spark, str(landing_dir))
        await_all_queries(
            feed.follow_landed_files(
                stream, web, workspace.staging, workspace.checkpoint("landing")
            )
        )
        return sorted(
            (r.batch_id, r.row_idx, r.title)
            for r in workspace.staging.articles().collect()
        )

    assert ingest_pending_files() == []
    (landing_dir / "2.export.CSV").write_text(
        f"{event_line(URLS[6])}\r\n\n{event_line(URLS[3])}\r\n"
    )
    assert ingest_pending_files() == [("2.export.CSV", 1, "troops")]

    (landing_dir / "again.zip").write_bytes(
        make_zip(("2.export.CSV", event_line(URLS[5])))
    )
    (landing_dir / "old.zip").write_bytes(
        make_zip(("1.export.CSV", event_line(URLS[4])))
    )
    # Simulate a corrupt archive.
    (landing_dir / "cut.zip").write_bytes(b"PK")
    one_year_ago = time.time() - 365 * 86_400
    os.utime(landing_dir / "old.zip", (one_year_ago, one_year_ago))
    assert ingest_pending_files() == [
        ("1.export.CSV", 0, "vote"),
        ("2.export.CSV", 1, "troops"),
    ]
    assert (
        workspace.staging.reports().filter("status = 'unreadable'").first().batch_id
        == "cut.zip"
    )
    assert (
        read_landing_folder(spark, str(landing_dir)).dropna(subset="line").count() == 4
    )


def test_search_index_only_receives_rows_matching_mapping(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(search_index, "_FORMAT", "parquet")
    tables = Tables(spark, awkward)
    workspace = Workspace(spark, tmp_path)
    requests = []

    # Stub the search server: the first PUT succeeds, later ones report that the index exists.
    def fake_put(url, mapping):
        requests.append((url, mapping, Path(workspace / "index").exists()))
        exists_response = Response(
            400, b'{"error": {"type": "resource_already_exists_exception"}}'
        )
        return exists_response if len(requests) > 1 else Response(200, b"{}")

    index = search_index.SearchIndex(
        "a.example,b.example", workspace / "index", workspace / "refused", fake_put
    )
    stream = tables.stream("article_messages")
    model_dir = get_or_train_serving_model(tables, workspace)
    await_all_queries(
        serving.index_articles(stream, model_dir, index, workspace.checkpoint("index"))
    )
    assert requests == [
        (f"http://a.example:9200/{index.name}", search_index.index_mapping(), False)
    ]

    classified_df = articles.classify_message_stream(spark, awkward).withColumn(
        "reason", rejection_reason()
    )
    valid_df = classified_df.filter("reason IS NULL").drop("msg_offset", "reason")
    assert_same_rows(spark.read.parquet(index.name).drop("document_id"), valid_df)
    rejected_df = spark.read.parquet(workspace / "refused").drop("version")
    assert_same_rows(rejected_df, classified_df.filter("reason IS NOT NULL"))

    index.create()
    with pytest.raises(ConnectionError, match="forbidden"):
        replace(index, put=lambda *_: Response(403, b"forbidden")).write(valid_df)


def test_kafka_records_round_trip_with_article_key(spark):
    lines_df = spark.createDataFrame([(staged_line(),)], "line string")
    encoded_df = message_operators.encode(
        message_operators.split_staged_lines(lines_df)
    )
    records_df = KafkaTopic.to_records(encoded_df).selectExpr(
        "*", "4L AS offset", "now() AS timestamp"
    )
    assert records_df.first().key == b"20240101000000\thttps://a.example/1"
    received = message_operators.filter_accepted(
        KafkaTopic.from_records(records_df)
    ).first()
    assert (received.msg_offset, received.title) == (4, "Goal")
