"""Tests for versioned tables and the batch jobs that maintain the article table."""

import itertools
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from dateline.jobs import articles as jobs
from dateline.models.store import ModelNotFoundError
from dateline.plans import articles as plans
from dateline.plans.messages import decode_messages, rejected_messages
from dateline.sources import search_index, versioned_table
from dateline.sources.article_table import ArticleTable
from dateline.sources.folders import ConcurrentWriteError, Folder
from dateline.sources.tables import Tables
from dateline.sources.versioned_table import MicroBatch, VersionedTable
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import article, create_articles_df, read_table

SCHEMA = "key string, value bigint, day date"
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, tmp_path / "a table", SCHEMA, "day")


def create_df(table, *rows):
    return table.spark.createDataFrame(rows, SCHEMA)


def content(table, version=None):
    return sorted((row.key, row.value) for row in table.read(version).collect())


def test_create_is_idempotent_and_rejects_schema_mismatch(spark, table):
    table.create()
    assert table.read().dtypes == [
        ("key", "string"),
        ("value", "bigint"),
        ("day", "date"),
    ]
    table.append(create_df(table, ("a", 1, MONDAY)))
    table.create()
    assert content(table) == [("a", 1)]
    with pytest.raises(ValueError, match="holds"):
        VersionedTable(spark, table.folder.path, "other string").create()


def test_micro_batch_append_is_idempotent(table):
    for batch in [
        MicroBatch("x", 0),
        MicroBatch("x", 0),
        MicroBatch("y", 0),
        MicroBatch("x", 0),
    ]:
        table.append(create_df(table, (batch.stream_id, 1, None)), batch)
    assert content(table) == [("x", 1), ("y", 1)]


def test_upsert_rewrites_only_partitions_with_matched_rows(table):
    rows = [("a", 1, MONDAY), ("b", 1, MONDAY), ("c", 1, TUESDAY), ("d", 1, None)]
    table.append(create_df(table, *rows))
    folders_before = set(table.current_folders())
    table.upsert(
        create_df(table, ("a", 2, MONDAY), ("e", 2, TUESDAY), ("d", 2, None)), ["key"]
    )
    assert content(table) == [("a", 2), ("b", 1), ("c", 1), ("d", 2), ("e", 2)]
    [unchanged_folder] = folders_before.intersection(table.current_folders())
    assert unchanged_folder.endswith("day=2024-01-02")
    assert content(table, version=1) == [("a", 1), ("b", 1), ("c", 1), ("d", 1)]


def test_failed_rewrite_leaves_table_unchanged(table):
    table.append(create_df(table, ("a", 1, MONDAY)))
    updates_df = create_df(table, ("a", 2, MONDAY), ("b", 0, TUESDAY))
    with pytest.raises(PySparkException):
        table.rewrite(lambda _: updates_df.withColumn("value", F.expr("2 div value")))
    assert content(table) == [("a", 1)]
    table.rewrite(lambda current_df: current_df.withColumn("value", F.lit(5)))
    assert content(table) == [("a", 5)]


def test_rewrite_fails_on_concurrent_append_without_data_loss(table):
    def append_during_rewrite(current_df):
        table.append(create_df(table, ("late", 1, MONDAY)))
        return current_df

    table.append(create_df(table, ("a", 1, MONDAY)))
    with pytest.raises(ConcurrentWriteError):
        table.rewrite(append_during_rewrite)
    assert content(table) == [("a", 1), ("late", 1)]


def test_compaction_leaves_one_folder_per_partition_and_preserves_batch_ids(table):
    for n in range(3):
        table.append(
            create_df(table, ("a", n, MONDAY), ("b", n, None)), MicroBatch("x", n)
        )
    rows_before = content(table)
    table.compact()
    table.append(create_df(table, ("again", 2, MONDAY)), MicroBatch("x", 2))
    assert (content(table), len(table.current_folders())) == (rows_before, 2)


def test_upsert_rewrites_only_files_with_matched_rows(table, settings):
    settings({"spark.sql.files.maxRecordsPerFile": "10"})
    table.append(create_df(table, *((f"key {n}", 1, MONDAY) for n in range(50))))
    files_before = set(table.current_files())
    table.upsert(create_df(table, ("key 7", 2, MONDAY)), ["key"])
    assert (len(files_before), len(files_before.difference(table.current_files()))) == (
        5,
        1,
    )
    assert content(table) == sorted((f"key {n}", 1 + (n == 7)) for n in range(50))


def test_commit_io_does_not_grow_with_table_history(table, monkeypatch):
    def measure_upsert_io(day: date) -> list[int]:
        table.append(create_df(table, (str(day), 1, day)))
        sizes = []
        with monkeypatch.context() as patch:
            scan = VersionedTable._scan
            read = Folder.read_json
            write = Folder.write_json
            patch.setattr(
                VersionedTable, "_scan", lambda t, f: sizes.append(len(f)) or scan(t, f)
            )
            patch.setattr(
                Folder, "read_json", lambda *a: sizes.append(len(read(*a))) or read(*a)
            )
            patch.setattr(
                Folder, "write_json", lambda *a: sizes.append(len(a[2])) or write(*a)
            )
            table.upsert(create_df(table, (str(day), 2, day)), ["key"])
        return sizes

    baseline_io = measure_upsert_io(date(2020, 1, 1))
    for month in range(1, 7):
        table.append(
            create_df(
                table, *(("other", 0, date(2021, month, day)) for day in range(1, 6))
            )
        )
    assert measure_upsert_io(date(2022, 1, 1)) == baseline_io


def test_auto_compaction_limits_files_per_partition(table, monkeypatch):
    monkeypatch.setattr(versioned_table, "CHANGES_PER_MERGE", 3)
    for n in range(8):
        table.append(create_df(table, ("a", n, None)), MicroBatch("x", n))
        assert len(table.current_files()) <= 3
    assert content(table) == [("a", n) for n in range(8)]


def test_latest_version_avoids_full_directory_listing(spark, tmp_path, monkeypatch):
    folder, patterns = Folder(spark, tmp_path), []
    for version in (999, 1_002_003):
        with folder.publish(version) as staging_folder:
            staging_folder.create()
    (tmp_path / "version=001002004").mkdir()
    original_matching = Folder._matching
    monkeypatch.setattr(
        Folder,
        "_matching",
        lambda f, glob: patterns.append(glob) or original_matching(f, glob),
    )
    assert folder.latest_version() == 1_002_004
    assert all(pattern.startswith("_versions/") for pattern in patterns)


def test_concurrent_publish_rejects_second_commit(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    with pytest.raises(ConcurrentWriteError), folder.publish() as slow_writer:
        slow_writer.write_json("note.json", {"by": "slow"})
        with folder.publish() as fast_writer:
            fast_writer.write_json("note.json", {"by": "fast"})
    assert folder.read_json("version=000000001/note.json") == {"by": "fast"}


def test_merge_keeps_latest_article_record_regardless_of_order(spark, tmp_path):
    loaded_df = create_articles_df(spark, [article(7, title="loaded")])
    older_df, newer_df = (
        loaded_df.drop("article_id").withColumns(
            {"msg_offset": F.lit(offset), "title": F.lit(title)}
        )
        for offset, title in [(-1, "early"), (2, "late")]
    )
    for i, updates in enumerate(itertools.permutations([older_df, newer_df])):
        table = ArticleTable(spark, tmp_path / str(i))
        for df in (loaded_df, *updates, loaded_df):
            table.merge(df)
        [row] = table.read().collect()
        assert (row.title, row.msg_offset, row.article_id) == ("late", 2, 7)


def test_load_is_idempotent_and_records_rejection_reasons(spark, awkward, tmp_path):
    initial_rows = collect_rows(
        plans.load_article_table(spark, awkward, output_dir=tmp_path)
    )
    folders = ArticleTable(spark, tmp_path / "articles").current_folders()
    assert_same_rows(
        plans.load_article_table(spark, awkward, output_dir=tmp_path), initial_rows
    )
    assert ArticleTable(spark, tmp_path / "articles").current_folders() == folders

    rejected_df = spark.read.parquet(f"{tmp_path}/quarantine/articles").filter(
        "version = 2"
    )
    reasons = dict(rejected_df.select("article_id", "reason").collect())
    assert (reasons[1001], reasons[-2]) == ("invalid_stamp", "invalid_location")


def test_unseen_articles_are_classified_only_once(spark, awkward, tmp_path):
    n_added = plans.classify_unseen_articles(
        spark, awkward, output_dir=tmp_path
    ).count()
    assert (
        plans.classify_unseen_articles(spark, awkward, output_dir=tmp_path).count() == 0
    )
    assert ArticleTable(spark, tmp_path / "articles").read().count() == n_added > 0


def test_purge_removes_only_blank_articles_and_is_idempotent(spark, awkward, tmp_path):
    source_rows = read_table(awkward, "indexed_articles")
    expected = [
        row for row in source_rows if (row["title"] + row["description"]).strip(" ")
    ]
    plans.purge_blank_articles(spark, awkward, output_dir=tmp_path)
    table = ArticleTable(spark, tmp_path / "purged_articles")
    jobs.purge_failed_scrapes(table)
    assert_same_rows(table.read().select(*source_rows[0]), expected)


def test_purging_and_reclassifying_history_preserves_streamed_articles(
    spark, awkward, tmp_path
):
    streamed_rows = collect_rows(
        plans.classify_message_stream(spark, awkward, output_dir=tmp_path)
    )
    plans.purge_blank_articles(spark, awkward, output_dir=tmp_path)
    reclassified_df = plans.reclassify_stored_articles(
        spark, awkward, output_dir=tmp_path
    )
    assert reclassified_df.count() == len(read_table(awkward, "indexed_articles"))
    serving_df = ArticleTable(spark, tmp_path / "articles").read()
    assert_same_rows(serving_df.select(*streamed_rows[0]), streamed_rows)
    with pytest.raises(ModelNotFoundError):
        plans.reclassify_stored_articles(
            spark, awkward, model_dir=f"{tmp_path}/nothing"
        )


def test_every_message_is_decoded_or_quarantined_with_raw_payload(
    spark, awkward, tmp_path
):
    rejected_messages(spark, awkward, output_dir=tmp_path)
    accepted_offsets = {
        row.msg_offset for row in decode_messages(spark, awkward).collect()
    }
    source_rows = read_table(awkward, "article_messages")
    rejected_rows = [
        row for row in source_rows if row["msg_offset"] not in accepted_offsets
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/messages")
    assert_same_rows(
        quarantine_df.select("msg_offset", "sent_at", "payload"), rejected_rows
    )


def test_search_documents_match_mapping_and_duplicates_share_id(spark, awkward):
    documents_df = search_index.documents(
        Tables(spark, awkward).read("indexed_articles")
    )
    mapped_fields = search_index.index_mapping()["mappings"]["properties"]
    assert documents_df.columns == ["document_id", *mapped_fields]
    n_articles = plans.load_article_table(spark, awkward).count()
    assert (
        documents_df.select("document_id").distinct().count()
        == n_articles
        < documents_df.count()
    )
