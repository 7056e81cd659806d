"""Check the physical plan properties that queries need to scale to large, skewed data."""

import pickle
import random
import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from dateline import runtime
from dateline.models import themes, vocabulary
from dateline.models.features import TextFeatures
from dateline.models.naive_bayes import TopicModel
from dateline.models.scoring import Classifier
from dateline.operators import archives, corpus, joins, maps, pages, similarity
from dateline.plans import articles, dashboards, events, feed, ingest, messages, models
from dateline.sources import tables
from dateline.sources.article_table import ArticleTable
from dateline.sources.tables import Tables
from dateline.sources.versioned_table import VersionedTable
from dateline.sources.web import RecordedWeb
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import (
    article,
    create_articles_df,
    make_html_page,
    write_table,
    make_zip,
)


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffled_columns(df) -> set[str]:
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return set(re.findall(r"(\w+)#\d+", " ".join(exchange_inputs)))


@pytest.fixture
def tiny_skew_limits(settings):
    """Lower the AQE size thresholds so that small test datasets trigger skew handling."""
    settings(
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )


def test_predicate_pushdown_and_column_pruning(spark, sample, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    crime_plan = get_final_plan(dashboards.top_crime_countries(spark, sample))
    assert "EqualTo(category,CRIME)" in crime_plan
    assert "ReadSchema: struct<category:string,country_code:string>" in crime_plan
    time_series_plan = get_final_plan(dashboards.articles_over_time(spark, sample))
    assert "LessThan(publish_date,20240226000000)" in time_series_plan


def test_day_filter_prunes_article_partitions(spark, awkward, tmp_path):
    articles.load_article_table(spark, awkward, output_dir=tmp_path)
    day_df = (
        ArticleTable(spark, tmp_path / "articles")
        .read()
        .filter("publish_day = '2024-01-08'")
    )
    assert re.search(r"PartitionFilters: \[[^\]]*2024-01-08", get_final_plan(day_df))


def test_time_range_prunes_workspace_partitions(spark, awkward, tmp_path, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    articles.load_article_table(spark, awkward, output_dir=tmp_path)
    plan = get_final_plan(dashboards.articles_over_time(spark, tmp_path))
    assert re.search(r"PartitionFilters: \[[^\]]*publish_day#\d+ <= 2024-02-26", plan)


def test_unpacked_archives_are_not_recomputed(spark, awkward):
    assert "MapInArrow" not in get_final_plan(feed.unpack_archives(spark, awkward))


def test_coverage_totals_do_not_expand_rows_per_facet(spark, awkward):
    assert "Expand" not in get_final_plan(dashboards.coverage_totals(spark, awkward))


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 27, 0])
def test_history_is_filtered_to_incoming_timestamps(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    incoming_df, history_df = (
        spark.range(n_rows).selectExpr(
            f"string(id % {n_timestamps}) AS stamp", "string(id) AS url"
        )
        for n_rows, n_timestamps in [(3_000_000, 2), (10_000, 10)]
    )
    assert joins.filter_by_values(history_df, incoming_df, "stamp").count() == 2_000


def test_recorded_web_scans_html_at_most_twice(spark, awkward):
    web = RecordedWeb(Tables(spark, awkward))
    urls_df = events.clean_events(spark, awkward)
    first_df, _, third_df = (web.page_texts(urls_df) for _ in range(3))
    assert "html" in get_final_plan(first_df) and "html" not in get_final_plan(third_df)
    assert_same_rows(third_df, first_df)


def test_model_size_counts_only_observed_features(spark):
    train_df = spark.range(68).selectExpr(
        "string(id) AS category", "concat('w', id) AS text"
    )
    model = TopicModel.fit(train_df, TextFeatures(()))
    assert model.dense_bytes < 50_000
    assert "Exchange" not in get_final_plan(Classifier(model).classify(train_df))


def test_page_bodies_and_raw_lines_are_never_shuffled(spark, sample):
    columns = get_shuffled_columns(events.enrich_events(spark, sample))
    assert "source_url" in columns and not columns & {"html", "line", "cells"}


def test_expensive_expressions_are_evaluated_once_per_row(spark, sample):
    assert (
        get_final_plan(messages.locate_articles(spark, sample)).count("from_json(") == 1
    )
    assert get_final_plan(events.clean_events(spark, sample)).count("split(line") == 1
    assert (
        get_final_plan(articles.prediction_confidence(spark, sample)).count(
            "class_scores("
        )
        == 1
    )


def test_scoring_does_not_shuffle(spark, sample):
    assert "Exchange" not in get_final_plan(
        articles.prediction_confidence(spark, sample)
    )


@pytest.mark.parametrize(
    "query",
    [
        dashboards.top_hosts_per_country,
        dashboards.top_title_terms,
        dashboards.latest_articles_per_place,
        models.telling_terms_per_class,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample, query):
    assert re.search(
        r"WindowGroupLimit .*, Partial", get_final_plan(query(spark, sample))
    )


@pytest.mark.parametrize(
    "query",
    [
        events.fetch_pages,
        ingest.backfill_history,
        ingest.stream_new_batches,
        models.unseen_term_rate,
        articles.classify_unseen_articles,
        dashboards.recurring_urls,
    ],
)
def test_results_match_when_broadcast_limit_is_zero(spark, awkward, monkeypatch, query):
    expected = collect_rows(query(spark, awkward))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(query(spark, awkward), expected)


@pytest.mark.parametrize("query", [events.enrich_events, messages.stream_batch_delay])
def test_repartitioning_single_file_preserves_results(
    spark, awkward, monkeypatch, query
):
    expected = collect_rows(query(spark, awkward))
    monkeypatch.setattr(tables, "_MIN_BYTES_TO_SPREAD", 1)
    assert_same_rows(query(spark, awkward), expected)


@pytest.mark.parametrize(("n_files", "is_shuffled"), [(1, True), (5, False)])
def test_only_tables_with_few_row_groups_are_repartitioned(
    spark, tmp_path, monkeypatch, n_files, is_shuffled
):
    monkeypatch.setattr(tables, "_MIN_BYTES_TO_SPREAD", 1)
    for _ in range(n_files):
        write_table(tmp_path, "stop_words", [("the",)])
    plan = get_final_plan(Tables(spark, tmp_path).read("stop_words", spread=True))
    assert ("Exchange" in plan) == is_shuffled


def test_large_archive_or_file_is_split_across_partitions(spark, tiny_skew_limits):
    lines = "\n".join(random.Random(n).randbytes(100).hex() for n in range(40_000))
    archive_df = spark.createDataFrame(
        [("u", make_zip(("1.CSV", lines)))], ["archive_url", "zip_bytes"]
    )
    files_df = spark.createDataFrame(
        [("a.json", lines), ("a.csv", f"Summary\n{lines}")], ["file_name", "file_text"]
    )
    unpacked_df = archives.unpack(archive_df, block_bytes=100_000)
    for df in (
        unpacked_df,
        corpus.split_json_lines(files_df),
        corpus.parse_war_records(files_df),
    ):
        partition_sizes = Counter(
            df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
        )
        assert (
            partition_sizes.total() == 40_000 and max(partition_sizes.values()) < 20_000
        )


def test_hot_url_triggers_skew_join(spark, settings, tiny_skew_limits):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    events_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS file_name",
        "if(id % 3 = 0, 'hot', string(id)) AS source_url",
    )
    fetches_df = events_df.selectExpr(
        "source_url", "1L AS fetch_id", "now() AS fetched_at"
    )
    texts_df = pages.page_texts(
        fetches_df.withColumn("html", F.lit(make_html_page("T", "D")))
    )
    enriched_df = pages.enrich(events_df, texts_df)
    assert "skew=true" in get_final_plan(enriched_df)
    assert enriched_df.filter("text = 'T D'").count() == 30_000


def test_large_day_partition_is_written_in_parallel(spark, tmp_path, tiny_skew_limits):
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id", "DATE '2024-01-01' AS day"
    )
    VersionedTable(spark, tmp_path, "id bigint, day date", "day").append(df)
    assert len(list(tmp_path.glob("version=*/day=2024-01-01/*.parquet"))) == 8


def test_hot_unseen_term_triggers_skew_join(spark, monkeypatch, tiny_skew_limits):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(vocabulary, "MAX_COMMON_TERMS", 10)
    articles_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS article_id",
        "'20240101000000' AS publish_date",
        "'common hot' AS title",
        "concat('w', id) AS description",
    )
    train_df = spark.range(1000).selectExpr("concat('common w', id) AS text")
    rate_df = vocabulary.unseen_term_rate(articles_df, train_df, ())
    assert "skew=true" in get_final_plan(rate_df)
    assert rate_df.first().n_unseen == 30_000 + 29_000


def test_hot_text_triggers_skew_join_in_scoring(spark, tiny_skew_limits):
    texts_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "sha2(string(id), 512) AS payload",
        "if(id % 3 = 0, ' ', concat('w', id % 500)) AS text",
    )
    model = TopicModel.fit(
        texts_df.withColumn("category", F.lit("A")), TextFeatures(())
    )
    assert "skew=true" in get_final_plan(
        Classifier(model, max_broadcast_bytes=0).classify(texts_df)
    )


def test_similar_countries_are_independent_of_block_size(spark, data_dir):
    articles_df = Tables(spark, data_dir).read("indexed_articles")
    block_size = max(2, articles_df.select("country_code").distinct().count() // 7)
    assert_same_rows(
        similarity.similar_countries(articles_df, 5, block_size),
        similarity.similar_countries(articles_df, 5, countries_per_block=10_000),
    )


def test_long_chain_of_adjacent_cells_forms_one_hotspot(spark):
    cells = [(x, y) for y in range(0, 40, 2) for x in range(-170, 170)]
    cells += [(169 if y % 4 == 1 else -170, y) for y in range(1, 39, 2)]
    rows = [article(0, location=[x + 0.5, y + 0.5]) for x, y in cells]
    hotspots_df = maps.find_hotspots(create_articles_df(spark, rows)).drop(
        "cell_x", "cell_y", "n_articles"
    )
    assert hotspots_df.distinct().collect() == [(-170, 0, len(cells), len(cells))]


def test_collect_at_most_raises_above_configurable_limit(spark, settings):
    assert len(runtime.collect_at_most(spark.range(3), 3, "classes")) == 3
    with pytest.raises(ValueError, match="at most 3 classes"):
        runtime.collect_at_most(spark.range(4), 3, "classes")
    settings({"spark.dateline.max.classes": "4"})
    assert len(runtime.collect_at_most(spark.range(4), 3, "classes")) == 4


def test_work_folders_are_under_shared_folder(spark, settings):
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({runtime.SHARED_FOLDER_SETTING: "hdfs://cluster/shared/"})
    assert runtime.new_work_folder(spark).startswith("hdfs://cluster/shared/dateline-")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.SHARED_FOLDER_SETTING):
        runtime.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def create_ambiguous_articles(spark):
    rng = random.Random(5)
    titles = (
        " ".join(f"w{rng.randrange(3_000)}" for _ in range(30)) for _ in range(1_000)
    )
    rows = [
        article(n, category="AAAB"[n % 4], title=title)
        for n, title in enumerate(titles)
    ]
    return create_articles_df(
        spark, [*rows, article(-1, category="AB", title=" ", description=" ")]
    )


def test_extra_theme_iterations_do_not_collect_centroids(spark, monkeypatch, caplog):
    articles_df = create_ambiguous_articles(spark)
    collected_sizes = []

    def track_result_size(action):
        def wrapper(df):
            rows = action(df)
            collected_sizes.append(len(pickle.dumps(rows)))
            return rows

        return wrapper

    def measure_collected_bytes(n_passes):
        collected_sizes.clear()
        themes.discover_themes(
            articles_df,
            (),
            3,
            themes.ThemeSearchConfig(tolerance=-1, max_passes=n_passes),
        )
        assert f"after {n_passes} passes" in caplog.text
        return sum(collected_sizes)

    for name in ("collect", "toArrow"):
        monkeypatch.setattr(
            type(articles_df), name, track_result_size(getattr(type(articles_df), name))
        )
    assert measure_collected_bytes(3) - measure_collected_bytes(1) < 1_000


def test_themes_are_independent_of_shard_size(spark, monkeypatch):
    articles_df = create_ambiguous_articles(spark)
    config = themes.ThemeSearchConfig(max_passes=2)
    expected = collect_rows(themes.discover_themes(articles_df, (), 3, config))
    monkeypatch.setattr(themes, "MAX_SHARD_ARTICLES", 100)
    assert_same_rows(themes.discover_themes(articles_df, (), 3, config), expected)
