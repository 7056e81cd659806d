"""End-to-end tests for the command-line interface."""

import pytest

from dateline.cli import main
from dateline.models.naive_bayes import TopicModel
from dateline.plans.catalogue import all_queries
from dateline.sources.workspace import Workspace
from dateline.streaming import summaries
from tests.support.awkward import URLS
from tests.support.tables import event_line, read_table


def dateline(*args):
    main([str(arg) for arg in args])


def corpus_options(data_dir):
    return (
        f"--labelled={data_dir}/labelled_news.parquet",
        f"--war={data_dir}/war_news.parquet",
    )


def test_list_prints_every_query_with_description(capsys):
    dateline("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_accepts_parameters(spark, awkward, tmp_path):
    parameters = "start=2024-01-01", "end=2024-01-01T00:40", "bucket=900"
    dateline(
        "query",
        "articles_over_time",
        awkward,
        *parameters,
        "--save",
        tmp_path / "result",
    )
    timestamps = [
        row["publish_date"] for row in read_table(awkward, "indexed_articles")
    ]
    result = spark.read.parquet(f"{tmp_path}/result").orderBy("bucket_start").collect()
    expected = [
        timestamps.count("20240101000000"),
        timestamps.count("20240101001500"),
        0,
    ]
    assert [row.n_articles for row in result] == expected


def test_preview_reports_displayed_and_total_row_counts(spark, sample, capsys):
    dateline("query", "top_hosts", sample, "k=30", "--rows", 2)
    assert "These are 2 of 30 rows" in capsys.readouterr().out


def test_serve_without_model_exits_with_clear_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="Train one first"):
        dateline("serve", tmp_path, "--once")


def test_pipeline_from_training_to_dashboards(spark, sample, tmp_path):
    workspace = Workspace(spark, tmp_path / "work space")
    dateline("train", workspace.path, *corpus_options(sample))
    dateline(
        "catch-up", workspace.path, "--recorded", sample, "--period", "2023", "--once"
    )
    dateline("forward", workspace.path, "--once")
    dateline("serve", workspace.path, "--once")
    dateline("summarise", workspace.path, "--summary", "delays", "--once")
    complete_df = workspace.staging.articles().filter(
        "title != '' AND description != ''"
    )
    assert workspace.articles.read().count() == complete_df.count() > 0
    delays_df = summaries.batch_delays().table(workspace).read()
    assert delays_df.selectExpr("sum(n_messages)").first()[0] == complete_df.count()

    (tmp_path / "new").mkdir()
    (tmp_path / "new/a.json").write_text('{"category": "CHESS", "headline": "gambit"}')
    dateline(
        "retrain",
        workspace.path,
        *corpus_options(sample),
        "--deliveries",
        tmp_path / "new",
    )
    assert "CHESS" in TopicModel.load(spark, workspace.model_dir).classes
    for command in ("reclassify", "purge", "compact"):
        dateline(command, workspace.path)

    dateline("query", "category_counts", workspace.path, "--save", tmp_path / "counts")
    n_reported = (
        spark.read.parquet(f"{tmp_path}/counts")
        .selectExpr("sum(n_articles)")
        .first()[0]
    )
    assert (
        n_reported
        == complete_df.filter("trim(title || description) != ''").count()
        < complete_df.count()
    )


def test_run_executes_full_pipeline(spark, awkward, tmp_path, capsys):
    dateline(
        "run",
        tmp_path,
        "--recorded",
        awkward,
        "--period",
        "20",
        *corpus_options(awkward),
    )
    assert "|          IT|" in capsys.readouterr().out


def test_batch_and_streaming_share_table_without_duplicates(spark, awkward, tmp_path):
    run_args = "run", tmp_path, "--recorded", awkward, "--period", "20230101000000"
    dateline(*run_args, *corpus_options(awkward))
    dateline("serve", tmp_path, "--once")
    dateline(*run_args)
    keys_df = (
        Workspace(spark, tmp_path).articles.read().select("publish_date", "source_url")
    )
    assert keys_df.count() == keys_df.distinct().count() > 0


def test_watch_ingests_landing_directory(spark, awkward, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/1.export.CSV").write_text(event_line(URLS[3]))
    dateline(
        "watch",
        tmp_path,
        "--landing",
        tmp_path / "landing",
        "--recorded",
        awkward,
        "--once",
    )
    assert Workspace(spark, tmp_path).staging.articles().first().text == "troops border"


def test_unreachable_feed_stages_nothing(spark, tmp_path):
    for _ in range(2):
        dateline(
            "follow", tmp_path, "--last-update", "nowhere://feed.example/last", "--once"
        )
    assert Workspace(spark, tmp_path).staging.reports().isEmpty()
    assert len(list(tmp_path.glob("checkpoints/polls/commits/[0-9]*"))) == 2
