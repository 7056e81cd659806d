"""Compare queries that read ZIP, HTML or CSV against pure-Python reference implementations."""

from collections import Counter, defaultdict

import pytest

from dateline.plans import corpus, events, events_sql, feed, ingest, models, models_sql
from dateline.plans.corpus_sql import BUILD_TRAINING_SET, READ_LABELLED_FILES
from dateline.plans.shared_sql import top_category_by_country, url_host
from tests.support import brute_force
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import read_table, write_table

OUTCOMES = ("ok", "failed", "no_metadata", "error_title")


def test_unpack_archives(spark, data_dir):
    expected = [
        {
            "archive_url": url,
            "file_name": name,
            "publish_date": name.split(".")[0],
            "row_idx": row_idx,
            "line": line,
        }
        for url, (name, lines) in brute_force.readable_archives(data_dir).items()
        for row_idx, line in enumerate(lines)
    ]
    assert_same_rows(feed.unpack_archives(spark, data_dir), expected)


def test_reconcile_exports(spark, data_dir):
    listed = brute_force.listed(data_dir)
    announced = {url for url in brute_force.announced(data_dir) if "export" in url}
    states = {url: ("absent", None) for url in listed | announced}
    for row in read_table(data_dir, "export_archives"):
        states[row["archive_url"]] = (
            "failed" if row["zip_bytes"] is None else "unreadable"
        ), None
    for url, (_, lines) in brute_force.readable_archives(data_dir).items():
        states[url] = "ok", len(lines)
    expected = [
        {
            "archive_url": url,
            "listed": url in listed,
            "announced": url in announced,
            "status": status,
            "n_lines": n_lines,
        }
        for url, (status, n_lines) in states.items()
    ]
    assert_same_rows(feed.reconcile_exports(spark, data_dir), expected)


def test_extract_page_metadata(spark, data_dir):
    expected = [
        {"fetch_id": row["fetch_id"], "source_url": row["source_url"]}
        | brute_force.parse_metadata(row["html"])
        for row in read_table(data_dir, "page_fetches")
    ]
    assert_same_rows(events.extract_page_metadata(spark, data_dir), expected)


def test_clean_page_text(spark, data_dir):
    texts = brute_force.page_texts(data_dir)
    expected = [{"source_url": url, **text} for url, text in texts.items()]
    assert_same_rows(events.clean_page_text(spark, data_dir), expected)


def test_scrape_outcomes_by_host(spark, data_dir):
    counts_by_host = defaultdict(Counter)
    sql = f"SELECT DISTINCT source_url, {url_host('source_url')} AS host FROM page_fetches"
    for row in run_sql(data_dir, sql):
        counts_by_host[row["host"]][
            brute_force.get_page_text(data_dir, row["source_url"])["outcome"]
        ] += 1
    expected = [
        {
            "host": host,
            "n_urls": counts.total(),
            **{f"n_{outcome}": counts[outcome] for outcome in OUTCOMES},
            "ok_share": counts["ok"] / counts.total(),
        }
        for host, counts in counts_by_host.items()
    ]
    assert_same_rows(events.scrape_outcomes_by_host(spark, data_dir), expected)


@pytest.fixture
def enriched(data_dir):
    cleaned = run_sql(data_dir, events_sql.CLEAN_EVENTS)
    return [
        event | brute_force.get_page_text(data_dir, event["source_url"])
        for event in cleaned
    ]


def test_enrich_events(spark, data_dir, enriched):
    assert_same_rows(events.enrich_events(spark, data_dir), enriched)


def test_scrape_yield_by_batch(spark, data_dir, enriched):
    counts_by_file = defaultdict(Counter)
    for row in enriched:
        counts_by_file[row["file_name"]][row["outcome"]] += 1
    expected = [
        {
            "file_name": file_name,
            "n_events": counts.total(),
            **{
                f"n_{outcome}": counts[outcome]
                for outcome in (*OUTCOMES, "not_fetched")
            },
            "ok_share": counts["ok"] / counts.total(),
        }
        for file_name, counts in counts_by_file.items()
    ]
    assert_same_rows(events.scrape_yield_by_batch(spark, data_dir), expected)


def test_stream_new_batches(spark, data_dir, enriched):
    scraped = [row for row in enriched if row.pop("outcome") == "ok"]
    expected = [row for row in scraped if row["title"] and row["description"]]
    assert_same_rows(ingest.stream_new_batches(spark, data_dir), expected)


def test_backfill_history(spark, data_dir):
    expected = brute_force.staged(data_dir, brute_force.listed(data_dir, "20"))
    assert_same_rows(ingest.backfill_history(spark, data_dir), expected)


def test_follow_live_feed(spark, data_dir):
    expected = brute_force.staged(data_dir, brute_force.announced(data_dir))
    assert_same_rows(ingest.follow_live_feed(spark, data_dir), expected)


def test_backfill_and_follow(spark, data_dir):
    backfill_urls = brute_force.listed(data_dir, "2023")
    live_urls = brute_force.announced(data_dir)
    expected = []
    for url in backfill_urls | live_urls:
        if rows := brute_force.staged(data_dir, {url}):
            outcomes = [
                brute_force.get_page_text(data_dir, row["source_url"])["outcome"]
                for row in rows
            ]
            expected.append(
                {
                    "archive_url": url,
                    "publish_date": rows[0]["publish_date"],
                    "in_backfill": url in backfill_urls,
                    "in_live": url in live_urls,
                    "n_rows": len(rows),
                    "n_scraped": outcomes.count("ok"),
                }
            )
    assert_same_rows(ingest.backfill_and_follow(spark, data_dir), expected)


def test_feed_to_dashboard(spark, data_dir):
    staged = brute_force.staged(data_dir, brute_force.listed(data_dir, "20"))
    scraped = [
        row for row in staged if row["title"].strip() and row["description"].strip()
    ]
    sql = models_sql.with_model("(FROM scraped)") + top_category_by_country(
        "(SELECT country_code, predicted AS category FROM classified)"
    )
    expected = run_sql(data_dir, sql, scraped=scraped)
    assert_same_rows(ingest.feed_to_dashboard(spark, data_dir), expected)


def test_read_war_files(spark, data_dir):
    expected = brute_force.war_records(read_table(data_dir, "corpus_files"))
    assert_same_rows(corpus.read_war_files(spark, data_dir), expected)


def test_retrain_with_new_files(spark, data_dir, tmp_path):
    write_table(tmp_path, "labelled_news", run_sql(data_dir, READ_LABELLED_FILES))
    write_table(
        tmp_path,
        "war_news",
        brute_force.war_records(read_table(data_dir, "corpus_files")),
    )
    train_sql = """(SELECT category, text FROM split WHERE side = 'train'
                   UNION ALL SELECT category, text FROM delivered)"""
    sql = f"""
        SELECT old.* RENAME (predicted AS predicted_before), new.predicted AS predicted_after
        FROM ({models_sql.TRAIN_TOPIC_MODEL}) old
        JOIN ({models_sql.with_model(train=train_sql)} FROM classified) new
        USING (corpus, record_id)"""
    expected = run_sql(data_dir, sql, delivered=run_sql(tmp_path, BUILD_TRAINING_SET))
    assert any(row["predicted_before"] != row["predicted_after"] for row in expected)
    assert_same_rows(models.retrain_with_new_files(spark, data_dir), expected)
