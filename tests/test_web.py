"""Tests for live HTTP fetching using fake fetchers. No test opens a network connection."""

import email.message
import io
import time
import urllib.error
from types import SimpleNamespace

import pytest

from dateline.jobs import ingest
from dateline.plans.events import fetch_pages
from dateline.sources import http
from dateline.sources.http import Response
from dateline.sources.web import LiveWeb
from dateline.sources.workspace import Workspace
from dateline.streaming.runner import start_foreach_batch
from tests.support.awkward import URLS
from tests.support.tables import event_line, export_url, make_html_page, make_zip


def make_fake_fetcher(responses: dict, request_log):
    def fetcher(url, timeout):
        with open(request_log, "a") as log:
            log.write(f"{url}|{timeout}\n")
        return responses[url]

    return fetcher


def test_each_page_is_requested_once_and_failures_do_not_stop_the_job(
    spark, awkward, tmp_path
):
    responses = {
        URLS[0]: Response(404, b"n\xe9", "latin-1"),
        URLS[1]: Response(200, b""),
    }
    web = LiveWeb(
        f"{tmp_path}/crawl", make_fake_fetcher(responses, tmp_path / "requests")
    )
    pages_df = fetch_pages(spark, awkward, web=web)
    assert dict(pages_df.filter("fetched").drop("fetched").collect()) == {
        URLS[0]: "né",
        URLS[1]: "",
    }
    requests = (tmp_path / "requests").read_text().splitlines()
    assert sorted(requests) == sorted(
        f"{row.source_url}|30.0" for row in pages_df.collect()
    )


def test_backfill_fetches_all_inputs_over_http(spark, tmp_path):
    valid_url = export_url("20240101000000")
    missing_url = export_url("20240101001500")
    lines = "\n".join(map(event_line, URLS[:2]))
    responses = {
        "http://feed.example/list": Response(
            200, f"1 a {valid_url}\n2 b {missing_url}\n".encode()
        ),
        valid_url: Response(200, make_zip(("20240101000000.export.CSV", lines))),
        URLS[0]: Response(200, make_html_page("Goal", "team").encode()),
    }
    web = LiveWeb(
        f"{tmp_path}/crawl", make_fake_fetcher(responses, tmp_path / "requests")
    )
    staging = Workspace(spark, tmp_path).staging
    ingest.backfill(
        web.manifest(spark, "http://feed.example/list"), web, staging, "2024"
    )

    assert sorted(row.text for row in staging.articles().collect()) == [
        " ",
        "Goal team",
    ]
    batch_statuses = dict(staging.reports().select("batch_id", "status").collect())
    assert batch_statuses == {valid_url: "staged", missing_url: "failed"}
    assert len((tmp_path / "requests").read_text().splitlines()) == 5
    with pytest.raises(ConnectionError):
        web.manifest(spark, "http://feed.example/wrong")


def test_retry_after_crash_reuses_cached_responses_but_next_run_refetches(
    spark, tmp_path, monkeypatch
):
    archive_url = export_url("20240101000000")
    request_log = tmp_path / "requests"
    responses = {
        archive_url: Response(
            200, make_zip(("20240101000000.export.CSV", event_line(URLS[0])))
        ),
        URLS[0]: Response(200, make_html_page("Goal", "team").encode()),
    }
    manifest_df = spark.createDataFrame([(f"1 a {archive_url}",)], "line string")
    staging = Workspace(spark, tmp_path).staging

    def backfill_and_count_requests() -> int:
        web = LiveWeb(f"{tmp_path}/crawl", make_fake_fetcher(responses, request_log))
        ingest.backfill(manifest_df, web, staging, "2024")
        return len(request_log.read_text().splitlines())

    def simulate_crash(*_):
        raise RuntimeError("crash staged by the test")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="staged by the test"
    ):
        patch.setattr(type(staging), "publish", simulate_crash)
        backfill_and_count_requests()
    assert backfill_and_count_requests() == 2
    assert [row.text for row in staging.articles().collect()] == ["Goal team"]
    assert backfill_and_count_requests() == 4


def test_tasks_are_sized_by_url_count_and_flush_at_byte_threshold(spark, monkeypatch):
    monkeypatch.setattr(http, "URLS_PER_TASK", 50)
    monkeypatch.setattr(http, "FLUSH_BYTES", 100)
    urls_df = spark.range(600).selectExpr("string(id) AS url")
    responses_df = http.request_all(
        urls_df, lambda url, _: Response(200, 10 * url.encode()), as_text=True
    )
    rows = responses_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert sorted(row.body for row in rows) == sorted(10 * str(n) for n in range(600))
    assert len({row.task for row in rows}) == 12


def test_stalled_request_times_out():
    start_time = time.monotonic()
    assert (
        http.try_fetch(lambda url, timeout: time.sleep(5), "http://a.example/", 0.1)
        is None
    )
    assert time.monotonic() - start_time < 2


def test_rejects_non_http_urls(tmp_path):
    (tmp_path / "private.txt").write_text("not for the feed")
    for url in [
        (tmp_path / "private.txt").as_uri(),
        "data:,x",
        "ftp://a.example/",
        "a.example/x",
    ]:
        assert http.try_fetch(http.http_get, url) is None


def test_http_error_is_returned_as_response(monkeypatch):
    def raise_forbidden(url, timeout):
        headers = email.message.Message()
        headers["Content-Type"] = "text/html; charset=latin-1"
        raise urllib.error.HTTPError(
            url, 403, "Forbidden", headers, io.BytesIO(b"caf\xe9")
        )

    monkeypatch.setattr(
        http, "_web_only_opener", lambda: SimpleNamespace(open=raise_forbidden)
    )
    response = http.http_get("http://a.example/", 1)
    assert (response.status, response.text()) == (403, "café")


@pytest.mark.parametrize("charset", [None, "no-such-charset", "hex", "idna"])
def test_missing_or_invalid_charset_falls_back_to_utf8(charset):
    assert Response(200, b"\xc3\xa9\xff", charset).text() == "é\ufffd"


def test_poll_can_be_replayed_from_offsets():
    reader = http.PollReader(
        "http://feed.example/last", lambda *_: Response(200, b"1 a u")
    )
    rows, end_offset = reader.read(reader.initialOffset())
    [poll] = rows
    assert (poll[0], poll[2]) == (0, "1 a u")
    assert list(reader.readBetweenOffsets(reader.initialOffset(), end_offset)) == [poll]


def test_failed_polls_do_not_stop_the_stream(spark, tmp_path):
    polls = []
    stream_df = http.read_poll_stream(spark, "nowhere://feed.example/last")
    query = start_foreach_batch(
        stream_df,
        lambda batch_df, _: polls.extend(batch_df.collect()),
        tmp_path,
        "1 second",
    )
    deadline = time.monotonic() + 60
    while len(polls) < 2 and time.monotonic() < deadline:
        query.awaitTermination(0.5)
    query.stop()
    assert [(poll.poll_id, poll.body) for poll in polls[:2]] == [(0, None), (1, None)]
