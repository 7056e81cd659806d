"""HTTP requests from Spark tasks, and a streaming source that polls a URL."""

import contextlib
import json
import math
import threading
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, as_completed, wait
from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from dateline.runtime import materialize, register_pickle_by_value
from dateline.sources.tables import SCHEMAS

register_pickle_by_value(__name__)

REQUEST_SECONDS = 30.0
REQUESTS_PER_TASK = 32

# Limits how many requests are repeated when a task is retried.
URLS_PER_TASK = 2_000
# Flush buffered responses at this size; a task holds only the buffer and in-flight requests.
FLUSH_BYTES = 8 << 20


class Response(NamedTuple):
    """An HTTP response with any status code."""

    status: int
    body: bytes
    charset: str | None = None

    def text(self) -> str:
        """Decode the body with its declared charset, or UTF-8 if that is missing or unknown."""
        try:
            body = self.body.decode(self.charset or "utf-8", "replace").encode()
        except (LookupError, ValueError):
            body = self.body
        return body.decode("utf-8", "replace")


Fetcher = Callable[[str, float], Response]
"""A callable that fetches a URL with a timeout in seconds and raises on failure."""


def http_get(url: str, seconds: float) -> Response:
    """GET a URL. Only HTTP and HTTPS are allowed, so feed URLs cannot access local files."""
    return _send(urllib.request.Request(url), seconds)


def http_put_json(url: str, content: dict) -> Response:
    """PUT a JSON document."""
    body = json.dumps(content).encode()
    headers = {"Content-Type": "application/json"}
    return _send(
        urllib.request.Request(url, body, headers, method="PUT"), REQUEST_SECONDS
    )


def try_fetch(
    fetcher: Fetcher, url: str, seconds: float = REQUEST_SECONDS
) -> Response | None:
    """Fetch a URL without retries, returning None on any error or timeout."""
    responses = []

    def fetch() -> None:
        with contextlib.suppress(Exception):
            responses.append(fetcher(url, seconds))

    # Use a separate thread to enforce the timeout even if the DNS lookup hangs.
    thread = threading.Thread(target=fetch, daemon=True)
    thread.start()
    thread.join(seconds)
    return responses[0] if responses else None


def request_all(
    urls_df: DataFrame,
    fetcher: Fetcher,
    as_text: bool,
    seconds: float = REQUEST_SECONDS,
) -> DataFrame:
    """Fetch each distinct ``url``, returning ``http_status`` and ``body`` (both null on failure).

    URLs are partitioned round-robin rather than by host, to avoid skew from large publishers.
    Every action on the result repeats the requests, so write it to storage before using it.
    """
    body_type = pa.string() if as_text else pa.binary()
    schema = pa.schema(
        [("url", pa.string()), ("http_status", pa.int32()), ("body", body_type)]
    )

    def fetch_row(url: str) -> dict:
        response = try_fetch(fetcher, url, seconds)
        if response is None:
            return {"url": url}
        body = response.text() if as_text else response.body
        return {"url": url, "http_status": response.status, "body": body}

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in _map_concurrently(
            fetch_row, (url for b in batches for url in b["url"].to_pylist())
        ):
            buffer.append(row)
            buffer_size += len(row.get("body", ""))
            if buffer_size >= FLUSH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    distinct_df = materialize(urls_df.select("url").distinct())
    cores = urls_df.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = distinct_df.repartition(
        max(cores, math.ceil(distinct_df.count() / URLS_PER_TASK))
    )
    return repartitioned_df.mapInArrow(fetch_partition, from_arrow_schema(schema))


def read_poll_stream(spark: SparkSession, url: str) -> DataFrame:
    """Return a stream with the ``feed_polls`` schema that polls ``url`` once per trigger."""
    spark.dataSource.register(PollSource)
    return spark.readStream.format(PollSource.name()).option("url", url).load()


class PollSource(DataSource):
    """The streaming data source used by ``read_poll_stream``."""

    def schema(self) -> str:
        return SCHEMAS["feed_polls"]

    def simpleStreamReader(self, schema: StructType) -> "PollReader":
        return PollReader(self.options["url"])


class PollReader(SimpleDataSourceStreamReader):
    """Polls once per trigger, storing the response in the offset for replay after a restart."""

    def __init__(self, url: str, fetcher: Fetcher = http_get):
        self.url = url
        self.fetcher = fetcher

    def initialOffset(self) -> dict:
        return {"poll_id": -1}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        response = try_fetch(self.fetcher, self.url)
        body = response.text() if response else None
        end = {
            "poll_id": start["poll_id"] + 1,
            "polled_at": int(time.time()),
            "body": body,
        }
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return iter(
            [
                (
                    end["poll_id"],
                    datetime.fromtimestamp(end["polled_at"], UTC),
                    end["body"],
                )
            ]
        )


def _map_concurrently(
    func: Callable[[str], dict], urls: Iterable[str]
) -> Iterator[dict]:
    """Apply ``func`` to URLs in a thread pool, yielding results in completion order.

    Applies backpressure: once the pool is full, new requests wait until a result is consumed.
    """
    with ThreadPoolExecutor(REQUESTS_PER_TASK) as pool:
        pending = set()
        for url in urls:
            if len(pending) == REQUESTS_PER_TASK:
                done, pending = wait(pending, return_when=FIRST_COMPLETED)
                yield from (future.result() for future in done)
            pending.add(pool.submit(func, url))
        yield from (future.result() for future in as_completed(pending))


def _send(request: urllib.request.Request, seconds: float) -> Response:
    deadline = time.monotonic() + seconds
    try:
        response = _web_only_opener().open(request, timeout=seconds)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        chunks = []
        while chunk := response.read1(1 << 16):
            if time.monotonic() > deadline:
                raise TimeoutError(request.full_url)
            chunks.append(chunk)
        return Response(
            response.status, b"".join(chunks), response.headers.get_content_charset()
        )


def _web_only_opener() -> urllib.request.OpenerDirector:
    opener = urllib.request.OpenerDirector()
    for handler in (
        urllib.request.ProxyHandler,
        urllib.request.HTTPHandler,
        urllib.request.HTTPSHandler,
        urllib.request.UnknownHandler,
        urllib.request.HTTPRedirectHandler,
        urllib.request.HTTPDefaultErrorHandler,
        urllib.request.HTTPErrorProcessor,
    ):
        opener.add_handler(handler())
    return opener
