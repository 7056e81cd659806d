"""Prefetch query results concurrently for tests, since small queries leave most cores idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from tests.support.compare import collect_rows


@contextmanager
def running_ahead(
    spark, data_dir: str, queries: Iterable[Callable]
) -> Iterator[Callable]:
    """Run queries in the background and yield a function that returns a query's rows.

    The yielded function re-raises any exception from the query.
    """

    def run_query(query: Callable) -> list[dict]:
        return collect_rows(query(spark.newSession(), data_dir))

    def get_rows(query: Callable) -> list[dict]:
        return run_query(query) if futures[query].cancel() else futures[query].result()

    pool = ThreadPoolExecutor(3)
    futures = {query: pool.submit(run_query, query) for query in queries}
    try:
        yield get_rows
    finally:
        pool.shutdown(cancel_futures=True)
