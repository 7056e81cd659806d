"""Helpers for starting, stopping and awaiting streaming queries.

Every streaming job takes a ``checkpoint_dir`` and a trigger interval ``every``. Without an interval
it processes the available data and stops; with one it keeps running. Both use the same checkpoint.
"""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dateline.sources.versioned_table import MicroBatch

FLUSH_INTERVAL = "3 seconds"
POLL_INTERVAL = "1 minute"


def start(
    writer: DataStreamWriter, checkpoint_dir: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.trigger(**trigger)
        .option("checkpointLocation", str(checkpoint_dir))
        .start()
    )


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, MicroBatch], object],
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Call ``batch_handler`` on each micro-batch. The last batch is replayed after a crash."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, MicroBatch(query_id, batch_id))

    return start(
        stream_df.writeStream.foreachBatch(process_batch), checkpoint_dir, every
    )


def stop_when_idle(query: StreamingQuery, timeout_seconds: float = 120) -> None:
    """Stop a query, between micro-batches if possible. If it has failed, raise its error."""
    deadline = time.monotonic() + timeout_seconds
    while not query.awaitTermination(0.05) and time.monotonic() < deadline:
        status = query.status
        if not status["isTriggerActive"] and not status["message"].startswith(
            "Initializing"
        ):
            break
    query.stop()


def await_all_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
