"""Helpers for starting and awaiting ``foreachBatch`` streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from demandcast.sources import folders
from demandcast.sources.table import BatchId

POLL_SECONDS = 0.2


def for_each_batch(
    stream_df: DataFrame,
    output: str,
    name: str,
    handler: Callable[[DataFrame, BatchId], object],
    every: str | None,
) -> StreamingQuery:
    """Start a query that triggers at an interval such as ``"1 minute"``, or uses ``availableNow`` if none is given.

    The checkpoint is stored in the output directory. The tables there track that checkpoint's batch IDs, so the
    directory must be kept, moved or deleted as a whole.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_number: handler(
                batch_df, BatchId(name, batch_number)
            )
        )
        .option("checkpointLocation", folders.join(output, "_checkpoints", name))
        .trigger(**trigger)
        .start()
    )


def await_caught_up(query: StreamingQuery) -> None:
    """Block until a running query has processed all input that arrived before this call."""
    # The first call can return early if an in-flight trigger polled the source just before the data arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. On the first failure, stop the others and raise the error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()
