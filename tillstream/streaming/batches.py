"""Shared helpers for ``foreachBatch`` streams with an available-now or processing-time trigger."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchSink = Callable[[DataFrame, int], None]

# Trigger value that processes all available data and then stops.
AVAILABLE_NOW = None


def run_name(stream_name: str) -> str:
    """Return a unique query name per run. Spark rejects duplicate active query names, even on different stores."""
    return f"{stream_name}.{uuid4().hex[:8]}"


def start_stream(
    df: DataFrame,
    sink: BatchSink,
    query_name: str,
    checkpoint: str,
    trigger_seconds: float | None = AVAILABLE_NOW,
    output_mode: str = "append",
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if trigger_seconds is AVAILABLE_NOW
        else {"processingTime": f"{trigger_seconds} seconds"}
    )
    writer = (
        df.writeStream.foreachBatch(sink).outputMode(output_mode).trigger(**trigger)
    )
    return writer.start(queryName=query_name, checkpointLocation=checkpoint)


@contextmanager
def stopping(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop the query on exit, so that an interrupt does not leave it running."""
    try:
        yield query
    finally:
        query.stop()


def get_batch_name(batch_df: DataFrame, batch_id: int) -> str:
    """Return a name for the current micro-batch that is stable across restarts and unique to its checkpoint."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    if query_id is None:
        raise RuntimeError("not called from within a micro-batch")
    return f"{query_id}-{batch_id}"
