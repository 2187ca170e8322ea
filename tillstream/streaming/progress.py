"""Streaming query listener that records start, per-batch progress and termination events."""

import logging
import math
import threading
import warnings
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from tillstream.schemas import STREAM_PROGRESS
from tillstream.scratch import create_local_df
from tillstream.sources.store import Store

logger = logging.getLogger(__name__)

# Buffered events are flushed when this many accumulate, and once more on close.
EVENTS_PER_WRITE = 50
LAST_EVENT_TIMEOUT_SECONDS = 30


class IncompleteProgress(RuntimeWarning):
    """The progress table is missing a query's termination event, and possibly its final batches."""


class ProgressRecorder(StreamingQueryListener):
    """Writes the named query's events to the store's progress table.

    Also logs a ``[progress]`` line for each batch, which `operators.telemetry.throughput` parses.
    """

    def __init__(self, store: Store, query_name: str):
        self._store = store.create([STREAM_PROGRESS])
        self._query_name = query_name
        self._run_id: str | None = None
        self._unwritten: list[dict] = []
        self._ended = threading.Event()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self._query_name:
            self._run_id = str(event.runId)
            logger.info("[query started] name=%s", event.name)
            self._note("started", datetime.fromisoformat(event.timestamp))

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if str(progress.runId) != self._run_id:
            return
        metrics = {
            "batch_id": progress.batchId,
            "input_rows": progress.numInputRows,
            "input_rows_s": (
                progress.inputRowsPerSecond
                if math.isfinite(progress.inputRowsPerSecond)
                else 0.0
            ),
            "processed_rows_s": (
                progress.processedRowsPerSecond
                if math.isfinite(progress.processedRowsPerSecond)
                else 0.0
            ),
            "trigger_ms": progress.durationMs["triggerExecution"],
        }
        log_format = (
            "[progress] %s batch=%d rows=%d in/s=%.0f processed/s=%.0f trigger_ms=%d"
        )
        logger.info(log_format, self._query_name, *metrics.values())
        self._note("progress", datetime.fromisoformat(progress.timestamp), **metrics)
        if len(self._unwritten) >= EVENTS_PER_WRITE:
            self._write()

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if str(event.runId) == self._run_id:
            logger.info(
                "[query terminated] id=%s error=%s", event.id, event.exception or "none"
            )
            self._note("terminated", datetime.now(UTC), error=event.exception)
            self._ended.set()

    def close(self) -> None:
        """Wait for the termination event, which Spark delivers asynchronously, then flush the remaining events."""
        if self._run_id:
            has_terminated = self._ended.wait(LAST_EVENT_TIMEOUT_SECONDS)
            self._write()
            if not has_terminated:
                message = f"the last events of {self._query_name} did not arrive in time and are not recorded"
                warnings.warn(message, IncompleteProgress, stacklevel=2)

    def _note(self, event: str, occurred_at: datetime, **details: object) -> None:
        run_fields = {"query_name": self._query_name, "run_id": self._run_id}
        self._unwritten.append(
            {**run_fields, "event": event, "occurred_at": occurred_at, **details}
        )

    def _write(self) -> None:
        events, self._unwritten = self._unwritten, []
        # Streams in different modes may run concurrently, so each run uses its own write lane.
        lane = f"progress/{self._query_name}"
        self._store.append(
            STREAM_PROGRESS,
            create_local_df(self._store.spark, events, STREAM_PROGRESS.ddl),
            lane,
        )


@contextmanager
def recording_progress(store: Store, query_name: str) -> Iterator[None]:
    """Record progress events for the named query, which must start and stop inside the ``with`` block."""
    recorder = ProgressRecorder(store, query_name)
    store.spark.streams.addListener(recorder)
    try:
        yield
    finally:
        try:
            recorder.close()
        finally:
            store.spark.streams.removeListener(recorder)
