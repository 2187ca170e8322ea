"""The load job: stream the log, score every record, and write each micro-batch to a sink."""

import logging
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from tillstream.operators import ledger
from tillstream.operators.ledger import LOAD_NAME, OffsetRange
from tillstream.operators.scoring import select_required_columns, score_records
from tillstream.schemas import LEDGER
from tillstream.scratch import materialize
from tillstream.sources.log import Log, Reading
from tillstream.sources.store import Store
from tillstream.streaming.batches import (
    AVAILABLE_NOW,
    BatchSink,
    run_name,
    start_stream,
    stopping,
)
from tillstream.streaming.progress import recording_progress
from tillstream.streaming.sinks import BatchHook, ReportSink, StoreSink, discard
from tillstream.streaming.windows import WindowSink, start_window_stream

logger = logging.getLogger(__name__)

MODES = ("clean", "window")
SINKS = ("store", "report", "noop")


@dataclass(frozen=True)
class Load:
    """Configuration for a load job.

    Mode ``clean`` validates and deduplicates each batch for its ``sink``: ``store`` persists it, ``report`` is a dry
    run and ``noop`` discards the result. Mode ``window`` maintains the hourly funnel instead. ``trigger_seconds`` is
    the trigger interval; if unset, the load processes all available records and stops. ``resume`` filters out records
    covered by the ledger before parsing, which saves work when the checkpoint is lost and much of the log is already
    loaded. ``on_batch`` receives a batch's scored records and can add writes to that batch's transaction.
    """

    mode: str = "clean"
    sink: str = "store"
    reading: Reading = Reading()
    trigger_seconds: float | None = AVAILABLE_NOW
    resume: bool = False
    record_progress: bool = False
    query_name: str = LOAD_NAME
    on_batch: BatchHook | None = None

    def __post_init__(self) -> None:
        if self.mode not in MODES or self.sink not in SINKS:
            raise ValueError(f"mode must be one of {MODES} and sink one of {SINKS}")

    @property
    def stream_name(self) -> str:
        """A name specific to the mode or sink, so each consumes the log independently from its own checkpoint."""
        return f"{self.query_name}_{self.sink if self.mode == 'clean' else self.mode}"


def run_load(store: Store, log: Log, load: Load = Load()) -> None:
    """Run a load until it has processed all available records, fails or is interrupted."""
    with running_load(store, log, load) as query:
        query.awaitTermination()


@contextmanager
def running_load(
    store: Store, log: Log, load: Load = Load()
) -> Iterator[StreamingQuery]:
    """Start a load, resuming from its checkpoint if one exists, and stop it on exit."""
    checkpoint = store.checkpoint(load.stream_name)
    query_name = run_name(load.stream_name)
    with ExitStack() as stack:
        if (load.mode, load.sink) == ("clean", "store"):
            stack.enter_context(store.loading())
        if load.record_progress:
            stack.enter_context(recording_progress(store, query_name))
        records_df = log.stream(store.spark, load.reading, checkpoint)
        if load.resume:
            ledger_df = ledger.filter_by_query(store.read(LEDGER), load.query_name)
            records_df = ledger.pending(
                records_df,
                materialize(ledger.covered_ranges(ledger_df, log.read(store.spark))),
            )
        scored_df = score_records(records_df)
        if load.mode == "window":
            query = start_window_stream(
                scored_df,
                WindowSink(store),
                query_name,
                checkpoint,
                load.trigger_seconds,
            )
        else:
            sink = _build_sink(store, log, load, checkpoint)
            query = start_stream(
                select_required_columns(scored_df),
                sink,
                query_name,
                checkpoint,
                load.trigger_seconds,
            )
        yield stack.enter_context(stopping(query))


def _build_sink(store: Store, log: Log, load: Load, checkpoint: str) -> BatchSink:
    if load.sink == "report":
        return ReportSink(store)
    if load.sink == "noop":
        return discard
    return StoreSink(
        store,
        load.query_name,
        batch_size=load.reading.batch_size,
        start_offsets=log.start_offsets(store.spark, load.reading, checkpoint),
        on_skipped=(
            partial(log.require_retained, store.spark)
            if load.reading.fail_on_data_loss
            else _warn_skipped_offsets
        ),
        on_batch=load.on_batch,
    )


def _warn_skipped_offsets(skipped: list[OffsetRange]) -> None:
    logger.warning(
        "the load may have passed over offsets within %s", ledger.signature(skipped)
    )
