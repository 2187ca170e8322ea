"""Catch up with the log by resuming an interrupted load or draining a backlog."""

from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.numbers import total
from tillstream.functions.sql import named_columns
from tillstream.operators import ledger
from tillstream.operators.combine import union_by_name
from tillstream.operators.scoring import valid_events
from tillstream.schemas import (
    FACTS,
    DEDUP_KEY,
    LEDGER,
    POSITION,
    QUARANTINE,
    RESUME_COUNTS,
)
from tillstream.scratch import pin
from tillstream.sources.changes import Transaction
from tillstream.sources.log import Log, Reading
from tillstream.sources.store import REPLACED, Store
from tillstream.streaming.load import Load, run_load

_GRAIN = ("event_date", "event_type")


def resume_load(store: Store, log: Log, read_options: Reading = Reading()) -> DataFrame:
    """Load every log record that the ledger does not cover, including gaps.

    Returns, per day and event type, the distinct event counts before and after, and the number of valid records loaded.
    The event count grows by less than that if records are duplicates or were already stored without a ledger row.

    Each batch commits its counts together with its rows, and the counts persist in the store until the job finishes.
    A restarted job therefore still reports on everything loaded since the first attempt.
    """

    def append_batch_counts(txn: Transaction, scored: DataFrame) -> None:
        ingested_at = txn.staged(FACTS).agg(F.max("ingested_at")).scalar()
        record_counts = (
            valid_events(scored)
            .groupBy(*_GRAIN)
            .agg(*named_columns(records="count(*)"))
        )
        txn.append(RESUME_COUNTS, record_counts.withColumn("ingested_at", ingested_at))

    run_load(
        store,
        log,
        Load(reading=read_options, resume=True, on_batch=append_batch_counts),
    )
    batch_counts = store.create([RESUME_COUNTS]).read(RESUME_COUNTS)
    min_ts, max_ts = batch_counts.selectExpr(
        "min(unix_micros(ingested_at))", "max(unix_micros(ingested_at))"
    ).first()
    is_new = (
        f"unix_micros(ingested_at) BETWEEN {min_ts} AND {max_ts}" if min_ts else "false"
    )
    events = (
        store.read(FACTS)
        .groupBy("event_date", *DEDUP_KEY)
        .agg(*named_columns(is_new=f"every({is_new})"))
    )
    aggs = named_columns(
        events_before="count_if(NOT is_new)",
        records_loaded=total("records"),
        events_after="count(is_new)",
    )
    summary = pin(union_by_name([events, batch_counts]).groupBy(*_GRAIN).agg(*aggs))
    store.files.move(
        store.path(RESUME_COUNTS),
        f"{store.root}/{REPLACED}/{uuid4().hex}/{RESUME_COUNTS.name}",
    )
    return summary


def drain_backlog(
    store: Store, log: Log, read_options: Reading = Reading()
) -> DataFrame:
    """Load the backlog in batches of at most ``read_options.batch_size`` records, and report each record's outcome.

    Returns one row per ledger position with its ``batch_id``, its ``reject_reason`` if quarantined, and whether it was
    ``stored`` as a fact. On restart, records from completed batches are skipped without being parsed.
    """
    # Without per-trigger limits, the backlog is batched in log position order, regardless of file boundaries.
    run_load(
        store,
        log,
        Load(
            reading=replace(
                read_options, files_per_trigger=None, bytes_per_trigger=None
            ),
            resume=True,
        ),
    )
    outcomes = [
        ledger.explode_offsets(ledger.filter_by_query(store.read(LEDGER)), "batch_id"),
        store.read(QUARANTINE).select(*POSITION, "reject_reason"),
        store.read(FACTS).selectExpr(*POSITION, "true AS stored"),
    ]
    aggs = named_columns(
        batch_id="max(batch_id)",
        reject_reason="max(reject_reason)",
        stored="count(stored) > 0",
    )
    return (
        union_by_name(outcomes)
        .groupBy(*POSITION)
        .agg(*aggs)
        .filter("batch_id IS NOT NULL")
    )
