"""Incremental maintenance of rollup tables from a stream of inserted facts.

Each batch appends partial aggregates without reading stored data, so its cost scales with the batch size rather than
the table history. There is also no streaming state to expire: sessions never close and late rows are never dropped.
Partial aggregates are merged on read and permanently compacted by `jobs.maintenance.compact_rollups`.
"""

from contextlib import nullcontext

from pyspark.sql import DataFrame

from tillstream.operators.rollups import required_columns
from tillstream.scratch import spooled
from tillstream.sources.rollup_writes import add_to_rollups
from tillstream.sources.store import LOAD_LANE, Store
from tillstream.streaming.batches import (
    AVAILABLE_NOW,
    get_batch_name,
    run_name,
    start_stream,
    stopping,
)

ROLLUP_STREAM = "rollups"


def run_rollup_maintenance(
    store: Store,
    inserts: DataFrame,
    trigger_seconds: float | None = AVAILABLE_NOW,
    spool: bool = True,
) -> None:
    """Aggregate inserted rows into the store's existing rollups. Batch retries are idempotent.

    Use this for facts from external sources; the store's own load already updates its rollups. Each batch is
    materialized once and shared by all rollups. Disable ``spool`` when the source is Parquet files, since each rollup
    can then read just the columns it needs directly.
    """

    def update_rollups(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = get_batch_name(batch_df, batch_id)
        if not lane.has_applied(batch_name):
            with lane.change(batch_name) as txn, (
                spooled(batch_df) if spool else nullcontext(batch_df)
            ) as facts:
                add_to_rollups(txn, rollups, facts)

    with store.loading():
        lane = store.lane(LOAD_LANE)
        rollups = store.kept_rollups()
        projected = inserts.select(*required_columns(rollups))
        query = start_stream(
            projected,
            update_rollups,
            run_name(ROLLUP_STREAM),
            store.checkpoint(ROLLUP_STREAM),
            trigger_seconds,
        )
        with stopping(query):
            query.awaitTermination()
