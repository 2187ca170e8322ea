"""Repair rollups from the current facts: full rebuilds, per-day drift repair, and backfills after a schema change."""

import logging

from pyspark.sql import DataFrame

from tillstream.concurrency import map_in_parallel
from tillstream.functions.numbers import money_total, total
from tillstream.functions.sql import named_columns, is_in
from tillstream.jobs.audit import run_ledger_checks, run_rollup_checks
from tillstream.jobs.maintenance import compact_facts, summarize_rollups
from tillstream.jobs.outcome import Outcome, finalize_job
from tillstream.operators.combine import union_by_name
from tillstream.operators.drilldown import distinct_dates
from tillstream.operators.reconcile import daily_drift
from tillstream.operators.rollups import (
    CARD_SKETCHES,
    DAILY_BUYERS,
    DAILY_FUNNEL,
    HOURLY_ACTIVITY,
    ROLLUPS,
    required_columns,
)
from tillstream.schemas import FACTS
from tillstream.scratch import materialize, pin
from tillstream.sources.rollup_writes import refresh_days, replace_rollups
from tillstream.sources.store import Store

logger = logging.getLogger(__name__)


def rebuild(
    store: Store,
    log: DataFrame,
    confirm: bool = False,
    force: bool = False,
    compact: bool = False,
) -> Outcome:
    """Replace all seven rollups at once, verify them and the ledger, and return one summary row per rollup.

    Rebuilding during a load requires ``force``, because facts added concurrently would be missing from the new rollups.
    ``compact`` compacts the facts first; compaction never runs during a load.
    """
    if not confirm:
        raise ValueError("rebuilding replaces every rollup and must be confirmed")
    if compact:
        compact_facts(store)
    facts = replace_all_rollups(store, force)
    rollups = store.rollups()
    check_results = pin(
        run_rollup_checks(rollups, facts, facts).unionByName(
            run_ledger_checks(store, log)
        )
    )
    return finalize_job(
        store, "rebuild_aggregates", summarize_rollups(rollups), check_results
    )


def replace_all_rollups(store: Store, allow_concurrent_load: bool = False) -> DataFrame:
    """Rebuild the seven rollups and the card sketches from a snapshot of the current facts, and return the snapshot."""
    with store.change(allow_concurrent_load) as txn:
        facts = store.snapshot(required_columns(ROLLUPS))
        replace_rollups(txn, [*ROLLUPS, CARD_SKETCHES], facts)
    return facts


def repair_drift(store: Store) -> DataFrame:
    """Rebuild every rollup for the days on which the daily funnel does not match the facts.

    Returns each day's pre-repair metrics and a ``repaired`` flag.
    """
    with store.change() as txn:
        facts = store.current_facts()
        expected = materialize(DAILY_FUNNEL.build(facts))
        drift = pin(daily_drift(store.read(DAILY_FUNNEL.table), expected))
        days = distinct_dates(drift.filter("drifted"))
        if days:
            day_filter = is_in("event_date", days)
            txn.replace_partitions(
                DAILY_FUNNEL.table, days, expected.filter(day_filter), merged=True
            )
            if others := [
                rollup for rollup in store.kept_rollups() if rollup is not DAILY_FUNNEL
            ]:
                refresh_days(
                    txn,
                    store,
                    others,
                    days,
                    materialize(
                        facts.filter(day_filter).select(*required_columns(others))
                    ),
                )
    if (
        days
        and not daily_drift(store.read(DAILY_FUNNEL.table), expected)
        .filter("drifted")
        .isEmpty()
    ):
        raise RuntimeError(
            "the daily funnel still drifts after the repair; is something else writing to it?"
        )
    return drift.withColumnRenamed("drifted", "repaired")


def migrate(store: Store) -> DataFrame:
    """Migrate a store that predates hourly revenue and daily buyers, and return daily totals for both tables.

    A new column or rollup would only cover future inserts, so both tables are backfilled from the current
    facts. Their existing contents are ignored, which makes the job idempotent.
    """
    with store.change() as txn:
        if "revenue" not in store.stored_columns(HOURLY_ACTIVITY.table):
            logger.info("adding revenue to %s", HOURLY_ACTIVITY.table.name)
        if not store.has(DAILY_BUYERS.table):
            logger.info("creating %s", DAILY_BUYERS.table.name)
        # Duplicate events do not change the set of buyers, so that rollup can skip deduplication.
        sources = {
            HOURLY_ACTIVITY: store.current_facts(),
            DAILY_BUYERS: store.read(FACTS),
        }
        map_in_parallel(
            store.spark,
            lambda rollup: replace_rollups(txn, [rollup], sources[rollup]),
            sources,
        )
    return (
        union_by_name(store.rollups(sources).values())
        .groupBy("event_date")
        .agg(
            *named_columns(
                hourly_groups="count(events)",
                events=total("events"),
                revenue=money_total("revenue"),
                buyers="count(user_id)",
            )
        )
    )
