"""Jobs that modify facts outside the regular load: import, single-day reload, upsert and quarantine replay.

Each job commits a single change, so the facts and the store's rollups are updated together. Reload, upsert and replay
also write ledger entries so that the ledger still reconciles with the tables.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from tillstream.concurrency import run_in_parallel
from tillstream.functions.sql import literal, named_columns, is_in
from tillstream.operators import ledger
from tillstream.operators.combine import union_by_name
from tillstream.operators.dedup import DAY_FIRST_KEY, first_per_key, deduplicate_events
from tillstream.operators.drilldown import distinct_dates
from tillstream.operators.scoring import (
    select_required_columns,
    rejected_records,
    score_fields,
    score_records,
    with_write_time,
    valid_events,
)
from tillstream.schemas import (
    EVENT_COLUMNS,
    FACTS,
    LEDGER,
    POSITION,
    QUARANTINE,
    VERSION,
)
from tillstream.scratch import COMPRESSION_SETTINGS, materialize, spooled
from tillstream.session import overridden
from tillstream.sources.rollup_writes import add_to_rollups, refresh_days
from tillstream.sources.store import Store
from tillstream.sources.tables import FILE_PER_TASK_SETTINGS

# Sentinel partition for facts loaded from an export instead of the log. Their row number is used as the offset.
EXPORT_PARTITION = -1
RELOAD_NAME = "day_reload"
UPSERT_NAME = "upsert"
REPLAY_NAME = "quarantine_replay"
# An upsert writes one ledger row per offset range of this size, which bounds signature length even for sparse offsets.
OFFSETS_PER_LEDGER_ENTRY = 1 << 20


def import_facts(store: Store, facts_df: DataFrame) -> None:
    """Append already processed fact rows unchanged. As with any insert, every row is counted in the rollups."""
    with store.change() as change:
        rollups = store.kept_rollups()
        run_in_parallel(
            store.spark,
            [
                lambda: change.append(FACTS, facts_df),
                lambda: add_to_rollups(change, rollups, facts_df),
            ],
        )


def reload_day(store: Store, export_df: DataFrame, day: date) -> None:
    """Overwrite one day's fact partition with its valid export rows, deduplicated by keeping the lowest ``row_no``.

    Other partitions are not modified. If there are no valid rows, the partition is emptied.
    """
    # A valid timestamp starts with its date, so rows from other days can be filtered out before validation.
    day_df = export_df.filter(f"contains(event_time, '{day.isoformat()}')").selectExpr(
        "*", f"{EXPORT_PARTITION} AS kafka_partition", "row_no AS kafka_offset"
    )
    events_df = deduplicate_events(
        valid_events(score_fields(day_df)).filter(f"event_date = {literal(day)}")
    )
    now = datetime.now(UTC)
    with store.change() as change:
        change.replace_partitions(
            FACTS, [day], with_write_time(events_df, now), merged=True
        )
        refresh_days(change, store, store.kept_rollups(), [day], change.staged(FACTS))
        if store.has(LEDGER):
            replaced_df = store.read(FACTS).filter(f"event_date = {literal(day)}")
            deltas = [
                _build_counter_delta(change.staged(FACTS), "valid_rows"),
                _build_counter_delta(replaced_df, "valid_rows", -1),
            ]
            change.append(LEDGER, _build_ledger_adjustment(RELOAD_NAME, deltas, now))


def upsert(store: Store, records_df: DataFrame) -> DataFrame:
    """Upsert a batch of log records into the facts by storage key, and quarantine the rejected records.

    Only affected date partitions are rewritten. Each log position is quarantined and recorded in the ledger at most
    once, so reruns are safe. Returns the current facts with a ``merge_action`` of ``inserted``, ``updated`` or ``kept``.
    """
    now = datetime.now(UTC)
    with store.change() as change, spooled(
        select_required_columns(score_records(records_df))
    ) as scored_df:
        events_df = valid_events(scored_df)
        quarantine_df = store.create([QUARANTINE]).read(QUARANTINE)
        new_rejects_df = rejected_records(scored_df, now).join(
            quarantine_df, list(POSITION), "left_anti"
        )
        days, _ = run_in_parallel(
            store.spark,
            [
                lambda: distinct_dates(events_df),
                lambda: change.append(QUARANTINE, new_rejects_df),
            ],
        )
        partition_filter = is_in("event_date", days)
        target_df = store.read(FACTS).filter(partition_filter)
        with overridden(store.spark, COMPRESSION_SETTINGS):
            merged_df = materialize(
                _merge(target_df, with_write_time(deduplicate_events(events_df), now))
            )
        if days:
            with overridden(store.spark, FILE_PER_TASK_SETTINGS):
                change.replace_partitions(
                    FACTS, days, merged_df, merged=True, in_ranges=True
                )
            refresh_days(change, store, store.kept_rollups(), days, merged_df)
        if store.has(LEDGER):
            deltas = [
                _build_counter_delta(merged_df, "valid_rows"),
                _build_counter_delta(target_df, "valid_rows", -1),
                _build_counter_delta(change.staged(QUARANTINE), "quarantined_rows"),
            ]
            change.append(
                LEDGER, _build_upsert_ledger_entries(store, scored_df, deltas, now)
            )
    unchanged_df = (
        store.current_facts()
        .filter(f"NOT {partition_filter}")
        .selectExpr("*", "'kept' AS merge_action")
    )
    return merged_df.unionByName(unchanged_df).select(*EVENT_COLUMNS, "merge_action")


def _merge(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return the source row for each storage key, falling back to the latest target version.

    Range partitioning in the fact table's sort order lets one shuffle handle deduplication, merging and file layout.
    """
    combined_df = union_by_name(
        [
            target_df.selectExpr("*", "false AS is_new"),
            source_df.selectExpr("*", "true AS is_new"),
        ]
    )
    newest_first = ", ".join(f"{column} DESC" for column in ("is_new", *VERSION))
    window = f"OVER (PARTITION BY {', '.join(DAY_FIRST_KEY)} ORDER BY {newest_first})"
    action_expr = f"IF(is_new, IF(lead(ingested_at) {window} IS NULL, 'inserted', 'updated'), 'kept')"
    return (
        combined_df.repartitionByRange(*DAY_FIRST_KEY)
        .select(
            *FACTS.columns,
            *named_columns(merge_action=action_expr, copy_no=f"row_number() {window}"),
        )
        .filter("copy_no = 1")
        .drop("copy_no")
    )


def replay_quarantine(store: Store) -> DataFrame:
    """Revalidate quarantined records against the current rules, move the valid ones to the facts, and return them.

    Invalid records stay quarantined with an updated reject reason and their original timestamp, so their retention
    period is not reset. An adjustment entry keeps the ledger reconciled with both tables.
    """
    now = datetime.now(UTC)
    with store.change() as change:
        quarantine_df = store.read(QUARANTINE)
        latest_df = first_per_key(
            quarantine_df.drop("reject_reason"), POSITION[::-1], ["quarantined_at DESC"]
        )
        scored_df = materialize(
            select_required_columns(score_records(latest_df), "quarantined_at")
        )
        recovered_df = valid_events(scored_df)
        writes = [
            lambda: change.append(FACTS, with_write_time(recovered_df, now)),
            lambda: add_to_rollups(change, store.kept_rollups(), recovered_df),
            lambda: change.replace(
                QUARANTINE, scored_df.filter("reject_reason IS NOT NULL")
            ),
        ]
        run_in_parallel(store.spark, writes)
        if store.has(LEDGER):
            rejected_delta_df = _build_counter_delta(
                change.staged(QUARANTINE), "quarantined_rows"
            )
            deltas = [
                _build_counter_delta(recovered_df, "valid_rows"),
                rejected_delta_df,
                _build_counter_delta(quarantine_df, "quarantined_rows", -1),
            ]
            change.append(LEDGER, _build_ledger_adjustment(REPLAY_NAME, deltas, now))
    return recovered_df


def _build_upsert_ledger_entries(
    store: Store, scored_df: DataFrame, deltas: list[DataFrame], now: datetime
) -> DataFrame:
    """Build regular load entries for the batch's new log positions, plus an adjustment for the rest of ``deltas``."""
    loaded_ranges_df = materialize(
        ledger.covered_ranges(ledger.filter_by_query(store.read(LEDGER)), scored_df)
    )
    pending_df = ledger.pending(scored_df, loaded_ranges_df).selectExpr(
        "*", f"kafka_offset DIV {OFFSETS_PER_LEDGER_ENTRY} AS stretch"
    )
    batches_df = materialize(
        ledger.exact_signatures(pending_df, "stretch").join(
            ledger.batch_counts(pending_df, "stretch"), "stretch"
        )
    )
    negated_counts_df = batches_df.selectExpr(
        "-valid_rows AS valid_rows", "-quarantined_rows AS quarantined_rows"
    )
    entries_df = batches_df.select(
        "*",
        *named_columns(
            query_name=literal(ledger.LOAD_NAME),
            batch_id="0",
            processed_at=literal(now),
        ),
    )
    return union_by_name(
        [
            entries_df,
            _build_ledger_adjustment(UPSERT_NAME, [*deltas, negated_counts_df], now),
        ]
    )


def _build_counter_delta(df: DataFrame, counter: str, sign: int = 1) -> DataFrame:
    """Build a single-row delta that adjusts the ledger's ``counter`` by ``sign`` times the row count."""
    return df.agg(
        *named_columns(
            **{
                "valid_rows": "0L",
                "quarantined_rows": "0L",
                counter: f"{sign} * count(*)",
            }
        )
    )


def _build_ledger_adjustment(
    query_name: str, deltas: list[DataFrame], now: datetime
) -> DataFrame:
    """Sum the deltas into a zero-total ledger row balanced by ``duplicates_removed``; empty if both sums are zero."""
    entry_df = union_by_name(deltas).selectExpr(
        f"{literal(query_name)} AS query_name",
        "0 AS batch_id",
        "'' AS signature",
        "0 AS total_rows",
        "sum(valid_rows) AS valid_rows",
        "sum(quarantined_rows) AS quarantined_rows",
        "-sum(valid_rows + quarantined_rows) AS duplicates_removed",
        f"{literal(now)} AS processed_at",
    )
    return entry_df.filter("valid_rows != 0 OR quarantined_rows != 0")
