from dataclasses import replace

import pytest

from tests.rows import (
    DAY,
    START,
    timestamp_at,
    event,
    fact,
    create_facts_df,
    create_df,
    ledger_entry,
    assign_offsets,
    records,
    collect_sorted_tuples,
)
from tests.stores import assert_rollups_match_facts, list_data_files, append_rows
from tillstream.jobs import corrections, repair
from tillstream.operators.rollups import DAILY_FUNNEL, HOURLY_ACTIVITY
from tillstream.schemas import CHECK_HISTORY, FACTS, LEDGER, LOG
from tillstream.sources.lease import StoreBusyError

FACTS_WITH_DUPLICATE = [
    fact(0, "purchase"),
    fact(0, "purchase", price="4", ingested_at=timestamp_at(1)),
    fact(DAY),
]


def test_rebuild_requires_confirm_and_also_force_during_load(spark, store):
    corrections.import_facts(store, create_facts_df(spark, FACTS_WITH_DUPLICATE))
    append_rows(store, LEDGER, [ledger_entry("0:0-2", valid=3)])
    log_df = create_df(spark, LOG, records([event()] * 4))
    with pytest.raises(ValueError, match="must be confirmed"):
        repair.rebuild(store, log_df)
    with store.loading():
        with pytest.raises(StoreBusyError):
            repair.rebuild(store, log_df, confirm=True)
        outcome = repair.rebuild(store, log_df, confirm=True, force=True)
    assert ("daily_funnel", 2, 2, 4) in collect_sorted_tuples(outcome.rows)
    assert outcome.failed_checks == ("kafka_vs_ledger",)
    assert store.read(CHECK_HISTORY).count() == 13
    assert_rollups_match_facts(store)


def test_repair_rebuilds_only_drifted_partitions(spark, store):
    corrections.import_facts(store, create_facts_df(spark, FACTS_WITH_DUPLICATE))
    unaffected_files = list_data_files(
        store, DAILY_FUNNEL.table, f"event_date={timestamp_at(DAY).date()}"
    )
    drift = collect_sorted_tuples(
        repair.repair_drift(store),
        "event_date",
        "excess_events",
        "excess_revenue",
        "repaired",
    )
    assert drift == [
        (START.date(), 1, 10, True),
        (timestamp_at(DAY).date(), 0, 0, False),
    ]
    assert unaffected_files < list_data_files(store, DAILY_FUNNEL.table)
    assert_rollups_match_facts(store)


def test_migration_backfills_both_rollups_and_is_idempotent(bare_store):
    hourly_table = HOURLY_ACTIVITY.table
    legacy_table = replace(
        hourly_table,
        columns={
            name: data_type
            for name, data_type in hourly_table.columns.items()
            if name != "revenue"
        },
    )
    append_rows(bare_store, FACTS, assign_offsets(FACTS_WITH_DUPLICATE))
    append_rows(bare_store, legacy_table, [{**fact(9 * DAY), "events": 99}])
    for _ in range(2):
        assert collect_sorted_tuples(repair.migrate(bare_store)) == [
            (START.date(), 1, 1, 4, 1),
            (timestamp_at(DAY).date(), 1, 1, 0, 0),
        ]
    assert "revenue" in bare_store.stored_columns(hourly_table)
