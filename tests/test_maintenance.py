import itertools
from contextlib import suppress

import pytest

from tests.rows import (
    DAY,
    START,
    timestamp_at,
    fact,
    create_facts_df,
    ledger_entry,
    collect_single_row,
    assign_offsets,
    records,
    collect_sorted_tuples,
)
from tests.stores import (
    assert_rollups_match_facts,
    list_data_files,
    append_rows,
    stopped_before_moving,
)
from tillstream.jobs import corrections, maintenance
from tillstream.operators.rollups import DAILY_FUNNEL, SESSION_STATE
from tillstream.schemas import CHECK_HISTORY, FACTS, LEDGER, QUARANTINE
from tillstream.sources.lease import StoreBusyError
from tillstream.sources.rollup_writes import add_to_rollups
from tillstream.sources.store import LOAD_LANE, IncompleteCommitError


def check_result(second: int) -> dict:
    return {
        "checked_at": timestamp_at(second),
        "dag_id": "earlier",
        "check_name": "any",
        "status": "ok",
    }


def test_retention_deletes_only_expired_rows_and_is_idempotent(bare_store):
    (rejected_record,) = records([None])
    seconds = (-90 * DAY, -30 * DAY - 1, -30 * DAY, 0)
    append_rows(
        bare_store,
        QUARANTINE,
        (
            {
                **rejected_record,
                "reject_reason": "any",
                "quarantined_at": timestamp_at(second),
            }
            for second in seconds
        ),
    )
    append_rows(
        bare_store, CHECK_HISTORY, map(check_result, (-180 * DAY - 1, -180 * DAY))
    )
    current_month_files = list_data_files(
        bare_store, QUARANTINE, f"month={START:%Y-%m}"
    )

    outcome = maintenance.run_maintenance(bare_store, START)
    counts = collect_sorted_tuples(
        outcome.rows, "table_name", "rows_before", "rows_expired", "rows_kept"
    )
    assert counts == [(CHECK_HISTORY.name, 2, 1, 1), (QUARANTINE.name, 4, 2, 2)]
    assert ("quarantined_last_24h", 1, "1 any") in collect_sorted_tuples(
        outcome.checks, "check_name", "observed", "detail"
    )
    assert current_month_files < list_data_files(bare_store, QUARANTINE)
    assert collect_sorted_tuples(
        maintenance.run_maintenance(bare_store, START).rows, "rows_expired"
    ) == [(0,), (0,)]


@pytest.mark.parametrize(("limit", "status"), [(5, "ok"), (4, "warn"), (2, "fail")])
def test_file_count_check_warns_at_half_of_limit(store, limit, status):
    for seconds in ([0, DAY], [1]):
        append_rows(store, FACTS, assign_offsets(map(fact, seconds)))
    outcome = maintenance.run_maintenance(
        store, START, file_limit=limit, tables=[FACTS]
    )
    row = collect_single_row(outcome.rows)
    assert (row["file_count"], row["max_partition_files"], row["file_status"]) == (
        3,
        2,
        status,
    )
    assert row["bytes_on_disk"] == sum(
        file.stat().st_size for file in list_data_files(store, FACTS)
    )
    assert bool(outcome.failed_checks) == (status == "fail")


def test_compaction_recovers_from_crash_and_skips_compacted_partitions(bare_store):
    append_rows(bare_store, FACTS, assign_offsets([fact(0, "purchase"), fact(DAY)]))
    append_rows(
        bare_store,
        FACTS,
        assign_offsets([fact(0, "purchase", price="4", ingested_at=timestamp_at(1))]),
    )
    with stopped_before_moving(lambda target: f"/store/{FACTS.name}/" in target):
        maintenance.compact_facts(bare_store)
    assert collect_sorted_tuples(
        maintenance.compact_facts(bare_store),
        "rows_after",
        "revenue_after",
        "files_after",
    ) == [
        (1, 0, 1),
        (1, 4, 1),
    ]
    compacted_files = list_data_files(bare_store, FACTS)
    assert collect_sorted_tuples(
        maintenance.compact_facts(bare_store), "rows_removed"
    ) == [(0,), (0,)]
    assert list_data_files(bare_store, FACTS) == compacted_files


@pytest.mark.parametrize("renames", range(1, 4))
@pytest.mark.parametrize(
    "job", [maintenance.compact_facts, maintenance.compact_rollups]
)
def test_read_after_crash_returns_correct_totals_or_raises(
    spark, bare_store, monkeypatch, job, renames
):
    def get_revenue_totals() -> list[list[tuple]]:
        return [
            collect_sorted_tuples(store.current_facts(), "sum(price)"),
            collect_sorted_tuples(store.rollup(DAILY_FUNNEL), "sum(revenue)"),
        ]

    monkeypatch.setattr("tillstream.sources.store.SETTLING_SECONDS", 0)
    store = bare_store.create([DAILY_FUNNEL.table])
    move_counter = itertools.count()
    for second in range(2):
        corrections.import_facts(
            store, create_facts_df(spark, [fact(second, "purchase")])
        )
    with stopped_before_moving(lambda _: next(move_counter) >= renames):
        job(store)
    with suppress(IncompleteCommitError):
        assert get_revenue_totals() == [[(20,)]] * 2
    store.recover()
    assert get_revenue_totals() == [[(20,)]] * 2


def test_maintenance_reports_reclaimable_storage(store):
    def run_reclaimable_check() -> tuple:
        checks_df = maintenance.run_maintenance(store, START, tables=[FACTS]).checks
        return collect_sorted_tuples(
            checks_df.filter("check_name = 'reclaimable_mb'"), "observed > 0", "status"
        )[0]

    append_rows(store, FACTS, assign_offsets([fact()]))
    assert run_reclaimable_check() == (False, "ok")
    maintenance.reset_store(store)
    assert run_reclaimable_check() == (True, "warn")


def test_rollup_compaction_merges_session_rows_records_history_and_is_idempotent(
    spark, store
):
    for seconds in ([0, DAY], [1]):
        corrections.import_facts(store, create_facts_df(spark, map(fact, seconds)))
    assert ("session_state", 3, 1, 3, 1, 3, 0) in collect_sorted_tuples(
        maintenance.run_rollup_compaction(store).rows
    )
    compacted_files = list_data_files(store, SESSION_STATE.table) | list_data_files(
        store, DAILY_FUNNEL.table
    )
    assert ("session_state", 1, 1, 1, 1, 3, 0) in collect_sorted_tuples(
        maintenance.run_rollup_compaction(store).rows
    )
    assert (
        list_data_files(store, SESSION_STATE.table)
        | list_data_files(store, DAILY_FUNNEL.table)
        == compacted_files
    )
    assert collect_sorted_tuples(
        store.read(CHECK_HISTORY), "check_name", "observed"
    ) == [("rollup_rows_folded", n) for n in (0, 6)]
    assert_rollups_match_facts(store)


def test_rollup_compaction_merges_partial_aggregates_without_rewriting_facts(
    spark, bare_store
):
    tables = (DAILY_FUNNEL.table, SESSION_STATE.table)
    store = bare_store.create(tables)
    for second in range(2):
        corrections.import_facts(store, create_facts_df(spark, [fact(second)]))
        append_rows(store, LEDGER, [ledger_entry("0:0-0")])
    fact_files = list_data_files(store, FACTS)
    maintenance.compact_rollups(store)
    assert [store.read(table).count() for table in tables] == [1, 1]
    assert (store.read(LEDGER).count(), len(list_data_files(store, LEDGER))) == (2, 1)
    assert list_data_files(store, FACTS) == fact_files
    assert_rollups_match_facts(store)


def test_rollup_compaction_preserves_concurrent_appends(spark, bare_store, monkeypatch):
    store = bare_store.create([DAILY_FUNNEL.table])
    original_unmerged = store.unmerged

    def load_view_event() -> None:
        with store.lane(LOAD_LANE).change() as change:
            add_to_rollups(change, [DAILY_FUNNEL], create_facts_df(spark, [fact()]))

    def read_with_concurrent_append(table):
        snapshot = original_unmerged(table)
        load_view_event()
        return snapshot

    monkeypatch.setattr(store, "unmerged", read_with_concurrent_append)
    with store.loading():
        load_view_event()
        load_view_event()
        maintenance.compact_rollups(store)
    assert collect_sorted_tuples(store.read(DAILY_FUNNEL.table), "events") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_tuples(store.rollup(DAILY_FUNNEL), "events") == [(3,)]


def test_reset_fails_during_load_and_preserves_only_check_history(store):
    append_rows(store, LEDGER, [ledger_entry("0:0-0")])
    append_rows(store, CHECK_HISTORY, [check_result(0)])
    store.files.make_folder(store.checkpoint("load"))
    with store.loading(), pytest.raises(StoreBusyError):
        maintenance.reset_store(store)
    maintenance.reset_store(store)
    assert (store.read(LEDGER).count(), store.read(CHECK_HISTORY).count()) == (0, 1)
    assert not store.files.exists(store.checkpoint("load"))
