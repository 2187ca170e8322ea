"""Tests for corrections to stored facts. Plain-text payloads are synthetic and represent corrupt records."""

import pytest

from tests.disk import measure_shuffle_sizes
from tests.rows import (
    DAY,
    START,
    timestamp_at,
    event,
    fact,
    create_facts_df,
    create_df,
    ledger_entry,
    collect_single_row,
    records,
    collect_sorted_tuples,
)
from tests.stores import assert_rollups_match_facts, list_data_files, append_rows
from tillstream.jobs import audit, corrections, maintenance
from tillstream.operators.ledger import ledger_totals
from tillstream.operators.rollups import DAILY_FUNNEL, SESSION_STATE
from tillstream.schemas import EXPORT_ROWS, FACTS, LEDGER, LOG, QUARANTINE
from tillstream.sources.store import LOADED_TABLES

NEXT_DAY_PARTITION = f"event_date={timestamp_at(DAY).date()}"
FEW_TABLES = (*LOADED_TABLES, DAILY_FUNNEL.table, SESSION_STATE.table)


def test_reload_day_rebuilds_only_affected_facts_rollups_and_sessions(spark, store):
    existing_facts = [
        fact(0, "purchase"),
        fact(1, user_session="gone"),
        fact(DAY),
        fact(DAY, user_session="other"),
    ]
    corrections.import_facts(store, create_facts_df(spark, existing_facts))
    next_day_files = [
        list_data_files(store, table, NEXT_DAY_PARTITION)
        for table in (FACTS, DAILY_FUNNEL.table)
    ]
    events = [
        event(5, "cart", brand="first"),
        event(5, "cart", brand="second"),
        event(DAY + 1),
        event(price="-1"),
    ]
    export_df = create_df(
        spark,
        EXPORT_ROWS,
        ({"row_no": row_no, **fields} for row_no, fields in enumerate(events)),
    )
    for _ in range(2):
        corrections.reload_day(store, export_df, START.date())
    assert collect_sorted_tuples(store.read(FACTS), "event_time", "brand") == [
        (timestamp_at(5), "first"),
        *[(timestamp_at(DAY), "verdo")] * 2,
    ]
    assert [
        list_data_files(store, table, NEXT_DAY_PARTITION)
        for table in (FACTS, DAILY_FUNNEL.table)
    ] == next_day_files
    assert_rollups_match_facts(store)


@pytest.mark.parametrize("folded", [False, True])
def test_reload_day_does_not_read_or_rewrite_unrelated_partitions(
    spark, bare_store, folded
):
    store = bare_store.create(FEW_TABLES)
    unrelated_facts = [fact(day * DAY, user_session=f"day{day}") for day in (-5, -1, 5)]
    corrections.import_facts(
        store,
        create_facts_df(
            spark, [fact(-DAY), fact(0), fact(DAY, "purchase"), *unrelated_facts]
        ),
    )
    maintenance.compact_rollups(store, across_days=folded)
    # Facts from adjacent days are only needed for sessions that were compacted into a single row.
    unrelated_partitions = [
        f"event_date={timestamp_at(day * DAY).date()}"
        for day in ((-5, 5) if folded else (-5, -1, 1, 5))
    ]
    session_files = [
        list_data_files(store, SESSION_STATE.table, partition)
        for partition in unrelated_partitions
    ]
    fact_file_contents = {
        file: file.read_bytes()
        for partition in unrelated_partitions
        for file in list_data_files(store, FACTS, partition)
    }
    for file in fact_file_contents:
        file.write_text("corrupted on purpose, so that reading it fails")

    corrections.reload_day(
        store,
        create_df(spark, EXPORT_ROWS, [{"row_no": 1, **event(5, "cart")}]),
        START.date(),
    )
    assert [
        list_data_files(store, SESSION_STATE.table, partition)
        for partition in unrelated_partitions
    ] == session_files
    for file, content in fact_file_contents.items():
        file.write_bytes(content)
    assert_rollups_match_facts(store)


def test_corrections_update_ledger_and_are_idempotent(spark, bare_store):
    store = bare_store.create(LOADED_TABLES)
    corrections.import_facts(
        store, create_facts_df(spark, [fact(0), fact(0), fact(DAY)])
    )
    append_rows(store, LEDGER, [ledger_entry("0:0-2", valid=3)])
    batch_df = create_df(
        spark,
        LOG,
        records([event(0, price="7"), event(1), event(1), "junk"], first_offset=3),
    )
    export_df = create_df(
        spark,
        EXPORT_ROWS,
        ({"row_no": second, **event(DAY + second)} for second in range(5)),
    )
    for _ in range(2):
        corrections.upsert(store, batch_df)
        corrections.reload_day(store, export_df, timestamp_at(DAY).date())
        assert (
            collect_sorted_tuples(audit.run_ledger_checks(store, batch_df), "observed")
            == [(0,)] * 4
        )
        assert (store.read(QUARANTINE).count(), store.read(LEDGER).count()) == (1, 4)


def test_reload_day_clears_partition_when_export_has_no_valid_rows(spark, bare_store):
    store = bare_store.create(FEW_TABLES)
    corrections.import_facts(store, create_facts_df(spark, [fact(0), fact(DAY)]))
    corrections.reload_day(store, create_df(spark, EXPORT_ROWS, []), START.date())
    assert collect_sorted_tuples(store.read(FACTS), "event_time") == [
        (timestamp_at(DAY),)
    ]
    assert_rollups_match_facts(store)


def test_upsert_merges_on_storage_key_and_rewrites_only_affected_partitions(
    spark, bare_store
):
    store = bare_store.create(FEW_TABLES)
    corrections.import_facts(
        store, create_facts_df(spark, [fact(0), fact(0), fact(1), fact(DAY)])
    )
    next_day_files = list_data_files(store, FACTS, NEXT_DAY_PARTITION)
    batch_df = create_df(
        spark,
        LOG,
        records(
            [event(0, price="7"), event(1, category_id="23"), "junk"], first_offset=10
        ),
    )
    assert collect_sorted_tuples(
        corrections.upsert(store, batch_df),
        "event_time",
        "category_id",
        "price",
        "merge_action",
    ) == [
        (timestamp_at(0), 22, 7, "updated"),
        (timestamp_at(1), 22, 10, "kept"),
        (timestamp_at(1), 23, 10, "inserted"),
        (timestamp_at(DAY), 22, 10, "kept"),
    ]
    assert collect_sorted_tuples(store.read(QUARANTINE), "raw_value") == [("junk",)]

    merged_rows = collect_sorted_tuples(store.read(FACTS).drop("ingested_at"))
    corrections.upsert(store, batch_df)
    assert collect_sorted_tuples(store.read(FACTS).drop("ingested_at")) == merged_rows
    assert list_data_files(store, FACTS, NEXT_DAY_PARTITION) == next_day_files
    assert_rollups_match_facts(store)


def test_quarantine_replay_moves_each_valid_offset_once_and_keeps_ledger_balanced(
    bare_store,
):
    store = bare_store.create(FEW_TABLES)
    quarantined_rows = [
        {**record, "reject_reason": "retired", "quarantined_at": START}
        for record in records([event(), None])
    ]
    append_rows(
        store,
        QUARANTINE,
        [
            *quarantined_rows,
            {
                **quarantined_rows[0],
                "quarantined_at": timestamp_at(-1),
                "raw_value": "junk",
            },
        ],
    )
    append_rows(store, LEDGER, [ledger_entry("0:0-1", quarantined=3)])
    assert collect_sorted_tuples(
        corrections.replay_quarantine(store), "kafka_offset"
    ) == [(0,)]
    assert corrections.replay_quarantine(store).isEmpty()
    assert collect_sorted_tuples(store.read(FACTS), "kafka_offset") == [(0,)]
    assert collect_sorted_tuples(
        store.read(QUARANTINE), "reject_reason", "quarantined_at"
    ) == [("malformed_json", START)]
    assert list(collect_single_row(ledger_totals(store.read(LEDGER))).values()) == [
        3,
        1,
        1,
        1,
    ]
    assert_rollups_match_facts(store)


def test_upsert_shuffles_existing_facts_once(spark, bare_store):
    store = bare_store.create([FACTS])
    corrections.import_facts(store, create_facts_df(spark, map(fact, range(5_000))))
    batch_df = create_df(
        spark, LOG, records([event(0, price="7"), event(5_000)], first_offset=9_000)
    )
    merged_df, shuffle_sizes = measure_shuffle_sizes(
        spark, lambda: corrections.upsert(store, batch_df)
    )
    assert collect_sorted_tuples(merged_df.groupBy("merge_action").count()) == [
        ("inserted", 1),
        ("kept", 4_999),
        ("updated", 1),
    ]
    assert sum(shuffle_sizes) < 1.5 * shuffle_sizes[0]
