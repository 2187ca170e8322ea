"""Tests for the streaming load. Plain-text payloads are synthetic corrupt records."""

import itertools
import json
import logging
from dataclasses import replace

import pytest

from tests.rows import (
    START,
    add_parquet_file,
    event,
    fact,
    create_facts_df,
    create_df,
    ledger_entry,
    collect_single_row,
    records,
    collect_sorted_tuples,
    write_csv,
)
from tests.stores import (
    assert_rollups_match_facts,
    list_data_files,
    stopped_before_moving,
)
from tillstream.jobs.file_loads import load_files
from tillstream.jobs.resume import drain_backlog, resume_load
from tillstream.operators import ledger, telemetry
from tillstream.schemas import (
    DRY_RUN_REPORTS,
    FACTS,
    JOB_LOG_LINES,
    LEDGER,
    LOG,
    QUARANTINE,
    STREAM_PROGRESS,
)
from tillstream.sources.log import FileLog, KafkaLog, Reading
from tillstream.sources.store import LOADED_TABLES, Store
from tillstream.streaming import progress
from tillstream.streaming.load import Load, run_load, running_load
from tillstream.streaming.sinks import get_dry_run_totals

SINGLE_FILE_LOAD = Load(reading=Reading(files_per_trigger=1))
LEDGER_COLUMNS = (
    "signature",
    "total_rows",
    "valid_rows",
    "quarantined_rows",
    "duplicates_removed",
)


@pytest.fixture
def store(bare_store) -> Store:
    return bare_store.create(LOADED_TABLES)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "log"


@pytest.fixture
def log(folder) -> FileLog:
    """Create a two-file log whose second file duplicates an event from the first."""
    add_parquet_file(
        folder,
        records([event(0), event(0, price="5"), "junk"])
        + records([event(1, "purchase")], partition=1),
    )
    add_parquet_file(folder, records([event(0), event(2)], first_offset=3))
    return FileLog(str(folder))


EXPECTED_LEDGER_ROWS = [("0:0-2;1:0-0", 4, 2, 1, 1), ("0:3-4", 2, 2, 0, 0)]


def assert_loaded_once(store: Store) -> None:
    assert (
        collect_sorted_tuples(store.read(LEDGER), *LEDGER_COLUMNS)
        == EXPECTED_LEDGER_ROWS
    )
    assert collect_sorted_tuples(
        store.read(FACTS), "kafka_partition", "kafka_offset"
    ) == [(0, 0), (0, 3), (0, 4), (1, 0)]
    assert collect_sorted_tuples(
        store.read(QUARANTINE), "kafka_offset", "reject_reason", "raw_value"
    ) == [(2, "malformed_json", "junk")]


@pytest.mark.parametrize("step", ["/pending/", "/store/event_quarantine/", "/done/"])
def test_restart_after_crash_loads_exactly_once(store, log, step):
    with stopped_before_moving(lambda target: step in target):
        run_load(store, log, SINGLE_FILE_LOAD)
    run_load(store, log, SINGLE_FILE_LOAD)
    assert_loaded_once(store)


def test_ledger_entry_is_committed_last(store, log):
    with stopped_before_moving(lambda target: "/store/batch_ledger/" in target):
        run_load(store, log)
    assert [
        bool(list_data_files(store, table)) for table in (FACTS, QUARANTINE, LEDGER)
    ] == [True, True, False]


def test_skips_committed_batches_after_checkpoint_loss(store, log, tmp_path):
    run_load(store, log, SINGLE_FILE_LOAD)
    store.files.move(
        store.checkpoint(SINGLE_FILE_LOAD.stream_name), str(tmp_path / "lost")
    )
    run_load(store, log, SINGLE_FILE_LOAD)
    assert_loaded_once(store)


def test_skips_committed_records_when_batch_boundaries_change(
    store, log, folder, tmp_path
):
    run_load(store, log, SINGLE_FILE_LOAD)
    store.files.move(
        store.checkpoint(SINGLE_FILE_LOAD.stream_name), str(tmp_path / "lost")
    )
    add_parquet_file(folder, records([event(9)], first_offset=5))
    run_load(store, log)
    assert collect_sorted_tuples(store.read(LEDGER), *LEDGER_COLUMNS) == [
        *EXPECTED_LEDGER_ROWS,
        ("0:5-5", 1, 1, 0, 0),
    ]
    assert (store.read(FACTS).count(), store.read(QUARANTINE).count()) == (5, 1)


def test_directly_loaded_files_are_not_reloaded_from_log(store, tmp_path):
    for second in range(2):
        write_csv(tmp_path / "data" / f"{second}.csv", [event(second)])
    load_files(store.create(), str(tmp_path / "data"))
    run_load(store, FileLog(store.path(LOG)))
    assert (store.read(LEDGER).count(), store.read(FACTS).count()) == (2, 2)


def test_files_with_interleaved_offsets_are_fully_loaded(store, folder):
    for start in range(2):
        add_parquet_file(folder, records(map(event, range(6)))[start::2])
    run_load(store, FileLog(str(folder)), SINGLE_FILE_LOAD)
    assert collect_sorted_tuples(store.read(FACTS), "kafka_offset") == [
        (offset,) for offset in range(6)
    ]


def test_batch_with_many_offset_ranges_leaves_gaps_pending(spark, store, folder):
    all_records = records(map(event, range(20_003)))
    log = FileLog(str(folder))
    add_parquet_file(folder, all_records[::2])
    run_load(store, log, Load(reading=Reading(fail_on_data_loss=False)))
    add_parquet_file(folder, all_records[1::2])
    assert collect_sorted_tuples(
        ledger.backlog(log.read(spark), store.read(LEDGER)), "pending_records"
    ) == [(10_001,)]
    resume_load(store, log)
    assert collect_sorted_tuples(store.read(FACTS), "kafka_offset") == [
        (offset,) for offset in range(20_003)
    ]


def test_drains_large_file_in_bounded_batches_across_restart(store, folder):
    add_parquet_file(
        folder,
        records([event(0), "junk", event(0), event(0), event(1)])
        + records([event(1), event(2)], 7, 1),
    )
    commit_counter = itertools.count()
    with stopped_before_moving(
        lambda target: "/pending/" in target and next(commit_counter) == 1
    ):
        drain_backlog(store, FileLog(str(folder)), Reading(batch_size=3))
    first_batch_files = list_data_files(store, FACTS)
    assert collect_sorted_tuples(
        drain_backlog(store, FileLog(str(folder)), Reading(batch_size=3))
    ) == [
        (0, 0, 0, None, True),
        (0, 1, 0, "malformed_json", False),
        (0, 2, 0, None, False),
        (0, 3, 1, None, True),
        (0, 4, 1, None, True),
        (1, 7, 1, None, False),
        (1, 8, 2, None, True),
    ]
    assert first_batch_files and first_batch_files < list_data_files(store, FACTS)
    assert collect_sorted_tuples(store.read(LEDGER), "batch_id", "signature") == [
        (0, "0:0-2"),
        (1, "0:3-4;1:7-7"),
        (2, "1:8-8"),
    ]


@pytest.mark.parametrize(
    "reading", [Reading(), Reading(batch_size=10), Reading(files_per_trigger=1)]
)
def test_offset_gap_fails_load_regardless_of_batch_boundaries(store, folder, reading):
    for first_offset in (10, 30):
        add_parquet_file(folder, records(map(event, range(10)), first_offset))
    with pytest.raises(Exception, match="10 unread records"):
        run_load(store, FileLog(str(folder)), Load(reading=reading))
    assert store.read(FACTS).filter("kafka_offset >= 30").isEmpty()


@pytest.mark.parametrize(
    ("step", "nth"), [("/pending/", 1), ("/done/", 0), ("/_replaced/", 0)]
)
def test_crash_during_resume_does_not_change_report(store, folder, step, nth):
    add_parquet_file(folder, records(map(event, range(5))))
    move_counter = itertools.count()
    with stopped_before_moving(
        lambda target: step in target and next(move_counter) == nth
    ):
        resume_load(store, FileLog(str(folder)), Reading(batch_size=3))
    assert collect_sorted_tuples(
        resume_load(store, FileLog(str(folder)), Reading(batch_size=3))
    ) == [(START.date(), "view", 0, 5, 5)]


def test_load_updates_rollups(store, log):
    run_load(store.create(), log)
    assert_rollups_match_facts(store)


def test_interval_triggered_load_ingests_new_records_and_holds_lease(
    store, log, folder
):
    with running_load(
        store, log, Load(reading=Reading(start="latest"), trigger_seconds=0.1)
    ) as query:
        assert store.load_lease.is_held()
        add_parquet_file(folder, records([event(9)], first_offset=5))
        while not list_data_files(store, LEDGER):
            query.processAllAvailable()
        query.processAllAvailable()
    assert not store.load_lease.is_held()
    assert collect_sorted_tuples(store.read(LEDGER), *LEDGER_COLUMNS) == [
        ("0:5-5", 1, 1, 0, 0)
    ]


def test_start_offsets_apply_per_partition(store, log):
    run_load(store, log, Load(reading=Reading(start={0: 4})))
    assert collect_sorted_tuples(store.read(LEDGER), *LEDGER_COLUMNS) == [
        ("0:4-4;1:0-0", 2, 2, 0, 0)
    ]


def test_missing_offsets_fail_load_unless_data_loss_is_allowed(store, log, folder):
    run_load(store, log)
    add_parquet_file(folder, records([event(9)], first_offset=8))
    with pytest.raises(Exception, match="3 unread records within 0:5-8"):
        run_load(store, log)
    run_load(store, log, Load(reading=Reading(fail_on_data_loss=False)))
    assert collect_sorted_tuples(store.read(LEDGER), "signature") == [
        ("0:0-4;1:0-0",),
        ("0:8-8",),
    ]


def test_resume_fills_gaps_and_is_idempotent(spark, store, log):
    with store.change() as change:
        change.append(FACTS, create_facts_df(spark, [fact(2, kafka_offset=4)]))
        change.append(
            LEDGER,
            create_df(
                spark,
                LEDGER,
                [ledger_entry("0:1-2"), ledger_entry("1:0-9", query_name="other")],
            ),
        )
    report_df = resume_load(store, log)
    assert collect_sorted_tuples(report_df) == [
        (START.date(), "purchase", 0, 1, 1),
        (START.date(), "view", 1, 3, 2),
    ]
    assert ("0:0-0;0:3-4;1:0-0", 4, 3, 0, 1) in collect_sorted_tuples(
        store.read(LEDGER), *LEDGER_COLUMNS
    )

    files_before = [list_data_files(store, table) for table in LOADED_TABLES]
    assert collect_sorted_tuples(resume_load(store, log), "records_loaded") == [
        (0,),
        (0,),
    ]
    assert [list_data_files(store, table) for table in LOADED_TABLES] == files_before


def test_dry_run_reports_each_batch_once_and_loads_nothing(store, log):
    dry_run_config = replace(SINGLE_FILE_LOAD, sink="report")
    with stopped_before_moving(lambda target: "/done/" in target):
        run_load(store, log, dry_run_config)
    run_load(store, log, dry_run_config)
    assert collect_sorted_tuples(get_dry_run_totals(store)) == [
        ("malformed_json", 1, 0),
        ("valid", 5, 0),
    ]
    first_report = collect_single_row(
        store.read(DRY_RUN_REPORTS).filter("batch_id = 0")
    )
    assert [
        first_report[name]
        for name in ("total", "valid", "quarantined", "duplicates", "balanced")
    ] == [4, 3, 1, 1, True]
    assert [
        json.loads(example)["raw_value"] for example in first_report["reject_examples"]
    ] == ["junk"]
    assert len(first_report["valid_examples"]) == 3
    assert not any(list_data_files(store, table) for table in LOADED_TABLES)


def test_progress_is_recorded_and_logs_are_parsable_by_throughput(
    spark, store, log, caplog
):
    caplog.set_level(logging.INFO, "tillstream")
    run_load(store, log, replace(SINGLE_FILE_LOAD, sink="noop", record_progress=True))
    assert collect_sorted_tuples(
        store.read(STREAM_PROGRESS), "event", "batch_id", "input_rows", "error"
    ) == [
        ("progress", 0, 4, None),
        ("progress", 1, 2, None),
        ("started", None, None, None),
        ("terminated", None, None, None),
    ]
    log_lines_df = create_df(
        spark,
        JOB_LOG_LINES,
        ({"run_name": "trial", "line_text": line} for line in caplog.messages),
    )
    assert collect_sorted_tuples(
        telemetry.throughput(log_lines_df), "batches", "error_lines"
    ) == [(2, 0)]


def test_warns_when_termination_event_times_out(store, log, monkeypatch):
    monkeypatch.setattr(progress, "LAST_EVENT_TIMEOUT_SECONDS", 0.1)
    monkeypatch.setattr(progress.ProgressRecorder, "onQueryTerminated", lambda *_: None)
    with pytest.warns(progress.IncompleteProgress):
        run_load(store, log, Load(sink="noop", record_progress=True))


def test_rejects_unknown_modes_and_sinks():
    for settings in ({"mode": "fast"}, {"sink": "printer"}):
        with pytest.raises(ValueError, match="must be one of"):
            Load(**settings)


def test_kafka_source_maps_read_options_and_log_schema(spark):
    kafka_log = KafkaLog("broker.invalid:9092", "events")
    assert kafka_log.options(Reading(start={0: 12}, batch_size=500)) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "events",
        "startingOffsets": '{"events": {"0": 12}}',
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": "500",
    }
    schema = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
    message = {
        "key": b"s1",
        "value": "é".encode(),
        "partition": 2,
        "offset": 7,
        "timestamp": START,
    }
    assert collect_sorted_tuples(
        kafka_log.as_log(create_df(spark, schema, [message]))
    ) == [(2, 7, START, "s1", "é")]
