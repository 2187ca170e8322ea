"""Tests for the streams that incrementally update the hourly funnel and the rollups."""

import pytest

from tests.compare import create_duckdb_connection
from tests.rows import (
    DAY,
    HOUR,
    add_parquet_file,
    timestamp_at,
    event,
    fact,
    create_df,
    assign_offsets,
    records,
    collect_sorted_tuples,
)
from tests.stores import list_data_files, stopped_before_moving
from tillstream.operators import funnels
from tillstream.operators.rollups import DAILY_UNIQUES, SESSION_STATE
from tillstream.plans import loading
from tillstream.schemas import FACTS, HOURLY_FUNNEL, LOG
from tillstream.sources.log import FileLog, Reading
from tillstream.sources.store import Store
from tillstream.sources.tables import stream_table
from tillstream.streaming import windows
from tillstream.streaming.load import Load, run_load, running_load
from tillstream.streaming.rollups import run_rollup_maintenance

WINDOWED_LOAD = Load(mode="window", reading=Reading(files_per_trigger=1))


def test_window_upserts_are_idempotent_and_expired_state_is_evicted(store, tmp_path):
    log_dir = tmp_path / "log"
    add_parquet_file(
        log_dir, records([event(0, "purchase", price="0.125"), event(HOUR + 599)])
    )
    add_parquet_file(
        log_dir,
        records([event(5, "purchase", price="1"), event(HOUR + 600)], first_offset=2),
    )
    with stopped_before_moving(lambda target: "/done/" in target):
        run_load(store, FileLog(str(log_dir)), WINDOWED_LOAD)
    run_load(store, FileLog(str(log_dir)), WINDOWED_LOAD)

    add_parquet_file(
        log_dir, records([event(9, "purchase"), event(HOUR)], first_offset=4)
    )
    with running_load(store, FileLog(str(log_dir)), WINDOWED_LOAD) as query:
        query.awaitTermination()
    assert collect_sorted_tuples(windows.read_hourly_windows(store)) == [
        (timestamp_at(0), timestamp_at(HOUR), "purchase", 2, 1.125),
        (timestamp_at(HOUR), timestamp_at(2 * HOUR), "view", 3, 0),
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_batch_rewrites_only_affected_date_partitions(store, tmp_path):
    log_dir = tmp_path / "log"
    add_parquet_file(log_dir, records([event(0), event(DAY)]))
    run_load(store, FileLog(str(log_dir)), WINDOWED_LOAD)
    first_day_files = list_data_files(
        store, HOURLY_FUNNEL, f"event_date={timestamp_at(0).date()}"
    )
    add_parquet_file(log_dir, records([event(DAY + 1)], first_offset=2))
    run_load(store, FileLog(str(log_dir)), WINDOWED_LOAD)
    assert first_day_files and first_day_files < list_data_files(store, HOURLY_FUNNEL)
    assert collect_sorted_tuples(
        store.read(HOURLY_FUNNEL), "window_start", "events"
    ) == [(timestamp_at(0), 1), (timestamp_at(DAY), 2)]


def test_replay_preserves_watermark_across_restart(spark, store, tmp_path):
    seconds_by_day = [[0, 2 * HOUR], [2 * HOUR], [1, 2 * HOUR]]
    log_records = [
        record
        for day, seconds in enumerate(seconds_by_day)
        for record in records(
            map(event, seconds), first_offset=10 * day, second=day * DAY
        )
    ]
    windows.split_by_arrival_day(create_df(spark, LOG, log_records), str(tmp_path))
    windows.replay_days(store, str(tmp_path), days=2)
    windows.replay_days(store, str(tmp_path))
    assert collect_sorted_tuples(
        store.read(HOURLY_FUNNEL), "window_start", "events"
    ) == [(timestamp_at(0), 1), (timestamp_at(2 * HOUR), 3)]


def test_replay_counts_on_time_events_and_drops_late_events(spark, shop_folder):
    rows = collect_sorted_tuples(
        loading.stream_late_drop(spark, shop_folder),
        "window_start",
        "event_type",
        "events",
    )
    event_counts = {(start, event_type): count for start, event_type, count in rows}
    bounds = (
        create_duckdb_connection(shop_folder)
        .sql(loading.LATE_DROP_BOUNDS_SQL)
        .fetchall()
    )
    assert all(
        lower <= event_counts.pop((start, event_type), 0) <= upper
        for start, event_type, lower, upper, _ in bounds
    )
    assert not event_counts
    assert any(upper < sent_count for *_, upper, sent_count in bounds)


@pytest.mark.parametrize("spool", [True, False])
def test_rollup_maintenance_counts_retried_batch_once_and_accepts_late_rows(
    spark, tmp_path, spool
):
    store = Store(spark, str(tmp_path / "store")).create(
        [SESSION_STATE.table, DAILY_UNIQUES.table]
    )
    inserts_dir = tmp_path / "inserts"

    def refresh_and_collect_sessions() -> list[tuple]:
        run_rollup_maintenance(
            store, stream_table(spark, FACTS, str(inserts_dir)), spool=spool
        )
        return collect_sorted_tuples(
            funnels.with_abandoned(store.rollup(SESSION_STATE)),
            "first_event",
            "events",
            "abandoned",
        )

    add_parquet_file(inserts_dir, assign_offsets([fact(0), fact(1, "cart")]), FACTS)
    with stopped_before_moving(lambda target: "/done/" in target):
        refresh_and_collect_sessions()
    assert refresh_and_collect_sessions() == [(timestamp_at(0), 2, True)]
    add_parquet_file(
        inserts_dir, assign_offsets([fact(0), fact(-400 * DAY, "purchase")]), FACTS
    )
    assert refresh_and_collect_sessions() == [(timestamp_at(-400 * DAY), 4, False)]
    assert store.rollup(DAILY_UNIQUES).count() == 4
