from datetime import date

import pytest

from tests.rows import (
    add_parquet_file,
    event,
    fact,
    create_facts_df,
    create_df,
    ledger_entry,
    collect_single_row,
    assign_offsets,
    records,
    collect_sorted_tuples,
)
from tests.stores import append_rows
from tillstream.jobs import audit, corrections
from tillstream.jobs.outcome import ChecksFailed
from tillstream.operators import reconcile
from tillstream.operators.checks import Thresholds
from tillstream.schemas import CHECK_HISTORY, FACTS, LEDGER, LOG
from tillstream.sources.log import FileLog
from tillstream.sources.store import Store


@pytest.fixture
def log(spark):
    return create_df(spark, LOG, records([event()] * 2))


def test_quality_gate_passes_with_warnings_and_reports_all_failed_checks(
    spark, store, log
):
    corrections.import_facts(
        store, create_facts_df(spark, [fact(0), fact(1, "purchase", price="0")])
    )
    append_rows(store, LEDGER, [ledger_entry("0:0-1", valid=2)])
    passed_outcome = audit.run_quality_gate(store, log, run_id="sound")
    passed_outcome.raise_on_failure()
    assert collect_sorted_tuples(
        passed_outcome.rows.filter("status != 'ok'"), "check_name", "gate_passed"
    ) == [("zero_price_purchases", True)]

    append_rows(
        store,
        FACTS,
        assign_offsets(fact(second, user_session="") for second in range(11)),
    )
    failed_outcome = audit.run_quality_gate(
        store, log, Thresholds(last_day=date(2019, 10, 14)), run_id="broken"
    )
    assert failed_outcome.failed_checks == (
        "agg_events_total",
        "agg_hourly_events_total",
        "dates_outside_range",
        "events_vs_ledger",
    )
    with pytest.raises(ChecksFailed, match="events_vs_ledger"):
        failed_outcome.raise_on_failure()
    with pytest.warns(ChecksFailed):
        assert (
            collect_sorted_tuples(failed_outcome.rows_with_warning(), "gate_passed")
            == [(False,)] * 23
        )
    assert collect_sorted_tuples(
        store.read(CHECK_HISTORY).groupBy("run_id").count()
    ) == [("broken", 23), ("sound", 23)]


@pytest.mark.parametrize(
    ("kept", "truth", "counts_pass", "revenue_passes"),
    [
        (10, 0, True, True),
        (11, 0, False, True),
        (100_499, 100_000, True, True),
        (100_500, 100_000, False, False),
    ],
)
def test_reconciliation_passes_within_absolute_or_relative_tolerance(
    spark, kept, truth, counts_pass, revenue_passes
):
    metrics = dict.fromkeys(reconcile.COMPARISONS, kept) | dict.fromkeys(
        reconcile.COMPARISONS.values(), truth
    )
    metrics_df = spark.range(1).selectExpr(
        *(f"{value} AS {name}" for name, value in metrics.items())
    )
    results = collect_sorted_tuples(
        reconcile.compare(metrics_df),
        "startswith(check_name, 'revenue')",
        "within_tolerance",
    )
    assert set(results) == {(False, counts_pass), (True, revenue_passes)}


def test_lag_fails_health_check_only_in_strict_mode_with_no_active_load(store, log):
    non_strict_outcome = audit.check_health(store, log)
    assert collect_sorted_tuples(
        non_strict_outcome.rows, "lag_rows", "status", "strict_status"
    ) == [(2, "warn", "fail")]
    assert not non_strict_outcome.failed_checks
    assert audit.check_health(store, log, strict=True).failed_checks == ("lag_rows",)
    with store.loading():
        assert not audit.check_health(store, log, strict=True).failed_checks


def test_latest_offsets_are_read_incrementally(bare_store, tmp_path):
    file_log = FileLog(str(tmp_path / "log"))
    old_file = add_parquet_file(
        tmp_path / "log",
        records([event()], first_offset=900) + records([event()] * 5, partition=1),
    )
    assert collect_sorted_tuples(
        audit.get_latest_offsets(bare_store, file_log, "health")
    ) == [(0, 900), (1, 4)]
    old_file.write_text("corrupted on purpose, so that reading it fails")
    add_parquet_file(
        tmp_path / "log",
        records([event()], 5, partition=1) + records([event()], partition=2),
    )
    assert collect_sorted_tuples(
        audit.get_latest_offsets(bare_store, file_log, "health")
    ) == [(0, 900), (1, 5), (2, 0)]


def test_health_check_reports_missing_tables(bare_store, log):
    bare_store.create(
        table
        for table in audit.REQUIRED_TABLES
        if table.name not in ("batch_ledger", "daily_buyers")
    )
    failure = collect_single_row(
        audit.check_health(bare_store, log).checks.filter("status = 'fail'")
    )
    assert failure["detail"] == "missing: batch_ledger, daily_buyers, v_kpi_summary"


def test_health_check_returns_outcome_when_history_write_fails(
    store, log, monkeypatch, caplog
):
    def failing_append(*_, **__):
        raise OSError("no space left")

    monkeypatch.setattr(Store, "append", failing_append)
    assert audit.check_health(store, log, strict=True).failed_checks == ("lag_rows",)
    assert "could not be recorded" in caplog.text
