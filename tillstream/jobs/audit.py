"""Scheduled audit jobs: the daily data quality gate and the frequent health check."""

import hashlib
import json

from pyspark.sql import DataFrame

from tillstream.functions.sql import literal
from tillstream.jobs.catalog import KPI_VIEW, servable_views
from tillstream.jobs.outcome import Outcome, finalize_job
from tillstream.operators import checks, ledger, reconcile
from tillstream.operators.checks import FAIL, Check, Thresholds
from tillstream.operators.combine import combine_aggregates
from tillstream.operators.reconcile import Tolerance
from tillstream.operators.rollups import DAILY_FUNNEL, RollupRows
from tillstream.schemas import CHECK_HISTORY, FACTS, LEDGER, POSITION, QUARANTINE
from tillstream.scratch import create_local_df, pin
from tillstream.sources.log import Log, Reading
from tillstream.sources.store import LOADED_TABLES, ROLLUP_TABLES, Store
from tillstream.streaming.batches import run_name, start_stream, stopping

REQUIRED_TABLES = (*LOADED_TABLES, *ROLLUP_TABLES, CHECK_HISTORY)

_MAX_OFFSETS_PER_BATCH = 10**10


def get_latest_offsets(store: Store, log: Log, consumer_name: str) -> DataFrame:
    """Return the offset of the last record in each log partition. The audits need nothing else from the log.

    Each ``consumer_name`` has its own checkpointed stream, so calls after the first read only new records.
    """

    def update_end_offsets(batch_df: DataFrame, _: int) -> None:
        for partition, end in ledger.end_offsets(batch_df).collect():
            end_offsets[partition] = max(end, end_offsets.get(partition, end))
        store.files.write_text(offsets_path, json.dumps(sorted(end_offsets.items())))

    checkpoint = store.checkpoint(
        f"{consumer_name}_{hashlib.sha256(repr(log).encode()).hexdigest()[:16]}"
    )
    offsets_path = f"{checkpoint}/end_offsets.json"
    end_offsets = (
        dict(json.loads(store.files.read_text(offsets_path)))
        if store.files.exists(offsets_path)
        else {}
    )
    stream_df = log.stream(
        store.spark,
        Reading(batch_size=_MAX_OFFSETS_PER_BATCH, fail_on_data_loss=False),
        checkpoint,
    )
    with stopping(
        start_stream(
            stream_df.select(*POSITION),
            update_end_offsets,
            run_name(consumer_name),
            checkpoint,
        )
    ) as query:
        query.awaitTermination()
    rows = [
        {"kafka_partition": partition, "kafka_offset": end - 1}
        for partition, end in end_offsets.items()
    ]
    return create_local_df(
        store.spark, rows, "kafka_partition INT, kafka_offset BIGINT"
    )


def run_quality_gate(
    store: Store,
    log_df: DataFrame,
    thresholds: Thresholds = Thresholds(),
    tolerance: Tolerance = Tolerance(),
    rollups: RollupRows | None = None,
    run_id: str | None = None,
) -> Outcome:
    """Run and record all 23 data quality and reconciliation checks. Warnings do not fail the gate.

    If given, ``rollups`` are checked instead of the stored rollups.
    """
    job_name = "data_quality"
    rollups = rollups or store.rollups()
    stored_facts_df = store.read(FACTS)
    measures_df = pin(
        combine_aggregates(
            *reconcile.rollup_measures(rollups),
            *reconcile.baseline_measures(stored_facts_df, store.current_facts()),
            checks.fact_measures(stored_facts_df, thresholds),
            checks.funnel_measures(rollups[DAILY_FUNNEL]),
            *_get_reconciliation_totals(store, log_df),
        )
    )
    rules = [
        *checks.rule_checks(thresholds),
        *checks.REVENUE_AND_REPEAT_CHECKS,
        *checks.LEDGER_CHECKS,
    ]
    comparisons_df = reconcile.as_check_results(
        reconcile.compare(measures_df, tolerance)
    )
    results_df = pin(comparisons_df.unionByName(checks.evaluate(measures_df, rules)))
    passed = results_df.filter(f"status = '{FAIL}'").isEmpty()
    report_df = results_df.selectExpr(
        f"'{job_name}' AS dag_id", "*", f"{passed} AS gate_passed"
    )
    return finalize_job(store, job_name, report_df, results_df, run_id)


def run_ledger_checks(store: Store, log_df: DataFrame) -> DataFrame:
    """Run the four checks for lost or duplicated records across the log, ledger, facts and quarantine."""
    measures_df = combine_aggregates(
        checks.row_count(store.read(FACTS), "fact_rows"),
        *_get_reconciliation_totals(store, log_df),
    )
    return checks.evaluate(measures_df, checks.LEDGER_CHECKS)


def run_rollup_checks(
    rollups: RollupRows, stored_facts_df: DataFrame, current_facts_df: DataFrame
) -> DataFrame:
    """Run the nine checks that reconcile the rollups with the current facts."""
    return reconcile.as_check_results(
        reconcile.reconcile(rollups, stored_facts_df, current_facts_df)
    )


def _get_reconciliation_totals(store: Store, log_df: DataFrame) -> list[DataFrame]:
    return [
        ledger.log_totals(log_df),
        ledger.ledger_totals(store.read(LEDGER)),
        checks.row_count(store.read(QUARANTINE), "quarantine_rows"),
    ]


def check_health(
    store: Store,
    log_df: DataFrame,
    strict: bool = False,
    load_running: bool | None = None,
) -> Outcome:
    """Report the ledger's lag behind the log as a single row, and check that the required tables exist.

    Lag and committed but unapplied changes are expected while a load is running. The load lease determines whether
    one is running unless ``load_running`` overrides it. With ``strict``, warnings are treated as failures.
    """
    is_idle = not (store.load_lease.is_held() if load_running is None else load_running)
    lag_check = Check(
        "lag_rows",
        "health",
        "log_total - ledger_total",
        warn_if=f"{{}} > 0 AND {is_idle}",
        expected="0 unless a load is running",
        detail=checks.format_detail(
            "%s records logged, %s loaded", "log_total", "ledger_total"
        ),
    )
    missing_tables = find_missing_tables(store)
    unfinished_changes = store.unfinished_changes()
    store_checks = [
        Check(
            "required_tables",
            "health",
            str(len(missing_tables)),
            fail_if="{} > 0",
            detail=_name_list_literal("missing", missing_tables),
        ),
        Check(
            "unfinished_changes",
            "health",
            str(len(unfinished_changes)),
            warn_if=f"{{}} > 0 AND {is_idle}",
            detail=_name_list_literal(
                "waiting for the next writer", unfinished_changes
            ),
        ),
    ]
    ledger_df = (
        store.read_unchecked(LEDGER)
        if store.has(LEDGER)
        else store.spark.createDataFrame([], LEDGER.ddl)
    )
    totals_df = pin(
        combine_aggregates(ledger.log_totals(log_df), ledger.ledger_totals(ledger_df))
    )
    results_df = checks.evaluate(totals_df, [lag_check, *store_checks])
    report_df = totals_df.selectExpr(
        "*",
        f"{lag_check.observed} AS lag_rows",
        f"{lag_check.status} AS status",
        f"{checks.strict(lag_check.status)} AS strict_status",
    )
    return finalize_job(
        store,
        "service_health",
        report_df,
        checks.apply_strict_status(results_df) if strict else results_df,
    )


def find_missing_tables(store: Store) -> list[str]:
    """Return the names of missing required tables, plus the KPI view if it cannot be served."""
    missing_tables = [table.name for table in REQUIRED_TABLES if not store.has(table)]
    return (
        missing_tables
        if KPI_VIEW in servable_views(store.kept_rollups())
        else [*missing_tables, KPI_VIEW]
    )


def _name_list_literal(label: str, names: list[str]) -> str:
    return literal(f"{label}: {', '.join(names)}" if names else "")
