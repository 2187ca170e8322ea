"""Recovery drill for the most common incident: duplicate file delivery causes rollup drift, which a rebuild fixes."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillstream.functions.sql import literal, named_columns
from tillstream.jobs.file_loads import load_as_one_batch
from tillstream.jobs.outcome import record_check_results
from tillstream.jobs.repair import replace_all_rollups
from tillstream.operators import checks, ledger, reconcile
from tillstream.operators.combine import combine_aggregates, union_by_name
from tillstream.schemas import FACTS, FILE_LOG, LEDGER, QUARANTINE
from tillstream.scratch import pin
from tillstream.sources.store import Store
from tillstream.streaming.ingest import DropFolder, get_next_offsets, run_ingest

DRILL_NAME = "redelivery_drill"


def run_redelivery_drill(
    store: Store, landing_zone: DropFolder, deliver_files: Callable[[str], object]
) -> DataFrame:
    """Load the files that ``deliver_files`` writes to a folder, reload them under the same names, and rebuild the rollups.

    After each stage, the rollups are reconciled with the current facts and the results are recorded. Returns one row
    of store metrics per ``stage``: ``loaded``, ``redelivered`` and ``repaired``.
    """
    stage_metrics = []
    for stage in ("loaded", "redelivered"):
        first_offsets = get_next_offsets(store)
        deliver_files(landing_zone.inbox)
        run_ingest(store, landing_zone)
        load_as_one_batch(store, first_offsets)
        stage_metrics.append(
            _compute_stage_metrics(store, stage, store.current_facts())
        )
    snapshot_df = replace_all_rollups(store)
    return union_by_name(
        [*stage_metrics, _compute_stage_metrics(store, "repaired", snapshot_df)]
    )


def _compute_stage_metrics(
    store: Store, stage: str, current_facts_df: DataFrame
) -> DataFrame:
    stored_facts_df = store.read(FACTS)
    measures_df = pin(
        combine_aggregates(
            checks.row_count(store.read(FILE_LOG), "log_records"),
            checks.row_count(store.read(QUARANTINE), "quarantined_rows"),
            checks.row_count(stored_facts_df, "stored_facts"),
            ledger.ledger_totals(store.read(LEDGER)),
            *reconcile.rollup_measures(store.rollups()),
            *reconcile.baseline_measures(stored_facts_df, current_facts_df),
        )
    )
    record_check_results(
        store, DRILL_NAME, reconcile.as_check_results(reconcile.compare(measures_df))
    )
    failure_count_expr = " + ".join(
        f"bigint({actual} != {expected})"
        for actual, expected in reconcile.COMPARISONS.items()
    )
    return measures_df.select(
        *named_columns(stage=literal(stage)),
        "log_records",
        "quarantined_rows",
        "stored_facts",
        "ledger_total",
        *named_columns(
            rollup_events="events_total", rollup_revenue="revenue_daily_funnel"
        ),
        "current_events",
        "unique_users",
        *named_columns(reconcile_failures=failure_count_expr),
    )
