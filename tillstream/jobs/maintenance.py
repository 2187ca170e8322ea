"""Store maintenance jobs: retention, file statistics, compaction and reset."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from tillstream.concurrency import map_in_parallel, run_in_parallel
from tillstream.functions.clock import utc_month
from tillstream.functions.numbers import MONEY, money_total, total
from tillstream.functions.sql import literal, named_columns, is_in
from tillstream.jobs.outcome import Outcome, finalize_job
from tillstream.operators import checks, funnels, history
from tillstream.operators.checks import Check
from tillstream.operators.combine import combine_aggregates, union_by_name
from tillstream.operators.dedup import latest_versions
from tillstream.operators.rollups import (
    CARD_SKETCHES,
    REVENUE,
    ROLLUPS,
    Rollup,
    RollupRows,
)
from tillstream.schemas import (
    CHECK_HISTORY,
    DRY_RUN_REPORTS,
    FACTS,
    HOURLY_FUNNEL,
    LEDGER,
    QUARANTINE,
    RESUME_COUNTS,
    Table,
)
from tillstream.scratch import pin
from tillstream.sources.store import (
    CHART_CACHE,
    CHECKPOINTS,
    INGEST_LANE,
    LOADED_TABLES,
    LOG_TABLES,
    REPLACED,
    ROLLUP_TABLES,
    Store,
    is_fully_merged,
)
from tillstream.sources.tables import read_table

# Retention period per table, based on the timestamp column it is partitioned by. Other tables never expire rows.
RETENTION = {QUARANTINE: timedelta(days=30), CHECK_HISTORY: timedelta(days=180)}
PARTITION_FILE_LIMIT = 1_000

_JOB = "store_maintenance"
_RECLAIMABLE_SPACE_CHECK = Check(
    "reclaimable_mb",
    "maintenance",
    "set_aside / 1e6",
    warn_if="set_aside > bytes_on_disk",
    expected="at most the size of the tables",
    detail=literal(
        f"in {REPLACED} and {CHART_CACHE}, which a lifecycle rule should empty"
    ),
)
_ROLLUP_COMPACTION_CHECK = Check(
    "rollup_rows_folded",
    "maintenance",
    "rows_before - rows_after",
    expected="any",
    detail=checks.format_detail("%s files became %s", "files_before", "files_after"),
)
# Metrics that are recorded with the check results but never fail.
_INFORMATIONAL_CHECKS = (
    Check(
        "disk_mb",
        "maintenance",
        "bytes_on_disk / 1e6",
        expected="any",
        detail="table_sizes",
    ),
    Check(
        "quarantined_last_24h",
        "maintenance",
        "recent_rejects",
        expected="any",
        detail="reject_reasons",
    ),
)


def run_maintenance(
    store: Store,
    as_of: datetime | None = None,
    file_limit: int = PARTITION_FILE_LIMIT,
    compact: bool = False,
    tables: Sequence[Table] = (*LOADED_TABLES, *ROLLUP_TABLES, CHECK_HISTORY),
) -> Outcome:
    """Delete expired rows, then report row, byte and file counts per table and rejects from the last 24 hours.

    The file count check warns when any partition reaches half of ``file_limit`` and fails at the limit. ``compact``
    also compacts the rollups (within each day) and the ledger, but never the facts. Another check warns when
    replaced and cached files use more space than the tables.
    """
    as_of = as_of or datetime.now(UTC)
    existing_tables = [table for table in tables if store.has(table)]
    expired_counts = delete_expired_rows(
        store, [table for table in existing_tables if table in RETENTION], as_of
    )
    if compact:
        compact_rollups(store, across_days=False)

    file_check = _build_file_count_check(file_limit)
    sizes_df = union_by_name(
        _get_table_size_stats(store, table, expired_counts.get(table, 0))
        for table in existing_tables
    )
    sizes_df = pin(sizes_df.select("*", *named_columns(file_status=file_check.status)))
    rejects_df = history.recent_rejects(store.read(QUARANTINE), as_of)
    reclaimable_bytes = sum(
        store.files.size(f"{store.root}/{folder}") for folder in (REPLACED, CHART_CACHE)
    )
    measures_df = combine_aggregates(
        _summarize_sizes(sizes_df), _summarize_rejects(rejects_df)
    ).selectExpr("*", f"{reclaimable_bytes} AS set_aside")
    return finalize_job(
        store,
        _JOB,
        sizes_df,
        pin(
            checks.evaluate(
                measures_df,
                [file_check, _RECLAIMABLE_SPACE_CHECK, *_INFORMATIONAL_CHECKS],
            )
        ),
    )


def _build_file_count_check(limit: int) -> Check:
    return Check(
        "max_files_in_a_partition",
        "maintenance",
        "max_partition_files",
        fail_if=f"{{}} >= {limit:d}",
        warn_if=f"2 * {{}} >= {limit:d}",
        expected=f"below {limit / 2:g}",
        detail="fullest_table",
    )


def _get_table_size_stats(store: Store, table: Table, expired_count: int) -> DataFrame:
    retention_columns = named_columns(
        table_name=literal(table.name),
        rows_before=f"rows_kept + {expired_count}",
        rows_expired=f"{expired_count}L",
    )
    return get_file_stats(store, table).select(*retention_columns, "*")


def _concat_by_count_desc(count_column: str, text_expr: str) -> str:
    return f"array_join(sort_array(collect_list(struct({count_column}, {text_expr} AS text)), false).text, '; ')"


def _summarize_sizes(sizes_df: DataFrame) -> DataFrame:
    detail_expr = checks.format_detail(
        "%s has %s rows in %s bytes", "table_name", "rows_kept", "bytes_on_disk"
    )
    return sizes_df.agg(
        *named_columns(
            max_partition_files="max(max_partition_files)",
            fullest_table="max_by(table_name, max_partition_files)",
            bytes_on_disk="sum(bytes_on_disk)",
            table_sizes=_concat_by_count_desc("bytes_on_disk", detail_expr),
        )
    )


def _summarize_rejects(rejects_df: DataFrame) -> DataFrame:
    detail_expr = checks.format_detail("%s %s", "quarantined_rows", "reject_reason")
    return rejects_df.agg(
        *named_columns(
            recent_rejects=total("quarantined_rows"),
            reject_reasons=_concat_by_count_desc("quarantined_rows", detail_expr),
        )
    )


def delete_expired_rows(
    store: Store, tables: Sequence[Table], as_of: datetime
) -> dict[Table, int]:
    """Delete rows older than their table's `RETENTION` period, and return the number deleted per table.

    Only month partitions with expired rows are rewritten. Writers append only to the current month, so the job can
    run concurrently with a load unless that month has expired rows.
    """

    def apply_retention(table: Table) -> int:
        cutoff = literal(as_of - RETENTION[table])
        expired_filter = f"{table.split_by_month_of} < {cutoff}"
        candidates_df = read_table(store.spark, table, store.path(table)).filter(
            f"month <= {utc_month(cutoff)}"
        )
        expired_by_month = dict(
            candidates_df.filter(expired_filter).groupBy("month").count().collect()
        )
        if f"{datetime.now(UTC):%Y-%m}" in expired_by_month:
            store.load_lease.require_free()
        if expired_by_month:
            change.replace_partitions(
                table,
                expired_by_month,
                candidates_df.filter(
                    f"{is_in('month', expired_by_month)} AND NOT {expired_filter}"
                ),
            )
        return sum(expired_by_month.values())

    with store.change(beside_load=True) as change:
        return map_in_parallel(store.spark, apply_retention, tables)


def get_file_stats(store: Store, table: Table) -> DataFrame:
    """Return one row with the table's row, file and byte counts and max files per partition. Reads no data columns."""
    files_df = (
        read_table(store.spark, table, store.path(table))
        .groupBy(
            *named_columns(
                folder=table.partition_column or "''",
                path="_metadata.file_path",
                size="_metadata.file_size",
            )
        )
        .count()
    )
    partitions_df = files_df.groupBy("folder").agg(
        *named_columns(stored="sum(count)", files="count(*)", size="sum(size)")
    )
    return partitions_df.agg(
        *named_columns(
            rows_kept=total("stored"),
            file_count=total("files"),
            bytes_on_disk=total("size"),
            max_partition_files="coalesce(max(files), 0)",
        )
    )


def compact_facts(store: Store) -> DataFrame:
    """Deduplicate facts by key and rewrite each day as a few sorted files; return daily row counts before and after.

    Already compacted partitions are skipped. After compaction, the current facts can be read without a shuffle.
    """
    with store.change() as change:
        stored_facts_df = store.read(FACTS)
        actions = [
            lambda: pin(
                stored_facts_df.groupBy("event_date").agg(
                    *named_columns(rows_before="count(*)")
                )
            )
        ]
        if days := store.unmerged_days(FACTS):
            current_facts_df = latest_versions(
                stored_facts_df.filter(is_in("event_date", days))
            )
            actions.append(
                lambda: change.replace_partitions(
                    FACTS, days, current_facts_df, merged=True
                )
            )
        counts_before_df = run_in_parallel(store.spark, actions)[0]
    files_after_df = (
        read_table(store.spark, FACTS, store.path(FACTS))
        .groupBy("event_date", "_metadata.file_path")
        .agg(*named_columns(rows_after="count(*)", revenue=f"sum({REVENUE})"))
    )
    return (
        union_by_name([counts_before_df, files_after_df])
        .groupBy("event_date")
        .agg(
            *named_columns(
                rows_before=total("rows_before"),
                rows_after=total("rows_after"),
                rows_removed=f"{total('rows_before')} - {total('rows_after')}",
                revenue_after=money_total("revenue"),
                files_after="count(rows_after)",
            )
        )
    )


def compact_rollups(store: Store, across_days: bool = True) -> None:
    """Merge the partial aggregates that batches appended to the rollups, and compact the ledger's single-row files.

    Only days with appended data are rewritten, and only the files that were read are replaced, so a load can run
    concurrently. ``across_days`` also merges each session's daily rows into one. This rewrites the whole session table
    and lets readers avoid a shuffle until the next append.
    """

    def compact_rollup(rollup: Rollup) -> None:
        if rollup.spans_days and across_days:
            if not is_fully_merged(rollup_df := store.read(rollup.table)):
                change.replace_files(
                    rollup.table,
                    rollup_df.inputFiles(),
                    funnels.with_session_date(rollup.merge(rollup_df)),
                    folded=True,
                )
        else:
            rollup_df, files = store.unmerged(rollup.table)
            if files:
                change.replace_files(
                    rollup.table, files, rollup.merge_by_day(rollup_df)
                )

    with store.change(beside_load=True) as change:
        map_in_parallel(store.spark, compact_rollup, store.kept_rollups())
        if store.has(LEDGER):
            ledger_df, files = store.unmerged(LEDGER)
            if files:
                change.replace_files(LEDGER, files, ledger_df.hint("rebalance"))


def run_rollup_compaction(store: Store) -> Outcome:
    """Run `compact_rollups` as a recorded job. Report each rollup's totals, and row and file counts before and after."""

    def snapshot_stats(suffix: str) -> DataFrame:
        def get_rollup_stats(rollup: Rollup) -> DataFrame:
            stat_columns = {
                f"rows_{suffix}": "rows_kept",
                f"files_{suffix}": "file_count",
            }
            return get_file_stats(store, rollup.table).select(
                *named_columns(rollup_name=literal(rollup.table.name), **stat_columns)
            )

        return pin(
            union_by_name(
                map_in_parallel(store.spark, get_rollup_stats, ROLLUPS).values()
            )
        )

    with store.change(beside_load=True):
        before_df = snapshot_stats("before")
    compact_rollups(store)
    after_df, totals_df = run_in_parallel(
        store.spark,
        [
            lambda: snapshot_stats("after"),
            lambda: pin(summarize_rollups(store.rollups())),
        ],
    )
    count_columns = ("rows_before", "rows_after", "files_before", "files_after")
    report_df = before_df.join(after_df, "rollup_name").join(totals_df, "rollup_name")
    results_df = checks.evaluate(
        report_df.agg(
            *named_columns(**{column: total(column) for column in count_columns})
        ),
        [_ROLLUP_COMPACTION_CHECK],
    )
    return finalize_job(
        store,
        _JOB,
        report_df.select("rollup_name", *count_columns, "total", "revenue"),
        pin(results_df),
    )


def summarize_rollups(rollups: RollupRows) -> DataFrame:
    """Return the group count, primary measure total and revenue for each merged rollup."""

    def summarize_rollup(rollup: Rollup, rollup_df: DataFrame) -> DataFrame:
        if rollup.measures:
            count_column = "events" if "events" in rollup.measures else "purchases"
            aggregates = named_columns(
                group_count="count(*)",
                total=total(count_column),
                revenue=money_total("revenue"),
            )
        else:
            rollup_df = rollup_df.filter("user_id IS NOT NULL")
            aggregates = named_columns(
                group_count="count(DISTINCT event_date)",
                total="count(DISTINCT user_id)",
                revenue=f"CAST(NULL AS {MONEY})",
            )
        return rollup_df.agg(
            *named_columns(rollup_name=f"'{rollup.table.name}'"), *aggregates
        )

    return union_by_name(
        summarize_rollup(rollup, rollup_df) for rollup, rollup_df in rollups.items()
    )


def reset_store(store: Store, with_log: bool = False) -> None:
    """Truncate the facts, quarantine, ledger and rollups, and clear all stream checkpoints. Check history is kept.

    The tables keep their declared schemas, and their previous data is retained under ``_replaced``.
    """
    if with_log:
        store.ingest_lease.require_free()
    stream_outputs = (HOURLY_FUNNEL.name, DRY_RUN_REPORTS.name)
    tables = (
        *LOADED_TABLES,
        *ROLLUP_TABLES,
        CARD_SKETCHES.table,
        RESUME_COUNTS,
        *(LOG_TABLES if with_log else ()),
    )
    with store.change() as change:
        for lane in (*stream_outputs, *([INGEST_LANE] if with_log else [])):
            store.lane(lane).finish_pending()
        for folder in (
            *(table.name for table in tables),
            *stream_outputs,
            CHECKPOINTS,
            CHART_CACHE,
        ):
            if store.files.names(f"{store.root}/{folder}"):
                change.clear(folder)
