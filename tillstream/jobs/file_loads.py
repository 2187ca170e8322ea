"""Jobs that start from CSV files: a verified load, the full run to the headline figures, and profiling."""

from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import reduce
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillstream.concurrency import map_in_parallel, run_in_parallel
from tillstream.functions.sql import literal, named_columns
from tillstream.jobs.audit import run_rollup_checks
from tillstream.jobs.maintenance import reset_store
from tillstream.jobs.outcome import Outcome, finalize_job
from tillstream.operators import checks, kpis, ledger, profiling
from tillstream.operators.checks import FAIL, OK, Check
from tillstream.operators.combine import combine_aggregates
from tillstream.operators.reconcile import reconcile
from tillstream.operators.scoring import select_required_columns, score_records
from tillstream.operators.skew import Fold, with_preceding_aggregates
from tillstream.schemas import FACTS, FILE_LOG, LEDGER, SOURCE_FIELDS
from tillstream.scratch import create_local_df, materialize, spooled, write_and_read
from tillstream.sources import csv_files
from tillstream.sources.files import FileSystem
from tillstream.sources.store import INGEST_LANE, LOAD_LANE, Store
from tillstream.streaming.ingest import get_next_offsets, stage_files
from tillstream.streaming.sinks import StoreSink, stage_batch

FILE_ORDER = ("file_name", "line_no")
_OUTCOMES = ("valid_rows", "quarantined_rows", "duplicates_removed")


def _build_line_count_check(name: str, what: str, count: str) -> Check:
    return Check(
        name,
        "load",
        count,
        fail_if="NOT accepted OR {} != expected_rows",
        expected="the lines of an accepted file, less its header",
        detail=checks.format_detail(
            f"%s: %s of %s lines {what}", "file_name", count, "expected_rows"
        ),
    )


LOAD_CHECKS = (
    _build_line_count_check("load_kafka_delta", "reached the log", "log_rows"),
    _build_line_count_check("load_ledger_delta", "reached the ledger", "ledger_rows"),
    _build_line_count_check(
        "load_rows_accounted_for", "have an outcome", " + ".join(_OUTCOMES)
    ),
)


def load_files(
    store: Store, data_folder: str, names: Sequence[str] | None = None
) -> Outcome:
    """Load CSV files, each as a batch of its own, and prove that every line reached the log and the ledger.

    ``names`` are relative to the data folder and default to all its ``.csv`` files. The files' batches are worked off
    side by side in one pass rather than one after another. Returns one row per file.
    """
    paths = resolve_source_paths(store.spark, data_folder, names)
    with store.ingest_lease.hold(), store.loading():
        store.lane(INGEST_LANE).finish_pending()
        starts = get_next_offsets(store)
        files = submit(store, paths)
        records = ledger.filter_from_offsets(store.read(FILE_LOG), starts)
        _load_each_file(store, records)

    logged = ledger.batch_signatures(records, "file_name").withColumnRenamed(
        "records", "log_rows"
    )
    booked = ledger.filter_by_query(store.read(LEDGER)).withColumnRenamed(
        "total_rows", "ledger_rows"
    )
    accounts = (
        files.join(logged.join(booked, "signature", "left"), "file_name", "left")
        .selectExpr(
            "file_name",
            "accepted",
            "lines - 1 AS expected_rows",
            "log_rows",
            "ledger_rows",
            *_OUTCOMES,
        )
        .fillna(0)
    )
    accounts, rollups, stored, current = run_in_parallel(
        store.spark,
        [
            lambda: materialize(accounts),
            store.rollups,
            lambda: store.read(FACTS),
            store.current_facts,
        ],
    )
    results = checks.evaluate(accounts, LOAD_CHECKS).unionByName(
        run_rollup_checks(rollups, stored, current)
    )
    sound = " AND ".join(f"{check.status} = '{OK}'" for check in LOAD_CHECKS)
    rows = accounts.selectExpr(
        "* EXCEPT (accepted)", f"IF({sound}, '{OK}', '{FAIL}') AS status"
    )
    return finalize_job(store, "load_dataset", rows, materialize(results))


def resolve_source_paths(
    spark: SparkSession, data_folder: str, names: Sequence[str] | None = None
) -> list[str]:
    """The full paths of the named files. Each must be an existing ``.csv`` file inside the data folder."""
    files = FileSystem(spark, data_folder)
    inside = files.resolve(data_folder).rstrip("/") + "/"
    if names is None:
        names = [name for name in files.names(data_folder) if name.endswith(".csv")]
    paths = [files.resolve(f"{data_folder}/{name}") for name in names]
    for name, path in zip(names, paths, strict=True):
        if not (
            path.startswith(inside) and path.endswith(".csv") and files.is_file(path)
        ):
            raise ValueError(
                f"{name} is not an existing .csv file inside {data_folder}"
            )
    if len({path.rsplit("/", 1)[1] for path in paths}) < len(paths):
        raise ValueError("files that are loaded together need different names")
    return paths


def submit(store: Store, paths: Sequence[str]) -> DataFrame:
    """Add files to the log from where they lie, all or none, and return their independently counted lines.

    A file whose size changes meanwhile is still being copied. That is an error, and nothing is logged.
    """
    spark, name = store.spark, uuid4().hex
    source = FileSystem(spark, paths[0]) if paths else store.files
    sizes = map_in_parallel(spark, source.size, paths)
    lines = csv_files.read_lines(spark, paths)
    # An empty file has no line to speak for it.
    names = create_local_df(
        spark,
        [{"file_name": unquote(path.rsplit("/", 1)[1])} for path in paths],
        "file_name STRING",
    )
    files = names.join(csv_files.describe_files(lines), "file_name", "left").fillna(
        {"accepted": False}
    )
    with store.lane(INGEST_LANE).change(name) as change:
        counted, _ = run_in_parallel(
            spark,
            [
                lambda: materialize(files),
                lambda: stage_files(store, change, lines, name),
            ],
        )
        if changed := dict(
            map_in_parallel(spark, source.size, paths).items() - sizes.items()
        ):
            raise OSError(f"{', '.join(changed)} changed while being read")
    return counted


def _load_each_file(store: Store, records: DataFrame) -> None:
    with store.lane(LOAD_LANE).change() as change, spooled(
        select_required_columns(score_records(records), *FILE_ORDER)
    ) as scored:
        stage_batch(store, change, scored, order=FILE_ORDER, within=["file_name"])
        batches = with_preceding_aggregates(
            ledger.batch_signatures(scored, "file_name"),
            keys=[],
            block="pmod(hash(file_name), 1024)",
            order=["file_name"],
            batch_id=Fold("sum", "1"),
        )
        entries = batches.join(
            ledger.batch_counts(scored, "file_name"), "file_name"
        ).selectExpr(
            "*",
            f"'{ledger.LOAD_NAME}' AS query_name",
            f"{literal(datetime.now(UTC))} AS processed_at",
        )
        change.append(LEDGER, entries)


def run_from_files(store: Store, paths: Sequence[str]) -> DataFrame:
    """Empty the store, load these CSV files or folders as one batch, and return the headline figures as one row.

    Of repeated events the first by file name and line is kept. The files stay where they are, so the run can be
    repeated. The figures come from the written rollups, and ``reconcile_failures`` counts the rollups' comparisons with
    the facts that are not exact.
    """
    reset_store(store, with_log=True)
    store.create()
    with store.ingest_lease.hold(), store.lane(INGEST_LANE).change() as change:
        stage_files(
            store, change, csv_files.read_lines(store.spark, paths), name=uuid4().hex
        )
    load_as_one_batch(store, first_offsets={})
    rollups, stored, current = run_in_parallel(
        store.spark, [store.rollups, lambda: store.read(FACTS), store.current_facts]
    )
    figures = kpis.summary_from_rollups(*map(rollups.get, kpis.KPI_ROLLUPS)).select(
        "total_events",
        "views",
        "carts",
        "purchases",
        "total_revenue",
        "unique_users",
        "unique_sessions",
        "view_to_cart",
        "cart_to_purchase",
        "view_to_purchase",
        "cart_abandonment_rate",
    )
    failures = reconcile(rollups, stored, current).agg(
        *named_columns(reconcile_failures="count_if(NOT exact_match)")
    )
    return combine_aggregates(
        ledger.ledger_totals(store.read(LEDGER)), figures, failures
    )


def load_as_one_batch(store: Store, first_offsets: Mapping[int, int]) -> None:
    """Load the store's own log from these offsets on. Of repeated events the first by file name and line is kept."""
    with store.loading():
        records = ledger.filter_from_offsets(store.read(FILE_LOG), first_offsets)
        StoreSink(store, order=FILE_ORDER)(
            select_required_columns(score_records(records), *FILE_ORDER)
        )


def profile_files(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Profile a CSV file, or each one in a folder, without loading it.

    The seven profiles are written to a new ``folder``, keyed by file name. Returns their main figures, one row per
    file that has records.
    """

    def write(profile: Callable[..., DataFrame]) -> DataFrame:
        return write_and_read(
            profile(records, "file_name"), f"{folder}/{profile.__name__}"
        )

    with csv_files.parsed(csv_files.read_lines(spark, [path])) as (_, records):
        reports = map_in_parallel(spark, write, profiling.PROFILES)
    faults = ("bad_timestamp", "invalid_event_type", "unparsable_price")
    headlines = [
        reports[profiling.cardinality],
        reports[profiling.time_range],
        reports[profiling.quality_counters].select("file_name", *faults),
        reports[profiling.duplicates].select("file_name", "duplicate_rows"),
    ]
    return reduce(lambda left, right: left.join(right, "file_name"), headlines)


def write_sample(sample: DataFrame, folder: str) -> None:
    """Write a `sampling.contiguous_blocks` sample, which is small by design, as one headed CSV file in source order."""
    ordered = (
        sample.repartition(1).sortWithinPartitions("row_no").select(*SOURCE_FIELDS)
    )
    ordered.write.csv(
        folder,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
