"""The store: a directory of plain Parquet tables (facts, quarantine, ledger, rollups, check history)."""

import time
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from posixpath import basename, dirname

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillstream.concurrency import map_in_parallel
from tillstream.functions.sql import is_in
from tillstream.operators.combine import union_by_name
from tillstream.operators.dedup import latest_versions
from tillstream.operators.rollups import CARD_SKETCHES, ROLLUPS, Rollup, RollupRows
from tillstream.schemas import (
    CHECK_HISTORY,
    FACTS,
    FILE_LOG,
    INGESTED_FILES,
    LEDGER,
    QUARANTINE,
    Table,
)
from tillstream.scratch import materialize
from tillstream.sources.changes import (
    FULLY_MERGED_PREFIX,
    MERGED_PREFIX,
    Transaction,
    TransactionLog,
)
from tillstream.sources.files import FileSystem
from tillstream.sources.lease import LEASE_SECONDS, Lease
from tillstream.sources.tables import read_table

LOG_TABLES = (FILE_LOG, INGESTED_FILES)
LOADED_TABLES = (FACTS, QUARANTINE, LEDGER)
ROLLUP_TABLES = tuple(rollup.table for rollup in ROLLUPS)
STANDARD_TABLES = (
    *LOG_TABLES,
    *LOADED_TABLES,
    *ROLLUP_TABLES,
    CARD_SKETCHES.table,
    CHECK_HISTORY,
)

# Transaction logs (lanes) for file ingestion, the load, and other jobs that modify facts, quarantine, ledger or rollups.
INGEST_LANE = "ingest"
LOAD_LANE = "load"
JOB_LANE = "job"
CHECKPOINTS = "_checkpoints"
CHART_CACHE = "_chart_cache"
REPLACED = "_replaced"

# How long a reader waits for a commit to be applied when the writer holds no lease.
SETTLING_SECONDS = 1


class IncompleteCommitError(RuntimeError):
    """Raised when a writer stopped while applying a commit, so a table's files may be inconsistent."""


class Store:
    """Parquet tables under one root. ``attached`` maps tables to external initial data, as a zero-copy clone.

    Attached data is read in place and never modified, so those tables support appends but not overwrites.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        attached: Mapping[Table, str] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = FileSystem(spark, self.root)
        self._attached = {table.name: path for table, path in (attached or {}).items()}
        self.ingest_lease = self._lease(INGEST_LANE)
        self.load_lease = self._lease(LOAD_LANE)
        self.job_lease = self._lease(JOB_LANE)

    def create(self, tables: Iterable[Table] = STANDARD_TABLES) -> "Store":
        """Create an empty directory for each table that does not exist yet."""
        for table in tables:
            self.files.make_folder(self.path(table))
        return self

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def has(self, table: Table) -> bool:
        return table.name in self._attached or self.files.exists(self.path(table))

    def checkpoint(self, stream_name: str) -> str:
        return f"{self.root}/{CHECKPOINTS}/{stream_name}"

    def read(self, table: Table) -> DataFrame:
        """Read the table as stored, including duplicates and partial aggregates.

        Waits for an in-progress commit and raises `IncompleteCommitError` on timeout.
        """
        start_time = time.monotonic()
        while True:
            if not (lane := self._changing_lane(table)):
                df = self.read_unchecked(table)
                if not (lane := self._changing_lane(table)):
                    return df
            if time.monotonic() - start_time > (
                LEASE_SECONDS if self._lease(lane).is_held() else SETTLING_SECONDS
            ):
                raise IncompleteCommitError(
                    f"a change to {table.name} is unfinished; run its job again, or recover"
                )
            time.sleep(0.05)

    def read_unchecked(self, table: Table) -> DataFrame:
        """Read the table's current files without checking for an in-progress commit."""
        paths = [self._attached[table.name]] if table.name in self._attached else []
        if not paths or self.files.exists(self.path(table)):
            paths.append(self.path(table))
        return union_by_name(
            read_table(self.spark, table, path).selectExpr(*table.columns)
            for path in paths
        )

    def stored_columns(self, table: Table) -> list[str]:
        """Return the column names inferred from the table's files, or an empty list if it has no files."""
        try:
            return (
                self.spark.read.parquet(self.path(table)).columns
                if self.has(table)
                else []
            )
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return []
            raise

    def current_facts(self) -> DataFrame:
        """Return the deduplicated facts. Compacted partitions are read without a shuffle."""
        return self._read_merged(FACTS, latest_versions)

    def snapshot(self, columns: Sequence[str]) -> DataFrame:
        """Return a snapshot of selected columns of the current facts, for jobs that read them repeatedly.

        Partitions that may have duplicates are deduplicated once into scratch space. Compacted ones are read in place.
        """
        return self._read_merged(
            FACTS, lambda df: materialize(latest_versions(df).select(*columns)), columns
        )

    def rollup(self, rollup: Rollup) -> DataFrame:
        """Read a rollup, merging partial aggregates into one row per grouping key."""
        if not rollup.spans_days:
            return self._read_merged(rollup.table, rollup.merge)
        df = self.read(rollup.table)
        return df.select(*rollup.columns) if is_fully_merged(df) else rollup.merge(df)

    def rollups(self, rollups: Iterable[Rollup] = ROLLUPS) -> RollupRows:
        return map_in_parallel(self.spark, self.rollup, rollups)

    def kept_rollups(self) -> list[Rollup]:
        """Return the rollups that exist in the store, which every job that modifies facts keeps up to date."""
        return [
            rollup for rollup in (*ROLLUPS, CARD_SKETCHES) if self.has(rollup.table)
        ]

    def unmerged_days(self, table: Table) -> list[date]:
        """Return the dates of the partitions that may contain duplicate keys."""
        return _parse_partition_dates(_list_unmerged_files(self.read(table)))

    def unmerged(self, table: Table) -> tuple[DataFrame, list[str]]:
        """Return the rows and file paths of the partitions that may contain duplicate keys."""
        df = self.read(table)
        unmerged_files = _list_unmerged_files(df)
        return df.filter(_partition_filter_sql(table, unmerged_files)), unmerged_files

    def lane(self, name: str) -> TransactionLog:
        return TransactionLog(
            self.spark, self.files, self.root, name, append_only=self._attached
        )

    @contextmanager
    def change(self, beside_load: bool = False) -> Iterator[Transaction]:
        """Open a job transaction on facts, quarantine, ledger or rollups.

        It cannot run concurrently with another job or, unless ``beside_load`` is set, with the load.
        """
        with self.job_lease.hold():
            if not beside_load:
                self.load_lease.require_free()
            if not self.load_lease.is_held():
                self.lane(LOAD_LANE).finish_pending()
            with self.lane(JOB_LANE).change() as transaction:
                yield transaction

    @contextmanager
    def loading(self) -> Iterator[None]:
        """Hold the load lease for the block, first applying any pending commits left by a crashed writer."""
        with self.load_lease.hold():
            self.job_lease.require_free()
            for name in (JOB_LANE, LOAD_LANE):
                self.lane(name).finish_pending()
            yield

    def unfinished_changes(self) -> list[str]:
        """Return the job and load transactions that are committed but not yet fully applied."""
        return [*self.lane(JOB_LANE).pending(), *self.lane(LOAD_LANE).pending()]

    def recover(self) -> None:
        """Apply all pending commits left by interrupted writers. Requires that no writer is running."""
        with self.ingest_lease.hold(), self.change():
            for name in self.files.names(f"{self.root}/_changes"):
                self.lane(name).finish_pending()

    def append(self, table: Table, df: DataFrame, lane: str | None = None) -> None:
        """Append rows to a standalone table, such as the check history."""
        with self.lane(lane or table.name).change() as transaction:
            transaction.append(table, df)

    def _changing_lane(self, table: Table) -> str | None:
        is_log_table = any(table.name == log_table.name for log_table in LOG_TABLES)
        lanes = (JOB_LANE, INGEST_LANE if is_log_table else LOAD_LANE, table.name)
        return next(
            (name for name in lanes if self.lane(name).is_changing(table)), None
        )

    def _lease(self, holder: str) -> Lease:
        return Lease(self.files, f"{self.root}/_{holder}_lease", holder)

    def _read_merged(
        self,
        table: Table,
        merge_func: Callable[[DataFrame], DataFrame],
        columns: Sequence[str] = ("*",),
    ) -> DataFrame:
        df = self.read(table)
        if table.name in self._attached:
            return merge_func(df)
        unmerged_files = _list_unmerged_files(df)
        unmerged_filter = _partition_filter_sql(table, unmerged_files)
        merged_df = df.filter(f"NOT {unmerged_filter}").select(*columns)
        return (
            merged_df.unionByName(merge_func(df.filter(unmerged_filter)))
            if unmerged_files
            else merged_df
        )


def is_fully_merged(df: DataFrame) -> bool:
    """Return whether all input files come from a single write in which no key spans partitions."""
    paths = df.inputFiles()
    return not paths or _are_merged(paths, FULLY_MERGED_PREFIX)


def _list_unmerged_files(df: DataFrame) -> list[str]:
    """List the input files, excluding partitions whose files all come from a single write of merged rows."""
    paths_by_partition = defaultdict(list)
    for path in df.inputFiles():
        paths_by_partition[dirname(path)].append(path)
    return [
        path
        for paths in paths_by_partition.values()
        if not _are_merged(paths)
        for path in paths
    ]


def _are_merged(paths: Iterable[str], expected_prefix: str = MERGED_PREFIX) -> bool:
    prefix, *other_prefixes = {basename(path).split("-")[0] for path in paths}
    return prefix.startswith(expected_prefix) and not other_prefixes


def _partition_filter_sql(table: Table, paths: Sequence[str]) -> str:
    """Build a SQL predicate matching the partitions that contain the given files."""
    return (
        is_in("event_date", _parse_partition_dates(paths))
        if table.split_by_day
        else str(bool(paths))
    )


def _parse_partition_dates(paths: Iterable[str]) -> list[date]:
    return sorted(
        {
            date.fromisoformat(basename(dirname(path)).removeprefix("event_date="))
            for path in paths
        }
    )
