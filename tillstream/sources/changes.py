"""Transactions across multiple Parquet tables. A crash at any point neither loses nor duplicates data.

A transaction is first written in full to a staging directory. A single rename then commits it by adding its manifest
of file moves to the *pending* directory, after which the moves are applied. Each move is idempotent, so the next writer
completes an interrupted transaction before starting its own; until then the affected tables cannot be read. Replaced
files are archived under ``_replaced`` to allow rollback.

Each transaction log (*lane*) has one writer at a time. Lanes may run concurrently if they touch different files.
"""

import json
from collections.abc import Collection, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import groupby
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tillstream.schemas import Table
from tillstream.sources.files import FileSystem
from tillstream.sources.tables import read_table, write_table

# Files whose keys are unique within their partition are named with this prefix and the ID of the transaction that
# wrote them. The second prefix marks files whose keys are also unique across partitions.
MERGED_PREFIX = "merged_"
FULLY_MERGED_PREFIX = f"{MERGED_PREFIX}folded_"

CONCURRENT_RENAMES = 8


class Transaction:
    """Staged writes, one per table, that become visible in write order when the ``with`` block exits.

    With ``merged``, the caller guarantees that keys are unique within each partition, so readers can skip merging.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: FileSystem,
        staging: str,
        append_only: Collection[str],
    ):
        self.spark = spark
        self.moves: list[dict] = []
        self.retired: list[str] = []
        self._files = files
        self._staging = staging
        self._append_only = append_only
        self._mark = uuid4().hex

    def append(self, table: Table, df: DataFrame, merged: bool = False) -> None:
        self._write(table, df, merged)
        self._plan_append(table)

    def replace(self, table: Table, df: DataFrame, merged: bool = False) -> None:
        """Overwrite the entire table, creating it if it does not exist."""
        self._write(table, df, merged)
        self._plan([table.name], replace=True)

    def replace_partitions(
        self,
        table: Table,
        partition_values: Collection,
        df: DataFrame,
        merged: bool = False,
        in_ranges: bool = False,
    ) -> None:
        """Overwrite the given day or month partitions using `write_table`. Other partitions are left unchanged."""
        self._write(table, df, merged, in_ranges=in_ranges)
        target_dirs = {
            f"{table.name}/{table.partition_column}={value}"
            for value in partition_values
        }
        staged_dirs = set(self._staged_partitions(table))
        if not staged_dirs <= target_dirs:
            raise ValueError(
                f"rows fall outside the partitions to replace: {sorted(staged_dirs - target_dirs)}"
            )
        for empty_dir in target_dirs - staged_dirs:
            self._files.make_folder(f"{self._staging}/{empty_dir}")
        self._plan(sorted(target_dirs), replace=True)

    def replace_files(
        self,
        table: Table,
        paths: Iterable[str],
        merged_df: DataFrame,
        folded: bool = False,
    ) -> None:
        """Replace only the given table files with the merged rows. Files added concurrently are preserved.

        With ``folded``, the caller guarantees that keys are also unique across partitions.
        """
        self._require_replaceable(table.name)
        self._write(
            table,
            merged_df,
            merged=True,
            prefix=FULLY_MERGED_PREFIX if folded else MERGED_PREFIX,
        )
        self._plan_append(table)
        self.retired.extend(
            [path[path.rindex(f"/{table.name}/") + 1 :] for path in paths]
        )

    def clear(self, directory: str) -> None:
        """Empty a table directory or any other directory in the store."""
        self._files.make_folder(f"{self._staging}/{directory}")
        self._plan([directory], replace=True)

    def staged(self, table: Table) -> DataFrame:
        """Read the rows this transaction has staged for the table. Valid until the ``with`` block exits."""
        return read_table(self.spark, table, f"{self._staging}/{table.name}")

    def _write(
        self,
        table: Table,
        df: DataFrame,
        merged: bool,
        prefix: str = MERGED_PREFIX,
        in_ranges: bool = False,
    ) -> None:
        write_table(
            df,
            table,
            f"{self._staging}/{table.name}",
            prefix + self._mark if merged else "part",
            in_ranges,
        )

    def _plan_append(self, table: Table) -> None:
        self._plan(
            self._staged_partitions(table) if table.partition_column else [table.name],
            replace=False,
        )

    def _staged_partitions(self, table: Table) -> list[str]:
        return [
            f"{table.name}/{name}"
            for name in self._files.names(f"{self._staging}/{table.name}")
        ]

    def _plan(self, directories: list[str], replace: bool) -> None:
        for directory in directories:
            if replace:
                self._require_replaceable(_get_table_name(directory))
            self.moves.append({"folder": directory, "replace": replace})

    def _require_replaceable(self, table_name: str) -> None:
        if table_name in self._append_only:
            raise PermissionError(
                f"{table_name} holds attached rows and can only be appended to"
            )


class TransactionLog:
    """Tracks the pending and completed transactions of a single writer."""

    def __init__(
        self,
        spark: SparkSession,
        files: FileSystem,
        root: str,
        name: str,
        append_only: Collection[str] = (),
    ):
        self._spark = spark
        self._files = files
        self._root = root
        self._folder = f"{root}/_changes/{name}"
        self._append_only = append_only

    @contextmanager
    def change(self, name: str | None = None) -> Iterator[Transaction]:
        """Start a transaction that commits if the block exits without error. Read its inputs inside the block."""
        self.finish_pending()
        name = name or f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex}"
        pending_path = f"{self._folder}/pending/{name}"
        with self._files.temporary_folder(
            self._folder, keep_if=lambda: self._files.exists(pending_path)
        ) as staging:
            txn = Transaction(self._spark, self._files, staging, self._append_only)
            yield txn
            if txn.moves or txn.retired:
                plan = {
                    "staging": staging.rsplit("/", 1)[1],
                    "moves": txn.moves,
                    "retired": txn.retired,
                }
                self._files.write_text(f"{staging}/plan.json", json.dumps(plan))
                self._files.move(f"{staging}/plan.json", pending_path)
                self._finish(name)

    def has_applied(self, name: str) -> bool:
        """Return whether the named transaction was ever committed. Streams use this to detect replayed batches."""
        self.finish_pending()
        return self._files.exists(f"{self._folder}/done/{name}")

    def pending(self) -> list[str]:
        return self._files.names(f"{self._folder}/pending")

    def is_changing(self, table: Table) -> bool:
        """Return whether a pending transaction affects the table, which may then hold a mix of old and new files."""
        for name in self.pending():
            try:
                plan = self._plan_of(name)
            except Py4JJavaError:
                if name in self.pending():
                    raise
                continue
            if table.name in map(
                _get_table_name,
                [*(move["folder"] for move in plan["moves"]), *plan["retired"]],
            ):
                return True
        return False

    def finish_pending(self) -> None:
        for name in self.pending():
            self._finish(name)

    def _plan_of(self, name: str) -> dict:
        return json.loads(self._files.read_text(f"{self._folder}/pending/{name}"))

    def _finish(self, name: str) -> None:
        """Publish the staged tables in write order, moving each table's directories in parallel."""

        def apply_move(folder: str, replace: bool) -> None:
            staged_dir = f"{self._folder}/{plan['staging']}/{folder}"
            if self._files.exists(staged_dir):
                if replace:
                    self._retire(folder, name)
                self._publish(staged_dir, f"{self._root}/{folder}")

        plan = self._plan_of(name)
        with ThreadPoolExecutor(CONCURRENT_RENAMES) as pool:
            for _, moves in groupby(
                plan["moves"], lambda move: _get_table_name(move["folder"])
            ):
                list(pool.map(lambda move: apply_move(**move), moves))
            list(pool.map(lambda file: self._retire(file, name), plan["retired"]))
        self._files.move(
            f"{self._folder}/pending/{name}", f"{self._folder}/done/{name}"
        )

    def _retire(self, path: str, txn_name: str) -> None:
        if self._files.exists(f"{self._root}/{path}"):
            self._files.move(
                f"{self._root}/{path}", f"{self._root}/_replaced/{txn_name}/{path}"
            )

    def _publish(self, staged_dir: str, target_dir: str) -> None:
        if self._files.exists(target_dir):
            for file in self._files.names(staged_dir):
                self._files.move(f"{staged_dir}/{file}", f"{target_dir}/{file}")
        else:
            self._files.move(staged_dir, target_dir)


def _get_table_name(path: str) -> str:
    return path.split("/")[0]
