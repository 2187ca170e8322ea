"""Ingest CSV files from a landing zone into the store's keyed log with exactly-once semantics.

Spark reads each path only once, but producers reuse file names. Each incoming file is therefore first *claimed* by
renaming it to a unique name. The stream reads claimed files oldest first, and in name order within a batch.

A batch's records are committed together with one manifest entry per file, and only then are the files archived. A
batch that is replayed after a restart finds its manifest entries and only finishes archiving.
"""

import secrets
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tillstream.concurrency import map_in_parallel
from tillstream.functions.sql import literal, named_columns
from tillstream.operators.combine import union_by_name
from tillstream.operators.ledger import batch_signatures, signature_end_offsets
from tillstream.operators.skew import Fold, with_preceding_aggregates
from tillstream.schemas import FILE_LOG, INGESTED_FILES, SOURCE_FIELDS
from tillstream.session import overridden
from tillstream.sources import csv_files
from tillstream.sources.changes import Transaction
from tillstream.sources.files import FileSystem
from tillstream.sources.store import INGEST_LANE, Store
from tillstream.streaming.batches import (
    AVAILABLE_NOW,
    get_batch_name,
    run_name,
    start_stream,
    stopping,
)

LOG_PARTITIONS = 3
FILES_PER_BATCH = 10_000
# Every batch reads and appends to the ingested-files manifest, so compact it once it has this many files.
MAX_RECEIPT_FILES = 100


@dataclass(frozen=True)
class DropFolder:
    """Directory layout for incoming CSV files.

    Producers upload to ``inbox`` with another extension, such as ``.tmp``, and rename to ``.csv`` once complete.
    A file that reuses an earlier name is treated as a new delivery.
    """

    root: str

    @property
    def inbox(self) -> str:
        return f"{self.root}/inbox"

    @property
    def claimed(self) -> str:
        return f"{self.root}/claimed"

    @property
    def finished(self) -> str:
        return f"{self.root}/finished"

    @property
    def error(self) -> str:
        return f"{self.root}/error"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def run_ingest(
    store: Store,
    drop: DropFolder,
    log_partitions: int = LOG_PARTITIONS,
    files_per_batch: int = FILES_PER_BATCH,
    trigger_seconds: float | None = AVAILABLE_NOW,
) -> None:
    """Stream the inbox into the log. Processed files move to ``finished``, or to ``error`` if they lack the header."""

    def ingest_batch(lines: DataFrame, batch_id: int) -> None:
        batch_name = get_batch_name(lines, batch_id)
        if not store.lane(INGEST_LANE).has_applied(batch_name):
            with store.lane(INGEST_LANE).change(batch_name) as transaction:
                stage_files(store, transaction, lines, batch_name, log_partitions)
        _archive_batch_files(store, files, drop, batch_name)

    files = FileSystem(store.spark, drop.root)
    for directory in (drop.inbox, drop.claimed):
        files.make_folder(directory)
    with store.ingest_lease.hold(), overridden(store.spark, csv_files.SPLIT_SETTINGS):
        _claim_files(store, files, drop)
        lines = csv_files.stream_lines(store.spark, drop.claimed, files_per_batch)
        with stopping(
            start_stream(
                lines,
                ingest_batch,
                run_name("csv_ingest"),
                drop.checkpoint,
                trigger_seconds,
            )
        ) as query:
            while trigger_seconds is not AVAILABLE_NOW and not query.awaitTermination(
                max(trigger_seconds, 0.1)
            ):
                _claim_files(store, files, drop)
            query.awaitTermination()


def stage_files(
    store: Store,
    change: Transaction,
    lines: DataFrame,
    name: str,
    log_partitions: int = LOG_PARTITIONS,
) -> None:
    """Stage the files' records for the log, with one manifest entry per file tagged with the batch ``name``."""
    now = literal(datetime.now(UTC))
    with csv_files.parsed(lines) as (files_df, records_df):
        messages_df = with_offsets(
            to_keyed_messages(records_df, log_partitions), get_next_offsets(store)
        )
        change.append(
            FILE_LOG, messages_df.select("*", *named_columns(kafka_timestamp=now))
        )
        manifest_df = files_df.join(
            batch_signatures(change.staged(FILE_LOG), "file_name"), "file_name", "left"
        )
        _record_ingested_files(
            store,
            change,
            manifest_df.select(
                "*", *named_columns(batch_name=literal(name), ingested_at=now)
            ),
        )


def _record_ingested_files(
    store: Store, change: Transaction, manifest_df: DataFrame
) -> None:
    if len(store.files.names(store.path(INGESTED_FILES))) < MAX_RECEIPT_FILES:
        change.append(INGESTED_FILES, manifest_df)
    else:
        change.replace(
            INGESTED_FILES,
            union_by_name([store.read(INGESTED_FILES), manifest_df]).hint("rebalance"),
        )


def get_next_offsets(store: Store) -> dict[int, int]:
    """Return the next offset per log partition. Manifest entries outlive log records, so offsets are never reused."""
    return dict(signature_end_offsets(store.read(INGESTED_FILES)).collect())


def to_keyed_messages(records: DataFrame, log_partitions: int) -> DataFrame:
    """Convert CSV records to JSON messages, hash-partitioned by session, or by file and line if the session is null."""
    return records.selectExpr(
        "file_name",
        "line_no",
        "user_session AS record_key",
        f"to_json(struct({', '.join(SOURCE_FIELDS)}), map('ignoreNullFields', 'false')) AS raw_value",
        f"pmod(IF(user_session IS NULL, hash(file_name, line_no), hash(user_session)), {log_partitions:d})"
        " AS kafka_partition",
    )


def with_offsets(messages_df: DataFrame, first_offsets: dict[int, int]) -> DataFrame:
    """Assign consecutive offsets within each partition in file and line order, starting from ``first_offsets``."""
    indexed_df = with_preceding_aggregates(
        messages_df,
        keys=["kafka_partition"],
        block="struct(file_name, shiftright(line_no, 16))",
        order=["line_no"],
        place=Fold("sum", "1"),
    )
    map_entries_sql = ", ".join(
        f"{partition}, {offset}L"
        for partition, offset in {0: 0, **first_offsets}.items()
    )
    base_offset_sql = (
        f"coalesce(try_element_at(map({map_entries_sql}), kafka_partition), 0)"
    )
    return indexed_df.select(
        "*", *named_columns(kafka_offset=f"{base_offset_sql} + place")
    )


def _claim_files(store: Store, files: FileSystem, drop: DropFolder) -> None:
    sizes = files.file_sizes(drop.inbox)
    tag = secrets.token_hex(8)

    def claim_file(file_name: str) -> None:
        # An empty file produces no rows, so no micro-batch would ever see it.
        if sizes[file_name]:
            files.move(
                f"{drop.inbox}/{file_name}",
                f"{drop.claimed}/{tag}{csv_files.TAG_SEPARATOR}{file_name}",
            )
        else:
            _move_without_overwrite(
                files, f"{drop.inbox}/{file_name}", f"{drop.error}/{file_name}", tag
            )

    map_in_parallel(
        store.spark,
        claim_file,
        [file_name for file_name in sizes if file_name.endswith(".csv")],
    )


def _archive_batch_files(
    store: Store, files: FileSystem, drop: DropFolder, name: str
) -> None:
    def archive_file(claimed_name: str, accepted: bool) -> None:
        tag, file_name = claimed_name.split(csv_files.TAG_SEPARATOR, 1)
        if files.exists(source := f"{drop.claimed}/{claimed_name}"):
            _move_without_overwrite(
                files,
                source,
                f"{drop.finished if accepted else drop.error}/{file_name}",
                tag,
            )

    # Safe to collect: one row per file in the batch, so at most files_per_batch rows.
    manifest_df = (
        store.read(INGESTED_FILES)
        .filter(f"batch_name = {literal(name)}")
        .select("name_on_disk", "accepted")
    )
    map_in_parallel(store.spark, lambda row: archive_file(*row), manifest_df.collect())


def _move_without_overwrite(
    files: FileSystem, source: str, target: str, suffix: str
) -> None:
    files.move(source, f"{target}.{suffix}" if files.exists(target) else target)
