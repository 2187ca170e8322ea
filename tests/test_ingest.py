"""The files here are made up, and some of their lines are corrupted on purpose."""

import os
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import nullcontext
from pathlib import Path

import pytest

from tests.rows import (
    HEADER,
    csv_line,
    event,
    create_df,
    collect_sorted_tuples,
    write_csv,
)
from tests.stores import list_data_files, stopped_before_moving
from tillstream.operators.scoring import parse_payloads
from tillstream.schemas import FILE_LOG, INBOX_LINES, INGESTED_FILES, POSITION
from tillstream.session import overridden
from tillstream.sources import csv_files
from tillstream.sources.files import FileSystem
from tillstream.sources.lease import StoreBusyError
from tillstream.streaming import ingest
from tillstream.streaming.ingest import DropFolder, run_ingest

SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "2k"}


@pytest.fixture
def drop(tmp_path) -> DropFolder:
    return DropFolder(str(tmp_path / "drop"))


def names(directory: str) -> list[str]:
    return sorted(path.name for path in Path(directory).glob("[!.]*"))


def assert_valid_keyed_log(store) -> None:
    """Assert that offsets are contiguous from 0 and each key stays in one partition, in line order within each file."""
    offsets_by_partition = defaultdict(list)
    partitions_by_key = defaultdict(set)
    line_nos_by_key_and_file = defaultdict(list)
    columns = (*POSITION, "record_key", "file_name", "line_no")
    for partition, offset, key, file_name, line_no in collect_sorted_tuples(
        store.read(FILE_LOG), *columns
    ):
        offsets_by_partition[partition].append(offset)
        if key is not None:
            partitions_by_key[key].add(partition)
            line_nos_by_key_and_file[key, file_name].append(line_no)
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert all(len(partitions) == 1 for partitions in partitions_by_key.values())
    assert all(
        line_nos == sorted(line_nos) for line_nos in line_nos_by_key_and_file.values()
    )


def test_read_export_parses_each_non_blank_line_as_one_untrimmed_record(
    spark, tmp_path
):
    lines = [
        f"﻿{HEADER}\r",
        ' a ,"b,""c""",\r\r',
        "",
        "\r",
        "1,2,3" + ",x" * 20,
        HEADER,
        '"broken,2',
        "#,,\\",
    ]
    (tmp_path / "a [1].csv").write_bytes("\n".join(lines).encode())
    rows = collect_sorted_tuples(
        csv_files.read_export(spark, str(tmp_path / "a [1].csv"))
    )
    assert [row[0] for row in rows] == [1, 4, 5, 6, 7]
    assert rows[0][1:] == (" a ", 'b,"c"', *[None] * 7)
    assert rows[1][1:] == ("1", "2", "3", *"x" * 6)
    assert ",".join(rows[2][1:]) == HEADER
    assert rows[4][1:4] == ("#", None, "\\")


def test_read_export_requires_expected_header(spark, tmp_path):
    (tmp_path / "stock.csv").write_text(f"shelf,units\n{HEADER}\n")
    with pytest.raises(ValueError, match="header"):
        csv_files.read_export(spark, str(tmp_path / "stock.csv"))


def test_row_numbers_follow_file_order_across_input_splits(spark, tmp_path):
    source_path = tmp_path / "large.csv"
    write_csv(source_path, (event(product_id=str(row_no)) for row_no in range(1, 301)))
    with overridden(spark, SMALL_SPLITS):
        lines_df = csv_files.read_lines(spark, [str(source_path)])
        assert lines_df.select("split").distinct().count() > 5
        export_df = csv_files.read_export(spark, str(source_path))
    assert collect_sorted_tuples(export_df, "row_no", "product_id") == [
        (row_no, str(row_no)) for row_no in range(1, 301)
    ]


@pytest.mark.parametrize("can_join", [True, False])
def test_write_files_orders_lines_and_prevents_path_traversal(
    spark, tmp_path, monkeypatch, can_join
):
    monkeypatch.setattr(FileSystem, "can_join_files", lambda *_: can_join)
    lines = ["﻿é\r", "", *map(str, range(40))]
    rows = (
        {"file_name": file_name, "line_no": 3 * i, "line_text": line}
        for file_name in ("a.csv", "../b.tmp")
        for i, line in reversed(list(enumerate(lines)))
    )
    csv_files.write_files(create_df(spark, INBOX_LINES, rows), str(tmp_path))
    assert names(str(tmp_path)) == ["%2E.%2Fb.tmp", "a.csv"]
    assert (tmp_path / "a.csv").read_bytes().decode() == "".join(
        f"{line}\n" for line in lines
    )


@pytest.mark.parametrize("times", [(5, 5, 5), (9, 7, 5), (5, 7, 9)])
def test_files_are_ingested_once_and_archived(store, drop, times):
    events = [
        event(second, user_session=[None, "x", "y", "z", "w"][second % 5])
        for second in range(40)
    ]
    write_csv(Path(drop.inbox, "1.csv"), events[:15])
    write_csv(Path(drop.inbox, "2.csv"), events[15:30])
    write_csv(Path(drop.inbox, "3.csv.tmp"), events[30:])
    Path(drop.inbox, "stock.csv").write_text("shelf,units\n1,2\n")
    Path(drop.inbox, "void.csv").touch()
    for file_name, mtime in zip(("1.csv", "2.csv", "stock.csv"), times, strict=True):
        os.utime(Path(drop.inbox, file_name), (mtime, mtime))
    run_ingest(store, drop, files_per_batch=2)
    assert [
        names(directory) for directory in (drop.inbox, drop.finished, drop.error)
    ] == [
        ["3.csv.tmp"],
        ["1.csv", "2.csv"],
        ["stock.csv", "void.csv"],
    ]

    Path(drop.inbox, "3.csv.tmp").rename(Path(drop.inbox, "3.csv"))
    run_ingest(store, drop)
    log_records = parse_payloads(store.read(FILE_LOG)).toArrow().to_pylist()
    assert sorted(map(csv_line, log_records)) == sorted(map(csv_line, events))
    assert all(record["record_key"] == record["user_session"] for record in log_records)
    assert_valid_keyed_log(store)


@pytest.mark.parametrize(
    ("files_per_batch", "order"), [(1, ["b.csv", "a.csv"]), (2, ["a.csv", "b.csv"])]
)
def test_files_are_ordered_by_mtime_across_batches_and_by_name_within_batch(
    store, drop, files_per_batch, order
):
    for file_name, mtime in (("a.csv", 9), ("b.csv", 5)):
        write_csv(Path(drop.inbox, file_name), [event()])
        os.utime(Path(drop.inbox, file_name), (mtime, mtime))
    run_ingest(store, drop, files_per_batch=files_per_batch)
    assert collect_sorted_tuples(
        store.read(FILE_LOG), "kafka_offset", "file_name"
    ) == list(enumerate(order))


@pytest.mark.parametrize("stop_at", [None, "/pending/", "/finished/"])
def test_file_with_reused_name_is_ingested_as_new(store, drop, stop_at):
    write_csv(Path(drop.inbox, "day~1.csv"), [event(brand="first")])
    with (
        stopped_before_moving(lambda target: stop_at in target)
        if stop_at
        else nullcontext()
    ):
        run_ingest(store, drop)
    write_csv(
        Path(drop.inbox, "day~1.csv"), [event(brand="second"), event(brand="third")]
    )
    run_ingest(store, drop)
    log_records = collect_sorted_tuples(
        parse_payloads(store.read(FILE_LOG)), "kafka_offset", "file_name", "brand"
    )
    assert log_records == [
        (offset, "day~1.csv", brand)
        for offset, brand in enumerate(["first", "second", "third"])
    ]
    assert [
        len(names(directory)) for directory in (drop.inbox, drop.claimed, drop.finished)
    ] == [0, 0, 2]


def test_ingest_with_trigger_interval_picks_up_reused_file_name_while_running(
    spark, store, drop
):
    with ThreadPoolExecutor(1) as pool:
        ingest_future = pool.submit(run_ingest, store, drop, trigger_seconds=0.1)
        for expected_file_count in (1, 2):
            write_csv(Path(drop.inbox, "1.tmp"), [event()])
            Path(drop.inbox, "1.tmp").rename(Path(drop.inbox, "1.csv"))
            while (
                len(names(drop.finished)) < expected_file_count
                and not ingest_future.done()
            ):
                wait([ingest_future], timeout=0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        ingest_future.result()
    assert collect_sorted_tuples(store.read(FILE_LOG), "kafka_offset", "file_name") == [
        (0, "1.csv"),
        (1, "1.csv"),
    ]


def test_compacting_ingested_files_table_keeps_offsets_contiguous(
    store, drop, monkeypatch
):
    monkeypatch.setattr(ingest, "MAX_RECEIPT_FILES", 1)
    for i in range(3):
        write_csv(Path(drop.inbox, f"{i}.csv"), [event(user_session=None)])
    run_ingest(store, drop, log_partitions=1, files_per_batch=1)
    assert (
        store.read(INGESTED_FILES).count(),
        len(list_data_files(store, INGESTED_FILES)),
    ) == (3, 1)
    assert_valid_keyed_log(store)


def test_concurrent_ingest_is_rejected_to_prevent_duplicate_offsets(store, drop):
    with store.ingest_lease.hold(), pytest.raises(StoreBusyError):
        run_ingest(store, drop)


@pytest.mark.parametrize("step", ["/pending/", "/store/ingested_files/", "/finished/"])
def test_ingest_recovers_from_crash_without_data_loss_or_duplicates(store, drop, step):
    write_csv(Path(drop.inbox, "1.csv"), (event(user_session=str(i)) for i in range(9)))
    with stopped_before_moving(lambda target: step in target):
        run_ingest(store, drop)
    run_ingest(store, drop)
    assert collect_sorted_tuples(store.read(FILE_LOG), "line_no") == [
        (line_no,) for line_no in range(2, 11)
    ]
    assert names(drop.finished) == ["1.csv"]
    assert_valid_keyed_log(store)
