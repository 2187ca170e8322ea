import itertools
import time
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.rows import (
    DAY,
    START,
    timestamp_at,
    fact,
    create_facts_df,
    create_df,
    ledger_entry,
    collect_sorted_tuples,
)
from tests.stores import list_data_files, stopped_before_moving
from tillstream import scratch
from tillstream.schemas import FACTS, LEDGER, STORAGE_KEY
from tillstream.session import overridden
from tillstream.sources.lease import LEASE_SECONDS, StoreBusyError
from tillstream.sources.store import Store


def append_facts(store: Store, rows: list[dict], merged: bool = False) -> None:
    with store.change() as txn:
        txn.append(FACTS, create_facts_df(store.spark, rows).repartition(3), merged)


def test_align_conforms_to_table_schema_and_rejects_missing_columns(spark):
    ledger_df = create_df(spark, LEDGER, [ledger_entry("0:0-0", valid=1)])
    unaligned_df = ledger_df.selectExpr(
        "'surplus' AS note", "CAST(batch_id AS STRING)", "* EXCEPT (batch_id)"
    )
    assert LEDGER.align(unaligned_df).dtypes == ledger_df.dtypes
    with pytest.raises(ValueError, match="lack the columns signature"):
        LEDGER.align(ledger_df.drop("signature"))


def test_small_partition_is_one_compressed_file_sorted_by_storage_key(store):
    combinations = itertools.product([DAY, 9, 0], ["view", "cart"], [5, 3])
    append_facts(
        store,
        [
            fact(second, event_type, product_id=product_id)
            for second, event_type, product_id in combinations
        ],
    )
    assert len(list_data_files(store, FACTS)) == 2
    (file,) = map(
        pq.ParquetFile, list_data_files(store, FACTS, f"event_date={START.date()}")
    )
    keys = file.read([column for column in STORAGE_KEY if column != "event_date"])
    assert keys.num_rows == 8
    assert keys == keys.sort_by([(column, "ascending") for column in keys.column_names])
    assert file.metadata.row_group(0).column(0).compression == "ZSTD"


def test_large_partition_files_have_disjoint_storage_key_ranges(spark, store):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        append_facts(store, [fact(product_id=i * 7919 % 1000) for i in range(1000)])
    product_ids_per_file = sorted(
        pq.ParquetFile(file).read()["product_id"].to_pylist()
        for file in list_data_files(store, FACTS)
    )
    assert len(product_ids_per_file) > 4
    assert sum(product_ids_per_file, []) == list(range(1000))


def test_transaction_that_fails_during_write_leaves_no_data_files(spark, store):
    with pytest.raises(
        ValueError, match="outside the partitions"
    ), store.change() as txn:
        txn.append(LEDGER, create_df(spark, LEDGER, [ledger_entry("0:0-0")]))
        txn.replace_partitions(
            FACTS, [START.date()], create_facts_df(spark, [fact(DAY)])
        )
    assert not list(Path(store.root).rglob("*.parquet"))


@pytest.mark.parametrize("renames", range(5))
def test_transaction_is_atomic_when_interrupted_at_any_rename(spark, store, renames):
    append_facts(store, [fact(brand="old")])
    rename_counter = itertools.count()
    with stopped_before_moving(
        lambda _: next(rename_counter) == renames
    ), store.change() as txn:
        txn.replace_partitions(
            FACTS, [START.date()], create_facts_df(spark, [fact(brand="new")])
        )
        txn.append(LEDGER, create_df(spark, LEDGER, [ledger_entry("0:0-0")]))
    assert len(store.unfinished_changes()) == min(renames, 1)
    with store.loading():
        assert not store.unfinished_changes()
    expected = ([("new",)], 1) if renames else ([("old",)], 0)
    assert (
        collect_sorted_tuples(store.read(FACTS), "brand"),
        len(list_data_files(store, LEDGER)),
    ) == expected


def test_replaced_files_are_retained(spark, store):
    append_facts(store, [fact()])
    (old_file,) = list_data_files(store, FACTS)
    with store.change() as txn:
        txn.clear(FACTS.name)
    assert store.read(FACTS).isEmpty()
    assert list(Path(store.root, "_replaced").rglob(old_file.name))


def test_only_partitions_written_more_than_once_are_deduplicated_on_read(store):
    append_facts(store, [fact(), fact(DAY)], merged=True)
    assert store.unmerged_days(FACTS) == []
    append_facts(
        store, [fact(DAY, brand="corrected", ingested_at=timestamp_at(1))], merged=True
    )
    assert store.unmerged_days(FACTS) == [timestamp_at(DAY).date()]
    assert collect_sorted_tuples(store.current_facts(), "brand") == [
        ("corrected",),
        ("verdo",),
    ]


def test_attached_table_allows_appends_but_source_is_read_only(spark, store, tmp_path):
    append_facts(store, [fact()], merged=True)
    overlay_store = Store(spark, str(tmp_path / "copy"), {FACTS: store.path(FACTS)})
    append_facts(
        overlay_store,
        [fact(brand="corrected", ingested_at=timestamp_at(1))],
        merged=True,
    )
    assert (store.read(FACTS).count(), overlay_store.read(FACTS).count()) == (1, 2)
    assert collect_sorted_tuples(overlay_store.current_facts(), "brand") == [
        ("corrected",)
    ]
    with pytest.raises(PermissionError), overlay_store.change() as txn:
        txn.clear(FACTS.name)


def test_load_blocks_other_writers_until_lease_is_released_or_expires(
    spark, store, monkeypatch
):
    other_writer = Store(spark, store.root)
    with store.loading():
        with pytest.raises(StoreBusyError), other_writer.change():
            pass
        with monkeypatch.context() as patch:
            patch.setattr(time, "time", lambda now=time.time(): now + LEASE_SECONDS + 1)
            assert not other_writer.load_lease.is_held()
    assert not other_writer.load_lease.is_held()


def test_open_transaction_blocks_loads_and_other_jobs(store):
    with store.change():
        for writer in (store.loading(), store.change(beside_load=True)):
            with pytest.raises(StoreBusyError, match="running job"), writer:
                pass


def test_snapshot_copies_only_partitions_with_duplicates_and_ignores_later_writes(
    store,
):
    append_facts(store, [fact(brand="compact")], merged=True)
    append_facts(store, [fact(DAY), fact(DAY, brand="corrected")])
    snapshot_df = store.snapshot(["brand"])
    append_facts(store, [fact(1), fact(DAY + 1)])
    assert collect_sorted_tuples(snapshot_df) == [("compact",), ("corrected",)]
    (copy_dir,) = {
        Path(uri).parent for uri in snapshot_df.inputFiles() if FACTS.name not in uri
    }
    assert collect_sorted_tuples(store.spark.read.parquet(str(copy_dir))) == [
        ("corrected",)
    ]


def test_spooled_table_is_written_to_checkpoint_dir_and_cleaned_up(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    with scratch.spooled(spark.range(3).coalesce(1)) as spooled_df:
        (file,) = (Path(uri.removeprefix("file:")) for uri in spooled_df.inputFiles())
        assert file.is_relative_to(checkpoint_dir)
        assert spooled_df.count() == 3
    assert not file.exists()


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_dir(
            SimpleNamespace(conf={}, sparkContext=spark_context), "step"
        )
