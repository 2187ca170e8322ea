"""Test helpers for populating and inspecting a store and for injecting job failures."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.rows import create_df, collect_sorted_tuples
from tillstream.concurrency import map_in_parallel
from tillstream.operators.dedup import latest_versions
from tillstream.operators.rollups import Rollup
from tillstream.schemas import FACTS, Table
from tillstream.scratch import materialize
from tillstream.sources.files import FileSystem
from tillstream.sources.store import Store


def append_rows(store: Store, table: Table, rows: Iterable[dict]) -> None:
    """Append rows to a table without updating the rollups."""
    with store.change() as txn:
        txn.append(table, create_df(store.spark, table, rows))


def list_data_files(store: Store, table: Table, partition_dir: str = "") -> set[Path]:
    return set(Path(store.path(table), partition_dir).rglob("[!.]*.parquet"))


def assert_rollups_match_facts(store: Store) -> None:
    facts_df = materialize(latest_versions(store.read(FACTS)))

    def assert_rollup_matches(rollup: Rollup) -> None:
        column_types = rollup.table.columns
        columns = [
            f"hll_sketch_estimate({name})" if column_types[name] == "BINARY" else name
            for name in rollup.columns
        ]
        assert collect_sorted_tuples(
            store.rollup(rollup), *columns
        ) == collect_sorted_tuples(rollup.build(facts_df), *columns), rollup.table.name

    map_in_parallel(store.spark, assert_rollup_matches, store.kept_rollups())


@contextmanager
def stopped_before_moving(to: Callable[[str], bool]) -> Iterator[None]:
    """Simulate a job crash just before the first rename whose target path matches the `to` predicate.

    Asserts that the enclosed block fails with the injected error.
    """
    original_move = FileSystem.move

    def move_or_fail(fs: FileSystem, source: str, target: str) -> None:
        if to(target):
            raise InterruptedError("stopped by the test")
        original_move(fs, source, target)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        monkeypatch.setattr(FileSystem, "move", move_or_fail)
        yield
