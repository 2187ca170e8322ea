import random
from pathlib import Path

import pytest

from tests.llm.corpus import components_from_edges
from tests.rows import create_df, collect_sorted_tuples
from tillstream.llm.grouping import (
    connected_components,
    find_duplicate_rows,
    with_first_occurrence,
    workspace,
)
from tillstream.session import overridden

MANY_SMALL_TASKS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}

GRAPHS = {
    "empty": [],
    "chain": [(node, node + 1) for node in range(60)],
    "hub": [(999, node) for node in range(450)],
    "random": [
        tuple(random.Random(seed).sample(range(-60, 60), 2)) for seed in range(70)
    ]
    + [(5, 5)],
}


def test_finds_first_occurrence_per_key_across_batches_and_tasks(spark):
    keys = {
        row_no: 0 if row_no % 3 == 1 else random.Random(row_no).randrange(-300, 300)
        for row_no in range(900)
    }
    df = create_df(
        spark,
        "key BIGINT, number INT",
        ({"key": key, "number": row_no} for row_no, key in keys.items()),
    )
    first_row_by_key = {key: row_no for row_no, key in reversed(keys.items())}
    with overridden(spark, MANY_SMALL_TASKS), workspace(spark) as checkpoint:
        actual = collect_sorted_tuples(
            find_duplicate_rows(checkpoint, df, ["key"], ["number"]),
            "number",
            "first.number",
        )
        hot_key_files = (
            with_first_occurrence(checkpoint, df, ["key"], ["number"])
            .filter("key = 0")
            .selectExpr("input_file_name()")
        )
        assert hot_key_files.distinct().count() >= 3
    assert actual == [
        (row_no, first_row_by_key[key])
        for row_no, key in keys.items()
        if first_row_by_key[key] != row_no
    ]


@pytest.mark.parametrize("name", GRAPHS)
def test_finds_connected_components_across_multiple_tasks(spark, name):
    edges = GRAPHS[name]
    with workspace(spark) as checkpoint:
        edges_df = create_df(
            spark, "a BIGINT, b BIGINT", ({"a": a, "b": b} for a, b in edges)
        )
        actual = collect_sorted_tuples(
            connected_components(checkpoint, edges_df, edges_per_task=20)
        )
    assert actual == sorted(
        components_from_edges([node for edge in edges for node in edge], edges).items()
    )


def test_workspace_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with workspace(spark) as checkpoint:
        (file,) = (
            Path(uri.removeprefix("file:"))
            for uri in checkpoint(spark.range(3).coalesce(1)).inputFiles()
        )
        assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not file.exists()
