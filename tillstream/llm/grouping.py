"""Group rows by key or by connected component, keeping task size bounded regardless of group size."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tillstream.functions.sql import named_columns
from tillstream.llm.arrays import run_start_mask, local_connected_components
from tillstream.llm.chunks import CHUNK_BYTES, as_numpy, map_batches
from tillstream.operators.skew import salt_skewed_keys, salted_join
from tillstream.scratch import COMPRESSION_SETTINGS, pin, spooled
from tillstream.session import overridden

EDGES_PER_TASK = 500_000

# Checkpoints hold mostly hashes and text, which gain little from dictionary encoding or higher compression levels.
_FAST_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.compression.codec.zstd.level": "1",
}

Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``checkpoint`` function that materializes a DataFrame as a temporary table in the shared directory.

    The tables last until the context exits. They truncate lineage and survive executor loss, so their upstream shuffle
    files are no longer needed and are cleaned up. Arrow batches sent to Python are kept small, because each is held
    both off-heap in the JVM and in the Python worker.
    """
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * CHUNK_BYTES),
        **COMPRESSION_SETTINGS,
    }
    with overridden(spark, settings), ExitStack() as stack:
        yield lambda df: stack.enter_context(spooled(df, **_FAST_WRITE_OPTIONS))


def with_first_occurrence(
    checkpoint: Materializer, df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return rows with duplicate keys, adding a ``first`` struct that holds the minimum of ``order`` for the key.

    Nearly all rows with a unique key are dropped. ``keys`` and ``order`` must be non-null integer columns.

    A single sort by key and order splits a hot key across as many range partitions as its size requires. If a key
    spans partitions, its first row starts the last run of one of them, so broadcasting one row per partition is enough
    to resolve it.
    """
    first_sql = f"struct({', '.join(order)})"
    schema = df.selectExpr(
        "*", f"{first_sql} AS first", "true AS heads_last_run"
    ).schema
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    runs = checkpoint(
        map_batches(sorted_df, partial(_shared_runs, keys, order), schema)
    )
    last_runs = pin(runs.filter("heads_last_run").select(*keys, "first")).coalesce(1)
    boundary_keys = last_runs.groupBy(*keys).agg(*named_columns(earliest="min(first)"))
    joined = runs.join(broadcast(boundary_keys), list(keys), "left")
    return joined.select(*df.columns, *named_columns(first="coalesce(earliest, first)"))


def find_duplicate_rows(
    checkpoint: Materializer, df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return all but the first row of each key, with the ``first`` struct from `with_first_occurrence`."""
    df = with_first_occurrence(checkpoint, df.select(*keys, *order), keys, order)
    return df.filter(" OR ".join(f"{column} != first.{column}" for column in order))


def connected_components(
    checkpoint: Materializer,
    edges: DataFrame,
    edges_per_task: int = EDGES_PER_TASK,
    seed: int = 0,
) -> DataFrame:
    """Label each ``node`` in the edges (a, b) with its ``component``, the smallest node it is connected to.

    Edges are split into partitions of about ``edges_per_task``, and each partition is contracted to one root per local
    component. Roots that share a node form a smaller graph, which is processed recursively. Each edge is partitioned
    by the endpoint with the higher hash, so even a chain shrinks geometrically. Edges of high-degree nodes are salted.
    Note that ``edges`` is read more than once.
    """
    num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    keyed = edges.selectExpr(
        "a", "b", f"greatest(xxhash64({seed}, a), xxhash64({seed}, b)) AS owner"
    )
    partitioned = salt_skewed_keys(keyed, ["owner"], "a, b").selectExpr(
        "a", "b", f"pmod(xxhash64(owner, _salt), {num_partitions}) AS share"
    )
    contracted = partitioned.groupBy("share").applyInArrow(
        _contract_edges, "node BIGINT, root BIGINT"
    )
    # A node has at most one root per partition.
    node_roots = checkpoint(
        contracted.groupBy("node").agg(
            *named_columns(root="min(root)", roots="collect_set(root)")
        )
    )
    root_edges = node_roots.selectExpr(
        "explode(array_remove(roots, root)) AS a", "root AS b"
    )
    if root_edges.isEmpty():
        return node_roots.selectExpr("node", "root AS component")
    root_components = connected_components(
        checkpoint, checkpoint(root_edges.distinct()), edges_per_task, seed + 1
    ).toDF("root", "component")
    labelled = salted_join(node_roots, root_components, ["root"], "node", "left")
    return checkpoint(
        labelled.selectExpr("node", "coalesce(component, root) AS component")
    )


def _shared_runs(
    keys: Sequence[str], order: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def add_run_columns(
        rows: pa.RecordBatch, first_rows: pa.RecordBatch, starts_last_run: bool
    ) -> pa.RecordBatch:
        rows = rows.append_column("first", first_rows.select(order).to_struct_array())
        return rows.append_column(
            "heads_last_run", pa.repeat(starts_last_run, len(rows))
        )

    # Carry the first row of each batch's last run over to the next batch, where the run may continue.
    carryover: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        run_starts = np.flatnonzero(
            run_start_mask(*(as_numpy(rows[key]) for key in keys))
        )
        run_lengths = np.diff(run_starts, append=len(rows))
        emit_mask = np.repeat(run_lengths > 1, run_lengths)
        emit_mask[0], emit_mask[run_starts[-1]] = True, False
        carryover = [rows.slice(run_starts[-1], 1)]
        yield add_run_columns(
            rows.filter(emit_mask),
            rows.take(np.repeat(run_starts, run_lengths)[emit_mask]),
            False,
        )
    for first_row in carryover:
        yield add_run_columns(first_row, first_row, True)


def _contract_edges(edges: pa.Table) -> pa.Table:
    return pa.table(
        list(local_connected_components(as_numpy(edges["a"]), as_numpy(edges["b"]))),
        ["node", "root"],
    )
