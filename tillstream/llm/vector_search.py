"""Exact top-k inner product search using vector-approximation files (VA-files).

Each dimension is quantized into equal-frequency cells, and a vector is approximated by its cell indices
(Weber, Schek and Blott, "A quantitative analysis and performance study for similarity-search methods in
high-dimensional spaces", 1998). Scanning the approximations gives lower and upper bounds on each vector's distance
(here, its negated score). Exact vectors are then read in lower-bound order until none can beat the kth result.

Vectors are hash-partitioned into blocks with one VA-file each, and each (query block, VA-file) pair is searched as a
separate tile. Neither side is broadcast, and a tile returns up to k rows per query.
"""

import io
import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstream.functions.sql import named_columns
from tillstream.llm.arrays import parent_indices, run_start_mask, concat_ranges
from tillstream.llm.chunks import Columns, as_numpy, list_lengths, map_chunks
from tillstream.scratch import materialize

_BOUNDS_PER_CHUNK = 1 << 21
_LONG = np.iinfo(np.int64)


class ApproximationFiles(NamedTuple):
    """VA-file index: a DataFrame with one row per ``block``, and the number of blocks."""

    files: DataFrame
    blocks: int


def to_integer_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` holding floor(scale * x) for each component x of ``embedding``.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped.
    """
    is_valid = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('Infinity'))"
    )
    return (
        embeddings.select("vec_id", "embedding")
        .filter(f"vec_id IS NOT NULL AND {is_valid}")
        .selectExpr(
            "bigint(vec_id) AS vec_id",
            f"transform(embedding, x -> floor({scale} * double(x))) AS vector",
        )
    )


def build_approximation_index(
    vectors: DataFrame, bits: int = 6, block_rows: int = 16_384
) -> ApproximationFiles:
    """Build a VA-file index over the output of `to_integer_vectors`, with ``2 ** bits`` cells per dimension."""
    if not 1 <= bits <= 8:
        raise ValueError("a cell number takes 1 to 8 bits")

    def build_va_file(block: pa.Table) -> pa.Table:
        ids, exact = _block_to_matrix(block)
        marks, cells = quantize(exact, bits)
        return _block_row(block, ids=ids, marks=marks, cells=cells, exact=exact)

    n_blocks, bucketed = _assign_blocks(vectors, block_rows)
    schema = "block INT, ids BINARY, marks BINARY, cells BINARY, exact BINARY"
    return ApproximationFiles(
        materialize(bucketed.groupBy("block").applyInArrow(build_va_file, schema)),
        n_blocks,
    )


def top_k(
    index: ApproximationFiles, queries: DataFrame, k: int, block_queries: int = 2048
) -> DataFrame:
    """Return up to ``k`` top matches per query by inner product: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` comes from `to_integer_vectors`. Rows with the query's own id are excluded. Ranks start at 1, and ties
    go to the smaller id. Shorter vectors are zero-padded, and scores are clamped to the int64 range.
    Indexed rows with duplicate ids are ranked separately. Queries are deduplicated by id, keeping the greatest vector.
    """

    def serialize_queries(block: pa.Table) -> pa.Table:
        ids, exact = _block_to_matrix(block)
        return _block_row(block, query_ids=ids, queries=exact)

    n_query_blocks, bucketed = _assign_blocks(
        queries.groupBy("vec_id").agg(*named_columns(vector="max(vector)")),
        block_queries,
    )
    batches = bucketed.groupBy("block").applyInArrow(
        serialize_queries, "block INT, query_ids BINARY, queries BINARY"
    )
    batches = batches.selectExpr(
        "block AS query_block",
        "query_ids",
        "queries",
        f"{_explode_range(index.blocks)} AS block",
    )
    files = index.files.selectExpr(
        "*", f"{_explode_range(n_query_blocks)} AS query_block"
    )
    tiles = files.join(batches.hint("shuffle_hash"), ["block", "query_block"])
    tiles = tiles.select("ids", "marks", "cells", "exact", "query_ids", "queries")
    candidates = map_chunks(
        tiles, partial(_search_tiles, k), "query_id BIGINT, vec_id BIGINT, score BIGINT"
    )
    rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    return candidates.selectExpr(
        "query_id", f"{rank_expr} AS rank", "vec_id", "score"
    ).filter(f"rank <= {k}")


def quantize(exact: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell boundaries (marks) of each dimension and the cell index of each component."""
    marks = np.sort(exact, axis=0)[
        np.linspace(0, len(exact) - 1, 2**bits + 1).astype(np.int64)
    ]
    cells = [
        np.searchsorted(edges[1:-1], values, "right")
        for edges, values in zip(marks.T, exact.T, strict=True)
    ]
    return marks, np.stack(cells, axis=1).astype(np.uint8)


class FileSearch:
    """Two-phase (filter and refine) search over one VA-file. ``reads`` counts exact vector reads."""

    def __init__(
        self, ids: np.ndarray, marks: np.ndarray, cells: np.ndarray, exact: np.ndarray
    ):
        self._ids, self._exact, self.reads = ids, exact, 0
        low, high = (
            np.take_along_axis(edges, cells, axis=0).astype(np.float64)
            for edges in (marks[:-1], marks[1:])
        )
        # Widen the cells enough to cover floating-point summation error.
        self._middle = (high + low) / 2
        self._radius = (high - low) / 2 + 1e-9 * np.maximum(abs(low), abs(high))
        self._largest = abs(marks.astype(np.float64)).max()

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's top ``k`` matches as an array with three rows: query id, vector id and score."""
        midpoint = queries @ self._middle.T
        radius = abs(queries.astype(np.float64)) @ self._radius.T
        midpoint[np.equal.outer(query_ids, self._ids)] = -np.inf
        upper_bound = midpoint + radius
        kth = max(len(self._ids) - k, 0)
        threshold = np.partition(midpoint - radius, kth, axis=1)[:, kth]
        query_idx, row_idx = np.nonzero(
            (upper_bound >= threshold[:, None]) & (upper_bound > -np.inf)
        )
        order = np.lexsort((-upper_bound[query_idx, row_idx], query_idx))
        query_idx = query_idx[order]
        row_idx = row_idx[order]

        hits, limit = np.empty((3, 0), np.int64), k
        while len(query_idx):
            in_batch = _positions_in_group(query_idx) < limit
            query_rows = query_idx[in_batch]
            vec_rows = row_idx[in_batch]
            hits = np.concatenate(
                [
                    hits,
                    [
                        query_rows,
                        self._ids[vec_rows],
                        self._scores(queries, query_rows, vec_rows),
                    ],
                ],
                axis=1,
            )
            hits = hits[:, np.lexsort((hits[1], ~hits[2], hits[0]))]
            rank = _positions_in_group(hits[0])
            threshold[hits[0, rank == k - 1]] = hits[2, rank == k - 1]
            pending = ~in_batch & (
                upper_bound[query_idx, row_idx] >= threshold[query_idx]
            )
            hits = hits[:, rank < k]
            query_idx = query_idx[pending]
            row_idx = row_idx[pending]
            limit = min(2 * limit, k + 256)
        hits[0] = query_ids[hits[0]]
        return hits

    def _scores(
        self, queries: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        self.reads += len(row_idx)
        if (
            abs(queries.astype(np.float64)).sum(axis=1).max() * self._largest
            < _LONG.max / 2
        ):
            return np.einsum("ij,ij->i", queries[query_idx], self._exact[row_idx])
        unclipped_scores = (
            queries[query_idx].astype(object) * self._exact[row_idx].astype(object)
        ).sum(axis=1)
        return np.clip(unclipped_scores, _LONG.min, _LONG.max).astype(np.int64)


def _search_tiles(k: int, *columns: pa.Array) -> Columns:
    hits = []
    for tile in zip(*columns, strict=True):
        ids, marks, cells, exact, query_ids, queries = (
            np.load(io.BytesIO(value.as_py())) for value in tile
        )
        search = FileSearch(ids, marks, cells, exact)
        n_dims = exact.shape[1]
        queries = np.pad(
            queries[:, :n_dims].astype(np.int64),
            [(0, 0), (0, max(n_dims - queries.shape[1], 0))],
        )
        batch_size = max(1, _BOUNDS_PER_CHUNK // len(ids))
        for start in range(0, len(queries), batch_size):
            hits.append(
                search.best(
                    query_ids[start : start + batch_size],
                    queries[start : start + batch_size],
                    k,
                )
            )
    return list(np.concatenate(hits, axis=1))


def _positions_in_group(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    return concat_ranges(
        0, np.diff(np.flatnonzero(run_start_mask(groups)), append=len(groups))
    )


def _assign_blocks(vectors: DataFrame, block_rows: int) -> tuple[int, DataFrame]:
    n_blocks = max(1, math.ceil(vectors.count() / block_rows))
    return n_blocks, vectors.selectExpr(
        "vec_id", "vector", f"int(pmod(xxhash64(vec_id), {n_blocks})) AS block"
    )


def _explode_range(count: int) -> str:
    return f"explode(sequence(0, {count - 1}))"


def _block_to_matrix(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's ids and a matrix with one vector per row, using the smallest integer dtype that fits."""
    vectors = block["vector"].combine_chunks()
    lengths = list_lengths(vectors)
    values = as_numpy(vectors.flatten())
    dtype = np.min_scalar_type(min(values.min(initial=0), ~values.max(initial=0)))
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), dtype)
    matrix[parent_indices(lengths), concat_ranges(0, lengths)] = values
    return as_numpy(block["vec_id"]), matrix


def _block_row(block: pa.Table, **arrays: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "block": block["block"][:1],
            **{name: [_serialize_array(array)] for name, array in arrays.items()},
        }
    )


def _serialize_array(array: np.ndarray) -> bytes:
    np.save(buffer := io.BytesIO(), array)
    return buffer.getvalue()
