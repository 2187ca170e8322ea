"""Attach corpus-wide statistics to each document's hashed keys, of which there may be one per word.

An *occurrence* is a few 64-bit integers: a ``key``, a ``doc_id``, a position (``place``) and an optional ``mark``. With
one row per occurrence, Spark's row overhead would far exceed the payload, so occurrences are packed many at a time into
binary rows (``parcel``). The first shuffle partitions them by key range, and the second regroups the selected
occurrences by document.

Ranges are roughly equal in size, and a hot key is split across as many as it needs. Only boundary keys can span several
ranges, so two rows of partial aggregates per range are enough to compute their totals.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstream.llm.arrays import (
    lengths_to_bounds,
    mix64,
    parent_indices,
    run_start_mask,
)
from tillstream.llm.chunks import (
    to_binary_array,
    as_numpy,
    iter_chunks,
    flatten_bytes,
    map_batches,
    map_chunks,
)
from tillstream.llm.grouping import Materializer

RANGE_SIZE = 1 << 18

# Range bounds are estimated by sampling 1 in _ROW_STEP rows, then 1 in _OCCURRENCE_STEP of their occurrences.
_ROW_STEP, _OCCURRENCE_STEP = 32, 512
_PACKED_SCHEMA = "lot BIGINT, parcel BINARY"
_KEY_STATS_FIELDS = ["key", "first_id", "first_place", "least_mark", "count"]
_SETTLED, _PENDING, _SUBTOTALS = range(3)

Fields = dict[str, np.ndarray]


def group_by_document(
    materializer: Materializer,
    df: DataFrame,
    occurrences_of: Callable[..., Sequence[np.ndarray]],
    predicate: Callable[[Fields], np.ndarray],
    fields: Sequence[str],
    marked: bool = True,
    range_size: int = RANGE_SIZE,
) -> DataFrame:
    """Return one row per ``doc_id`` that has ``occurrences`` matching ``predicate``.

    Their ``fields`` are packed in no particular order and can be read with `unpack_occurrences`.

    ``occurrences_of`` receives the columns of a chunk of rows and returns keys, ids, positions and, if ``marked``,
    marks. Each occurrence is enriched with its key's ``count``, ``least_mark``, and the ``first_id`` and
    ``first_place`` of the key's first occurrence, ordered by id and then position.
    The second shuffle is recomputed every time the result is read.
    """
    input_fields = ["key", "doc_id", "place", "mark"][: 3 + marked]
    range_bounds = _compute_range_bounds(df, occurrences_of, range_size)

    def partition_by_range(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables = (
            np.stack(occurrences_of(*chunk.columns), axis=1, dtype=np.int64)
            for chunk in iter_chunks(batches)
        )
        for table in _coalesce_tables(tables, range_size):
            yield _pack_partitions(_assign_ranges(table, range_bounds), table)

    def enrich_and_filter(
        table: np.ndarray, key_stats: np.ndarray, key_index: np.ndarray
    ) -> np.ndarray:
        enriched = dict(
            zip(
                _KEY_STATS_FIELDS,
                (stat.take(key_index) for stat in key_stats.T),
                strict=True,
            )
        )
        enriched |= zip(input_fields, table.T, strict=True)
        selected = np.flatnonzero(predicate(enriched))
        return np.stack(
            [enriched[name][selected] for name in ("doc_id", *fields)], axis=1
        )

    def aggregate_range(packed: pa.Table) -> pa.Table:
        table = _unpack_partitions(packed, len(input_fields))
        range_id = packed["lot"][0].as_py()
        key_stats, key_index = _aggregate_by_key(
            *table.T[:3], table[:, -1], np.ones(len(table), np.int64)
        )
        is_boundary_key = np.isin(
            key_stats[:, 0], range_bounds[max(range_id - 1, 0) : range_id + 1, 0]
        )
        is_pending = is_boundary_key[key_index]
        outputs = {
            _SETTLED: enrich_and_filter(
                table.compress(~is_pending, axis=0), key_stats, key_index[~is_pending]
            ),
            _PENDING: table[is_pending],
            _SUBTOTALS: key_stats[is_boundary_key],
        }
        batches = []
        for kind, output in outputs.items():
            partition_ids = mix64(output[:, int(kind != _SETTLED)].view(np.uint64)) % (
                len(range_bounds) + 1
            )
            batch = _pack_partitions(partition_ids.view(np.int64), output)
            batches.append(batch.append_column("kind", pa.repeat(kind, len(batch))))
        return pa.Table.from_batches(batches)

    ranges = map_batches(df, partition_by_range, _PACKED_SCHEMA).groupBy("lot")
    range_results = materializer(
        ranges.applyInArrow(aggregate_range, f"{_PACKED_SCHEMA}, kind BIGINT")
    )
    boundary_stats, _ = _aggregate_by_key(
        *_unpack_partitions(
            range_results.filter(f"kind = {_SUBTOTALS}").toArrow(),
            len(_KEY_STATS_FIELDS),
        ).T
    )
    boundary_stats = boundary_stats[np.argsort(boundary_stats[:, 0])]

    def pack_by_document(packed: pa.Table) -> pa.Table:
        is_pending = as_numpy(packed["kind"]) == _PENDING
        pending = _unpack_partitions(packed.filter(is_pending), len(input_fields))
        resolved = enrich_and_filter(
            pending,
            boundary_stats,
            np.searchsorted(boundary_stats[:, 0], pending[:, 0]),
        )
        table = np.concatenate(
            [_unpack_partitions(packed.filter(~is_pending), 1 + len(fields)), resolved]
        )
        return pa.table(
            _pack_partitions(table[:, 0], table[:, 1:]).columns,
            ["doc_id", "occurrences"],
        )

    doc_partitions = range_results.filter(f"kind != {_SUBTOTALS}").groupBy("lot")
    return doc_partitions.applyInArrow(
        pack_by_document, "doc_id BIGINT, occurrences BINARY"
    )


def unpack_occurrences(
    occurrences: pa.Array, field_count: int
) -> tuple[np.ndarray, ...]:
    """Unpack rows from `group_by_document` into each occurrence's row index, followed by one array per field."""
    data, bounds = flatten_bytes(occurrences)
    return (
        parent_indices(np.diff(bounds) // (8 * field_count)),
        *data.view(np.int64).reshape(-1, field_count).T,
    )


def _compute_range_bounds(
    df: DataFrame, occurrences_of: Callable[..., Sequence[np.ndarray]], range_size: int
) -> np.ndarray:
    """Estimate the (key, id) upper bound of every range except the last from a sample."""
    sampled_df = df.sample(fraction=1 / _ROW_STEP, seed=0)
    sample = map_chunks(
        sampled_df,
        partial(_sample_occurrences, occurrences_of),
        "key BIGINT, doc_id BIGINT",
    ).toArrow()
    keys, doc_ids = map(as_numpy, sample.columns)
    step = max(range_size // (_ROW_STEP * _OCCURRENCE_STEP), 1)
    return np.stack([keys, doc_ids], axis=1)[
        np.lexsort([doc_ids, keys])[step - 1 :: step]
    ]


def _sample_occurrences(
    occurrences_of: Callable[..., Sequence[np.ndarray]], *columns: pa.Array
) -> Sequence[np.ndarray]:
    keys, doc_ids, positions, *_ = occurrences_of(*columns)
    is_sampled = (
        mix64(mix64(doc_ids.view(np.uint64)) + (keys + positions).view(np.uint64))
        % _OCCURRENCE_STEP
        == 0
    )
    return keys[is_sampled], doc_ids[is_sampled]


def _assign_ranges(table: np.ndarray, range_bounds: np.ndarray) -> np.ndarray:
    range_ids = np.searchsorted(range_bounds[:, 0], table[:, 0])
    boundary_rows = np.flatnonzero(
        np.append(range_bounds[:, 0], 0)[range_ids] == table[:, 0]
    )
    range_ids[boundary_rows] = np.searchsorted(
        np.rec.fromarrays(range_bounds.T), np.rec.fromarrays(table[boundary_rows, :2].T)
    )
    return range_ids


def _aggregate_by_key(
    keys: np.ndarray,
    doc_ids: np.ndarray,
    positions: np.ndarray,
    marks: np.ndarray,
    counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate occurrences or subtotals by key, returning the per-key statistics and each input's index into them."""
    encoded = pa.array(keys).dictionary_encode()
    key_index = as_numpy(encoded.indices).astype(np.int64)
    key_stats = np.full(
        (len(_KEY_STATS_FIELDS), len(encoded.dictionary)), np.iinfo(np.int64).max
    )
    key, first_id, first_position, min_mark, count = key_stats
    key[:], count[:] = as_numpy(encoded.dictionary), 0
    np.add.at(count, key_index, counts)
    np.minimum.at(min_mark, key_index, marks)
    np.minimum.at(first_id, key_index, doc_ids)
    in_first_doc = doc_ids == first_id[key_index]
    np.minimum.at(first_position, key_index[in_first_doc], positions[in_first_doc])
    return key_stats.T, key_index


def _coalesce_tables(
    tables: Iterator[np.ndarray], min_rows: int
) -> Iterator[np.ndarray]:
    buffer = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer)) >= min_rows:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _pack_partitions(partition_ids: np.ndarray, table: np.ndarray) -> pa.RecordBatch:
    """Pack the table's rows into one binary value per partition id."""
    encoded = pa.array(partition_ids).dictionary_encode()
    codes = as_numpy(encoded.indices)
    # Downcast the codes, because NumPy radix-sorts narrow integers in linear time.
    order = np.argsort(
        codes.astype(np.min_scalar_type(len(encoded.dictionary))), kind="stable"
    )
    payloads = to_binary_array(
        table.take(order, axis=0).ravel(),
        lengths_to_bounds(np.bincount(codes)) * table.shape[1],
    )
    return pa.record_batch([encoded.dictionary, payloads], ["lot", "parcel"])


def _unpack_partitions(packed: pa.Table, field_count: int) -> np.ndarray:
    return (
        flatten_bytes(packed["parcel"].combine_chunks())[0]
        .view(np.int64)
        .reshape(-1, field_count)
    )
