"""Apply numpy and Arrow functions to a DataFrame in chunks of bounded byte size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.llm.arrays import run_start_mask

CHUNK_BYTES = 2 << 20

Columns = Sequence[pa.Array | np.ndarray | list]


def map_chunks(
    df: DataFrame,
    func: Callable[..., Columns],
    ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Call ``func`` with the columns of each chunk. It must return columns matching ``ddl``, with any number of rows.

    A chunk holds about ``chunk_bytes``, plus at most one row of any size, which bounds a task's working memory.
    """
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes):
            yield pa.record_batch(list(func(*chunk.columns)), schema=schema)

    return map_batches(df, process_partition, ddl)


def map_batches(
    df: DataFrame, func: Callable[..., Iterator[pa.RecordBatch]], ddl: str
) -> DataFrame:
    """Apply ``mapInArrow`` and release freed memory to the OS at the end of each task.

    Python workers are reused across tasks and would otherwise retain their peak memory allocation.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_freed_memory()

    return df.mapInArrow(process_partition, ddl)


def release_freed_memory() -> None:
    """Release unused pages from Arrow's allocator and from the system allocator used by numpy and the tokenizers."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_ids = (
            np.cumsum(sum(map(_estimate_value_bytes, batch.columns))) // chunk_bytes
        )
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(chunk_ids)), len(batch)]
        ):
            yield batch[start:end]


def as_numpy(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each sequence."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and their bounds. The array must not contain nulls."""
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(
        offsets, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def list_lengths(lists: pa.Array) -> np.ndarray:
    return as_numpy(pc.list_value_length(lists).fill_null(0)).astype(np.int64)


def _estimate_value_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return 8 * list_lengths(column)
    if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
        return as_numpy(pc.binary_length(column).fill_null(0)).astype(np.int64)
    return np.full(len(column), 8)
