"""Find candidate near-duplicate passages between documents using compact windows.

For a given hash function, all subsequences that contain a shingle and no smaller one have that shingle as their
min-hash. They form one *compact window*, a node of the Cartesian tree over the hashes. A text of n shingles has
only about 2n / width windows containing a subsequence of length ``width`` (Peng, Wang and Deng, "Near-duplicate
sequence search at scale for large language model memorization evaluation", 2023).

A window is stored as its ``centre``, the position of that shingle, and the interval ``low`` to ``high`` of start
positions of its minimum-length subsequences. Positions are zero-based word offsets.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstream.llm.arrays import (
    hash_ngrams,
    mix64,
    parent_indices,
    run_start_mask,
    generate_seeds,
    concat_ranges,
)
from tillstream.llm.chunks import Columns, as_numpy, map_chunks
from tillstream.llm.grouping import Materializer, workspace
from tillstream.llm.occurrences import group_by_document, unpack_occurrences
from tillstream.llm.texts import word_hashes

# Each window is bit-packed into one sortable integer: the centre in the high bits, followed by its distances from
# low, high and until. The size of these bit fields limits the window width.
_LEAD_BITS = 10
MAX_WORDS = 1 << _LEAD_BITS

# Break ties between equal shingles by a Fibonacci hash of their position, to keep the tree shallow on repetitive text.
_HASH_MULTIPLIER = 0x9E3779B9
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_VALUES_PER_BATCH = 1 << 13
_FIELDS = ["key", "place", "mark", "first_id", "first_place"]


class Windows(NamedTuple):
    """A batch of `find_shared_windows` output. Decode ``places`` and ``first_places`` with `unpack_positions`."""

    row: np.ndarray
    min_hash: np.ndarray
    places: np.ndarray
    signature: np.ndarray
    first_id: np.ndarray
    first_places: np.ndarray


def find_shared_windows(
    materialize: Materializer,
    texts: DataFrame,
    least_words: int,
    shingle_words: int,
    hash_count: int,
) -> DataFrame:
    """Find windows with a repeated min-hash under any hash function, each paired with that min-hash's first occurrence.

    A window's ``signature`` combines all min-hashes shared by the subsequences starting from ``low`` to ``until``.
    A signature only changes at the start of a window, so these intervals cover every subsequence.

    Returns one row per ``doc_id``. Decode its ``occurrences`` with `unpack_windows`.
    """
    compute_windows = partial(_compute_windows, least_words, shingle_words, hash_count)
    with workspace(texts.sparkSession) as materialize_temp:
        return materialize(
            group_by_document(
                materialize_temp,
                texts,
                compute_windows,
                lambda window: window["count"] > 1,
                _FIELDS,
            )
        )


def unpack_windows(occurrences: pa.Array) -> Windows:
    return Windows(*unpack_occurrences(occurrences, len(_FIELDS)))


def unpack_positions(packed: np.ndarray) -> tuple[np.ndarray, ...]:
    """Decode bit-packed window positions into ``centre``, ``low``, ``high`` and ``until``."""
    centre = packed >> 3 * _LEAD_BITS
    return centre, *(
        centre - (packed >> field_idx * _LEAD_BITS & MAX_WORDS - 1)
        for field_idx in (2, 1, 0)
    )


def find_candidate_spans(
    materialize: Materializer,
    shared_windows: DataFrame,
    least_words: int,
    least_votes: int,
) -> DataFrame:
    """Find spans ``start`` to ``end`` of a ``doc_id`` that may duplicate a source's ``source_start`` to ``source_end``.

    Each window from `find_shared_windows` is matched only with its first occurrence, so matches grow linearly rather
    than quadratically with the number of copies. A span requires matches against a single ``source_id`` that overlap
    under at least ``least_votes`` hash functions.
    """
    ddl = "doc_id BIGINT, start INT, end INT, source_id BIGINT, source_start INT, source_end INT"
    return materialize(
        map_chunks(
            shared_windows, partial(_compute_candidates, least_words, least_votes), ddl
        )
    )


def find_shared_spans(
    windows: Windows, least_words: int, least_votes: int
) -> tuple[np.ndarray, ...]:
    """Return sorted (row, start, end) spans where at least ``least_votes`` windows overlap, regardless of source."""
    _, low, high, _ = unpack_positions(windows.places)
    match_idx, start, end, *_ = _join_intervals(
        least_words, least_votes, windows.row, low, high, np.zeros_like(low)
    )
    return windows.row[match_idx], start, end


def cartesian_nodes(
    values: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return each sequence's Cartesian tree nodes spanning at least ``width``, as (left, centre, right) in text order.

    ``centre`` is the index of the minimum in [``left``, ``right``), comparing the upper 32 bits. The centres are the
    minima of all sliding windows of size ``width``, and a node extends to the nearest smaller minimum on either side.
    """
    return _SequenceLayout(bounds, width).nodes(values)


class _SequenceLayout:
    """Precomputed state for `cartesian_nodes`, reused across hash functions for the same sequences."""

    def __init__(self, bounds: np.ndarray, width: int):
        lengths = np.diff(bounds)
        self._bounds = bounds
        self._width = width
        positions = concat_ranges(0, lengths)
        self._rows = parent_indices(lengths)
        self._ties = positions.view(np.uint64) * _HASH_MULTIPLIER & _LOW_32_MASK
        self._is_start = positions <= np.repeat(lengths - width, lengths)
        self._firsts = bounds[:-1][lengths >= width]

    def nodes(self, values: np.ndarray) -> tuple[np.ndarray, ...]:
        minima = np.zeros_like(values)
        for start in range(0, len(values) - self._width + 1, _VALUES_PER_BATCH):
            batch = slice(start, start + _VALUES_PER_BATCH + self._width - 1)
            batch_minima = _sliding_minima(
                values[batch] & ~_LOW_32_MASK | self._ties[batch], self._width
            )
            minima[start : start + len(batch_minima)] = batch_minima
        is_run_start = run_start_mask(minima)
        is_run_start[self._firsts] = True
        starts = np.flatnonzero(is_run_start & self._is_start)
        ranks, row = minima[starts], self._rows[starts]
        centre = self._bounds[row] + (
            ranks * _HASH_MULTIPLIER_INVERSE & _LOW_32_MASK
        ).view(np.int64)
        prev_smaller = _previous_smaller_indices(ranks, row)
        next_smaller = _previous_smaller_indices(ranks[::-1], row[::-1])
        left = np.where(prev_smaller < 0, self._bounds[row], centre[prev_smaller] + 1)
        return (
            left,
            centre,
            np.where(
                next_smaller < 0,
                self._bounds[row + 1][::-1],
                centre[::-1][next_smaller],
            )[::-1],
        )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _previous_smaller_indices(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the index of each value's nearest preceding smaller value in the same row, or -1 if there is none."""
    prev_smaller = np.where(run_start_mask(rows), -1, np.arange(len(values)) - 1)
    pending = np.arange(len(values))
    while len(pending):
        candidates = prev_smaller[pending]
        pending = pending.compress(
            (candidates >= 0) & (values[candidates] > values[pending])
        )
        prev_smaller[pending] = prev_smaller[prev_smaller[pending]]
    return prev_smaller


def _compute_windows(
    least_words: int,
    shingle_words: int,
    hash_count: int,
    ids: pa.Array,
    texts: pa.Array,
) -> Columns:
    """Return each window's min-hash, document id, packed positions and signature, ordered by hash function."""
    shingles, bounds = hash_ngrams(*word_hashes(texts), shingle_words)
    width = least_words - shingle_words + 1
    layout, trees = _SequenceLayout(bounds, width), []
    for seed in generate_seeds(hash_count):
        hashes = shingles * seed
        left, centre, right = layout.nodes(hashes)
        low = np.maximum(left, centre - width + 1)
        high = np.minimum(centre, right - width)
        trees.append((mix64(hashes[centre]).view(np.int64), centre, low, high))
    min_hash, centre, low, high = map(np.concatenate, zip(*trees, strict=True))
    # For each hash function, a text's windows partition its start positions into consecutive intervals.
    signature, until = np.zeros_like(min_hash), high
    for min_hashes, _, lows, highs in trees:
        window_idx = (
            parent_indices(np.diff(lows, prepend=0, append=len(shingles)))[low] - 1
        )
        signature = signature + min_hashes[window_idx]
        until = np.minimum(until, highs[window_idx])
    row = np.searchsorted(bounds, centre, "right") - 1
    packed = centre - bounds[row]
    for start in (low, high, until):
        packed = packed << _LEAD_BITS | centre - start
    return min_hash, as_numpy(ids)[row], packed, signature


def _compute_candidates(
    least_words: int, least_votes: int, ids: pa.Array, occurrences: pa.Array
) -> Columns:
    windows = unpack_windows(occurrences)
    centre, low, high, _ = unpack_positions(windows.places)
    first_centre, first_low, first_high, _ = unpack_positions(windows.first_places)
    doc_id, source_id, shift = (
        as_numpy(ids)[windows.row],
        windows.first_id,
        first_centre - centre,
    )
    low, high = np.maximum(low, first_low - shift), np.minimum(high, first_high - shift)
    matches = np.flatnonzero((source_id < doc_id) & (low <= high))
    matches = matches[np.lexsort([source_id[matches], windows.row[matches]])]
    doc_id, source_id, *intervals = (
        column[matches] for column in (doc_id, source_id, low, high, shift)
    )
    pair_id = np.cumsum(run_start_mask(doc_id, source_id))
    match_idx, start, end, *source_spans = _join_intervals(
        least_words, least_votes, pair_id, *intervals
    )
    return (
        doc_id[match_idx],
        start,
        end,
        source_id[match_idx],
        *_widen_spans(*source_spans),
    )


def _join_intervals(
    least_words: int,
    least_votes: int,
    pair_id: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    shift: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Merge each document pair's matches into spans, using a sweep line to keep those with enough overlap votes.

    Returns, per span, the index of one of its matches, its start and end, and its start and end in the source.
    """
    # Offset each pair into a disjoint coordinate range, so a single sweep handles all pairs.
    starts = (pair_id << 32) + low
    ends = (pair_id << 32) + high + 1
    endpoints, endpoint_idx = np.unique(
        np.concatenate([starts, ends]), return_inverse=True
    )
    is_supported = (
        np.cumsum(np.bincount(endpoint_idx, np.repeat([1, -1], len(pair_id))))
        >= least_votes
    )
    prefix_sum = np.cumsum(is_supported) - is_supported
    supported = np.flatnonzero(
        prefix_sum[endpoint_idx[len(pair_id) :]]
        > prefix_sum[endpoint_idx[: len(pair_id)]]
    )
    supported = supported[np.argsort(starts[supported])]
    is_span_start = np.ones(len(supported), bool)
    is_span_start[1:] = (
        starts[supported[1:]]
        > np.maximum.accumulate(ends[supported])[:-1] + 2 * least_words
    )
    span_offsets = np.flatnonzero(is_span_start)

    def merge_and_pad(
        lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word range of each merged span, padded because the passage may extend beyond its matches."""
        start = np.minimum.reduceat(lows[supported], span_offsets) - least_words
        return (
            np.maximum(start, 0),
            np.maximum.reduceat(highs[supported], span_offsets) + 2 * least_words,
        )

    return (
        supported[span_offsets],
        *merge_and_pad(low, high),
        *merge_and_pad(low + shift, high + shift),
    )


def _widen_spans(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Round spans outwards by up to 1/8 of their length, so even a heavily duplicated source has few distinct spans."""
    step = 1 << np.log2(np.maximum((end - start) // 8, 1)).astype(np.int64)
    return start // step * step, -(-end // step) * step
