"""Task-local candidate generation for edit-distance joins against a block of strings, with no false negatives.

Each string in the block is split into *segments*, and each segment produces a few *keys*. Every position in the query
strings is probed against the keys that edits could shift there (Li, Deng, Wang and Feng, "Pass-Join", 2011).

When edits are sparse, a segment has three parts and any two of them form a key, so it takes two edits to invalidate
all its keys. These keys are longer than segments that one edit invalidates, and produce far fewer false positives.
"""

from collections.abc import Iterator, Sequence
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.arrays import (
    GOLDEN_32,
    lengths_to_bounds,
    run_start_mask,
    slice_by_size,
    sorted_unique,
    concat_ranges,
)
from tillstream.llm.chunks import as_numpy, flatten_bytes

_CHARS_AT_ONCE = 1 << 17
_KEYS_AT_ONCE = 1 << 14
_HITS_AT_ONCE = 1 << 22
_GRAM_CHARS, _MOST_PLAIN_CHARS = 4, 12
_THREE_PART_CHARS = range(19, 13, -1)
# Query string positions are divided into this many *zones*, each indexing the keys that edits could shift into it.
_NUM_ZONES = 8
_FREQUENT_KEY_THRESHOLD = 16
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


class Strings:
    """Rows of ``group`` and ``text``. Filters compare characters by last byte, which can only add false positives."""

    def __init__(self, rows: pa.RecordBatch):
        self.texts = rows["text"]
        self.groups = as_numpy(rows["group"])
        self.lengths = as_numpy(pc.utf8_length(self.texts)).astype(np.int64)
        self.longest, self._bounds = int(self.lengths.max()), lengths_to_bounds(
            self.lengths
        )
        self._codes = np.zeros(
            self._bounds[-1] + self.longest + max(_THREE_PART_CHARS) + _GRAM_CHARS,
            np.uint8,
        )
        for batch in slice_by_size(self.lengths, _CHARS_AT_ONCE):
            data = flatten_bytes(self.texts[batch])[0]
            start = self._bounds[batch.start]
            end = self._bounds[batch.stop]
            self._codes[start:end] = data[np.append(data[1:] & 0xC0 != 0x80, True)]

    def grams(
        self, rows: slice | np.ndarray, start: int, count: int, size: int
    ) -> np.ndarray:
        """Hash the ``size``-grams from ``start`` onwards, indexed by (position, row). Grams may overlap later rows."""
        width = count + _GRAM_CHARS - 1
        windows = np.ndarray(
            (len(self._codes) - width + 1, width), np.uint8, self._codes, 0, (1, 1)
        )
        codes = windows[self._bounds[:-1][rows] + start]
        grams = np.ndarray((count, len(codes)), "<u4", codes, 0, (1, width)).copy()
        grams *= GOLDEN_32 << np.uint32(32 - 8 * size)
        grams ^= grams >> 15
        return grams

    def marks(self, rows: np.ndarray, size: int, bits: int, step: int) -> np.ndarray:
        """Build a bitmap signature of ``2 ** bits`` bits for each row from its ``size``-grams at stride ``step``."""
        gram_size = min(size, _GRAM_CHARS)
        positions = np.arange(0, self.longest, step)
        grams = self.grams(rows, 0, self.longest + size - gram_size, gram_size)
        keys = _combine_grams(
            [
                grams[offset:][: self.longest : step]
                for offset in _covering_offsets(0, size, gram_size)
            ]
        )
        bit_indices = (keys >> 32 - bits) + (np.arange(len(rows)) << bits)
        bitmap = np.zeros(len(rows) << bits, bool)
        bitmap[bit_indices[positions[:, None] <= self.lengths[rows] - size]] = True
        return np.packbits(bitmap).view(np.uint64).reshape(len(rows), -1)


class _SegmentLayout(NamedTuple):
    """Key layout for segments of ``size`` characters. A segment with e edits retains at least ``worth`` - e keys.

    A key combines the n-grams at given offsets in the segment. ``keys`` maps probe offsets to the indexed variants.
    """

    size: int
    worth: int
    gram_size: int
    keys: dict[tuple[int, ...], list[tuple[int, ...]]]


class _PostingTable:
    """Sorted ``entries`` for one pattern of ``offsets`` in one zone, starting at ``base_offset`` in the full index."""

    def __init__(self, offsets: tuple[int, ...], entries: np.ndarray, base_offset: int):
        self.offsets = offsets
        self._entries = entries
        self._head = base_offset
        keys = (entries >> 32).astype(np.uint32)
        self._shift = 32 - max(len(entries) * 2 // 3, 8).bit_length()
        self._starts = np.zeros((1 << 32 - self._shift) + 1, np.int32)
        np.cumsum(
            np.bincount(keys >> self._shift, minlength=len(self._starts) - 1),
            out=self._starts[1:],
        )
        # Blocked Bloom filter: all of a key's bits are in one word, so a single lookup rejects nearly all absent keys.
        self._sieve, (word_indices, bits) = np.zeros(
            1 << 31 - self._shift, np.uint32
        ), self._sieve_places(keys)
        run_starts = np.flatnonzero(run_start_mask(word_indices))
        self._sieve[word_indices.take(run_starts)] = np.bitwise_or.reduceat(
            bits, run_starts
        )

    def sifted(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that pass the Bloom filter."""
        word_indices, bits = self._sieve_places(keys)
        return np.flatnonzero(
            self._sieve.take(word_indices, mode="wrap") & bits == bits
        )

    def ranges(
        self, probes: np.ndarray, group_bounds: list[np.ndarray]
    ) -> list[np.ndarray]:
        """Return each probe with the start and count of the entries that share its key's leading bits."""
        buckets = (probes >> 32 + self._shift).view(np.int64)
        rows = (probes & _LOW_32_MASK).view(np.int64)
        low = self._starts.take(buckets)
        high = self._starts[1:].take(buckets)
        # In hot buckets, skip the probe's own group to avoid quadratic work on large groups.
        hot = np.flatnonzero(high - low > _FREQUENT_KEY_THRESHOLD)
        hot = hot[
            (group_bounds[1] - group_bounds[0] > _FREQUENT_KEY_THRESHOLD)[rows[hot]]
        ]
        group_start, group_end = (
            self._entries.searchsorted(probes[hot] & ~_LOW_32_MASK | bound[rows[hot]])
            for bound in group_bounds
        )
        tail_ranges = np.stack(
            [probes[hot].view(np.int64), self._head + group_end, high[hot] - group_end]
        )
        high[hot] = group_start
        return [
            np.stack([probes.view(np.int64), self._head + low, high - low]),
            tail_ranges,
        ]

    def _sieve_places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return keys >> self._shift + 1, 1 << (keys & 31) | 1 << (keys >> 5 & 31)


class _LazyMarks:
    """Lazily computes and caches each row's bitmap signature (see `Strings.marks`)."""

    def __init__(self, strings: Strings, size: int, bits: int, step: int):
        self._strings = strings
        self._settings = (size, bits, step)
        self._marks = np.empty((len(strings.lengths), 1 << bits - 6), np.uint64)
        self._is_known = np.zeros(len(strings.lengths), bool)

    def of(self, rows: np.ndarray) -> np.ndarray:
        uncached = sorted_unique(rows[~self._is_known[rows]])
        for batch in slice_by_size(self._strings.lengths[uncached], _CHARS_AT_ONCE):
            self._marks[uncached[batch]] = self._strings.marks(
                uncached[batch], *self._settings
            )
        self._is_known[uncached] = True
        return self._marks.take(rows, axis=0)


class SegmentIndex:
    """Inverted index of segment keys for a block of strings sorted by group, with per-string limits ``max_edits``.

    Each *entry* packs a key into the high 32 bits and its row index into the low 32 bits.
    """

    def __init__(self, block: Strings, max_edits: np.ndarray):
        self._block = block
        self._limits = max_edits
        self._layout = _choose_layout(block.lengths, max_edits)
        size, hits_per_segment, _, patterns = self._layout
        num_selected = np.minimum(
            block.lengths // size,
            -(-(max_edits + 3 + max_edits // 20) // hits_per_segment),
        )
        self._needed = hits_per_segment * num_selected - max_edits
        self._marking = min(max(block.longest.bit_length() // 2, 2), 7), max(
            (4 * block.longest).bit_length(), 8
        )
        # These signatures use non-overlapping n-grams, so an edit invalidates at most one n-gram.
        self._marks = _LazyMarks(block, *self._marking, step=self._marking[0])

        keys = self._keys()
        is_selected = _rarest_segment_mask(
            [keys[offsets] for offsets in next(iter(patterns.values()))],
            block.lengths // size,
            num_selected,
        )
        # Shifts are bounded: enough hits come from segments with fewer edits than possible hits on each side.
        segment_ids = np.arange(block.longest // size)
        max_shift = hits_per_segment * (segment_ids + 1) - 1
        min_pos = size * segment_ids - max_shift
        max_pos = size * segment_ids + np.minimum(max_shift, max_shift[::-1])
        self._width = max(-(-block.longest // _NUM_ZONES), size)
        zone_starts = range(0, block.longest, self._width)
        zone_masks = {
            (start, offsets): (max_pos + offsets[0] >= start)
            & (min_pos + offsets[0] < start + self._width)
            for start in zone_starts
            for offsets in keys
        }
        rows_per_segment = is_selected.sum(axis=1)
        rows = np.arange(len(max_edits), dtype=np.uint64)
        self._entries = np.empty(
            sum(rows_per_segment[mask].sum() for mask in zone_masks.values()), np.uint64
        )
        write_pos = 0
        self._zones: dict[int, list[_PostingTable]] = {
            start: [] for start in zone_starts
        }
        for start in zone_starts:
            for pattern, variants in patterns.items():
                base_offset = write_pos
                for offsets in variants:
                    mask = zone_masks[start, offsets]
                    entries = (keys[offsets][mask].astype(np.uint64) << 32 | rows)[
                        is_selected[mask]
                    ]
                    self._entries[write_pos : write_pos + len(entries)] = entries
                    write_pos += len(entries)
                if write_pos > base_offset:
                    self._entries[base_offset:write_pos].sort()
                    self._zones[start].append(
                        _PostingTable(
                            pattern, self._entries[base_offset:write_pos], base_offset
                        )
                    )

    def candidates(self, queries: Strings) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate (query row, indexed row) pairs. The indexed row is at least as long and in another group."""
        block = self._block
        query_signatures = _LazyMarks(queries, *self._marking, step=1)
        skipped_hits = int(self._needed.min()) - 1
        for first_row, hits in self.hits(queries):
            # Most pairs have a single hit, so skip each pair's hits below the minimum threshold before counting.
            shifted_hits = hits[skipped_hits:]
            pairs, counts = np.unique(
                shifted_hits[shifted_hits == hits[: len(shifted_hits)]],
                return_counts=True,
            )
            query_rows, block_rows = np.divmod(
                pairs.astype(np.int64), len(block.lengths)
            )
            query_rows += first_row
            length_diff = block.lengths[block_rows] - queries.lengths[query_rows]
            is_candidate = (
                (counts + skipped_hits >= self._needed[block_rows])
                & (length_diff >= 0)
                & (length_diff <= self._limits[block_rows])
            )
            selected = np.flatnonzero(
                is_candidate & (queries.groups[query_rows] != block.groups[block_rows])
            )
            for batch in slice_by_size(
                block.lengths[block_rows[selected]], 4 * _CHARS_AT_ONCE
            ):
                indices = selected[batch]
                missing_bits = np.bitwise_count(
                    self._marks.of(block_rows[indices])
                    & ~query_signatures.of(query_rows[indices])
                ).sum(axis=1)
                indices = indices[missing_bits <= self._limits[block_rows[indices]]]
                yield query_rows[indices], block_rows[indices]

    def hits(self, queries: Strings) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the first row index and the sorted hits for each consecutive batch of query rows.

        A hit is encoded as ``(query_row - first_row) * num_block_rows + block_row``.
        """
        group_bounds = [
            self._block.groups.searchsorted(queries.groups, side).view(np.uint64)
            for side in ("left", "right")
        ]
        ranges = [
            batch
            for table, probes in self._probes(queries)
            for batch in table.ranges(probes, group_bounds)
        ]
        return self._listed(ranges, range(len(queries.lengths)))

    def _keys(self) -> dict[tuple[int, ...], np.ndarray]:
        """Compute the keys for each offset variant, indexed by (segment, row)."""
        block, (size, _, gram_size, patterns) = self._block, self._layout
        shape = block.longest // size, len(block.lengths)
        keys = {
            offsets: np.empty(shape, np.uint32)
            for variants in patterns.values()
            for offsets in variants
        }
        for rows in slice_by_size(block.lengths, _CHARS_AT_ONCE):
            grams = block.grams(rows, 0, size * shape[0], gram_size)
            for offsets, table in keys.items():
                table[:, rows] = _combine_grams(
                    [grams[offset::size] for offset in offsets]
                )
        return keys

    def _probes(self, queries: Strings) -> Iterator[tuple[_PostingTable, np.ndarray]]:
        """Yield each posting table with the query keys that pass its Bloom filter, packed as sorted entries."""
        (size, _, gram_size, _), num_rows = self._layout, len(queries.lengths)
        for start in range(0, min(queries.longest, self._block.longest), self._width):
            num_positions = min(self._width, queries.longest - start)
            grams = queries.grams(
                slice(None), start, num_positions + size - gram_size, gram_size
            ).ravel()
            for table in self._zones[start]:
                probes = []
                for batch_start in range(0, num_positions * num_rows, _KEYS_AT_ONCE):
                    batch = slice(
                        batch_start,
                        min(batch_start + _KEYS_AT_ONCE, num_positions * num_rows),
                    )
                    keys = _combine_grams(
                        [grams[offset * num_rows :][batch] for offset in table.offsets]
                    )
                    indices = table.sifted(keys)
                    probes.append(
                        keys.take(indices).astype(np.uint64) << 32
                        | ((batch_start + indices) % num_rows).view(np.uint64)
                    )
                yield table, sorted_unique(np.concatenate(probes))

    def _listed(
        self, ranges: list[np.ndarray], rows: range
    ) -> Iterator[tuple[int, np.ndarray]]:
        def gather_hits(
            probes: np.ndarray, starts: np.ndarray, counts: np.ndarray
        ) -> np.ndarray:
            hits = self._entries.take(concat_ranges(starts, counts))
            probes = probes.view(np.uint64)
            # Matching keys cancel out in the high bits, leaving a 32-bit value.
            hits += np.repeat(
                ((probes & _LOW_32_MASK) - rows.start) * len(self._limits)
                - (probes & ~_LOW_32_MASK),
                counts,
            )
            return hits.astype(np.uint32).compress(hits <= _LOW_32_MASK)

        needs_split = (
            sum(batch[2].sum() for batch in ranges) > _HITS_AT_ONCE
            or len(rows) * len(self._limits) > _LOW_32_MASK
        )
        if needs_split and len(rows) > 1:
            middle = len(rows) // 2
            in_first_half = [
                batch[0].view(np.uint64) & _LOW_32_MASK < rows[middle]
                for batch in ranges
            ]
            for half, masks in (rows[:middle], in_first_half), (
                rows[middle:],
                map(np.logical_not, in_first_half),
            ):
                yield from self._listed(
                    [
                        np.compress(*args, axis=1)
                        for args in zip(masks, ranges, strict=True)
                    ],
                    half,
                )
        else:
            yield rows.start, np.sort(
                np.concatenate([np.empty(0, np.uint32), *starmap(gather_hits, ranges)])
            )


def _choose_layout(lengths: np.ndarray, max_edits: np.ndarray) -> _SegmentLayout:
    """Choose the longest segments that still guarantee hits for every string within its edit limit."""
    for size in _THREE_PART_CHARS:
        if (2 * (lengths // size) - max_edits - max_edits // 30).min() >= 2:
            outer_size = max(size // 3 + 1, _GRAM_CHARS + 2)
            # An edit in the middle part shifts the last part by at most one character.
            gapped = [
                _covering_offsets(0, outer_size)
                + _covering_offsets(size - outer_size + 1 + shift, size - 1 + shift)
                for shift in (0, -1, 1)
            ]
            contiguous = [
                _covering_offsets(0, size - outer_size),
                _covering_offsets(outer_size, size),
            ]
            return _SegmentLayout(
                size, 2, _GRAM_CHARS, {contiguous[0]: contiguous, gapped[0]: gapped}
            )
    size = int(min(_MOST_PLAIN_CHARS, (lengths // (max_edits + 1)).min()))
    gram_size = min(size, _GRAM_CHARS)
    return _SegmentLayout(
        size,
        1,
        gram_size,
        {
            _covering_offsets(0, size, gram_size): [
                _covering_offsets(0, size, gram_size)
            ]
        },
    )


def _covering_offsets(
    start: int, end: int, gram_size: int = _GRAM_CHARS
) -> tuple[int, ...]:
    """Return the offsets of n-grams that exactly cover the character range ``[start, end)``."""
    return *range(start, end - gram_size, gram_size), end - gram_size


def _combine_grams(grams: Sequence[np.ndarray]) -> np.ndarray:
    key = grams[0]
    for gram in grams[1:]:
        key = key * GOLDEN_32
        key += gram
    return key


def _rarest_segment_mask(
    keys: Sequence[np.ndarray], num_segments: np.ndarray, num_selected: np.ndarray
) -> np.ndarray:
    """Return a (segment, row) mask of the ``num_selected`` segments in each row with the least frequent keys."""
    segment_ids = np.arange(len(keys[0]))[:, None]
    exists = segment_ids < num_segments
    if np.array_equal(num_segments, num_selected):
        return exists
    shift = max(32 - exists.size.bit_length(), 0)
    frequency = np.zeros(exists.shape, np.int64)
    for variant_keys in keys:
        frequency += np.bincount((variant_keys >> shift).ravel()).take(
            variant_keys >> shift
        )
    frequency[~exists] = frequency.max() + 1
    ranks = frequency * len(segment_ids) + segment_ids
    return ranks <= np.sort(ranks.T)[np.arange(len(num_selected)), num_selected - 1]
