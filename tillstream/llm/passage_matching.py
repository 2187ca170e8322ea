"""Vectorized search for similar spans in (query, source) text pairs.

Positions are zero-based indices into the concatenated shingles of all texts.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillstream.llm.arrays import (
    lengths_to_bounds,
    hash_ngrams,
    parent_indices,
    run_start_mask,
    slice_by_size,
    sorted_unique,
    concat_ranges,
)
from tillstream.llm.chunks import as_numpy
from tillstream.llm.minhash import JaccardSimilarity
from tillstream.llm.texts import word_keys

# Shared shingles are chained across gaps as wide as this many edited words can create.
MAX_GAP_WORDS = 3
# One bit per source, so any subset of 64 consecutive sources fits in a single bitmask.
SOURCE_BITS = 1 << np.arange(64, dtype=np.uint64)

_PAIRS_AT_ONCE = 1 << 15
_SHINGLES_AT_ONCE = 1 << 16
_RUNS_AT_ONCE = 1 << 15
_LOW_32_MASK = 0xFFFFFFFF
# Sentinel chosen so that it is never adjacent to a valid position.
_NO_POSITION = -2


class Shingles:
    """Shingle index for a batch of texts: ``codes`` holds the dictionary-encoded shingles, ``bounds`` the text offsets."""

    def __init__(self, texts: pa.Array, likeness: JaccardSimilarity, min_words: int):
        self._likeness = likeness
        self._width = min_words - likeness.shingle_words + 1
        hashes, self.bounds = hash_ngrams(*word_keys(texts), likeness.shingle_words)
        self.codes = as_numpy(pa.array(hashes).dictionary_encode().indices).astype(
            np.int64
        )
        self.rows = parent_indices(np.diff(self.bounds))
        self._index = np.sort(self.codes << 32 | np.arange(len(hashes)))
        positions = self._index & _LOW_32_MASK
        is_first = run_start_mask(self._index >> 32, self.rows[positions])
        repeat_idx = np.flatnonzero(~is_first)
        # Track each shingle's previous position in its text, to count a range's distinct shingles without sorting.
        self._previous, self._first = np.full((2, len(hashes)), -1)
        self._previous[positions[repeat_idx]] = positions[repeat_idx - 1]
        self._first[positions] = positions[is_first][np.cumsum(is_first) - 1]
        self._earlier = self._previous[self._previous >= 0]
        self._recurs = np.zeros(len(hashes), bool)
        self._recurs[self._earlier] = True
        self._new_before = lengths_to_bounds(self._previous < 0)
        # Lookup table from each code to its first position in the current source.
        self._place_of = np.full(self.codes.max(initial=0) + 1, _NO_POSITION, np.int32)
        self._codes_of = [
            self.codes[start:end] for start, end in pairwise(self.bounds.tolist())
        ]

    def chained_pairs(
        self, mask_batches: Iterable[np.ndarray], target_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted (query, source) row pairs that share a long enough chain containing a target position.

        ``target_positions`` must be sorted. For each batch of 64 source rows, ``mask_batches`` gives every row's
        `SOURCE_BITS` mask of candidate sources. One lookup per shingle checks all 64 sources, and only the endpoints of
        runs of shared shingles are materialized.
        """
        likeness = self._likeness
        lengths = np.diff(self.bounds)
        pairs = [np.empty(0, np.int64)]
        source_masks = np.zeros(len(self._place_of), np.uint64)
        for batch_start, candidate_masks in zip(
            range(0, len(lengths), len(SOURCE_BITS)), mask_batches, strict=True
        ):
            queries = np.flatnonzero((candidate_masks != 0) & (lengths > 0))
            batch = slice(
                *self.bounds.take(
                    [batch_start, batch_start + len(SOURCE_BITS)], mode="clip"
                )
            )
            np.add.at(
                source_masks,
                self.codes[batch],
                SOURCE_BITS[self.rows[batch] - batch_start]
                * (self._previous[batch] < 0),
            )
            positions = concat_ranges(self.bounds[queries], lengths[queries])
            match_masks = source_masks[self.codes[positions]] & np.repeat(
                candidate_masks[queries], lengths[queries]
            )
            source_masks[self.codes[batch]] = 0
            continuation_masks = np.zeros(len(match_masks) + 1, np.uint64)
            continuation_masks[1:-1] = match_masks[1:] & match_masks[:-1]
            continuation_masks[lengths_to_bounds(lengths[queries])] = 0
            (bit, start), (_, last) = _find_set_bits(
                match_masks ^ continuation_masks[:-1]
            ), _find_set_bits(match_masks ^ continuation_masks[1:])
            start, end = positions[start], positions[last] + 1
            pair = self.rows[start] << 32 | batch_start + bit
            is_chain_start = run_start_mask(pair)
            pair_starts = np.flatnonzero(is_chain_start)
            match_count = np.repeat(
                np.add.reduceat(end - start, pair_starts),
                np.diff(pair_starts, append=len(pair)),
            )
            is_chain_start[1:] |= (
                start[1:] - end[:-1] > MAX_GAP_WORDS * likeness.shingle_words
            )
            pair = pair[is_chain_start]
            match_count = match_count[is_chain_start]
            start = start[is_chain_start]
            end = end[np.roll(is_chain_start, -1)]
            pairs.append(
                pair[
                    (match_count >= self._width * likeness.percent // 100)
                    & (end >= self._reach(start, target_positions))
                ]
            )
        return np.divmod(sorted_unique(np.concatenate(pairs)), 1 << 32)

    def similar_parts(
        self,
        queries: np.ndarray,
        sources: np.ndarray,
        target_positions: np.ndarray | None = None,
    ) -> Iterator[tuple[int, int, int, int, int, float]]:
        """Yield the pair index, query word range, source word range and similarity of each matching span.

        Shared shingles are chained across short gaps. A chain below the similarity threshold is split at its widest
        gap. If sorted ``target_positions`` are given, ranges containing none of them are skipped. Each pair's ranges
        are yielded in descending order of start.
        """
        shingle_overlap = self._likeness.shingle_words - 1
        for batch_start in range(0, len(queries), _PAIRS_AT_ONCE):
            by_source = batch_start + np.argsort(
                sources[batch_start : batch_start + _PAIRS_AT_ONCE]
            )
            run_batches = self._gathered_runs(queries[by_source], sources[by_source])
            matches = [
                (by_source[pair], *rest)
                for runs in run_batches
                for pair, *rest in self._similar_chains(runs, target_positions)
            ]
            if matches:
                pair_idx, *ranges, similarity = map(
                    np.concatenate, zip(*matches, strict=True)
                )
                query_offset = self.bounds[queries[pair_idx]]
                source_offset = self.bounds[sources[pair_idx]]
                word_ranges = np.stack(ranges) - [
                    query_offset,
                    query_offset - shingle_overlap,
                    source_offset,
                    source_offset - shingle_overlap,
                ]
                order = np.lexsort([-word_ranges[0], pair_idx])
                yield from zip(
                    *(
                        column[order].tolist()
                        for column in (pair_idx, *word_ranges, similarity)
                    ),
                    strict=True
                )

    def _similar_chains(
        self, runs: np.ndarray, target_positions: np.ndarray | None
    ) -> Iterator[list[np.ndarray]]:
        """Yield the pair, both ranges and the similarity of each chain meeting the threshold, one split level at a time.

        A *run* is a contiguous sequence of matches. Runs are never split, so chains are built from whole runs.
        """
        likeness, (pair, query_start, query_end, source_start, source_end) = (
            self._likeness,
            runs,
        )
        match_cumsum, (low, repeat_counts) = lengths_to_bounds(
            query_end - query_start
        ), self._repeats(query_start, query_end)
        previous_positions = self._earlier[concat_ranges(low, repeat_counts)]
        repeat_cumsum = lengths_to_bounds(repeat_counts)
        query_gaps = query_start[1:] - query_end[:-1]
        gaps = np.maximum(query_gaps, np.abs(source_start[1:] - source_end[:-1]))
        is_chain_start = run_start_mask(pair)
        is_chain_start[1:] |= (gaps > MAX_GAP_WORDS * likeness.shingle_words) & (
            query_gaps > 0
        )
        first_run, min_end = np.flatnonzero(is_chain_start), self._reach(
            query_start, target_positions
        )
        is_candidate = (
            np.bincount(pair, query_end - query_start)[pair[first_run]]
            >= self._width * likeness.percent // 100
        )
        is_candidate &= self._may_be_similar(runs, is_chain_start, min_end)
        first_run, run_count = (
            first_run[is_candidate],
            np.diff(first_run, append=len(pair))[is_candidate],
        )
        while True:
            start, end = query_start[first_run], query_end[first_run + run_count - 1]
            is_eligible = end >= min_end[first_run]
            if not is_eligible.any():
                return
            first_run, run_count, start, end = (
                first_run[is_eligible],
                run_count[is_eligible],
                start[is_eligible],
                end[is_eligible],
            )
            run = concat_ranges(first_run, run_count)
            chain_offsets = lengths_to_bounds(run_count)[:-1]
            source_range = np.minimum.reduceat(
                source_start[run], chain_offsets
            ), np.maximum.reduceat(source_end[run], chain_offsets)
            # Every shingle in the range that occurs in the source is a match in this chain, so it is in source_range.
            low = repeat_cumsum[first_run]
            high = repeat_cumsum[first_run + run_count]
            intersection = match_cumsum[first_run + run_count] - match_cumsum[first_run]
            intersection -= _count_repeats(previous_positions, low, high - low, start)
            total_size = self._distinct(start, end) + self._distinct(*source_range)
            is_similar = likeness.suffices(intersection, total_size)
            yield [
                column[is_similar]
                for column in (
                    pair[first_run],
                    start,
                    end,
                    *source_range,
                    intersection / (total_size - intersection),
                )
            ]

            should_split = ~is_similar & (run_count > 1)
            first_run, run_count = first_run[should_split], run_count[should_split]
            run = concat_ranges(first_run, run_count - 1)
            bounds = lengths_to_bounds(run_count - 1)
            inner_gaps = gaps[run]
            widest = np.flatnonzero(
                inner_gaps
                == np.repeat(
                    np.maximum.reduceat(inner_gaps, bounds[:-1]), run_count - 1
                )
            )
            tie_bounds = np.searchsorted(widest, bounds)
            split_idx = run[widest[(tie_bounds[:-1] + tie_bounds[1:]) // 2]] + 1
            first_run, run_count = np.append(first_run, split_idx), np.append(
                split_idx - first_run, first_run + run_count - split_idx
            )

    def _repeats(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the repeats (shingles already seen in the same text) before each range and within it."""
        repeats_before = start - self._new_before[start]
        return repeats_before, end - self._new_before[end] - repeats_before

    def _distinct(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (
            end
            - start
            - _count_repeats(self._earlier, *self._repeats(start, end), start)
        )

    def _reach(
        self, start: np.ndarray, target_positions: np.ndarray | None
    ) -> np.ndarray:
        """For each start, return the minimum end at which the range is long enough and contains a target position."""
        if target_positions is None:
            return start + self._width
        next_target = np.searchsorted(target_positions, start)
        has_target = next_target < len(target_positions)
        target_end = np.full(len(start), len(self.codes) + 1)
        target_end[has_target] = target_positions[next_target[has_target]] + 1
        return np.maximum(start + self._width, target_end)

    def _may_be_similar(
        self, runs: np.ndarray, is_chain_start: np.ndarray, min_end: np.ndarray
    ) -> np.ndarray:
        """Return a mask that is false for chains in which no subchain can meet the similarity threshold.

        A subchain's intersection is at most its match count. Its union includes at least the query's first-occurrence
        shingles in its gaps and the source's first-occurrence shingles between its endpoints. These counts are
        differences of prefix sums, so each starting run only needs to be compared with its best possible ending run.
        """
        _, query_start, query_end, source_start, source_end = runs
        distinct_cumsum = self._new_before
        percent = self._likeness.percent
        chain = np.cumsum(is_chain_start)
        match_cumsum = lengths_to_bounds(query_end - query_start)
        new_in_gaps = (
            distinct_cumsum[query_start] - distinct_cumsum[np.roll(query_end, 1)]
        )
        # Offset each chain's scores far below the previous chain's, so a single running maximum works for all chains.
        base_score = -percent * np.cumsum(new_in_gaps * ~is_chain_start) - (chain << 40)
        start_score = (
            base_score
            + 100 * match_cumsum[:-1]
            - percent * distinct_cumsum[source_start]
        )
        end_score = (
            base_score + 100 * match_cumsum[1:] - percent * distinct_cumsum[source_end]
        )
        best_end_score = np.append(
            np.maximum.accumulate(end_score[::-1])[::-1], np.iinfo(np.int64).min
        )
        min_end_run = np.searchsorted(chain << 32 | query_end, chain << 32 | min_end)
        return np.logical_or.reduceat(
            best_end_score[min_end_run] >= start_score, np.flatnonzero(is_chain_start)
        )

    def _gathered_runs(
        self, queries: np.ndarray, sources: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Compute `_shared_runs` in small batches of pairs, buffering until there are enough to chain efficiently."""
        buffer = []
        count = 0
        query_ranges = (self.bounds[queries], self.bounds[queries + 1])
        _, repeat_counts = self._repeats(*query_ranges)
        for batch in slice_by_size(
            query_ranges[1] - query_ranges[0], _SHINGLES_AT_ONCE
        ):
            pair, *ranges = self._shared_runs(queries[batch], sources[batch])
            buffer.append(np.stack([batch.start + pair, *ranges]))
            count += len(pair) + repeat_counts[batch].sum()
            if count >= _RUNS_AT_ONCE or batch.stop == len(queries):
                yield np.concatenate(buffer, axis=1)
                buffer, count = [], 0

    def _shared_runs(
        self, queries: np.ndarray, sources: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the pair index, query range and source range of each run of shared shingles, ordered by pair."""
        lengths = self.bounds[queries + 1] - self.bounds[queries]
        source_ends = self.bounds[sources + 1]
        bounds = lengths_to_bounds(lengths)
        is_new_source = run_start_mask(sources)
        codes = np.concatenate([self._codes_of[query] for query in queries.tolist()])
        source_pos = np.empty(len(codes), np.int32)
        offsets = self.bounds[queries] - bounds[:-1]
        for source, (start, end) in zip(
            sources[is_new_source],
            pairwise([*bounds[:-1][is_new_source], len(codes)]),
            strict=True,
        ):
            self._place_of[self._codes_of[source]] = self._first[
                self.bounds[source] : self.bounds[source + 1]
            ]
            self._place_of.take(
                codes[start:end], out=source_pos[start:end], mode="clip"
            )
            self._place_of[self._codes_of[source]] = _NO_POSITION
        is_match, (_, repeat_counts) = source_pos >= 0, self._repeats(
            self.bounds[sources], source_ends
        )
        if repeat_counts.any():
            match_idx = np.flatnonzero(is_match & np.repeat(repeat_counts > 0, lengths))
            pair = parent_indices(np.diff(match_idx.searchsorted(bounds)))
            source_pos[match_idx] = self._best_places(
                pair,
                match_idx + offsets[pair],
                source_pos[match_idx].astype(np.int64),
                source_ends,
            )
        is_boundary = np.ones(len(codes) + 1, bool)
        is_boundary[1:-1] = np.diff(source_pos) != 1
        is_boundary[bounds] = True
        run_start = np.flatnonzero(is_match & is_boundary[:-1])
        run_end = np.flatnonzero(is_match & is_boundary[1:]) + 1
        pair = parent_indices(np.diff(run_start.searchsorted(bounds)))
        run_length = run_end - run_start
        query_pos = run_start + offsets.take(pair)
        source_pos = source_pos.take(run_start)
        return (
            pair,
            query_pos,
            query_pos + run_length,
            source_pos,
            source_pos + run_length,
        )

    def _best_places(
        self,
        pair: np.ndarray,
        query_pos: np.ndarray,
        source_pos: np.ndarray,
        source_ends: np.ndarray,
    ) -> np.ndarray:
        """Resolve each match's source position, given its first occurrence and the end of each pair's source.

        If a shingle occurs several times in the source, prefer the occurrence aligned with the previous match.
        Otherwise, use the one best aligned with the next unambiguous match.
        """
        index = self._index
        is_ambiguous = self._recurs[source_pos]
        ambiguous = np.flatnonzero(is_ambiguous)
        anchors = np.flatnonzero(~is_ambiguous)

        next_anchor = np.append(anchors, -1)[np.searchsorted(anchors, ambiguous)]
        has_anchor = (next_anchor >= 0) & (pair[next_anchor] == pair[ambiguous])
        match, next_anchor = ambiguous[has_anchor], next_anchor[has_anchor]
        expected_pos = (
            source_pos[next_anchor] - query_pos[next_anchor] + query_pos[match]
        )
        keys = self.codes[query_pos[match]] << 32
        low, insertion_idx, high = (
            np.searchsorted(index, keys + position)
            for position in (source_pos[match], expected_pos, source_ends[pair[match]])
        )
        below, above = (
            index[np.clip(candidate, low, high - 1)] & _LOW_32_MASK
            for candidate in (insertion_idx - 1, insertion_idx)
        )
        source_pos[match] = np.where(
            np.abs(below - expected_pos) <= np.abs(above - expected_pos), below, above
        )

        match = ambiguous[~run_start_mask(pair)[ambiguous]]
        positions = memoryview(source_pos)
        codes = memoryview(self.codes)
        steps = (
            match,
            query_pos[match] - query_pos[match - 1],
            source_ends[pair[match]],
            self.codes[query_pos[match]],
        )
        for match_idx, step, end, code in zip(
            *(column.tolist() for column in steps), strict=True
        ):
            aligned_pos = positions[match_idx - 1] + step
            if aligned_pos < end and codes[aligned_pos] == code:
                positions[match_idx] = aligned_pos
        return source_pos


def _find_set_bits(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit index and value index of every set bit, ordered by bit index."""
    nonzero_idx = np.flatnonzero(values)
    octets = np.ascontiguousarray(values[nonzero_idx].view(np.uint8).reshape(-1, 8).T)
    is_set = (octets[:, None] & SOURCE_BITS[:8, None].astype(np.uint8) != 0).reshape(
        len(SOURCE_BITS), -1
    )
    bit = parent_indices(np.count_nonzero(is_set, axis=1))
    return bit, nonzero_idx[np.flatnonzero(is_set) - bit * len(nonzero_idx)]


def _count_repeats(
    previous_positions: np.ndarray,
    offsets: np.ndarray,
    counts: np.ndarray,
    start: np.ndarray,
) -> np.ndarray:
    """For each range of repeats, count those whose previous occurrence is at or after ``start``."""
    if not counts.any():
        return counts
    is_repeat = previous_positions[concat_ranges(offsets, counts)] >= np.repeat(
        start, counts
    )
    return np.diff(lengths_to_bounds(is_repeat)[lengths_to_bounds(counts)])
