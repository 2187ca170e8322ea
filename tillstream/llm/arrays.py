"""Ragged array helpers: short sequences in one flat numpy array, with *bounds* (start offsets plus the final end)."""

from itertools import pairwise

import numpy as np

# Odd 64-bit and 32-bit golden ratio constants, and the two multipliers of the SplitMix64 finaliser.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
GOLDEN_32 = np.uint32(0x9E3779B1)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to unsigned 64-bit values, so that every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _HASH_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _HASH_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def generate_seeds(count: int) -> np.ndarray:
    """Return ``count`` deterministic, pseudorandom odd 64-bit seeds."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN) | 1


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and every row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split rows into contiguous slices of about ``target_size`` each, plus at most one row of any size."""
    starts = np.flatnonzero(run_start_mask(np.cumsum(sizes) // target_size))
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def hash_ngrams(
    items: np.ndarray, bounds: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every n-gram in each sequence, and return the hashes and their bounds."""
    counts = np.maximum(np.diff(bounds) - ngram_size + 1, 0)
    hashes = np.zeros(max(len(items) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        hashes *= GOLDEN
        hashes += items[offset : offset + len(hashes)]
    return mix64(hashes[concat_ranges(bounds[:-1], counts)]), lengths_to_bounds(counts)


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of the edges (src, dst), and the smallest node in each one's connected component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoints[: len(src)], endpoints[len(src) :]
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return nodes, nodes[parent]
