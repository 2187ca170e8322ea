"""Exact similarity self-join that connects all strings within a relative edit distance. No pair is missed.

`segment_index` generates candidate pairs that share enough text at nearly the same positions. These are then verified.

Strings are ordered by length and partitioned into *blocks* of bounded size. A *tile* indexes one block and streams a
subset of the block's *probe* strings (``is_guest``) against the index. Probes are the strings from earlier blocks that
are long enough to match. Comparisons grow quadratically with the total bytes of strings of similar length. Disk usage
does not, because tiles are shuffled in waves, each about the size of the input.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain, compress, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillstream.functions.sql import named_columns
from tillstream.llm.arrays import lengths_to_bounds, run_start_mask, slice_by_size
from tillstream.llm.chunks import (
    as_numpy,
    flatten_bytes,
    map_batches,
    release_freed_memory,
)
from tillstream.llm.edit_distance import batch_within_edit_distance
from tillstream.llm.grouping import Materializer
from tillstream.llm.segment_index import SegmentIndex, Strings
from tillstream.operators.combine import union_by_name

BLOCK_BYTES = 24 << 20

_MIN_WEIGHT = 64
# A block's shortest string determines its segment size, so each block is limited to a band of similar lengths.
_BAND_RATIO = 1.24
# Maximum probe data per tile and minimum wave size, both measured in blocks.
_GUEST_BLOCKS, _WAVE_BLOCKS = 3, 8
_MIN_TASK_BYTES = 1 << 19
_ASKING_CHARS, _VERIFIED_CHARS = 1 << 21, 1 << 17


def edit_limit(length: np.ndarray | int, percent: int) -> np.ndarray | int:
    return (100 - percent) * length // 100


def are_similar(pairs: Iterable[tuple[str, str]], percent: int) -> np.ndarray:
    """Return whether each pair's edit distance is at most ``100 - percent`` percent of the longer string's length."""
    return batch_within_edit_distance(
        [(a, b, edit_limit(max(len(a), len(b)), percent)) for a, b in pairs]
    )


def find_group_edges(
    checkpoint: Materializer,
    strings: DataFrame,
    percent: int,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return edges (a, b) that connect all groups with similar strings, as defined by `are_similar`.

    Each row of ``strings`` has a ``node``, its ``group``, a ``text`` that must not be empty, and its length ``chars``.
    """
    histogram = strings.groupBy("chars").agg(
        *named_columns(weight=f"sum(greatest(chars, {_MIN_WEIGHT}))")
    )
    # Strings totalling n characters have fewer than sqrt(2n) distinct lengths, so the histogram is small.
    chars, weight = (
        as_numpy(column).astype(np.int64)
        for column in histogram.toArrow().sort_by("chars").columns
    )
    if not len(chars):
        return strings.selectExpr("group AS a", "group AS b")
    offsets, last_block, probe_bytes = _assign_blocks(
        chars, weight, percent, block_bytes
    )
    tile_counts = np.maximum(-(-probe_bytes // (_GUEST_BLOCKS * block_bytes)), 1)
    indexed_bytes = np.diff(
        _cumulative_weight(
            np.arange(len(tile_counts) + 1) * block_bytes, offsets, weight
        )
    )
    shuffle_bytes = probe_bytes + tile_counts * indexed_bytes

    def broadcast_lookup(**columns: np.ndarray) -> DataFrame:
        return broadcast(strings.sparkSession.createDataFrame(pa.table(columns)))

    by_length = broadcast_lookup(
        chars=chars.astype(np.int32),
        place=offsets,
        weight=weight,
        last_block=last_block,
    )
    by_block = broadcast_lookup(
        block=np.arange(len(tile_counts)),
        first_tile=lengths_to_bounds(tile_counts)[:-1],
        tiles=tile_counts,
    )

    def process_wave(blocks: slice) -> DataFrame:
        lengths = chars[
            (last_block >= blocks.start) & (offsets < blocks.stop * block_bytes)
        ]
        num_tasks = int(
            min(
                tile_counts[blocks].sum(),
                math.ceil(shuffle_bytes[blocks].sum() / _MIN_TASK_BYTES),
            )
        )
        target_blocks_sql = f"sequence(greatest(home, {blocks.start}), least(last_block, {blocks.stop - 1}))"
        # Hash each probe string to one tile of the block, and replicate the block's own strings to all of its tiles.
        target_tiles_sql = (
            "IF(home < block, array(pmod(hash(node), tiles)), sequence(0L, tiles - 1))"
        )
        partitioned = (
            strings.filter(f"chars BETWEEN {lengths[0]} AND {lengths[-1]}")
            .join(by_length, "chars")
            .selectExpr(
                "*", f"(place + pmod(xxhash64(node), weight)) DIV {block_bytes} AS home"
            )
            .filter(f"home < {blocks.stop}")
            .selectExpr("*", f"explode({target_blocks_sql}) AS block")
            .join(by_block, "block")
            .selectExpr("*", f"explode({target_tiles_sql}) AS share")
            .select(
                "group",
                "text",
                *named_columns(tile="int(first_tile + share)", is_guest="home < block"),
            )
            .repartitionById(num_tasks, "tile")
            .sortWithinPartitions("tile", "is_guest")
        )
        return checkpoint(
            map_batches(
                partitioned, partial(_link_tiles, percent), "a BIGINT, b BIGINT"
            )
        )

    return union_by_name(
        map(
            process_wave,
            slice_by_size(shuffle_bytes, max(weight.sum(), _WAVE_BLOCKS * block_bytes)),
        )
    )


def _assign_blocks(
    chars: np.ndarray, weight: np.ndarray, percent: int, block_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return each length's offset in the block layout and the last block it probes, plus each block's probe weight."""
    band_starts = np.flatnonzero(run_start_mask(np.log(chars) // np.log(_BAND_RATIO)))
    band_blocks = lengths_to_bounds(
        -(-np.add.reduceat(weight, band_starts) // block_bytes)
    )
    prefix_sums = lengths_to_bounds(weight)
    offsets = prefix_sums[:-1] + np.repeat(
        band_blocks[:-1] * block_bytes - prefix_sums[band_starts],
        np.diff(band_starts, append=len(chars)),
    )
    longest_idx = (
        np.searchsorted(chars - edit_limit(chars, percent), chars, "right") - 1
    )
    last_block = (offsets + weight - 1)[longest_idx] // block_bytes
    blocks = np.arange(band_blocks[-1])
    too_short_weight = prefix_sums[np.searchsorted(last_block, blocks)]
    return (
        offsets,
        last_block,
        _cumulative_weight(blocks * block_bytes, offsets, weight) - too_short_weight,
    )


def _cumulative_weight(
    positions: np.ndarray, offsets: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    length_idx = np.searchsorted(offsets, positions, "right") - 1
    return lengths_to_bounds(weight)[length_idx] + np.minimum(
        positions - offsets[length_idx], weight[length_idx]
    )


def _link_tiles(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def split_batches() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            tile_ids, chunk_ids = (
                as_numpy(batch["tile"]),
                flatten_bytes(batch["text"])[1][1:] // _ASKING_CHARS,
            )
            run_starts = np.flatnonzero(
                run_start_mask(tile_ids, as_numpy(batch["is_guest"]), chunk_ids)
            )
            yield from (
                (tile_ids[start], batch[start:end])
                for start, end in pairwise([*run_starts, len(batch)])
            )

    for _, tile_batches in groupby(split_batches(), itemgetter(0)):
        yield from _link_tile(percent, map(itemgetter(1), tile_batches))


def _link_tile(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of a tile's similarity edges, built with union-find.

    The block's rows must precede the probe rows. Only the block is held in memory.
    """

    def find_root(group: int) -> int:
        while group in parents:
            parents[group] = grandparent = parents.get(parents[group], parents[group])
            group = grandparent
        return group

    def iter_unconnected_pairs() -> Iterator[tuple[tuple[int, int], tuple[str, str]]]:
        """Yield the groups and texts of candidate pairs that are not yet connected."""
        for probes in map(
            Strings,
            chain(
                (rows[part] for part in slice_by_size(block.lengths, _ASKING_CHARS)),
                probe_batches,
            ),
        ):
            for shorter, longer in index.candidates(probes):
                pair_columns = (
                    shorter,
                    longer,
                    probes.groups[shorter],
                    block.groups[longer],
                )
                for i, j, a, b in zip(
                    *(column.tolist() for column in pair_columns), strict=True
                ):
                    if find_root(a) != find_root(b):
                        yield (a, b), (probes.texts[i].as_py(), block.texts[j].as_py())

    rows, probe_batches, parents = [], [], {}
    for batch in batches:
        if batch["is_guest"][0].as_py():
            probe_batches = chain([batch], batches)
            break
        rows.append(batch)
    if not rows:
        return
    rows = pa.concat_batches(rows)
    release_freed_memory()
    rows = rows.sort_by("group")
    release_freed_memory()
    block = Strings(rows)
    index = SegmentIndex(block, edit_limit(block.lengths, percent))
    for candidates in batched(
        iter_unconnected_pairs(),
        max(_VERIFIED_CHARS // (block.longest + _MIN_WEIGHT), 1),
    ):
        groups, texts = zip(*candidates, strict=True)
        for edge in compress(groups, are_similar(texts, percent)):
            a, b = map(find_root, edge)
            if a != b:
                parents[a] = b
    yield pa.record_batch(
        [
            pa.array(list(endpoints), pa.int64())
            for endpoints in (parents, parents.values())
        ],
        ["a", "b"],
    )
