"""Remove exact and near-duplicate lines across a corpus.

Lines are normalised to lowercase letters and digits, with each run of other characters between them collapsed to one
space. Each normalised line gets a SimHash over its distinct character 4-grams (Charikar, "Similarity estimation
techniques from rounding algorithms", 2002), split into eight blocks. By the pigeonhole principle, fingerprints that
differ in fewer than eight bits agree on a whole block, so blocks serve as join keys. The projections are sparse: each
4-gram votes on the bits of only one block. An edit therefore affects few blocks, so blocks can be wide enough to stay
selective across billions of lines.

Joining on blocks clusters lines that differ by a typo or two, at linear cost regardless of cluster size. `edit_join`
then finds all remaining edges between these clusters.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillstream.functions.sql import named_columns
from tillstream.llm import edit_join, linkage
from tillstream.llm.arrays import (
    GOLDEN_32,
    lengths_to_bounds,
    to_code_points,
    mix64,
    parent_indices,
    run_start_mask,
    slice_by_size,
    sorted_unique,
    concat_ranges,
)
from tillstream.llm.chunks import Columns, to_binary_array, as_numpy, map_chunks
from tillstream.llm.edit_join import are_similar
from tillstream.llm.grouping import (
    Materializer,
    connected_components,
    find_duplicate_rows,
    workspace,
)
from tillstream.llm.line_forms import encode_normalised_lines, count_lines
from tillstream.llm.occurrences import group_by_document, unpack_occurrences
from tillstream.llm.texts import (
    apply_findings,
    hash_strings,
    select_texts_with_id,
    remove_at_indices,
)
from tillstream.operators.combine import union_by_name
from tillstream.scratch import materialize

GRAM_CHARS = 4
BLOCKS, BLOCK_BITS = 8, 48
# A block with votes from fewer n-grams than this is not selective enough to be a join key on its own.
MIN_VOTERS = 5

_FIRST_OF_PAIR, _SECOND_OF_PAIR = np.triu_indices(BLOCKS, 1)
_SPLIT_LINES_SQL = r"split({}, '\n', -1)"
_LINE_KEY_COLUMNS = ["doc_id", "line_no"]
_CHARS_PER_BATCH = 1 << 16
# A vote is packed into 32 bits: the line index in the high bits, then this many bits of the n-gram's hash.
# The top three hash bits select the block.
_GRAM_BITS = 22
_BYTE_LANES = np.uint64(0x0101010101010101)
_LANE_LIMIT = 255


@dataclass(frozen=True)
class EditSimilarity:
    """Matches normalised lines whose edit distance is at most ``100 - percent`` percent of the longer one's length."""

    percent: int = 90

    def holds(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        return are_similar(
            zip(normalise_lines(left), normalise_lines(right), strict=True),
            self.percent,
        )


def dedup_lines(
    docs: DataFrame, percent: int = 90, block_bytes: int = edit_join.BLOCK_BYTES
) -> DataFrame:
    """Remove duplicate lines from ``text`` and list their zero-based line numbers in ``removed_lines``.

    Lines are clustered if their normalised text has the same 64-bit hash, or if they match under `EditSimilarity`,
    directly or transitively. Only the first line of each cluster by (doc_id, line number) is kept. No match is missed.

    Lines without letters or digits are kept. A text that loses all its lines becomes empty, and a null text stays null.
    Rows with a null id are ignored and returned unchanged. Rows with the same id are treated as one document and lose
    the same line numbers. Other columns pass through, except that an existing ``removed_lines`` column is replaced.
    """
    deduped_text_sql = rf"array_join({remove_at_indices(_SPLIT_LINES_SQL.format('doc.text'), 'line_nos')}, '\n')"
    return apply_findings(
        docs,
        find_duplicate_lines(docs, percent, block_bytes),
        text=f"IF(line_nos IS NULL, doc.text, {deduped_text_sql})",
        removed_lines="coalesce(line_nos, array())",
    )


def find_duplicate_lines(
    docs: DataFrame, percent: int = 90, block_bytes: int = edit_join.BLOCK_BYTES
) -> DataFrame:
    """Return the sorted ``line_nos`` that `dedup_lines` removes, for each ``doc_id`` with duplicate lines."""
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    similarity = EditSimilarity(percent)
    texts = select_texts_with_id(docs)
    with workspace(docs.sparkSession) as checkpoint:
        with workspace(docs.sparkSession) as temp_checkpoint:
            lines = temp_checkpoint(_flag_exact_duplicates(texts))
            star_edges = checkpoint(
                _build_star_edges(
                    temp_checkpoint,
                    lines.filter("NOT is_copy").select("node", "blocks"),
                )
            )
            lines = checkpoint(lines.drop("blocks"))

        star_nodes = linkage.get_edge_nodes(star_edges).selectExpr(
            "node", "true AS has_star"
        )
        normalised = _distinct_normalised_lines(texts).join(
            star_nodes.hint("shuffle_hash"), "node", "left"
        )
        # Sort by length so each wave of the edit join can skip the Parquet pages it does not need.
        normalised = checkpoint(normalised.sortWithinPartitions("has_star", "chars"))
        candidates = normalised.filter("has_star")
        unmatched = normalised.filter("has_star IS NULL")
        verified_edges = linkage.verify_edges(
            checkpoint, star_edges, candidates.select("node", "text"), similarity
        )
        clustered = candidates.join(
            connected_components(checkpoint, verified_edges).hint("shuffle_hash"),
            "node",
            "left",
        )
        strings = union_by_name(
            [checkpoint(clustered.sortWithinPartitions("chars")), unmatched]
        )
        strings = strings.selectExpr(
            "node", "coalesce(component, node) AS group", "text", "chars"
        )
        components = connected_components(
            checkpoint,
            verified_edges.union(
                edit_join.find_group_edges(checkpoint, strings, percent, block_bytes)
            ),
        )
        first_occurrences = lines.filter("NOT is_copy").join(
            components.hint("shuffle_hash"), "node"
        )
        near_duplicates = find_duplicate_rows(
            checkpoint, checkpoint(first_occurrences), ["component"], _LINE_KEY_COLUMNS
        )

        duplicates = (
            lines.filter("is_copy")
            .select(*_LINE_KEY_COLUMNS)
            .union(near_duplicates.select(*_LINE_KEY_COLUMNS))
        )
        return materialize(
            duplicates.groupBy("doc_id").agg(
                *named_columns(line_nos="sort_array(collect_set(line_no))")
            )
        )


def normalise_lines(lines: pa.Array) -> list[str]:
    return list(map(bytes.decode, encode_normalised_lines(lines)))


def simhash_blocks(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return (line indices, SimHash join keys) for normalised lines, ordered by line.

    Each block with enough votes becomes a key. So does any pair of the remaining blocks with enough votes combined, as
    happens in short lines. A key packs the index of its block or block pair above the fingerprint bits.
    """
    lengths, (blocks, counts) = np.fromiter(map(len, lines), np.int64), np.zeros(
        (2, len(lines), BLOCKS), np.int64
    )
    # Each batch fits in the CPU cache and has no more lines than a packed vote can index.
    for batch in slice_by_size(
        np.maximum(lengths, _CHARS_PER_BATCH >> 32 - _GRAM_BITS), _CHARS_PER_BATCH
    ):
        block_idx, bits, vote_counts = _compute_majority_bits(
            _compute_gram_votes(lines[batch], lengths[batch])
        )
        blocks[batch].flat[block_idx], counts[batch].flat[block_idx] = bits, vote_counts
    low_counts = np.where(counts < MIN_VOTERS, counts, 0).astype(np.uint8)
    is_pair = (
        low_counts[:, _FIRST_OF_PAIR] + low_counts[:, _SECOND_OF_PAIR] >= MIN_VOTERS
    )
    line_idx, key_idx = np.nonzero(np.hstack([counts >= MIN_VOTERS, is_pair]))
    keys = blocks[line_idx, np.minimum(key_idx, BLOCKS - 1)]
    paired = np.flatnonzero(key_idx >= BLOCKS)
    first, second = (
        blocks[line_idx[paired], side[key_idx[paired] - BLOCKS]]
        for side in (_FIRST_OF_PAIR, _SECOND_OF_PAIR)
    )
    keys[paired] = (3 * first + second) & (1 << BLOCK_BITS) - 1
    return line_idx, key_idx << BLOCK_BITS | keys


def _compute_gram_votes(lines: list[str], lengths: np.ndarray) -> np.ndarray:
    """Return sorted packed votes, one for each distinct n-gram of each normalised line."""
    # Pad each line with a space on both sides so its first and last words produce the same n-grams as inner words.
    code_points = to_code_points(f" {'  '.join(lines)}{' ' * GRAM_CHARS}")
    bounds = lengths_to_bounds(lengths + 2)
    votes = np.zeros(bounds[-1], np.uint32)
    for offset in range(GRAM_CHARS):
        votes ^= code_points[offset : offset + len(votes)]
        votes *= GOLDEN_32
    votes >>= 32 - _GRAM_BITS
    votes |= np.repeat(
        np.arange(len(lines), dtype=np.uint32) << _GRAM_BITS, lengths + 2
    )
    # Overwrite n-grams that cross into the next line with the line's first n-gram, so they drop out as duplicates.
    votes[bounds[1:, None] - np.arange(1, GRAM_CHARS)] = votes[bounds[:-1, None]]
    return sorted_unique(votes)


def _compute_majority_bits(votes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the flat index across all lines, the majority bits and the vote count of each block that has votes."""
    block_idx = votes >> _GRAM_BITS - 3
    hashes = mix64((votes << 32 - _GRAM_BITS).astype(np.uint64))
    starts = np.flatnonzero(run_start_mask(block_idx))
    vote_counts = np.diff(starts, append=len(block_idx))
    # Each addition counts the votes for eight bits, one per byte lane. Sum in chunks so that no lane overflows.
    chunk_counts = -(-vote_counts // _LANE_LIMIT)
    parent_idx = parent_indices(chunk_counts)
    chunk_idx = concat_ranges(0, chunk_counts)
    chunk_starts = starts[parent_idx] + _LANE_LIMIT * chunk_idx
    lanes = [
        np.add.reduceat(hashes >> shift & _BYTE_LANES, chunk_starts)
        for shift in range(BLOCK_BITS // 8)
    ]
    bit_counts = np.stack(lanes, axis=1).view(np.uint8)
    majority = (
        bit_counts.compress(chunk_idx == 0, axis=0)
        > (vote_counts // 2).astype(np.uint8)[:, None]
    )
    is_multi_chunk = chunk_counts > 1
    totals = np.add.reduceat(
        bit_counts[is_multi_chunk[parent_idx]],
        lengths_to_bounds(chunk_counts[is_multi_chunk])[:-1],
        dtype=np.int64,
    )
    majority[is_multi_chunk] = totals > vote_counts[is_multi_chunk, None] // 2
    bits = np.zeros((len(starts), 8), np.uint8)
    bits[:, : BLOCK_BITS // 8] = np.packbits(majority).reshape(len(starts), -1)
    return block_idx[starts], bits.view("<i8").ravel(), vote_counts


def _flag_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return each line's position and ``node``, with ``is_copy`` set for exact duplicates of an earlier line.

    Unflagged lines also have their SimHash ``blocks``. Only the first occurrence of a normalised line in each chunk is
    compared across chunks, so frequent lines do not cause task skew.
    """
    ddl = "doc_id BIGINT, line_no INT, node BIGINT, blocks BINARY, is_copy BOOLEAN"
    window_sql = (
        "OVER (PARTITION BY node, IF(is_copy, doc_id, NULL) ORDER BY doc_id, line_no)"
    )
    lines = map_chunks(texts, _compute_fingerprints, ddl).selectExpr(
        "*", f"lag((doc_id, line_no)) {window_sql} AS previous"
    )
    lines = lines.filter("NOT previous <=> (doc_id, line_no)")
    return lines.selectExpr(
        *_LINE_KEY_COLUMNS,
        "node",
        "blocks",
        "is_copy OR previous IS NOT NULL AS is_copy",
    )


def _compute_fingerprints(ids: pa.Array, texts: pa.Array) -> Columns:
    line_counts, lines = count_lines(texts), encode_normalised_lines(texts)
    non_empty = np.fromiter(map(bool, lines), bool)
    lines = list(filter(None, lines))
    doc_id = np.repeat(as_numpy(ids), line_counts)[non_empty]
    line_no = concat_ranges(0, line_counts)[non_empty]
    node = hash_strings(lines).view(np.int64)
    order = np.lexsort([line_no, doc_id, node])
    # Drop repeated input rows so a line is not flagged as a duplicate of itself.
    order = order[run_start_mask(node[order], doc_id[order], line_no[order])]
    doc_id = doc_id[order]
    line_no = line_no[order]
    node = node[order]
    is_first = run_start_mask(node)
    line_idx, blocks = simhash_blocks(
        [lines[i].decode() for i in order[is_first].tolist()]
    )
    block_counts = np.bincount(np.flatnonzero(is_first)[line_idx], minlength=len(node))
    return (
        doc_id,
        line_no,
        node,
        to_binary_array(blocks, lengths_to_bounds(block_counts)),
        ~is_first,
    )


def _build_star_edges(checkpoint: Materializer, fingerprints: DataFrame) -> DataFrame:
    """For each of a node's ``blocks``, link the ``node`` (a) to the smallest node (b) with that block, if different."""

    def explode_blocks(nodes: pa.Array, blocks: pa.Array) -> Columns:
        row_idx, keys = unpack_occurrences(blocks, 1)
        return keys, as_numpy(nodes)[row_idx], np.zeros_like(keys)

    def build_edges(nodes: pa.Array, centres: pa.Array) -> Columns:
        row_idx, centre = unpack_occurrences(centres, 1)
        order = np.lexsort([centre, row_idx])
        distinct = order[run_start_mask(row_idx[order], centre[order])]
        return nodes.take(row_idx[distinct]), centre[distinct]

    centres_by_node = group_by_document(
        checkpoint,
        fingerprints,
        explode_blocks,
        lambda occurrences: occurrences["first_id"] < occurrences["doc_id"],
        ["first_id"],
        marked=False,
    )
    return map_chunks(centres_by_node, build_edges, "a BIGINT, b BIGINT")


def _distinct_normalised_lines(texts: DataFrame) -> DataFrame:
    """Return the distinct normalised lines, partitioned by ``node`` alone so a join on it avoids another shuffle."""
    lines = map_chunks(
        texts.select("text"), _normalise_chunk, "node BIGINT, text STRING, chars INT"
    )
    return lines.repartition("node").dropDuplicates(["node"])


def _normalise_chunk(texts: pa.Array) -> Columns:
    lines = list(filter(None, encode_normalised_lines(texts)))
    node, first_idx = np.unique(hash_strings(lines).view(np.int64), return_index=True)
    distinct = pa.array([lines[i] for i in first_idx.tolist()], pa.binary()).view(
        pa.string()
    )
    return node, distinct, pc.utf8_length(distinct)
