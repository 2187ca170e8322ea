"""Vectorised SentencePiece BPE encoding and decoding that matches the library's output.

The distinct words in a chunk of texts are stored in one flat array of symbols. Each round uses a segmented minimum to
find every word's best-ranked pair (leftmost on ties) and merges all of these pairs at once. The array is then
compacted by dropping the absorbed symbols and the words with no mergeable pairs left.
"""

import heapq
import re
import sys
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstream.llm.arrays import (
    lengths_to_bounds,
    parent_indices,
    run_start_mask,
    concat_ranges,
)
from tillstream.llm.chunks import (
    Columns,
    to_binary_array,
    to_list_array,
    as_numpy,
    flatten_bytes,
    list_lengths,
    map_chunks,
)
from tillstream.llm.piece_model import (
    PieceModel,
    to_code_points,
    pre_tokenize,
    read_model,
    utf8_lengths,
)
from tillstream.llm.texts import select_ids_and_texts

# Vectorised merging takes one round per merge, which is quadratic in word length. Longer words use a heap instead.
MAX_VECTORIZED_LENGTH = 256

_CHUNK_BYTES = 4 << 20
_NO_RANK = np.iinfo(np.int32).max
_INVALID_BYTE = re.compile("[\udc80-\udcff]")


def encode(docs: DataFrame, model_path: str, markers: bool = True) -> DataFrame:
    """Tokenize each row's full text and return ``doc_id`` and ``ids``, adding BOS and EOS ids if ``markers`` is set.

    Returns one row per input row, including duplicates and rows with a null id. Null text is treated as empty.
    """
    encoder = Encoder(read_model(model_path))

    def encode_chunk(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        return doc_ids, to_list_array(*encoder.encode(texts, markers))

    return map_chunks(
        select_ids_and_texts(docs),
        encode_chunk,
        "doc_id BIGINT, ids ARRAY<INT>",
        _CHUNK_BYTES,
    )


def decode(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``.

    A null list is treated as empty. Null and out-of-vocabulary ids decode to the unknown piece.
    """
    decoder = Decoder(read_model(model_path))

    def decode_chunk(doc_ids: pa.Array, ids: pa.Array) -> Columns:
        return doc_ids, decoder.decode(
            as_numpy(ids.flatten().fill_null(-1)), lengths_to_bounds(list_lengths(ids))
        )

    ids_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "CAST(ids AS ARRAY<BIGINT>) AS ids"
    )
    return map_chunks(ids_df, decode_chunk, "doc_id BIGINT, text STRING", _CHUNK_BYTES)


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode and decode in one pass, returning ``ids`` as little-endian 32-bit integers and the ``decoded`` text."""
    model = read_model(model_path)
    encoder, decoder = Encoder(model), Decoder(model)

    def round_trip_chunk(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        ids, bounds = encoder.encode(texts, markers=True)
        return (
            doc_ids,
            to_binary_array(ids.astype("<u4"), bounds),
            decoder.decode(ids, bounds),
        )

    return map_chunks(
        select_ids_and_texts(docs),
        round_trip_chunk,
        "doc_id BIGINT, ids BINARY, decoded STRING",
        _CHUNK_BYTES,
    )


class Encoder:
    """BPE encoder. A symbol is a piece id or, for an out-of-vocabulary character, vocabulary size + code point."""

    def __init__(self, model: PieceModel):
        self._size = len(model.scores)
        self._byte_ids = model.byte_ids
        self._markers = model.begin_id, model.end_id
        symbol_ids = {
            char: self._size + ord(char) for piece in model.pieces for char in piece
        } | model.pieces
        self._single = {
            ord(piece): id_ for piece, id_ in model.pieces.items() if len(piece) == 1
        }
        splits = [
            (piece, pos) for piece in model.pieces for pos in range(1, len(piece))
        ]
        merges = {
            symbol_ids[piece[:pos]] << 32 | symbol_ids[piece[pos:]]: symbol_ids[piece]
            for piece, pos in splits
            if piece[:pos] in symbol_ids and piece[pos:] in symbol_ids
        }
        self._neighbours = pd.Index(
            sorted(
                {
                    symbol_ids[piece[pos - 1]] << 32 | symbol_ids[piece[pos]]
                    for piece, pos in splits
                }
            )
        )
        self._pairs = pd.Index(list(merges))
        self._merged = np.array(list(merges.values()))
        # Pieces with equal scores share a rank. The last entry is a sentinel for unmergeable pairs, whose index is -1.
        self._ranks = np.append(
            np.unique(-model.scores, return_inverse=True)[1][self._merged], _NO_RANK
        )

    def encode(self, texts: pa.Array, markers: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the bounds of each text."""
        words = pre_tokenize(texts)
        word_token_ids, word_bounds = self._encode_words(words.distinct)
        counts = np.diff(word_bounds)[words.codes]
        ids = word_token_ids[concat_ranges(word_bounds[words.codes], counts)]
        bounds = lengths_to_bounds(counts)[words.bounds]
        if not markers:
            return ids, bounds
        ids_with_markers = np.insert(
            ids, np.repeat(bounds, 2)[1:-1], np.tile(self._markers, len(texts))
        )
        return ids_with_markers, bounds + 2 * np.arange(len(bounds))

    @cached_property
    def _symbol_of(self) -> np.ndarray:
        symbols = self._size + np.arange(sys.maxunicode + 1)
        symbols[list(self._single)] = list(self._single.values())
        return symbols

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        code_points, lengths = to_code_points(words)
        symbols = self._symbol_of[code_points]
        bounds = lengths_to_bounds(lengths)
        # Two characters that are not adjacent in any piece can never merge, so split words between them too.
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self._neighbours.get_indexer(symbols[:-1] << 32 | symbols[1:]) < 0
        )
        is_boundary[bounds] = True
        split_points = np.flatnonzero(is_boundary)
        starts = split_points[:-1]
        sizes = np.diff(split_points)
        is_long = sizes > MAX_VECTORIZED_LENGTH
        self._merge_in_rounds(symbols, starts[~is_long], sizes[~is_long])
        for start, size in zip(starts[is_long], sizes[is_long], strict=True):
            symbols[start : start + size] = self._merged_by_heap(
                symbols[start : start + size].tolist()
            )

        is_unknown = symbols >= self._size
        counts = (symbols >= 0).astype(np.int64)
        counts[is_unknown] = utf8_lengths(code_points[is_unknown])
        ids = np.repeat(symbols, counts).astype(np.int32)
        fallback_bytes = code_points[is_unknown].tobytes().decode("utf-32-le").encode()
        ids[ids >= self._size] = self._byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return ids, lengths_to_bounds(counts)[bounds]

    def _merge_in_rounds(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Apply merges in place within the given words. A merge replaces the left symbol and sets the right to -1."""

        def lookup_pairs(left_indices: np.ndarray) -> np.ndarray:
            return self._pairs.get_indexer(
                symbols[active[left_indices]] << 32 | symbols[active[left_indices + 1]]
            )

        active, bounds = concat_ranges(starts, sizes), lengths_to_bounds(sizes)
        pair_ids = np.full(len(active), -1)
        changed = concat_ranges(bounds[:-1], sizes - 1)
        while len(active):
            pair_ids[changed] = lookup_pairs(changed)
            best = np.minimum.reduceat(
                self._ranks[pair_ids] << 32 | np.arange(len(active)), bounds[:-1]
            )
            has_merge = best >> 32 != _NO_RANK
            left = best[has_merge] & 0xFFFFFFFF
            symbols[active[left]], symbols[active[left + 1]] = (
                self._merged[pair_ids[left]],
                -1,
            )

            keep_mask = np.repeat(has_merge, sizes)
            keep_mask[left + 1] = False
            pos_in_word = left - bounds[:-1][has_merge]
            active, pair_ids, sizes = (
                active[keep_mask],
                pair_ids[keep_mask],
                sizes[has_merge] - 1,
            )
            bounds = lengths_to_bounds(sizes)
            left = bounds[:-1] + pos_in_word
            pair_ids[left] = -1
            changed = np.concatenate(
                [left[pos_in_word > 0] - 1, left[pos_in_word < sizes - 1]]
            )

    @cached_property
    def _merge_of(self) -> dict[int, tuple[int, int]]:
        merges = zip(self._ranks[:-1].tolist(), self._merged.tolist(), strict=True)
        return dict(zip(self._pairs, merges, strict=True))

    def _merged_by_heap(self, symbols: list[int]) -> list[int]:
        def push_candidate(left: int, right: int) -> None:
            if (
                left >= 0
                and right < len(symbols)
                and (pair := symbols[left] << 32 | symbols[right]) in self._merge_of
            ):
                heapq.heappush(heap, (self._merge_of[pair][0], left, right, pair))

        heap: list[tuple[int, int, int, int]] = []
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        for pos in range(len(symbols)):
            push_candidate(pos, pos + 1)
        while heap:
            _, left, right, pair = heapq.heappop(heap)
            if symbols[left] << 32 | symbols[right] == pair:
                symbols[left], symbols[right] = self._merge_of[pair][1], -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left], left)
                push_candidate(left, next_pos[left])
        return symbols


class Decoder:
    """Decodes ids by concatenating piece bytes. Control pieces are empty; each invalid UTF-8 byte becomes U+FFFD."""

    def __init__(self, model: PieceModel):
        piece_bytes = [b""] * len(model.scores)
        piece_bytes[model.unknown_id] = model.unknown_text.encode()
        for byte, id_ in enumerate(model.byte_ids):
            piece_bytes[id_] = bytes([byte])
        # The first piece of a text uses a second lookup table, which strips the prefix space added by encoding.
        first_piece_bytes = list(piece_bytes)
        for piece, id_ in model.pieces.items():
            piece_bytes[id_], first_piece_bytes[id_] = (
                piece.encode(),
                piece.removeprefix(" ").encode(),
            )
        self._spelling = pa.array(piece_bytes + first_piece_bytes, pa.binary())
        self._is_visible = np.fromiter(map(bool, piece_bytes), bool)
        self._unknown_id = model.unknown_id
        self._byte_ids = model.byte_ids

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        vocab_size = len(self._is_visible)
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown_id)
        is_visible = self._is_visible[ids]
        # A control piece ends a byte sequence, so replace a continuation byte after it with 0xFF (never valid UTF-8).
        after_control = np.flatnonzero(~is_visible[:-1]) + 1
        ids[after_control[np.isin(ids[after_control], self._byte_ids[0x80:0xC0])]] = (
            self._byte_ids[0xFF]
        )
        visible_indices = np.flatnonzero(is_visible)
        ids[
            visible_indices[
                run_start_mask(parent_indices(np.diff(bounds))[visible_indices])
            ]
        ] += vocab_size

        data, piece_bounds = flatten_bytes(self._spelling.take(ids))
        texts = to_binary_array(data, piece_bounds[bounds])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [_INVALID_BYTE.sub("\ufffd", text) for text in escaped], pa.string()
            )
