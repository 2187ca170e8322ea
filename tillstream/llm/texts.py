"""Utilities for documents, words and shingles. A *word* is a run of characters other than ASCII whitespace."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct

from tillstream.functions.sql import named_columns
from tillstream.llm.arrays import GOLDEN, lengths_to_bounds, mix64
from tillstream.llm.chunks import as_numpy, flatten_bytes

# ASCII whitespace, for use inside a regex character class.
SPACE = r"\x20\x09-\x0D"

# Words up to this length are hashed in vectorized 8-byte steps. Longer words are rare and are hashed individually.
_SHORT_WORD_BYTES = 32
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)
_BITMAP_WORDS = 1 << 16


class Words(NamedTuple):
    """Dictionary-encoded words: ``codes`` index into ``distinct``, and ``bounds`` holds the per-text offsets."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    encoded = flat.dictionary_encode()
    is_word = as_numpy(pc.binary_length(flat)) > 0
    return Words(
        encoded.dictionary,
        as_numpy(encoded.indices)[is_word],
        lengths_to_bounds(is_word)[as_numpy(parts.offsets)],
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH3 hash of each ASCII-lowercased word, and the per-text offsets."""
    data, starts, lengths, bounds = _locate_words(texts)
    encoded = pa.array(_keys(data, starts, lengths)).dictionary_encode()
    codes = as_numpy(encoded.indices).astype(np.int64)
    unique_idx = np.empty(len(encoded.dictionary), np.int64)
    unique_idx[codes] = np.arange(len(codes))
    return (
        _hash_slices(data, starts[unique_idx], lengths[unique_idx]).take(codes),
        bounds,
    )


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `word_hashes`, but with a cheaper 64-bit hash intended only for equality comparisons."""
    *word_spans, bounds = _locate_words(texts)
    return _keys(*word_spans), bounds


def hash_strings(strings: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64)


def split_words_sql(text_expr: str) -> str:
    """Build a SQL expression that splits a text into an array of words."""
    return f"regexp_extract_all({text_expr}, r'[^{SPACE}]+', 0)"


def sql_let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in SQL ``body``, so it is evaluated once rather than inlined into a loop by Catalyst."""
    return f"transform(array({value}), {name} -> {body})[0]"


def remove_at_indices(array_expr: str, indices_expr: str) -> str:
    """Build a SQL expression that removes the array elements at the given zero-based indices."""
    remaining_indices = (
        f"array_except(transform(items, (item, place) -> place), {indices_expr})"
    )
    return sql_let(
        "items", array_expr, f"transform({remaining_indices}, place -> items[place])"
    )


def select_ids_and_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string and invalid UTF-8 with U+FFFD."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "coalesce(make_valid_utf8(string(text)), '') AS text",
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Apply `select_ids_and_texts` and drop rows with a null id, since comparing documents requires one."""
    return select_ids_and_texts(docs).filter("doc_id IS NOT NULL")


def join_findings(texts: DataFrame, findings: DataFrame) -> DataFrame:
    """Inner join on ``doc_id``, optimized for when many texts have no match. ``findings`` is scanned twice.

    A broadcast bitmap of hashed ids filters out most unmatched texts before the shuffle. Its size is fixed, so the
    false positive rate grows with the number of ids.
    """
    bitmap_cols = named_columns(
        _word=f"pmod(xxhash64(doc_id), {_BITMAP_WORDS})",
        _bit="shiftleft(1L, hash(doc_id) & 63)",
    )
    bitmap = (
        findings.select(*bitmap_cols)
        .groupBy("_word")
        .agg(*named_columns(_bits="bit_or(_bit)"))
    )
    candidates = (
        texts.select("*", *bitmap_cols)
        .join(broadcast(bitmap), "_word")
        .filter("(_bits & _bit) != 0")
    )
    return candidates.select(texts.columns).join(
        findings.hint("shuffle_hash"), "doc_id"
    )


def apply_findings(
    docs: DataFrame, findings: DataFrame, **column_exprs: str
) -> DataFrame:
    """Left join ``findings`` to ``docs`` and set columns from SQL over the ``doc`` struct and the matching finding.

    Nesting each row in a struct avoids column name collisions. The shuffle hash join avoids sorting the texts.
    """
    joined = docs.select("doc_id", struct("*").alias("doc")).join(
        findings.hint("shuffle_hash"), "doc_id", "left"
    )
    doc = col("doc")
    for name, expression in column_exprs.items():
        doc = doc.withField(name, expr(expression))
    return joined.select(doc.alias("doc")).select("doc.*")


def _locate_words(texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the padded, ASCII-lowercased byte buffer, each word's start and length in it, and the per-text offsets."""
    data, bounds = flatten_bytes(pc.ascii_lower(texts))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word ^ continues_word[:-1])
    last_idx = np.flatnonzero(in_word ^ continues_word[1:])
    return (
        b"".join([data, bytes(8)]),
        starts,
        last_idx - starts + 1,
        starts.searchsorted(bounds),
    )


def _keys(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, 0, (1,))
    keys = mix64(
        (uint64_view[starts] & _PREFIX_BYTE_MASKS.take(lengths, mode="clip"))
        + lengths.view(np.uint64) * GOLDEN
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        pending_lengths = lengths[pending]
        keys[pending] = mix64(
            keys[pending]
            + uint64_view[starts[pending] + np.minimum(offset, pending_lengths - 8)]
        )
        pending = pending.compress(pending_lengths > offset + 8)
    keys[pending] = _hash_slices(data, starts[pending], lengths[pending])
    return keys


def _hash_slices(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return hash_strings(
        [
            data[start:end]
            for start, end in zip(
                starts.tolist(), (starts + lengths).tolist(), strict=True
            )
        ]
    )
