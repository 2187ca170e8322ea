"""Pack tokenised documents into fixed-capacity training sequences, splitting only documents that are too long.

Spark tokenises and splits the documents and counts the pieces by length. `build_cutting_plan` turns that histogram,
which has at most one entry per possible length, into packing patterns. Spark then ranks the pieces of each length, and
a piece's rank determines its slot.
"""

from itertools import product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, struct
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tillstream.functions.sql import named_columns
from tillstream.llm.arrays import parent_indices, concat_ranges
from tillstream.llm.chunks import (
    Columns,
    to_binary_array,
    as_numpy,
    flatten_bytes,
    map_chunks,
)
from tillstream.llm.cutting_plan import Plan, build_cutting_plan
from tillstream.llm.texts import Words, select_ids_and_texts, split_words
from tillstream.operators.skew import Fold, with_preceding_aggregates
from tillstream.scratch import materialize

CAPACITY = 4096
# Vocabulary suffix that marks the last token of a word.
WORD_END = "</w>"
REMEMBERED_WORDS = 600_000
# Lengths can be skewed, so each length is ranked in at least LEAST_PARTS buckets of up to about PIECES_PER_PART pieces.
LEAST_PARTS, PIECES_PER_PART = 1024, 20_000

_WORDS_AT_ONCE = 256
# Large chunks amortise the per-chunk lookup of distinct words, whose number grows sublinearly with chunk size.
_CHUNK_BYTES = 6 << 20


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise each row, append ``eos_token_id`` and split into pieces of ``capacity`` tokens. The last may be shorter.

    Each piece has a ``doc_id``, a zero-based ``piece`` index, its ``start`` offset in the document's tokens, its
    ``length``, and its ``ids`` as little-endian 32-bit integers. ``tokenizer_path`` is a file for the tokenizers
    library. The tokenizer must discard whitespace, so that words can be encoded independently.

    Every row yields its own pieces, including duplicates and rows with a null id. A null or empty text yields only the
    EOS token.
    """
    encoder = _WordEncoder(tokenizer_path)

    def tokenize_chunk(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        ids, bounds = encoder.encode(texts)
        ids = np.insert(ids, bounds[1:], eos_token_id)
        bounds = bounds + np.arange(len(bounds))
        piece_counts = -(-np.diff(bounds) // capacity)
        row = parent_indices(piece_counts)
        piece_index = concat_ranges(0, piece_counts)
        piece_bounds = np.append(bounds[row] + capacity * piece_index, len(ids))
        return (
            doc_ids.take(row),
            piece_index,
            capacity * piece_index,
            np.diff(piece_bounds),
            to_binary_array(ids, piece_bounds),
        )

    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return map_chunks(select_ids_and_texts(docs), tokenize_chunk, schema, _CHUNK_BYTES)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece from `tokenize_and_split` a ``sequence_id`` and an ``offset`` within that sequence.

    Both are zero-based, and the pieces of a sequence are contiguous. Only ``doc_id``, ``piece`` and ``length`` are
    required. Other columns pass through, but existing ``sequence_id`` and ``offset`` columns are replaced. Pieces of
    equal length are assigned slots in a deterministic order based on id, and duplicate rows each get their own slot.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    lengths = pieces.selectExpr(
        f"IF(length BETWEEN 1 AND {capacity}, length, 0) AS length"
    )
    histogram = dict(lengths.groupBy("length").count().collect())
    if 0 in histogram:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {capacity}"
        )
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(build_cutting_plan(histogram, capacity))
    )
    num_buckets = max(
        [LEAST_PARTS, *(count // PIECES_PER_PART for count in histogram.values())]
    )
    ranked = with_preceding_aggregates(
        pieces.select("length", "doc_id", "piece", struct("*").alias("row")),
        ["length"],
        f"pmod(xxhash64(doc_id, piece), {num_buckets})",
        ["doc_id", "piece"],
        number=Fold("sum", "1L"),
    )
    return (
        ranked.join(broadcast(slots), "length")
        .filter("number >= first AND number < after")
        .selectExpr(
            "row.*",
            "first_sequence + (number - first) DIV copies AS sequence_id",
            "first_offset + (number - first) % copies * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    return (
        packed.groupBy("sequence_id")
        .agg(
            *named_columns(
                parts="sort_array(collect_list(struct(offset, doc_id, ids)))"
            )
        )
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, binary(''), (joined, part) -> concat(joined, part)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _build_slot_table(plan: Plan) -> pa.Table:
    """Build one row per pattern and piece length, with the ranks it covers and their starting sequence and offset.

    The table is small enough to broadcast: regardless of the piece counts, a plan has at most the patterns in its pool
    plus a few per length.
    """
    slots, next_rank, sequence_id = [], {}, 0
    for pattern, num_sequences in sorted(plan.items()):
        offset = 0
        for length, copies in pattern:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + num_sequences * copies
            slots.extend(
                (length, first_rank, next_rank[length], sequence_id, offset, copies)
            )
            offset += length * copies
        sequence_id += num_sequences
    column_names = [
        "length",
        "first",
        "after",
        "first_sequence",
        "first_offset",
        "copies",
    ]
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(column_names)).T), column_names
    )


class _WordEncoder:
    """Tokenizer wrapper that encodes each distinct word once and caches about `REMEMBERED_WORDS` words per task.

    If the tokenizer ignores case and splits off punctuation anyway, words are normalised first so that fewer are
    distinct. If it passes a-z words to its model unchanged, those words are sent to the model directly.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._ends_word = np.zeros(self._tokenizer.get_vocab_size(), bool)
        self._ends_word[
            [
                id_
                for token, id_ in self._tokenizer.get_vocab().items()
                if token.endswith(WORD_END)
            ]
        ] = True
        probe_text = f" Two  Words,\n\tit's 42. The End. {ascii_lowercase * 5}"
        has_added_words = any(
            token.content.isalpha()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        for should_normalise, is_direct in product(
            (True, False), (not has_added_words, False)
        ):
            self._folds = should_normalise
            self._is_direct = is_direct
            self._forget()
            ids, _ = self.encode(pa.array([probe_text]))
            if (
                ids.tolist()
                == self._tokenizer.encode(probe_text, add_special_tokens=False).ids
            ):
                return
        raise ValueError(f"{path} does not encode the words of a text independently")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        pretokens = split_words(
            _normalise_words(words.distinct) if self._folds else words.distinct
        )
        if len(self._known) > REMEMBERED_WORDS:
            self._forget()
        # Dictionary indices follow first appearance, so cached words keep their indices and new words are appended.
        encoded = pa.concat_arrays(
            [self._known, pretokens.distinct]
        ).dictionary_encode()
        cache_indices = as_numpy(encoded.indices)[len(self._known) :]
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._ids_of(encoded.dictionary[len(self._known) :])]
        )
        self._known = encoded.dictionary
        return _concat_token_ids(
            to_binary_array(
                *_concat_token_ids(self._known_ids.take(cache_indices), pretokens)
            ),
            words,
        )

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.string()), pa.array(
            [], pa.binary()
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        direct_tokenizer = Tokenizer(self._tokenizer.model)
        direct_tokenizer.pre_tokenizer = WhitespaceSplit()
        is_direct = (
            as_numpy(pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words)))
            & self._is_direct
        )
        order = np.lexsort([as_numpy(pc.utf8_is_alpha(words)), ~is_direct])
        ids = []
        for tokenizer, indices in zip(
            (direct_tokenizer, self._tokenizer),
            np.split(order, [is_direct.sum()]),
            strict=True,
        ):
            for start in range(0, len(indices), _WORDS_AT_ONCE):
                ids.append(
                    self._encoded(
                        tokenizer,
                        as_numpy(
                            words.take(indices[start : start + _WORDS_AT_ONCE])
                        ).tolist(),
                    )
                )
        return (
            pa.chunked_array(ids, pa.binary())
            .combine_chunks()
            .take(np.argsort(order, kind="stable"))
        )

    def _encoded(self, tokenizer: Tokenizer, words: list[str]) -> pa.Array:
        """Return the token ids of each word.

        Alphabetic words are encoded as one text and split at end-of-word tokens, which is twice as fast as mapping each
        token back to its word.
        """
        word_ends = ()
        if all(map(str.isalpha, words)):
            (encoding,) = tokenizer.encode_batch_fast(
                [" ".join(words)], add_special_tokens=False
            )
            ids = np.array(encoding.ids, "<u4")
            word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) != len(words):
            encoding = tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, "<u4")
            word_ends = np.searchsorted(
                encoding.word_ids, np.arange(len(words)), "right"
            )
        return to_binary_array(ids, np.append(0, word_ends))


def _normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase A-Z in alphabetic words and insert a space before their trailing full stop or comma, if any."""
    normalised = pc.replace_substring(
        pc.replace_substring(pc.ascii_lower(words), ".", " ."), ",", " ,"
    )
    return pc.if_else(
        pc.match_substring_regex(words, r"^\pL+[.,]?$"), normalised, words
    )


def _concat_token_ids(ids: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Build the concatenated token ids and bounds of whole texts from the token ids of their distinct words."""
    data, bounds = flatten_bytes(ids.take(words.codes))
    return data.view("<u4"), bounds[words.bounds] // 4
