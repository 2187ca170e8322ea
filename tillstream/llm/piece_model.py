"""SentencePiece vocabulary loading and pre-tokenization."""

import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from tillstream.llm.chunks import to_binary_array, as_numpy, flatten_bytes
from tillstream.llm.texts import Words

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary: ``pieces`` maps each normal piece (spaces unescaped) to its id; ``scores`` is indexed by id."""

    pieces: dict[str, int]
    scores: np.ndarray
    byte_ids: np.ndarray
    begin_id: int
    end_id: int
    unknown_id: int
    unknown_text: str


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_model(path: str) -> PieceModel:
    """Load a model, validating that it has byte fallback, no text normalisation and no pieces that span words."""
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(processor.get_piece_size())
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    normal_ids = [
        id_ for id_ in ids if not any(is_special(id_) for is_special in special_checks)
    ]
    pieces = {
        processor.id_to_piece(id_).replace(SPACE_MARK, " "): id_ for id_ in normal_ids
    }
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    sample_text = " A\tﬁ  e\u0301 "
    if not all(map(processor.is_byte, byte_ids)):
        raise ValueError(f"{path} has no byte fallback")
    if processor.normalize(sample_text) != f" {sample_text}".replace(" ", SPACE_MARK):
        raise ValueError(f"{path} does more to a text than put a space in front")
    if any(re.search("[^ ] ", piece) for piece in pieces):
        raise ValueError(f"{path} has pieces that span words")
    scores = np.array([processor.get_score(id_) for id_ in ids])
    special_ids = processor.bos_id(), processor.eos_id(), processor.unk_id()
    return PieceModel(
        pieces,
        scores,
        np.array(byte_ids, np.int32),
        *special_ids,
        processor.decode([processor.unk_id()]),
    )


def pre_tokenize(texts: pa.Array) -> Words:
    """Prefix each non-empty text with a space and split before every run of spaces. No piece spans a split point."""
    prefixed = pc.binary_join_element_wise(
        "", pc.replace_substring(texts, SPACE_MARK, " "), " "
    )
    data, bounds = flatten_bytes(pc.if_else(pc.equal(texts, ""), "", prefixed))
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[bounds] = True
    split_points = np.flatnonzero(is_boundary)
    encoded = to_binary_array(data, split_points).dictionary_encode()
    return Words(
        encoded.dictionary.cast(pa.string()),
        as_numpy(encoded.indices),
        np.searchsorted(split_points, bounds),
    )


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings and the length of each string."""
    text = flatten_bytes(strings)[0].tobytes().decode()
    return np.frombuffer(text.encode("utf-32-le"), np.int32), as_numpy(
        pc.utf8_length(strings)
    ).astype(np.int64)


def utf8_lengths(code_points: np.ndarray) -> np.ndarray:
    return 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
