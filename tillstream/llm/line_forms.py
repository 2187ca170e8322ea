"""Normalise lines to lowercase letters and digits, collapsing other characters between them to a single space."""

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.arrays import to_code_points, concat_ranges
from tillstream.llm.chunks import to_list_array, flatten_bytes

_SPACE, _LINE_FEED = ord(" "), ord("\n")


def encode_normalised_lines(texts: pa.Array) -> list[bytes]:
    """Return every line of ``texts``, normalised and encoded as UTF-8."""
    if not len(texts):
        return []
    data = _normalise_utf8(
        bytearray(
            flatten_bytes(
                pc.binary_join(to_list_array(texts, np.array([0, len(texts)])), "\n")
            )[0].data
        )
    )
    byte_values = np.frombuffer(data, np.uint8)
    keep_mask = byte_values != _SPACE
    keep_mask[1:] |= byte_values[:-1] > _SPACE
    byte_values *= keep_mask
    return list(map(bytes.rstrip, bytes(data).translate(None, b"\0").split(b"\n")))


def count_lines(texts: pa.Array) -> np.ndarray:
    data, bounds = flatten_bytes(texts)
    return 1 + np.diff(np.flatnonzero(data == _LINE_FEED).searchsorted(bounds))


@cache
def _normalise_char(point: int) -> str:
    """Return a letter, mark, number or newline in lowercase. Replace anything else with one space per UTF-8 byte."""
    char = chr(point)
    return (
        char.lower()[0]
        if char == "\n" or unicodedata.category(char)[0] in "LMN"
        else " " * len(char.encode())
    )


def _normalise_utf8(data: bytearray) -> bytearray:
    """Apply `_normalise_char` to every character in a UTF-8 buffer.

    Few non-ASCII characters change, and nearly all of those can be overwritten in place.
    """
    byte_values = np.frombuffer(data, np.uint8)
    code_points = to_code_points(
        byte_values.compress(byte_values >= 0x80).tobytes().decode()
    )
    counts = np.bincount(code_points)
    changes = {
        point: _normalise_char(point)
        for point in np.flatnonzero(counts).tolist()
        if _normalise_char(point) != chr(point)
    }
    resized = {
        point: new
        for point, new in changes.items()
        if len(new.encode()) != len(chr(point).encode())
    }
    is_overwritten = np.zeros(len(counts), bool)
    is_overwritten[list(changes.keys() - resized.keys())] = True
    overwrite_idx = np.flatnonzero(is_overwritten.take(code_points))
    starts = np.flatnonzero(byte_values >= 0xC0)[overwrite_idx]
    code_points = code_points[overwrite_idx]
    replacements = "".join(map(changes.get, code_points.tolist())).encode()
    byte_values[
        concat_ranges(starts, 2 + (code_points >= 0x800) + (code_points >= 0x10000))
    ] = np.frombuffer(replacements, np.uint8)
    for point, new in resized.items():
        data = data.replace(chr(point).encode(), new.encode())
    return data.translate(
        "".join(map(_normalise_char, range(0x80))).encode() + bytes(range(0x80, 0x100))
    )
