"""Levenshtein distance threshold checks. Cheap lower and upper bounds resolve most pairs, regardless of length."""

from collections.abc import Sequence
from itertools import batched, groupby

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillstream.llm.arrays import to_code_points

_ANCHOR_CHARS = 20
# At this length and above, searching for one good alignment is cheaper than computing the DP matrix.
_LONG_CHARS = 1500
# At this length and above, counting characters is cheap compared with computing the DP matrix.
_COUNTED_CHARS = 400
_BITS_AT_ONCE = 1 << 14
_CELLS_AT_ONCE = 1 << 21
_COLUMNS_AT_ONCE = 256


def within_edit_distance(a: str, b: str, limit: int) -> bool:
    """Return whether the Levenshtein distance between ``a`` and ``b`` is at most ``limit``."""
    return bool(batch_within_edit_distance([(a, b, limit)])[0])


def batch_within_edit_distance(cases: Sequence[tuple[str, str, int]]) -> np.ndarray:
    """Evaluate `within_edit_distance` for a batch of pairs, which is much cheaper than checking them one by one."""
    is_within = np.zeros(len(cases), bool)
    unresolved = {}
    for index, (a, b, limit) in enumerate(cases):
        if (
            abs(len(a) - len(b)) > limit
            or len(a) >= _COUNTED_CHARS
            and _lower_bound(a, b) > limit
        ):
            continue
        if len(a) >= _LONG_CHARS:
            a, b = _strip_common_affixes(a, b)
            if _upper_bound(a, b) <= limit:
                is_within[index] = True
                continue
        unresolved[index] = (a, b, limit) if len(a) >= len(b) else (b, a, limit)

    def get_size_bucket(index: int) -> tuple[int, int]:
        longer, _, limit = unresolved[index]
        return int(limit + 8).bit_length(), len(longer).bit_length()

    for (bits, _), bucket in groupby(
        sorted(unresolved, key=get_size_bucket), get_size_bucket
    ):
        for batch in batched(bucket, max(_BITS_AT_ONCE >> bits, 1)):
            is_within[list(batch)] = _within_band(
                *zip(*map(unresolved.get, batch), strict=True)
            )
    return is_within


def _within_band(
    longer: Sequence[str], shorter: Sequence[str], limits: Sequence[int]
) -> np.ndarray:
    """Check each pair against its limit using Hyyrö's (2003) banded variant of `_myers_distance`.

    Only the diagonals reachable within the limit are computed. The bands of all pairs are packed into the same
    integers, separated by a guard bit that absorbs the carry.
    """

    def pack_bits(bits: np.ndarray) -> int:
        return int.from_bytes(np.packbits(bits, bitorder="little"), "little")

    limits = np.array(limits)
    lengths = np.fromiter(map(len, shorter), np.int64)
    edits = np.fromiter(map(len, longer), np.int64) - lengths
    offsets = (limits - edits) // 2
    width = (limits.max() + 9) // 8 * 8
    num_columns = lengths.max()
    a, b = np.zeros((2, len(limits), num_columns + width), np.uint32)
    for row, start in enumerate(offsets.tolist()):
        a[row, start : start + len(longer[row])] = to_code_points(longer[row]) + 1
        b[row, : len(shorter[row])] = to_code_points(shorter[row])
    min_dtype = np.min_scalar_type(max(a.max(), b.max() + 1))
    bands = sliding_window_view(a.astype(min_dtype), width, axis=1)
    b = (b + 1).astype(min_dtype)

    mask = pack_bits(np.tile(np.arange(width) < width - 1, len(limits)))
    vn = pack_bits(np.arange(width) < offsets[:, None])
    vp = mask ^ vn
    num_bytes = len(limits) * width // 8
    # Track the distance along the diagonal that ends in the matrix's last cell, where it never decreases.
    byte, bit = np.divmod(width * np.arange(len(limits)) + offsets + edits, 8)
    step = min(max(_CELLS_AT_ONCE // (8 * num_bytes), 1), _COLUMNS_AT_ONCE)
    for start in range(0, num_columns, step):
        end = min(start + step, num_columns)
        d0_columns = []
        matches = np.packbits(
            bands[:, start:end] == b[:, start:end, None], bitorder="little"
        )
        for column in (
            matches.reshape(len(limits), end - start, -1)
            .swapaxes(0, 1)
            .reshape(-1, num_bytes)
        ):
            eq = int.from_bytes(column.tobytes(), "little")
            d0 = ((((eq & vp) + vp) ^ vp) | eq | vn) & mask
            hp = vn | mask ^ (d0 | vp)
            d0_shifted = d0 >> 1 & mask
            vp = vp & d0 | mask ^ (d0_shifted | hp)
            vn = d0_shifted & hp
            d0_columns.append(d0.to_bytes(num_bytes, "little"))
        is_zero_delta = (
            np.frombuffer(b"".join(d0_columns), np.uint8).reshape(-1, num_bytes)[
                :, byte
            ]
            >> bit
            & 1
        )
        edits += (
            (is_zero_delta == 0) & (np.arange(start, end)[:, None] < lengths)
        ).sum(axis=0)
        if ((edits > limits) | (lengths <= end)).all():
            break
    return edits <= limits


def _strip_common_affixes(a: str, b: str) -> tuple[str, str]:
    for _ in ("front", "back"):
        min_length = min(len(a), len(b))
        mismatches = np.flatnonzero(
            to_code_points(a[:min_length]) != to_code_points(b[:min_length])
        )
        prefix_length = mismatches[0] if len(mismatches) else min_length
        a = a[prefix_length:][::-1]
        b = b[prefix_length:][::-1]
    return a, b


def _lower_bound(a: str, b: str) -> int:
    """Return a lower bound on the edit distance from character counts, ignoring positions."""
    counts_a, counts_b = (
        np.bincount(to_code_points(text).astype(np.uint8), minlength=256)
        for text in (a, b)
    )
    return max(len(a), len(b)) - int(np.minimum(counts_a, counts_b).sum())


def _upper_bound(a: str, b: str) -> int:
    """Return an upper bound on the edit distance from the cost of one alignment.

    Both strings are split recursively at a common substring (anchor). Long parts without one count as fully replaced.
    """
    for pos_a in (len(a) // 2, len(a) // 4, 3 * len(a) // 4):
        anchor = a[pos_a : pos_a + _ANCHOR_CHARS]
        positions = {
            b.find(anchor, pos_a),
            b.rfind(anchor, 0, pos_a + _ANCHOR_CHARS),
        } - {-1}
        if positions and len(anchor) == _ANCHOR_CHARS:
            pos_b = min(positions, key=lambda pos: abs(pos - pos_a))
            halves = (a[:pos_a], b[:pos_b]), (a[pos_a:], b[pos_b:])
            return sum(_upper_bound(*_strip_common_affixes(*half)) for half in halves)
    max_length = max(len(a), len(b))
    return _myers_distance(a, b) if max_length <= 2 * _ANCHOR_CHARS else max_length


def _myers_distance(a: str, b: str) -> int:
    """Compute the edit distance with Myers' (1999) bit-parallel algorithm, storing one DP column in two integers."""
    char_masks: dict[str, int] = {}
    for pos, char in enumerate(a):
        char_masks[char] = char_masks.get(char, 0) | 1 << pos
    # Bit i of `vp` or `vn` is set where the vertical delta from row i to i + 1 is positive or negative.
    # `hp` and `hn` are the horizontal equivalents, and `d0` marks a diagonal delta of zero.
    mask = vp = (1 << len(a)) - 1
    vn = 0
    for char in b:
        eq = char_masks.get(char, 0)
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        hp = (vn | mask ^ (d0 | vp)) << 1 | 1
        hn = (vp & d0) << 1
        vp = (hn | mask ^ (d0 | hp)) & mask
        vn = hp & d0 & mask
    return len(b) + vp.bit_count() - vn.bit_count()
