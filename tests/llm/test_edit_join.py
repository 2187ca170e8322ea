import random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from tests.disk import measure_shuffle_sizes
from tests.rows import create_df, collect_sorted_tuples
from tillstream.llm import edit_distance, edit_join
from tillstream.llm.grouping import workspace


def test_many_same_length_blocks_find_all_edges_with_linear_shuffle_size(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(ascii_lowercase, k=400)) for _ in range(1_400)]
    texts += [
        "".join("é" if pos % 10 == 5 else char for pos, char in enumerate(text))
        for text in texts[:100]
    ]
    rows = (
        {"node": node, "group": node, "text": text, "chars": len(text)}
        for node, text in enumerate(texts)
    )
    texts_df = create_df(
        spark, "node BIGINT, group BIGINT, text STRING, chars INT", rows
    )
    with workspace(spark) as checkpoint:
        edges, shuffle_sizes = measure_shuffle_sizes(
            spark,
            lambda: collect_sorted_tuples(
                edit_join.find_group_edges(checkpoint, texts_df, 90, 1 << 15)
            ),
        )
    assert set(map(frozenset, edges)) == {
        frozenset((node, node + 1_400)) for node in range(100)
    }
    assert shuffle_sizes[0] < 3.5 * sum(map(len, texts))


def compute_tile_edges(texts: list[str], percent: int) -> set[frozenset[int]]:
    count = len(texts)
    tile = {
        "group": np.arange(count),
        "text": texts,
        "tile": [0] * count,
        "is_guest": [False] * count,
    }
    (edges,) = edit_join._link_tiles(percent, iter([pa.record_batch(tile)]))
    return set(map(frozenset, zip(*edges.to_pydict().values(), strict=True)))


@pytest.mark.parametrize("percent", [75, 88, 90, 96, 100])
def test_finds_all_pairs_within_edit_limit_regardless_of_edit_position(percent):
    rng = random.Random(percent)
    for min_length in (30, 45, 70, 150, 400, 900):
        texts = []
        for _ in range(240):
            chars = rng.choices(
                f"{ascii_lowercase}é語", k=rng.randint(min_length, min_length * 6 // 5)
            )
            max_edits = edit_join.edit_limit(len(chars), percent)
            stride = rng.choice([1, 3, 6, 7, 7.5, 8, 8.5, 9, 9.5])
            start = rng.choice(
                [0, rng.randrange(19), len(chars) - int(max_edits * stride)]
            )
            edits = rng.choice([["0"], [""], ["{}0"], ["0", "", "{}0"]])
            texts.append("".join(chars))
            for i, edit in enumerate(
                sorted(rng.choices(edits, k=max_edits), reverse=rng.random() < 0.5)
            ):
                pos = int(start + i * stride) % len(chars)
                chars[pos] = edit.format(chars[pos])
            texts.append("".join(chars))
        assert compute_tile_edges(texts, percent) == {
            frozenset((row, row + 1)) for row in range(0, len(texts), 2)
        }


def test_skips_alignment_for_lines_with_different_word_frequencies(monkeypatch):
    def within_band_spy(longer, shorter, limits):
        aligned_texts.extend(longer)
        return original_within_band(longer, shorter, limits)

    aligned_texts = []
    original_within_band = edit_distance._within_band
    monkeypatch.setattr(edit_distance, "_within_band", within_band_spy)
    # Synthetic spam lines.
    texts = ["buy " * count + "now " * (300 - count) for count in range(20, 300, 50)]
    assert compute_tile_edges([*texts, texts[0] + "go"], 90) == {
        frozenset((0, len(texts)))
    }
    assert len(aligned_texts) == 1
