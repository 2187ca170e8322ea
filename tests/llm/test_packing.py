import math
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.effort import count_function_calls
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.rows import create_df, collect_sorted_tuples
from tillstream.llm import cutting_plan, packing, queries
from tillstream.llm.piece_model import tokenizer_path


def expected_pieces(texts: dict, path: str, capacity: int) -> list[tuple]:
    tokenizer, pieces = Tokenizer.from_file(path), []
    for doc_id, text in texts.items():
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return pieces


def validate_and_count_sequences(packed_df, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, then return the sequence count."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def min_bin_count(
    lengths: list[int], capacity: int, free_space: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(free_space)
    first, *rest = lengths
    placements = {
        (*free_space[:i], available - first, *free_space[i + 1 :])
        for i, available in enumerate((*free_space, capacity))
    }
    return min(
        min_bin_count(rest, capacity, placement)
        for placement in placements
        if min(placement) >= 0
    )


def test_pieces_match_reference_tokenizer_and_assemble_into_sequences(
    spark, word_tokenizer_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 62,
        "a " * 63,
        "a " * 64,
        generate_text(1, 3_000),
        generate_text(2, 300).replace(" ", ""),
    ]
    packed_df = packing.pack_pieces(
        packing.tokenize_and_split(
            create_documents_df(spark, texts), word_tokenizer_path, 1, 64
        ),
        64,
    )
    expected = expected_pieces(dict(enumerate(texts)), word_tokenizer_path, 64)
    assert collect_sorted_tuples(packed_df.drop("sequence_id", "offset")) == expected

    sequences = dict(
        collect_sorted_tuples(
            packing.assemble_sequences(packed_df), "sequence_id", "ids"
        )
    )
    assert len(sequences) == validate_and_count_sequences(packed_df, 64)
    for sequence_id, offset, token_bytes in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(token_bytes)


def test_realistic_corpus_packs_into_minimum_sequence_count(
    spark, shop_folder, sample_texts, word_tokenizer_path
):
    packed_df = queries.packed_pieces(spark, shop_folder)
    expected = [
        (*piece, zlib.crc32(token_bytes))
        for *piece, token_bytes in expected_pieces(
            sample_texts, word_tokenizer_path, 4096
        )
    ]
    assert collect_sorted_tuples(packed_df.drop("sequence_id", "offset")) == expected
    assert validate_and_count_sequences(packed_df, 4096) == math.ceil(
        sum(piece[3] for piece in expected) / 4096
    )


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(
    spark, word_tokenizer_path
):
    pieces_df = packing.tokenize_and_split(
        create_documents_df(spark, ["a b"] * 600, ids=[None, 1, 1] * 200),
        word_tokenizer_path,
        1,
    )
    packed_df = packing.pack_pieces(
        pieces_df.selectExpr("*", "'x' AS number", "'y' AS first", "'z' AS offset"),
        capacity=10,
    )
    assert packed_df.columns == [
        *pieces_df.columns,
        "number",
        "first",
        "sequence_id",
        "offset",
    ]
    assert (packed_df.count(), validate_and_count_sequences(packed_df, 10)) == (
        600,
        200,
    )
    assert packing.pack_pieces(
        packing.tokenize_and_split(
            create_documents_df(spark, []), word_tokenizer_path, 1
        )
    ).isEmpty()


def test_rejects_invalid_piece_lengths_and_unsupported_tokenizers(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(
            create_df(
                spark,
                "doc_id INT, piece INT, length INT",
                [{"length": 11}, {}, {"length": 10}],
            ),
            10,
        )
    with pytest.raises(ValueError, match="independently"):
        packing.tokenize_and_split(
            create_documents_df(spark, []), tokenizer_path("byte_bpe_50k.json"), 1
        )


@settings(max_examples=60)
@given(st.lists(st.integers(1, 30), max_size=8))
def test_plan_has_one_slot_per_piece_and_is_within_one_sequence_of_optimal(lengths):
    plan = cutting_plan.build_cutting_plan(Counter(lengths), 30)
    sequences = [
        [length for length, count in pattern for _ in range(count)]
        for pattern in plan.elements()
    ]
    assert sorted(sum(sequences, [])) == sorted(lengths)
    assert all(sum(piece_lengths) <= 30 for piece_lengths in sequences)
    assert len(sequences) <= min_bin_count(lengths, 30) + 1


def test_lp_plan_is_near_optimal_on_best_fit_worst_case_at_any_scale():
    for scale in (100, 10**9):
        histogram = {
            2058: 6 * scale,
            1044: 6 * scale,
            1034: 6 * scale,
            1004: 12 * scale,
        }
        assert cutting_plan.best_fit_decreasing(histogram, 4096).total() == 11 * scale
        assert cutting_plan.build_cutting_plan(
            histogram, 4096
        ).total() == pytest.approx(9 * scale, rel=0.002)


def test_lp_plan_beats_best_fit_on_many_hard_to_pack_lengths():
    histogram = Counter(np.random.default_rng(1).integers(1000, 2100, 30_000).tolist())
    assert (
        cutting_plan.build_cutting_plan(histogram, 4096).total()
        < 0.96 * cutting_plan.best_fit_decreasing(histogram, 4096).total()
    )


def test_lp_pattern_pool_stays_bounded_with_zero_tolerance(monkeypatch):
    monkeypatch.setattr(cutting_plan, "POOL_PATTERNS", 1_000)
    monkeypatch.setattr(cutting_plan, "TOLERANCE", 0)
    histogram = Counter(np.random.default_rng(2).integers(5, 100, 3_000).tolist())
    assert len(cutting_plan.solve_lp_relaxation(histogram, 256)) <= 1_000 + 256


def test_encodes_new_and_cached_words_without_per_word_calls(
    word_tokenizer_path, monkeypatch
):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 12_000)
    encoder = packing._WordEncoder(word_tokenizer_path)
    tokenizer = Tokenizer.from_file(word_tokenizer_path)
    texts = [generate_text(seed, 20_000) for seed in (1, 1, 2, 3, 1)]
    actual, call_count = count_function_calls(
        lambda: [encoder.encode(pa.array([text]))[0].tolist() for text in texts]
    )
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert call_count < len(set(" ".join(texts).split())) / 2
