import random
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.disk import NO_BROADCAST, measure_shuffle_sizes
from tests.effort import count_function_calls
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_words,
    generate_text,
    brute_force_components,
)
from tests.rows import collect_sorted_tuples
from tillstream.llm import line_dedup, queries
from tillstream.llm.edit_distance import within_edit_distance
from tillstream.session import overridden


def levenshtein(a: str, b: str) -> int:
    row = np.arange(len(b) + 1)
    offsets = np.arange(len(b) + 1)
    b_chars = np.array(list(b), str)
    for char in a:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (b_chars != char))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def with_typos(line: str, *positions: int) -> str:
    return "".join("x" if pos in positions else char for pos, char in enumerate(line))


def blocks_of(line: str) -> set[int]:
    return set(line_dedup.simhash_blocks([line])[1].tolist())


@settings(max_examples=300)
@given(st.text("abé", max_size=80), st.text("abé", max_size=80))
def test_edit_distance_threshold_is_exact(a, b):
    distance = levenshtein(a, b)
    assert within_edit_distance(a, b, distance)
    assert not within_edit_distance(a, b, distance - 1)


def test_edit_distance_bounds_preserve_results_for_long_strings():
    for seed in range(40):
        rng, a = random.Random(seed), generate_text(seed, 60)
        b = " ".join(
            rng.choices([word, "", word * 2], [20, 1, 1])[0] for word in a.split()
        )
        assert [
            within_edit_distance(a, b, levenshtein(a, b) - delta) for delta in (0, 1, 9)
        ] == [True, False, False]
    long_text = generate_text(1, 300_000)
    assert within_edit_distance(
        long_text, "y" + with_typos(long_text, 7, 900_000, len(long_text) - 2), 4
    )


def test_normalization_keeps_only_letters_and_digits():
    lines = ["  Hello,   WORLD 42!\r", "", "-- * --", "É_é", "日本。語"]
    assert line_dedup.normalise_lines(pa.array(lines)) == [
        "hello world 42",
        "",
        "",
        "é é",
        "日本 語",
    ]


@pytest.mark.parametrize(
    ("words", "least_found"), [(6, 0.85), (10, 0.95), (30, 0.99), (700, 0.99)]
)
def test_simhash_blocks_match_typos_but_not_unrelated_lines(words, least_found):
    lines = [generate_text(seed, words) for seed in range(200)]
    assert (
        np.mean(
            [bool(blocks_of(line) & blocks_of(with_typos(line, 20))) for line in lines]
        )
        >= least_found
    )
    assert len(set.union(*map(blocks_of, lines))) == sum(
        len(blocks_of(line)) for line in lines
    )


def test_keeps_first_occurrence_and_preserves_other_columns(spark):
    notice = generate_text(1, 20)
    other_line = generate_text(2, 20)
    long_line = generate_text(3, 4_000)
    texts = [
        f"{notice}\n\n---\nHome\n{notice}\n",
        f"{notice.upper()}!\n{other_line}\n\n---\nhome.",
        with_typos(notice, 30),
        long_line,
        with_typos(long_line, 5, 9_000),
        None,
    ]
    result_df = line_dedup.dedup_lines(
        create_documents_df(spark, texts).selectExpr("*", "'old' AS removed_lines")
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "removed_lines",
    ]
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            result_df, "doc_id", "text", "removed_lines", "line_nos"
        )
    ] == [
        (f"{notice}\n\n---\nHome\n", [4], "extra"),
        (f"{other_line}\n\n---", [0, 4], "extra"),
        ("", [0], "extra"),
        (long_line, [], "extra"),
        ("", [0], "extra"),
        (None, [], "extra"),
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 1 << 15])
def test_duplicate_groups_match_brute_force(spark, block_bytes):
    base_line = generate_text(4, 25)
    rng = random.Random(5)
    starts = [rng.randrange(len(base_line) - 20) for _ in range(60)]
    lines = [
        with_typos(base_line, *range(start, start + rng.randint(8, 22)))
        for start in starts
    ]

    components = brute_force_components(
        dict(enumerate(lines)), lambda a, b: 10 * levenshtein(a, b) <= len(base_line)
    )
    duplicates_df = line_dedup.find_duplicate_lines(
        create_documents_df(spark, lines), block_bytes=block_bytes
    )
    assert 1 < len(set(components.values())) < 30
    assert collect_sorted_tuples(duplicates_df) == [
        (doc_id, [0])
        for doc_id, canonical_id in components.items()
        if doc_id != canonical_id
    ]


def test_lines_with_replaced_words_are_duplicates_iff_within_edit_limit(spark):
    rng = random.Random(6)
    originals = [generate_text(seed, rng.randint(30, 90)) for seed in range(120)]
    pairs = [
        (line, replace_words(line, *rng.sample(range(30), rng.randint(2, 7))))
        for line in originals
    ]
    expected_ids = [
        doc_id
        for doc_id, (a, b) in enumerate(pairs)
        if 10 * levenshtein(a, b) <= max(len(a), len(b))
    ]
    duplicates_df = line_dedup.find_duplicate_lines(
        create_documents_df(spark, map("\n".join, pairs))
    )
    assert 60 < len(expected_ids) < len(pairs)
    assert collect_sorted_tuples(duplicates_df) == [
        (doc_id, [1]) for doc_id in expected_ids
    ]


@pytest.mark.parametrize(("percent", "block_bytes"), [(90, 1 << 11), (70, 1 << 20)])
def test_finds_duplicates_with_scattered_edits_at_every_length(
    spark, percent, block_bytes
):
    rng, pairs = random.Random(7), []
    for length in range(8, 200):
        for edits in (["x"], [""], ["{}x"], ["x", "", "{}x"]):
            line = "".join(rng.choices("abcdefghijklmnopqrstuvwé語", k=length))
            num_edits = (100 - percent) * length // 100 + rng.choice([0, 0, 1])
            positions = {
                (2 * i + 1) * length // (2 * num_edits) for i in range(num_edits)
            }
            edited_chars = (
                rng.choice(edits).format(char) if pos in positions else char
                for pos, char in enumerate(line)
            )
            pairs.append((line, "".join(edited_chars)))
    expected_ids = [
        doc_id
        for doc_id, (a, b) in enumerate(pairs)
        if 100 * levenshtein(a, b) <= (100 - percent) * max(len(a), len(b))
    ]
    duplicates_df = line_dedup.find_duplicate_lines(
        create_documents_df(spark, map("\n".join, pairs)), percent, block_bytes
    )
    assert collect_sorted_tuples(duplicates_df) == [
        (doc_id, [1]) for doc_id in expected_ids
    ]


def test_handles_edge_case_texts_duplicate_rows_null_ids_and_empty_input(spark):
    assert collect_sorted_tuples(
        line_dedup.dedup_lines(create_documents_df(spark, EDGE_CASE_TEXTS)),
        "doc_id",
        "text",
    ) == list(enumerate(EDGE_CASE_TEXTS))
    docs = create_documents_df(
        spark, ["a", "a", "a", "a\nb", "a\nb"], ids=[None, 1, 1, 2, 2]
    )
    assert collect_sorted_tuples(line_dedup.dedup_lines(docs), "doc_id", "text") == [
        (None, "a"),
        *[(1, "a")] * 2,
        *[(2, "b")] * 2,
    ]
    assert line_dedup.dedup_lines(create_documents_df(spark, [])).isEmpty()


def test_deduplicates_sample_corpus_and_retains_most_distinct_lines(
    spark, shop_folder, sample_texts
):
    texts = collect_sorted_tuples(queries.fuzzy_line_dedup(spark, shop_folder), "text")
    output_lines = [line for (text,) in texts for line in text.splitlines()]
    distinct_input_lines = {
        line for text in sample_texts.values() for line in text.splitlines()
    }
    assert set(output_lines) < distinct_input_lines
    assert len(output_lines) == len(set(output_lines)) > 0.9 * len(distinct_input_lines)


def test_joining_lines_to_groups_avoids_extra_shuffle(spark):
    lines = [generate_text(seed, 500) for seed in range(300)]
    lines += [with_typos(line, 20) for line in lines[:3]]
    docs = create_documents_df(spark, lines).localCheckpoint()
    with overridden(spark, NO_BROADCAST):
        actual, shuffle_sizes = measure_shuffle_sizes(
            spark, lambda: collect_sorted_tuples(line_dedup.find_duplicate_lines(docs))
        )
    _, (baseline_size,) = measure_shuffle_sizes(
        spark, docs.select("text").repartition(8, "text").collect
    )
    assert actual == [(doc_id, [0]) for doc_id in range(300, 303)]
    assert sum(shuffle_sizes) < 5.5 * baseline_size


def test_verification_near_edit_limit_is_vectorized_and_exact():
    rng = random.Random(8)
    lines = [generate_text(seed, rng.randint(45, 70)) for seed in range(300)]
    edited_lines = [
        with_typos(
            line, *rng.sample(range(len(line)), len(line) // 10 + rng.randint(0, 1))
        )
        for line in lines
    ]
    pairs = pa.array(lines), pa.array(edited_lines)
    is_similar, call_count = count_function_calls(
        lambda: line_dedup.EditSimilarity().holds(*pairs)
    )
    assert is_similar.tolist() == [
        10 * levenshtein(a, b) <= len(a)
        for a, b in zip(lines, edited_lines, strict=True)
    ]
    assert 100 < is_similar.sum() < 200
    assert call_count < 60 * len(lines)


def test_verifying_few_candidates_does_not_shuffle_documents(spark):
    lines = [generate_text(seed, 500) for seed in range(300)]
    docs = create_documents_df(
        spark, [*lines, with_typos(lines[0], 20)]
    ).localCheckpoint()
    with overridden(spark, NO_BROADCAST):
        actual, shuffle_sizes = measure_shuffle_sizes(
            spark, lambda: collect_sorted_tuples(line_dedup.find_duplicate_lines(docs))
        )
    _, (baseline_size,) = measure_shuffle_sizes(
        spark, docs.select("text").repartition(8, "text").collect
    )
    assert actual == [(300, [0])]
    # One shuffle deduplicates the normalized lines, and the other partitions them into tiles.
    assert sum(size > baseline_size / 2 for size in shuffle_sizes) == 2


def test_repeated_line_is_fingerprinted_once_per_chunk():
    ids = pa.array([7, 3, 5, 3])
    texts = pa.array([f"--\n{generate_text(9, 30)}\n{generate_text(9, 30)}!"] * 4)
    doc_ids, line_nos, _, blocks, *_ = line_dedup._compute_fingerprints(ids, texts)
    rows = zip(np.asarray(doc_ids), line_nos, blocks.to_pylist(), strict=True)
    assert [
        (doc_id, line_no) for doc_id, line_no, block_keys in rows if block_keys
    ] == [(3, 1)]
    assert len(line_nos) == 6


def test_normalizes_characters_of_every_utf8_length():
    def reference_normalize(line: str) -> str:
        normalized_chars = (
            char.lower()[0] if unicodedata.category(char)[0] in "LMN" else " "
            for char in line
        )
        return " ".join("".join(normalized_chars).split())

    chars = "".join(
        chr(code_point)
        for code_point in range(0x1F700)
        if code_point != 10 and not 0xD800 <= code_point < 0xE000
    )
    lines = [chars[start : start + 7] for start in range(0, len(chars), 7)]
    assert line_dedup.normalise_lines(pa.array(lines)) == list(
        map(reference_normalize, lines)
    )
