import random

import numpy as np
import pyarrow as pa
import pytest

from tests.disk import NO_BROADCAST, measure_shuffle_sizes
from tests.effort import count_function_calls
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_words,
    generate_text,
    build_shingles,
    split_words,
)
from tests.rows import collect_sorted_tuples
from tillstream.llm import passage_dedup, queries
from tillstream.llm.arrays import generate_seeds
from tillstream.llm.compact_windows import cartesian_nodes
from tillstream.llm.minhash import JaccardSimilarity
from tillstream.session import overridden


def surround_with_unique_text(seed: int, passage: str) -> str:
    """Pad the passage on each side with 30 words unique to the seed."""
    padding = [f"own{seed}x{i}" for i in range(60)]
    return " ".join([*padding[:30], *filter(None, [passage]), *padding[30:]])


def test_cartesian_tree_has_one_node_per_sliding_window_minimum():
    values = generate_seeds(400)
    bounds = np.array([0, 150, 150, 159, 169, 400])
    left, centre, right = cartesian_nodes(values, bounds, 10)
    starts = [
        start
        for first, end in zip(bounds, bounds[1:], strict=False)
        for start in range(first, end - 9)
    ]
    assert centre.tolist() == sorted(
        {start + values[start : start + 10].argmin() for start in starts}
    )
    for low, middle, high in zip(left, centre, right, strict=True):
        assert values[low:high].min() == values[middle]
        assert low in bounds or values[low - 1] < values[middle]
        assert high in bounds or values[high] < values[middle]


def test_removes_only_duplicate_passage_from_later_documents(spark):
    shortest = generate_text(1, 50)
    too_short = generate_text(2, 49)
    long_passage = generate_text(3, 200)
    passages = [shortest, shortest.encode().upper().decode(), too_short, too_short]
    passages += [
        long_passage,
        replace_words(long_passage, 45, 90, 135, 170),
        replace_words(long_passage, *range(0, 200, 12)),
    ]
    result_df = passage_dedup.dedup_passages(
        create_documents_df(
            spark, [surround_with_unique_text(*args) for args in enumerate(passages)]
        )
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "removed_words",
        "passages",
    ]
    rows = collect_sorted_tuples(
        result_df, "doc_id", "text", "removed_words", "passages"
    )
    assert [row[1] for row in rows] == [
        surround_with_unique_text(doc_id, "" if doc_id in (1, 5) else text)
        for doc_id, text in enumerate(passages)
    ]
    assert [row[2] for row in rows] == [0, 50, 0, 0, 0, 200, 0]
    assert [tuple(span.values()) for row in rows for span in row[3]] == [
        (30, 80, 0, 30, 80, 1.0),
        (30, 230, 4, 30, 230, 176 / 216),
    ]


def test_recall_is_high_at_minimum_length_and_similarity(spark):
    passages = [
        text
        for seed in range(300)
        for text in (
            generate_text(seed, 50),
            replace_words(generate_text(seed, 50), 25),
        )
    ]
    result_df = passage_dedup.find_duplicate_passages(
        create_documents_df(
            spark, [surround_with_unique_text(*args) for args in enumerate(passages)]
        )
    )
    true_matches = {
        (doc_id, 30, 80, doc_id - 1, 30, 80, 41 / 51) for doc_id in range(1, 600, 2)
    }
    assert set(collect_sorted_tuples(result_df)) <= true_matches
    assert result_df.count() >= 0.95 * len(true_matches)


def test_frequent_passage_is_attributed_to_first_document(spark):
    texts = [
        surround_with_unique_text(doc_id, generate_text(4, 60)) for doc_id in range(600)
    ]
    result_df = passage_dedup.find_duplicate_passages(create_documents_df(spark, texts))
    assert collect_sorted_tuples(result_df) == [
        (doc_id, 30, 90, 0, 30, 90, 1.0) for doc_id in range(1, 600)
    ]


def test_earlier_fragments_do_not_mask_exact_duplicate(spark):
    texts = []
    for seed in range(40):
        passage = generate_text(seed, 50).split()
        texts += [
            " ".join(part)
            for part in (passage[:20], passage[10:45], passage[1:], passage, passage)
        ]
    result_df = passage_dedup.find_duplicate_passages(
        create_documents_df(
            spark, [surround_with_unique_text(*args) for args in enumerate(texts)]
        )
    )
    assert collect_sorted_tuples(result_df) == [
        (doc_id, 30, 80, doc_id - 1, 30, 80, 1.0) for doc_id in range(4, 200, 5)
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 1 << 11])
def test_earlier_variants_and_fragments_do_not_mask_near_duplicate(spark, block_bytes):
    passages = []
    for seed in range(60):
        passage = generate_text(seed, 60)
        fragments = [
            " ".join(passage.split()[span]) for span in (slice(28), slice(20, 60))
        ]
        passages += [
            *(fragments if seed % 2 else [replace_words(passage, 12, 45), ""]),
            passage,
            replace_words(passage, 30),
        ]
    shingle_sets = [build_shingles(passage, 5) for passage in passages]
    true_matches = {
        (doc_id, 30, 90, source_id, 30, 90, len(a & b) / len(a | b))
        for doc_id, a in enumerate(shingle_sets)
        for source_id, b in enumerate(shingle_sets[:doc_id])
        if a and 100 * len(a & b) >= 80 * len(a | b)
    }
    docs_df = create_documents_df(
        spark, [surround_with_unique_text(*args) for args in enumerate(passages)]
    )
    matches = {
        row
        for row in collect_sorted_tuples(
            passage_dedup.find_duplicate_passages(docs_df, block_bytes=block_bytes)
        )
        if row[0] % 4 == 3
    }
    baseline_matches = set(
        collect_sorted_tuples(
            passage_dedup.find_duplicate_passages(docs_df.filter("doc_id % 4 >= 2"))
        )
    )
    assert len(matches) >= 0.95 * len(true_matches)
    assert baseline_matches <= matches <= true_matches


def test_long_and_repetitive_texts_are_deduplicated_only_across_documents(spark):
    texts = [generate_text(5, 30_000), "la " * 5_000, f"{generate_text(6, 70)} " * 9]
    result_df = passage_dedup.dedup_passages(create_documents_df(spark, texts * 2))
    assert collect_sorted_tuples(result_df, "doc_id", "text") == list(
        enumerate([*texts, "", "", ""])
    )


def test_preserves_whitespace_outside_removed_passage(spark):
    passage = generate_text(7, 55)
    duplicate = " \tone\n" + passage.replace(" ", "\n") + " two  end\n"
    result_df = passage_dedup.dedup_passages(
        create_documents_df(spark, [passage, duplicate])
    )
    assert collect_sorted_tuples(result_df, "doc_id", "text") == [
        (0, passage),
        (1, " \tone\ntwo  end\n"),
    ]


def test_handles_edge_case_texts_duplicate_rows_null_ids_and_empty_input(spark):
    text = generate_text(8, 60)
    docs_df = create_documents_df(
        spark,
        [*[text] * 5, *EDGE_CASE_TEXTS],
        ids=[None, -2, -2, -1, -1, *range(len(EDGE_CASE_TEXTS))],
    )
    expected = [
        (None, text),
        *[(-2, text)] * 2,
        *[(-1, "")] * 2,
        *enumerate(EDGE_CASE_TEXTS),
    ]
    assert (
        collect_sorted_tuples(passage_dedup.dedup_passages(docs_df), "doc_id", "text")
        == expected
    )
    assert passage_dedup.dedup_passages(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="votes"):
        passage_dedup.find_duplicate_passages(docs_df, least_votes=7)


def test_removes_all_exact_duplicates_and_only_similar_passages_on_realistic_corpus(
    spark, shop_folder, sample_texts
):
    spans_by_doc = dict(
        collect_sorted_tuples(
            queries.substring_dedup(spark, shop_folder), "doc_id", "passages"
        )
    )
    first_doc_by_hash = {}
    for doc_id, text in sample_texts.items():
        words = split_words(text)
        removed_positions = {
            position
            for span in spans_by_doc[doc_id]
            for position in range(span["start"], span["end"])
        }
        for start in range(len(words) - 49):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[start : start + 50])), doc_id
                )
                != doc_id
            ):
                assert removed_positions.issuperset(range(start, start + 50)), (
                    doc_id,
                    start,
                )
        for span in spans_by_doc[doc_id]:
            source_words = split_words(sample_texts[span["source_id"]])[
                span["source_start"] : span["source_end"]
            ]
            a, b = (
                build_shingles(" ".join(passage), 5)
                for passage in (words[span["start"] : span["end"]], source_words)
            )
            assert span["source_id"] < doc_id
            assert len(a & b) / len(a | b) == span["similarity"] >= 0.8


def test_near_duplicates_are_not_shuffled_per_minhash_and_removal_is_independent_of_block_size(
    spark,
):
    def get_removed_positions(matches: list[tuple]) -> set[tuple[int, int]]:
        return {
            (doc_id, position)
            for doc_id, start, end, *_ in matches
            for position in range(start, end)
        }

    rng = random.Random(9)
    texts = [
        replace_words(generate_text(9, 600), *rng.sample(range(600), 18))
        for _ in range(16)
    ]
    docs_df = create_documents_df(spark, texts)
    matches, shuffle_sizes = measure_shuffle_sizes(
        spark,
        lambda: collect_sorted_tuples(passage_dedup.find_duplicate_passages(docs_df)),
    )
    assert shuffle_sizes[0] < 10 * sum(map(len, texts))
    assert {row[0] for row in matches} == set(range(1, 16))
    assert get_removed_positions(matches) == get_removed_positions(
        collect_sorted_tuples(
            passage_dedup.find_duplicate_passages(docs_df, block_bytes=12_000)
        )
    )


def test_candidate_verification_is_batched_and_matches_per_pair_results():
    def verify(indices: range) -> list[tuple]:
        ids = pa.array(indices)
        starts = pa.repeat(0, len(indices))
        columns = (
            ids,
            starts,
            variants.take(ids),
            ids,
            starts,
            pa.repeat(source_text, len(ids)),
        )
        return list(
            zip(
                *map(
                    np.asarray,
                    passage_dedup._verify_candidates(JaccardSimilarity(), 50, *columns),
                ),
                strict=True,
            )
        )

    rng = random.Random(10)
    source_text = generate_text(10, 600)
    variants = pa.array(
        [replace_words(source_text, *rng.sample(range(600), 24)) for _ in range(200)]
    )
    per_pair_matches = [
        passage for i in range(200) for passage in verify(range(i, i + 1))
    ]
    batch_matches, call_count = count_function_calls(lambda: verify(range(200)))
    assert batch_matches == per_pair_matches
    assert len(per_pair_matches) > 200
    assert call_count < 30 * len(variants)


def test_pruning_pairs_and_chains_preserves_matches_covering_target_positions(
    monkeypatch,
):
    rng = random.Random(12)
    base_texts = [
        generate_text(12, 200),
        " ".join([generate_text(13, 40)] * 5),
        " ".join(["la"] * 100 + [generate_text(14, 100)]),
    ]
    texts = [
        replace_words(
            rng.choice(base_texts), *rng.sample(range(200), rng.randint(0, 9))
        )
        for _ in range(140)
    ]
    matcher = passage_dedup.Shingles(
        pa.array([*texts, "", "too short"]), JaccardSimilarity(), 50
    )
    target_positions = np.array(sorted(rng.sample(range(len(matcher.codes)), 100)))

    def find_matches(
        copy_indices: np.ndarray, source_indices: np.ndarray
    ) -> list[tuple]:
        return [
            (copy_indices[pair], source_indices[pair], *rest)
            for pair, *rest in matcher.similar_parts(
                copy_indices, source_indices, target_positions
            )
        ]

    matches = find_matches(
        *matcher.chained_pairs([np.full(142, ~np.uint64(0))] * 3, target_positions)
    )
    monkeypatch.setattr(matcher, "_may_be_similar", lambda *_: True)
    assert matches == find_matches(*np.divmod(np.arange(142 * 142), 142))
    assert len(matches) > 1_000


def test_documents_without_shared_passages_are_not_shuffled(spark):
    rng = random.Random(13)
    texts = [" ".join(rng.randbytes(50).hex() for _ in range(60)) for _ in range(400)]
    docs_df = create_documents_df(spark, [*texts, texts[0]]).localCheckpoint()
    with overridden(spark, NO_BROADCAST):
        matches, shuffle_sizes = measure_shuffle_sizes(
            spark,
            lambda: collect_sorted_tuples(
                passage_dedup.find_duplicate_passages(docs_df)
            ),
        )
    assert matches == [(400, 0, 60, 0, 0, 60, 1.0)]
    assert sum(shuffle_sizes) < sum(map(len, texts)) / 2
