import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_words,
    generate_text,
    build_shingles,
    brute_force_components,
)
from tests.rows import collect_sorted_tuples
from tillstream.llm import linkage, minhash, queries
from tillstream.llm.arrays import generate_seeds


def brute_force_near_duplicates(
    texts: dict[int, str | None], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    def is_similar(a: set, b: set) -> bool:
        return bool(a) and 100 * len(intersection := a & b) >= threshold_percent * (
            len(a) + len(b) - len(intersection)
        )

    shingle_sets = {
        doc_id: set(map(hash, build_shingles(text, shingle_size)))
        for doc_id, text in texts.items()
    }
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in brute_force_components(
            shingle_sets, is_similar
        ).items()
    ]


def test_components_match_brute_force_on_realistic_corpus(
    spark, shop_folder, sample_texts
):
    assert collect_sorted_tuples(
        queries.minhash_near_dedup(spark, shop_folder)
    ) == brute_force_near_duplicates(sample_texts, 3, 85)


def test_handles_edge_case_short_and_long_texts(spark):
    long_text = generate_text(1, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB ",
        "b a",
        "É b",
        "é b",
        "a b " * 9,
        "a b " * 5,
    ]
    texts += [long_text, replace_words(long_text, 7)]
    assert collect_sorted_tuples(
        minhash.find_near_duplicates(create_documents_df(spark, texts))
    ) == brute_force_near_duplicates(dict(enumerate(texts)), 5, 80)


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    def build_numbered_text(prefix: str, start: int, end: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(start, end + 2))

    texts = [
        build_numbered_text("a", 0, 100),
        build_numbered_text("a", 0, 85),
        build_numbered_text("b", 0, 100),
        build_numbered_text("b", 0, 84),
    ]
    texts += [build_numbered_text("c", start, start + 100) for start in (24, 0, 16, 8)]
    result_df = minhash.find_near_duplicates(
        create_documents_df(spark, texts), shingle_words=3, percent=85
    )
    assert [row[2] for row in collect_sorted_tuples(result_df)] == [
        0,
        0,
        2,
        3,
        4,
        4,
        4,
        4,
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 1 << 14])
def test_finds_all_links_between_members_dissimilar_to_bucket_centre(
    spark, block_bytes
):
    base_text = generate_text(2, 150)
    rng = random.Random(3)
    variants = [
        replace_words(base_text, *rng.sample(range(150), rng.randint(1, 9)))
        for _ in range(90)
    ]
    outliers = [f"{base_text} {generate_text(seed, 40)}" for seed in range(10, 30)]
    texts = [
        *outliers,
        *variants,
        *(replace_words(text, rng.randrange(150)) for text in variants[::2]),
    ]
    result_df = minhash.find_near_duplicates(
        create_documents_df(spark, texts), 3, 85, block_bytes=block_bytes
    )
    assert collect_sorted_tuples(result_df) == brute_force_near_duplicates(
        dict(enumerate(texts)), 3, 85
    )


def test_long_chain_of_overlapping_texts_is_searched_per_bucket(spark, monkeypatch):
    def record_max_family_size(
        materialize, members_df, *args, original_fn=linkage.remaining_links
    ):
        max_family_sizes.append(
            max(members_df.groupBy("family").count().toArrow()["count"].to_pylist())
        )
        return original_fn(materialize, members_df, *args)

    max_family_sizes = []
    words = generate_text(4, 4_000).split()
    monkeypatch.setattr(linkage, "remaining_links", record_max_family_size)
    texts = [
        " ".join(words[start : start + 100])
        for start in random.Random(5).sample(range(3_900), 500)
    ]
    result_df = minhash.find_near_duplicates(
        create_documents_df(spark, texts), 3, 85, block_bytes=1 << 13
    )
    assert collect_sorted_tuples(result_df) == brute_force_near_duplicates(
        dict(enumerate(texts)), 3, 85
    )
    assert max_family_sizes[0] < len(texts) / 2


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = create_documents_df(
        spark, ["a b", "a b", "a b", "a b", "c"], ids=[-4, -4, None, 9, 9]
    )
    assert collect_sorted_tuples(minhash.find_near_duplicates(docs_df)) == [
        (-4, 1, -4, True),
        (9, 1, -4, False),
    ]
    assert minhash.find_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_doc_id_with_multiple_texts_merges_their_components(spark):
    texts = [generate_text(seed, 100) for seed in (6, 7, 8)]
    docs_df = create_documents_df(
        spark,
        [*texts, *(replace_words(text, 50) for text in texts), generate_text(9, 100)],
        ids=[5, 5, 5, 1, 7, 8, 9],
    )
    result_df = minhash.find_near_duplicates(docs_df)
    assert collect_sorted_tuples(result_df, "doc_id", "component_id") == [
        (1, 1),
        (5, 1),
        (7, 1),
        (8, 1),
        (9, 9),
    ]


@pytest.mark.parametrize("size", [3, 30, 3_000])
def test_signature_match_rate_estimates_jaccard_even_with_sparse_bins(size):
    hashes = generate_seeds(400 * size).reshape(200, -1)
    left, right = (
        minhash.compute_signatures(list(hashes[:, start : start + size]), 192)
        for start in (0, size // 3)
    )
    assert (left == right).mean() == pytest.approx(0.5, abs=0.02)
