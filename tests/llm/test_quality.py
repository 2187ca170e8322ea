import random
from collections import Counter

import pytest

from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_executed_plan,
    generate_text,
    split_words,
)
from tests.rows import collect_sorted_tuples
from tillstream.llm import quality, queries

BASE_COUNTS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def expected_quality_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_base_counts_match_python_reference(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c A b c a b c",
        "x\n \nx\n \nx\r\n<#*$%&|>",
        generate_text(1, 200_000),
    ]
    texts += ["".join(rng.choices("ab \n|", k=60)) for _ in range(50)]
    signals_df = quality.compute_signals(create_documents_df(spark, texts))
    assert collect_sorted_tuples(signals_df, *BASE_COUNTS) == [
        (doc_id, *expected_quality_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_base_filter_threshold_boundaries(spark):
    repeated_text = f"{generate_text(2, 25)} " * 2
    texts = [
        generate_text(3, 49),
        generate_text(3, 50),
        repeated_text + generate_text(4, 50),
        repeated_text + generate_text(4, 49),
        None,
    ]
    rows = collect_sorted_tuples(
        quality.assess_quality(create_documents_df(spark, texts)),
        "doc_id",
        "base_failed",
        "base_failed AND kept",
    )
    assert [row[1:] for row in rows] == [
        (True, False),
        (False, False),
        (False, False),
        (True, False),
        (True, False),
    ]


def test_single_noisy_rule_is_outvoted_and_low_quality_texts_are_rejected(spark):
    good_texts = [
        generate_text(seed, 80) + ("." if seed % 4 else "") for seed in range(80)
    ]
    bad_texts = [
        generate_text(seed, 80).replace(" ", separator)
        for seed in range(6)
        for separator in (" | ", "### ")
    ]
    rows = collect_sorted_tuples(
        quality.assess_quality(create_documents_df(spark, good_texts + bad_texts)),
        "doc_id",
        "kept",
        "array_contains(votes, -1)",
    )
    assert [is_kept for _, is_kept, _ in rows] == [True] * len(good_texts) + [
        False
    ] * len(bad_texts)
    assert (
        sum(is_kept and has_negative_vote for _, is_kept, has_negative_vote in rows)
        >= 20
    )


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(5)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]

    def sample_votes(label: int) -> tuple[int, ...]:
        return tuple(
            rng.choices([label, -label, 0], [accuracy, 1 - accuracy, 0.3])[0]
            for accuracy in accuracies
        )

    model = quality.fit_label_model(
        Counter(sample_votes(1 if rng.random() < 0.7 else -1) for _ in range(40_000)), 5
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good + model.accuracy_on_bad == pytest.approx(
        accuracies * 2, abs=0.02
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = create_documents_df(
        spark, [f"{generate_text(6, 60)}."] * 3, ids=[None, 1, 1]
    )
    assert collect_sorted_tuples(quality.assess_quality(docs_df), "doc_id", "kept") == [
        (None, True),
        (1, True),
        (1, True),
    ]
    assert quality.assess_quality(create_documents_df(spark, [])).isEmpty()


def test_matches_reference_sql_and_labels_on_realistic_corpus(spark, shop_folder):
    result_df = queries.quality_rules(spark, shop_folder)
    base_counts = result_df.select(*BASE_COUNTS, "base_failed").toArrow()
    assert_matches_sql(base_counts, queries.QUALITY_BASE_COUNTS_SQL, shop_folder)
    labelled_df = result_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{shop_folder}/labels.parquet"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.99


def test_signals_plan_has_no_python_udfs_or_shuffles(spark, shop_folder):
    plan = get_executed_plan(
        quality.compute_signals(queries.documents(spark, shop_folder))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert plan.count(r"[^\x20\x09-\x0D]+") == 1
