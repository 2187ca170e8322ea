"""Tests for the toxicity classifier. All insults in the test data are made-up words."""

import random

import numpy as np

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.rows import create_df, collect_single_row, collect_sorted_tuples
from tillstream.llm import queries, toxicity


def generate_toxic_text(
    seed: int, endings: tuple[str, ...] = ("", "s", "ish", "ly")
) -> str:
    rng = random.Random(seed)
    insults = [
        stem + rng.choice(endings)
        for stem in rng.sample(["grumbl", "snarf", "blörg", "zwonk"], 2)
    ]
    return f"{generate_text(seed, 30)} {insults[0].title()}! {generate_text(-seed, 30)} {insults[1]}."


def ids(spark, doc_ids):
    return create_df(spark, "doc_id BIGINT", ({"doc_id": doc_id} for doc_id in doc_ids))


def test_flags_unlabelled_and_unseen_toxic_texts_without_false_positives(spark):
    docs_df = create_documents_df(
        spark,
        [
            generate_toxic_text(seed) if seed < 120 else generate_text(seed, 62)
            for seed in range(800)
        ]
        + EDGE_CASE_TEXTS,
    )
    model = toxicity.train(
        docs_df, ids(spark, [None, 0, *range(45)]), toxic_share=0.15, most_examples=600
    )
    assert collect_sorted_tuples(
        toxicity.score(docs_df, model).filter("predicted = 1"), "doc_id"
    ) == [(seed,) for seed in range(120)]

    unseen_df = create_documents_df(
        spark,
        [
            generate_toxic_text(900, endings=("ing",)),
            generate_text(901, 50_000),
            None,
            None,
        ],
        ids=[1, 2, 3, None],
    )
    assert collect_sorted_tuples(
        toxicity.score(unseen_df, model), "doc_id", "predicted"
    ) == [(None, 0), (1, 1), (2, 0), (3, 0)]


def test_estimated_negative_class_risk_stays_near_zero_when_model_can_overfit():
    is_toxic = np.arange(400) < 40
    features = toxicity.Features(
        text=np.arange(40), cue=np.arange(40), word_counts=np.zeros(400)
    )
    scores = features.probabilities(
        toxicity.fit(features, 40, is_toxic, np.ones(400, bool), toxic_share=0.4)
    )
    assert scores.mean() - 0.4 * scores[is_toxic].mean() > -0.02


def test_predicts_non_toxic_without_positive_labels(spark):
    docs_df = create_documents_df(
        spark, ["a", "a", *EDGE_CASE_TEXTS], ids=[0, *range(len(EDGE_CASE_TEXTS) + 1)]
    )
    for corpus_df in (docs_df, create_documents_df(spark, [])):
        scored_df = toxicity.score(
            corpus_df, toxicity.train(corpus_df, ids(spark, []), toxic_share=0)
        )
        assert (
            collect_sorted_tuples(scored_df, "score BETWEEN 0 AND 0.5", "predicted")
            == [(True, 0)] * corpus_df.count()
        )


def test_held_out_precision_and_recall_on_realistic_corpus(spark, large_shop_folder):
    labels_df = spark.read.parquet(f"{large_shop_folder}/labels.parquet")
    held_out_df = (
        queries.toxicity_scores(spark, large_shop_folder)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    true_positives_sql = "sum(predicted * toxic)"
    metrics = collect_single_row(
        held_out_df.selectExpr(
            f"{true_positives_sql} / sum(predicted) AS precision",
            f"{true_positives_sql} / sum(toxic) AS recall",
        )
    )
    assert metrics["precision"] > 0.95
    assert metrics["recall"] > 0.85


def test_held_out_labels_do_not_leak_into_training(spark, shop_folder, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{shop_folder}/documents.parquet")
    flipped_label_sql = "IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels_df = spark.read.parquet(f"{shop_folder}/labels.parquet")
    labels_df.selectExpr("doc_id", flipped_label_sql).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert collect_sorted_tuples(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_tuples(queries.toxicity_scores(spark, shop_folder))
