import math

import numpy as np
import pytest

from tests.compare import assert_matches_sql
from tests.llm.corpus import get_executed_plan
from tests.rows import create_df, collect_sorted_tuples
from tillstream.llm import queries, vector_search


def search(spark, embeddings: list[tuple], k: int, **index_options: int):
    rows = ({"vec_id": vec_id, "embedding": vector} for vec_id, vector in embeddings)
    embeddings_df = create_df(spark, "vec_id BIGINT, embedding ARRAY<DOUBLE>", rows)
    vectors_df = vector_search.to_integer_vectors(
        embeddings_df.selectExpr("*", "1 AS vector", "2 AS block", "3 AS x")
    )
    return vector_search.top_k(
        vector_search.build_approximation_index(vectors_df, **index_options),
        vectors_df,
        k,
        block_queries=100,
    )


def brute_force_top_k(embeddings: list[tuple], k: int) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in embeddings
    }
    results = []
    for query_id, query in vectors.items():
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    "settings", [{}, {"bits": 1, "block_rows": 40}, {"bits": 8, "block_rows": 3}]
)
def test_top_k_matches_brute_force_with_ties_and_many_duplicate_vectors(
    spark, settings
):
    rng = np.random.default_rng(1)
    vectors = [
        *rng.normal(size=(120, 8)),
        *rng.integers(-1, 2, (60, 8)) / 256,
        *[np.ones(8)] * 80,
        np.zeros(8),
    ]
    embeddings = [
        (int(vec_id), vector.tolist())
        for vec_id, vector in zip(rng.permutation(261) - 9, vectors, strict=True)
    ]
    result_df = search(spark, embeddings, 5, **settings)
    assert collect_sorted_tuples(result_df) == brute_force_top_k(embeddings, 5)
    assert not any(
        join in get_executed_plan(result_df) for join in ("Cartesian", "NestedLoop")
    )


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    valid_embeddings = [
        (1, [1.0, -0.001]),
        (2, [0.5]),
        (3, []),
        (4, [1e7, 2.0, 3.0]),
        (5, [1e7 + 1]),
    ]
    invalid_embeddings = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [1.0]),
    ]
    assert collect_sorted_tuples(
        search(spark, valid_embeddings + invalid_embeddings, 5)
    ) == brute_force_top_k(valid_embeddings, 5)
    assert search(spark, [*invalid_embeddings, valid_embeddings[0]], 5).isEmpty()
    assert search(spark, [], 5).isEmpty()


def test_duplicate_rows_are_ranked_separately_and_scores_saturate_on_overflow(spark):
    result_df = search(spark, [(1, [1e30]), (1, [1e30]), (2, [-1e30])], 5)
    assert collect_sorted_tuples(result_df) == [
        (1, 1, 2, -(2**63)),
        (2, 1, 1, -(2**63)),
        (2, 2, 1, -(2**63)),
    ]


def test_score_bounds_prune_nearly_all_exact_vector_reads():
    exact_vectors = np.floor(
        32 * np.random.default_rng(2).normal(size=(5_000, 64))
    ).astype(np.int64)
    ids = np.arange(len(exact_vectors))
    searcher = vector_search.FileSearch(
        ids, *vector_search.quantize(exact_vectors, bits=6), exact_vectors
    )
    scores = exact_vectors[:50] @ exact_vectors.T - np.eye(50, len(exact_vectors)) * 1e9
    assert (
        searcher.best(ids[:50], exact_vectors[:50], 5)[1].tolist()
        == np.argsort(-scores, kind="stable")[:, :5].ravel().tolist()
    )
    assert searcher.reads < 0.01 * scores.size


def test_top_k_matches_reference_sql_on_realistic_embeddings(spark, shop_folder):
    assert_matches_sql(
        queries.exact_top_k(spark, shop_folder).toArrow(),
        queries.EXACT_TOP_K_SQL,
        shop_folder,
    )
