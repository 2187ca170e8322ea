import random
from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.compare import create_duckdb_connection
from tests.rows import (
    DAY,
    HOUR,
    timestamp_at,
    fact,
    create_facts_df,
    collect_single_row,
    collect_sorted_tuples,
)
from tillstream.models import abandonment, linked_users, purchase_odds, segments
from tillstream.plans import shoppers
from tillstream.plans import shared_sql as sql
from tillstream.schemas import EVENT_TYPES


def test_user_groups_are_connected_components_ignoring_placeholder_ids(spark):
    chained_users = random.Random(1).sample(range(100, 160), 60)
    visits = [
        (user, f"link-{index + offset}")
        for index, user in enumerate(chained_users)
        for offset in (0, 1)
    ]
    visits += [(user, "kiosk") for user in range(200, 230)]
    visits += [(1, "a"), (0, "a"), (0, "b"), (2, "b"), (3, "B"), (4, ""), (5, "")]
    facts_df = create_facts_df(
        spark,
        (fact(user_id=user, user_session=session) for user, session in visits * 2),
    )
    assert collect_sorted_tuples(linked_users.user_groups(facts_df)) == [
        *((user, user, 1) for user in range(1, 6)),
        *((user, 100, 60) for user in range(100, 160)),
        *((user, 200, 30) for user in range(200, 230)),
    ]


def expected_state_values(facts: list[dict]) -> list[tuple]:
    session_paths = defaultdict(list)
    transitions = defaultdict(list)
    for row in sorted(
        facts, key=lambda row: (row["event_time"], EVENT_TYPES.index(row["event_type"]))
    ):
        path = session_paths[row["user_session"]]
        if "purchase" not in path:
            path.append(
                "purchase"
                if row["event_type"] == "purchase"
                else (row["primary_category"], row["event_type"])
            )
    for path in session_paths.values():
        for state, target in zip(path, [*path[1:], "exit"], strict=True):
            transitions[state].append(target)
    transitions.pop("purchase", None)
    probabilities = defaultdict(float, purchase=1.0)
    for _ in range(200):
        probabilities.update(
            {
                state: sum(probabilities[next_state] for next_state in next_states)
                / len(next_states)
                for state, next_states in transitions.items()
            }
        )
    return [
        (*state, len(transitions[state]), pytest.approx(probabilities[state], abs=1e-9))
        for state in sorted(transitions)
    ]


@pytest.mark.parametrize(("categories", "events"), [(3, 120), (1_500, 6_000)])
def test_purchase_probabilities_match_reference_implementation(
    spark, categories, events
):
    rng = random.Random(3)
    category_names = ["garden", "Garden", "", *map(str, range(3, categories))]
    facts = [
        fact(
            rng.choice([0, 1, HOUR, DAY]),
            rng.choice(EVENT_TYPES),
            user_session=f"s{rng.randrange(2 * events)}",
            primary_category=rng.choice(category_names),
        )
        for _ in range(events)
    ]
    ignored_facts = [fact(0, "wish"), fact(0, "cart", user_session="")]
    probabilities_df = purchase_odds.purchase_probabilities(
        create_facts_df(spark, facts + ignored_facts)
    )
    assert probabilities_df.count() > 1.35 * categories
    assert collect_sorted_tuples(probabilities_df) == expected_state_values(facts)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_holdout_abandonment_scores_are_calibrated_and_meet_price_baseline_auc(
    spark, large_shop_folder
):
    prices_sql = f"""
        WITH {sql.FACTS_CTE}
        SELECT DISTINCT ON (user_session) user_session, price::DOUBLE AS price
        FROM facts WHERE event_type = 'cart' ORDER BY event_time, price DESC"""
    scores_df = shoppers.cart_abandonment_model(spark, large_shop_folder)
    carts = (
        scores_df.toArrow()
        .to_pandas()
        .merge(create_duckdb_connection(large_shop_folder).sql(prices_sql).df())
    )
    auc = area_under_curve(carts.abandon_probability, carts.abandoned)
    assert auc >= area_under_curve(carts.price, carts.abandoned) - 0.02
    assert carts.abandon_probability.mean() == pytest.approx(
        carts.abandoned.mean(), abs=0.05
    )
    assert collect_single_row(abandonment.evaluate(scores_df))[
        "roc_area"
    ] == pytest.approx(auc, abs=0.005)


def test_abandonment_scores_have_no_future_data_leakage(spark, tmp_path):
    known_facts = [
        fact(0, "cart", price=str(i), user_session=f"early-{i}") for i in range(6)
    ]
    known_facts += [
        fact(1, "purchase", user_session="early-1"),
        fact(DAY),
        fact(DAY + 1, "cart"),
    ]
    future_facts = [
        fact(DAY, "purchase", user_session="early-5"),
        fact(DAY + 2, "cart", "99"),
        fact(DAY + 3, "purchase"),
    ]

    def train_and_score(model_name: str, facts: list[dict]) -> dict:
        examples_df = abandonment.build_examples(create_facts_df(spark, facts))
        abandonment.train(examples_df, timestamp_at(DAY), str(tmp_path / model_name))
        return collect_single_row(
            abandonment.score(
                examples_df, timestamp_at(DAY), str(tmp_path / model_name)
            )
        )

    before = train_and_score("before", known_facts)
    after = train_and_score("after", known_facts + future_facts)
    assert (before["abandoned"], after["abandoned"]) == (True, False)
    assert before["abandon_probability"] == pytest.approx(after["abandon_probability"])


def test_segments_have_low_inertia_and_assign_buyers_to_nearest_centroid(
    spark, large_shop_folder
):
    buyers = shoppers.buyer_segments(spark, large_shop_folder).toArrow().to_pandas()
    log_features = np.log1p(buyers[list(segments.MEASURES)].to_numpy(float).clip(0))
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    assert set(buyers.segment) == set(range(5))
    centroids = np.stack(
        [
            scaled_features[buyers.segment == segment].mean(axis=0)
            for segment in range(5)
        ]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == buyers.segment).mean() >= 0.98
    assert (
        squared_distances[buyers.index, buyers.segment].sum()
        <= (scaled_features**2).sum() / 2
    )


@pytest.mark.parametrize("prices", [["5"], ["-2", "5"]])
def test_identical_buyers_are_assigned_to_same_segment(spark, prices):
    facts_df = create_facts_df(
        spark,
        (
            fact(0, "purchase", price, user_id=user)
            for user, price in enumerate(prices * 3)
        ),
    )
    assert len(
        set(
            collect_sorted_tuples(
                segments.assign_segments(facts_df, date(2019, 11, 1)),
                "spent",
                "segment",
            )
        )
    ) == len(prices)
