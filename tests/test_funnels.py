import random
from itertools import product

from tests.rows import (
    DAY,
    START,
    timestamp_at,
    fact,
    create_facts_df,
    collect_single_row,
    collect_sorted_tuples,
)
from tillstream.operators import funnels
from tillstream.operators.dedup import latest_versions
from tillstream.operators.rollups import ROLLUPS, SESSION_STATE
from tillstream.schemas import EVENT_TYPES


def session(name: str, user_id: int = 1, **seconds: list[float]) -> list[dict]:
    return [
        fact(second, step, user_session=name, user_id=user_id)
        for step in seconds
        for second in seconds[step]
    ]


def random_facts(num_rows: int) -> list[dict]:
    rng = random.Random(num_rows)
    return [
        fact(
            rng.choice([0, 1, DAY]),
            rng.choice(EVENT_TYPES),
            price=rng.choice(["0", "1.25"]),
            user_id=rng.randrange(2),
            user_session=rng.choice(["", *(f"s{i}" for i in range(num_rows // 2))]),
        )
        for _ in range(num_rows)
    ]


def test_ordered_funnel_includes_tied_timestamps_and_window_boundary(spark):
    facts = [
        *session("all at once", view=[5], cart=[5], purchase=[5]),
        *session("just in time", view=[0], cart=[DAY], purchase=[DAY]),
        *session(
            "from the second view", view=[0, DAY], cart=[DAY + 1], purchase=[DAY + 2]
        ),
        *session("a second late", view=[0, 2], cart=[1], purchase=[DAY + 1]),
        *session("backwards", view=[2], cart=[1], purchase=[0]),
        *session("no view", cart=[0], purchase=[1]),
        *session("", view=[0], cart=[1], purchase=[2]),
    ]
    assert collect_sorted_tuples(
        funnels.ordered_steps(create_facts_df(spark, facts))
    ) == [(5, 4, 3)]


def test_ordered_funnel_uses_subsecond_precision(spark):
    facts = [
        *session("backwards", view=[0.7], cart=[0.2]),
        *session("late", view=[0.2], cart=[DAY + 0.7]),
    ]
    assert collect_sorted_tuples(
        funnels.ordered_steps(create_facts_df(spark, facts))
    ) == [(2, 0, 0)]


def test_ordered_funnel_matches_brute_force(spark):
    rng, window_seconds = random.Random(5), 10
    sessions = [
        {step: rng.sample(range(40), rng.randrange(5)) for step in EVENT_TYPES}
        for _ in range(400)
    ]
    expected = tuple(
        sum(
            any(
                list(seq) == sorted(seq) and seq[-1] <= seq[0] + window_seconds
                for seq in product(*step_times[:depth])
            )
            for step_times in (
                list(times_by_step.values()) for times_by_step in sessions
            )
        )
        for depth in (1, 2, 3)
    )
    facts = [
        row
        for i, times_by_step in enumerate(sessions)
        for row in session(f"s{i}", **times_by_step)
    ]
    assert collect_sorted_tuples(
        funnels.ordered_steps(create_facts_df(spark, facts), window_seconds)
    ) == [expected]


def test_carts_recovered_outside_their_session_still_count_as_abandoned(spark):
    facts_df = create_facts_df(
        spark,
        [
            *session("first", 1, cart=[0], view=[10]),
            *session("second", 1, cart=[100]),
            *session("", 1, purchase=[5, 100, 3 * DAY]),
            *session("days later", 2, cart=[0]),
            *session("paid", 2, purchase=[3 * DAY]),
            *session("never", 3, cart=[50]),
            *session("too early", 3, purchase=[49]),
        ],
    )
    sessions_df = SESSION_STATE.build(facts_df)
    assert collect_sorted_tuples(funnels.cart_recovery(sessions_df, facts_df)) == [
        (START.date(), 4, 3, 0.75, (90 + 0 + 3 * DAY) / 3)
    ]
    assert collect_sorted_tuples(funnels.abandonment(sessions_df)) == [(4, 4, 1.0)]
    assert collect_sorted_tuples(funnels.user_abandonment(facts_df)) == [(3, 0, 0.0)]


def test_session_is_attributed_to_first_event_date(spark):
    facts_df = create_facts_df(
        spark, [*session("long", view=[0], cart=[DAY]), *session("idle", view=[DAY])]
    )
    daily_df = funnels.daily_abandonment(SESSION_STATE.build(facts_df))
    assert collect_sorted_tuples(daily_df) == [
        (START.date(), 1, 1, 1.0),
        (timestamp_at(DAY).date(), 0, 0, None),
    ]


def test_bounces_do_not_require_deduplication(spark):
    facts_df = create_facts_df(spark, random_facts(300) * 2)
    expected_df = funnels.bounces(SESSION_STATE.build(latest_versions(facts_df)))
    assert collect_single_row(
        funnels.bounces(funnels.sessions_for_bounces(facts_df))
    ) == collect_single_row(expected_df)


def test_merged_batch_rollups_match_full_rebuild(spark):
    facts = random_facts(120)
    full_df, first_batch_df, second_batch_df = (
        create_facts_df(spark, rows) for rows in (facts, facts[:50], facts[50:])
    )
    for rollup in ROLLUPS:
        partial_aggs_df = rollup.build(
            first_batch_df.select(*rollup.inputs)
        ).unionByName(rollup.build(second_batch_df))
        assert collect_sorted_tuples(
            rollup.merge(partial_aggs_df)
        ) == collect_sorted_tuples(rollup.build(full_df)), rollup.table.name
