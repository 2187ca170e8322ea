"""Check report tie-breaking and boundary conditions against hand-computed results."""

from tests.rows import (
    DAY,
    timestamp_at,
    fact,
    create_facts_df,
    create_df,
    collect_sorted_tuples,
)
from tillstream.operators import funnels, history, uniques
from tillstream.operators.rollups import DAILY_BUYERS, DAILY_FUNNEL, DAILY_UNIQUES
from tillstream.schemas import CHECK_HISTORY


def result(second: int, run_id: str, check_name: str, status: str) -> dict:
    return {
        "checked_at": timestamp_at(second),
        "dag_id": "job",
        "run_id": run_id,
        "check_name": check_name,
        "status": status,
    }


def test_category_ranking_requires_100_views_and_breaks_ties_by_name(spark):
    counts_by_category = {
        "rare": (99, 99),
        "b": (100, 1),
        "a": (200, 2),
        "half": (20_000, 1),
        "unsold": (100, 0),
    }
    rows = [
        {"primary_category": category, "event_type": event_type, "events": event_count}
        for category, counts in counts_by_category.items()
        for event_type, event_count in zip(("view", "purchase"), counts, strict=True)
    ]
    top_categories_df = funnels.best_converting_categories(
        create_df(spark, DAILY_FUNNEL.table, rows), limit=3
    )
    assert collect_sorted_tuples(top_categories_df) == [
        (1, "a", 200, 2, 0.01),
        (2, "b", 100, 1, 0.01),
        (3, "half", 20_000, 1, 0.0001),
    ]


def test_users_count_once_per_period_and_weeks_start_on_monday(spark):
    sunday = 12 * DAY
    monday = 13 * DAY
    next_month = 17 * DAY
    facts_df = create_facts_df(
        spark,
        [
            fact(sunday),
            fact(monday, "purchase"),
            fact(next_month, user_id=2, user_session=""),
        ],
    )
    assert collect_sorted_tuples(
        uniques.period_counts(
            DAILY_UNIQUES.build(facts_df), DAILY_BUYERS.build(facts_df)
        )
    ) == [
        ("all", "all", 3, 2, 1, 1),
        ("month", "2019-10-01", 2, 1, 1, 1),
        ("month", "2019-11-01", 1, 1, 0, 0),
        ("week", "2019-10-21", 1, 1, 1, 0),
        ("week", "2019-10-28", 2, 2, 1, 1),
    ]


def test_latest_status_uses_max_timestamp_then_max_run_id(spark):
    rows = [
        result(0, "z", "a", "fail"),
        result(1, "m", "a", "warn"),
        result(1, "n", "a", "ok"),
    ]
    latest_df = history.latest_results(
        create_df(spark, CHECK_HISTORY, [*rows, result(0, "z", "b", "fail")])
    )
    assert collect_sorted_tuples(
        latest_df, "check_name", "latest_status", "last_checked"
    ) == [("a", "ok", timestamp_at(1)), ("b", "fail", timestamp_at(0))]


def test_run_summary_uses_latest_attempt_and_warnings_fail_only_strict_gate(spark):
    rows = [
        result(0, "retried", "a", "fail"),
        result(5, "retried", "a", "ok"),
        result(0, "warned", "a", "warn"),
    ]
    rows += [result(0, "failed", check_name, "fail") for check_name in "bab"]
    summary_df = history.summarize_runs(create_df(spark, CHECK_HISTORY, rows)).drop(
        "dag_id", "checked_at"
    )
    assert collect_sorted_tuples(summary_df) == [
        ("failed", 2, ["a", "b"], [], False, False),
        ("retried", 1, [], [], True, True),
        ("warned", 1, [], ["a"], True, False),
    ]
