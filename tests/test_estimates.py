"""Tests comparing approximate aggregates with exact results."""

import pytest

from tests.compare import create_duckdb_connection
from tests.rows import (
    DAY,
    START,
    timestamp_at,
    fact,
    create_facts_df,
    create_df,
    collect_sorted_tuples,
)
from tillstream.operators import profiling, uniques
from tillstream.plans import reporting, rollups
from tillstream.plans import shared_sql as sql
from tillstream.schemas import EXPORT_ROWS


@pytest.fixture(params=["large_shop", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(f"{request.param}_folder")


def assert_close(
    estimated_rows: list[tuple], exact_rows: list[tuple], exact_columns: int
) -> None:
    for actual, expected in zip(estimated_rows, sorted(exact_rows), strict=True):
        assert actual[:exact_columns] == expected[:exact_columns]
        assert actual[exact_columns:] == pytest.approx(
            expected[exact_columns:], rel=0.02, abs=2
        )


def test_card_estimates_are_within_two_percent(spark, folder):
    exact_sql = f"""
        WITH {sql.FACTS_CTE}
        SELECT ['type_category', 'type', 'category', 'all'][1 + grouping(event_type, primary_category)],
               coalesce(event_type, '*'), coalesce(primary_category, '*'), count(*), {sql.USERS}, {sql.SESSIONS}
        FROM facts GROUP BY CUBE (event_type, primary_category)"""
    estimated_rows = collect_sorted_tuples(reporting.approx_unique_cards(spark, folder))
    assert_close(
        estimated_rows,
        create_duckdb_connection(folder).sql(exact_sql).fetchall(),
        exact_columns=4,
    )


def test_trailing_week_estimates_are_within_two_percent(spark, folder):
    exact_sql = f"""
        SELECT last_day, count(DISTINCT event_date), {sql.USERS}, {sql.SESSIONS}, {sql.BUYERS}
        FROM (SELECT DISTINCT event_date AS last_day FROM event_facts)
        JOIN event_facts ON event_date BETWEEN last_day - 6 AND last_day GROUP BY last_day"""
    estimated_rows = collect_sorted_tuples(rollups.approx_period_uniques(spark, folder))
    assert_close(
        estimated_rows,
        create_duckdb_connection(folder).sql(exact_sql).fetchall(),
        exact_columns=2,
    )


def test_trailing_week_without_sessions_or_buyers_estimates_zero(spark):
    facts_df = create_facts_df(
        spark,
        [
            fact(0, "purchase"),
            fact(6 * DAY, user_session=""),
            fact(7 * DAY, user_session=""),
        ],
    )
    assert collect_sorted_tuples(
        uniques.trailing_estimates(uniques.daily_sketches(facts_df))
    ) == [
        (START.date(), 1, 1, 1, 1),
        (timestamp_at(6 * DAY).date(), 2, 1, 1, 1),
        (timestamp_at(7 * DAY).date(), 2, 1, 0, 0),
    ]


def test_estimated_price_median_is_within_tolerance(spark):
    valid_prices_df = spark.range(100_000).selectExpr(
        "'view' AS event_type", "CAST(id AS STRING) AS price"
    )
    invalid_prices_df = create_df(
        spark, EXPORT_ROWS, ({"price": price} for price in (None, " 1", "NaN", "1e999"))
    )
    prices_df = valid_prices_df.unionByName(
        invalid_prices_df.select(valid_prices_df.columns)
    )
    assert collect_sorted_tuples(profiling.estimated_price_medians(prices_df)) == [
        ("", 0, None),
        ("view", 100_000, pytest.approx(50_000, abs=100)),
    ]
