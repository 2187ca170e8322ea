"""Distinct user, session and buyer counts: exact from the daily ID rollups, or approximate from sketches.

Distinct counts are not additive across days, so both approaches store mergeable state instead of a count.
"""

from pyspark.sql import DataFrame

from tillstream.functions.sql import named_columns
from tillstream.operators.combine import combine_aggregates, union_by_name
from tillstream.operators.rollups import (
    IN_SESSION,
    SKETCH_EXPRESSIONS,
    sketch_estimate_sql,
    sketch_sql,
)
from tillstream.schemas import Table

DAILY_SKETCHES = Table(
    "daily_sketches",
    {"event_date": "DATE", "users": "BINARY", "sessions": "BINARY", "buyers": "BINARY"},
)

_MEMBER_COUNTS = {
    "users": "count(user_id)",
    "sessions": "count(user_session)",
    "buyers": "count(buyer_id)",
}


def distinct_count(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Return one row with the exact count of distinct non-null values in ``column``, named ``alias``."""
    return df.filter(f"{column} IS NOT NULL").agg(
        *named_columns(**{alias: f"count(DISTINCT {column})"})
    )


def audience(facts: DataFrame) -> DataFrame:
    """Return one row with exact ``unique_users`` and ``unique_sessions``. Duplicates do not affect the result."""
    return combine_aggregates(
        distinct_count(facts, "user_id", "unique_users"),
        distinct_count(facts.filter(IN_SESSION), "user_session", "unique_sessions"),
    )


def audience_from_rollups(daily_uniques: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute `audience` from two merged rollups. ``sessions`` has one row per session, so a row count suffices."""
    return combine_aggregates(
        distinct_count(daily_uniques, "user_id", "unique_users"),
        sessions.agg(*named_columns(unique_sessions="count(*)")),
    )


def daily_counts(daily_uniques: DataFrame, daily_buyers: DataFrame) -> DataFrame:
    """Count distinct users, sessions and buyers per day from the two merged ID rollups."""
    return (
        _union_members(daily_uniques, daily_buyers)
        .groupBy("event_date")
        .agg(*named_columns(**_MEMBER_COUNTS))
    )


def period_counts(daily_uniques: DataFrame, daily_buyers: DataFrame) -> DataFrame:
    """Count distinct active days, users, sessions and buyers per week, per month and overall from the ID rollups."""
    periods_expr = (
        "stack(3, 'week', date_sub(event_date, weekday(event_date)), 'month', trunc(event_date, 'month'), 'all', NULL)"
        " AS (period_type, period_start)"
    )
    # Treat the date as another ID column so that a single distinct() covers all four counts.
    active_days = (
        daily_uniques.select("event_date")
        .distinct()
        .selectExpr("*", "event_date AS active_day")
    )
    members = union_by_name([_union_members(daily_uniques, daily_buyers), active_days])
    # A placeholder row with null IDs keeps the overall period in the result when the input is empty.
    placeholder = daily_uniques.sparkSession.range(1, numPartitions=1).selectExpr(
        "'all' AS period_type"
    )
    return (
        union_by_name(
            [members.selectExpr("* EXCEPT (event_date)", periods_expr), placeholder]
        )
        .distinct()
        .groupBy("period_type", "period_start")
        .agg(*named_columns(active_days="count(active_day)", **_MEMBER_COUNTS))
        .selectExpr(
            "period_type",
            "coalesce(CAST(period_start AS STRING), 'all') AS period_label",
            "* EXCEPT (period_type, period_start)",
        )
    )


def _union_members(daily_uniques: DataFrame, daily_buyers: DataFrame) -> DataFrame:
    return union_by_name(
        [daily_uniques, daily_buyers.withColumnRenamed("user_id", "buyer_id")]
    )


def users_by(facts: DataFrame, *dimensions: str) -> DataFrame:
    """Return the exact distinct user count, grouped by the given dimensions."""
    return facts.groupBy(*dimensions).agg(
        *named_columns(users="count(DISTINCT user_id)")
    )


def estimated_cards(facts: DataFrame) -> DataFrame:
    """Return exact event counts and approximate user and session counts, cubed by event type and primary category.

    Sketches are built once at the finest grain, then merged for the coarser grouping sets.
    """
    base_sketches = facts.groupBy("event_type", "primary_category").agg(
        *named_columns(
            events="count(*)",
            users=sketch_sql("users"),
            sessions=sketch_sql("sessions"),
        )
    )
    cubed = base_sketches.cube("event_type", "primary_category").agg(
        *named_columns(
            scope="elt(CAST(grouping_id() AS INT) + 1, 'type_category', 'type', 'category', 'all')",
            events="sum(events)",
            approx_users=sketch_estimate_sql("users"),
            approx_sessions=sketch_estimate_sql("sessions"),
        )
    )
    return cubed.selectExpr("scope", "* EXCEPT (scope)").fillna(
        "*", ["event_type", "primary_category"]
    )


def daily_sketches(facts: DataFrame) -> DataFrame:
    """Build mergeable user, session and buyer sketches per day. Duplicates do not affect the result."""
    return facts.groupBy("event_date").agg(
        *named_columns(**{name: sketch_sql(name) for name in SKETCH_EXPRESSIONS})
    )


def trailing_estimates(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct counts over the ``window_days`` calendar days ending on each date in `daily_sketches`."""
    shifted = sketches.selectExpr(
        "*", f"explode(sequence(0, {window_days - 1:d})) AS age"
    ).selectExpr("date_add(event_date, age) AS event_date", "* EXCEPT (event_date)")
    estimates = {
        f"approx_{name}": sketch_estimate_sql(name) for name in SKETCH_EXPRESSIONS
    }
    windows = shifted.groupBy("event_date").agg(
        *named_columns(youngest="min(age)", active_days="count(*)", **estimates)
    )
    return windows.filter("youngest = 0").drop("youngest")
