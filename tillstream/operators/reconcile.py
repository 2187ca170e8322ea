"""Reconciliation of rollups against the fact table.

Rollups maintained on insert count an event every time it is written, whereas the current facts are deduplicated.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillstream.functions.numbers import MONEY, money_total, total
from tillstream.functions.sql import named_columns
from tillstream.operators.checks import FAIL, OK, format_detail
from tillstream.operators.combine import combine_aggregates, union_by_name
from tillstream.operators.rollups import (
    BRAND_SALES,
    CATEGORY_SALES,
    DAILY_BUYERS,
    DAILY_FUNNEL,
    DAILY_UNIQUES,
    HOURLY_ACTIVITY,
    IN_SESSION,
    PURCHASE,
    REVENUE,
    SESSION_STATE,
    RollupRows,
)
from tillstream.operators.uniques import distinct_count

# Maps each rollup measure, which also names the check, to the baseline fact measure it must equal.
COMPARISONS = {
    "events_total": "current_events",
    "hourly_events_total": "current_events",
    "revenue_daily_funnel": "current_revenue",
    "revenue_by_category": "current_revenue",
    "revenue_by_brand": "current_revenue",
    "unique_users": "current_users",
    "unique_sessions": "current_sessions",
    "buyers": "current_buyers",
    "session_state_events": "current_session_events",
}


@dataclass(frozen=True)
class Tolerance:
    """Reconciliation thresholds. A difference passes if within the absolute tolerance or below the relative one."""

    rows: int = 10
    revenue: int = 100
    relative: float = 0.005


def rollup_measures(rollups: RollupRows) -> list[DataFrame]:
    """Return single-row aggregates with the rollup value for each comparison."""
    events = total("events")
    revenue = money_total("revenue")
    return [
        rollups[DAILY_FUNNEL].agg(
            *named_columns(events_total=events, revenue_daily_funnel=revenue)
        ),
        rollups[HOURLY_ACTIVITY].agg(*named_columns(hourly_events_total=events)),
        rollups[CATEGORY_SALES].agg(*named_columns(revenue_by_category=revenue)),
        rollups[BRAND_SALES].agg(*named_columns(revenue_by_brand=revenue)),
        rollups[DAILY_UNIQUES]
        .select("user_id", "user_session")
        .distinct()
        .agg(
            *named_columns(
                unique_users="count(user_id)", unique_sessions="count(user_session)"
            )
        ),
        distinct_count(rollups[DAILY_BUYERS], "user_id", "buyers"),
        rollups[SESSION_STATE].agg(*named_columns(session_state_events=events)),
    ]


def baseline_measures(
    stored_facts: DataFrame, current_facts: DataFrame
) -> list[DataFrame]:
    """Return single-row fact aggregates. Distinct counts are unaffected by duplicates, so they skip deduplication."""
    users = stored_facts.groupBy("user_id").agg(
        *named_columns(purchased=f"max({PURCHASE})")
    )
    return [
        current_facts.agg(
            *named_columns(
                current_events="count(*)",
                current_revenue=money_total(REVENUE),
                current_session_events=f"count_if({IN_SESSION})",
            )
        ),
        users.agg(
            *named_columns(
                current_users="count(*)", current_buyers="count_if(purchased)"
            )
        ),
        distinct_count(
            stored_facts.filter(IN_SESSION), "user_session", "current_sessions"
        ),
    ]


def compare(measures: DataFrame, tolerance: Tolerance = Tolerance()) -> DataFrame:
    """Evaluate the nine comparisons on a single row containing `rollup_measures` and `baseline_measures`."""
    comparison_structs = ", ".join(
        f"struct('{name}' AS check_name,"
        f" CAST({name} AS DECIMAL(28,2)) AS kept, CAST({baseline} AS DECIMAL(28,2)) AS truth,"
        f" {tolerance.revenue if baseline == 'current_revenue' else tolerance.rows} AS allowance)"
        for name, baseline in COMPARISONS.items()
    )
    relative_threshold = (
        f"CAST({tolerance.relative} AS DECIMAL(9,8)) * greatest(truth, 1)"
    )
    return measures.selectExpr(f"inline(array({comparison_structs}))").selectExpr(
        "check_name",
        "CAST(kept AS DOUBLE) AS aggregate_value",
        "CAST(truth AS DOUBLE) AS raw_value",
        "kept = truth AS exact_match",
        f"abs(kept - truth) <= allowance OR abs(kept - truth) < {relative_threshold} AS within_tolerance",
    )


def reconcile(
    rollups: RollupRows,
    stored_facts: DataFrame,
    current_facts: DataFrame,
    tolerance: Tolerance = Tolerance(),
) -> DataFrame:
    """Reconcile all seven rollups against the current facts, returning nine comparisons."""
    return compare(
        combine_aggregates(
            *rollup_measures(rollups), *baseline_measures(stored_facts, current_facts)
        ),
        tolerance,
    )


def as_check_results(comparisons: DataFrame) -> DataFrame:
    return comparisons.selectExpr(
        "'agg_' || check_name AS check_name",
        "'reconciliation' AS category",
        f"IF(within_tolerance, '{OK}', '{FAIL}') AS status",
        "aggregate_value AS observed",
        f"CAST(CAST(raw_value AS {MONEY}) AS STRING) AS expected",
        f"{format_detail('the rollup is off by %s', f'CAST(aggregate_value - raw_value AS {MONEY})')} AS detail",
    )


def daily_drift(stored_funnel: DataFrame, baseline_funnel: DataFrame) -> DataFrame:
    """Compare the stored funnel with one built from the current facts, returning daily totals, excess and drift flag."""
    combined = union_by_name(
        [
            stored_funnel.selectExpr(
                "event_date", "events AS rollup_events", "revenue AS rollup_revenue"
            ),
            baseline_funnel.selectExpr(
                "event_date", "events AS fact_events", "revenue AS fact_revenue"
            ),
        ]
    )
    daily_totals = combined.groupBy("event_date").agg(
        *named_columns(
            rollup_events=total("rollup_events"),
            fact_events=total("fact_events"),
            excess_events=f"{total('rollup_events')} - {total('fact_events')}",
            rollup_revenue=money_total("rollup_revenue"),
            fact_revenue=money_total("fact_revenue"),
            excess_revenue=f"{money_total('rollup_revenue')} - {money_total('fact_revenue')}",
        )
    )
    return daily_totals.selectExpr(
        "*", "excess_events != 0 OR excess_revenue != 0 AS drifted"
    )


def compare_stored_to_current(
    stored_facts: DataFrame, current_facts: DataFrame
) -> DataFrame:
    """Return the stored row count alongside the deduplicated event count and revenue, per day and event type."""
    grain = ("event_date", "event_type")
    stored = stored_facts.groupBy(*grain).agg(*named_columns(stored_rows="count(*)"))
    current = current_facts.groupBy(*grain).agg(
        *named_columns(events="count(*)", revenue=money_total(REVENUE))
    )
    return stored.join(current, list(grain))
