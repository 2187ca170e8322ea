"""Report generation and dashboard queries."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillstream.concurrency import map_in_parallel
from tillstream.functions.sql import literal
from tillstream.jobs import reports
from tillstream.operators import dashboard, uniques
from tillstream.operators.combine import union_by_name
from tillstream.operators.dashboard import (
    BEHAVIOR_CHARTS,
    OVERVIEW_CHARTS,
    Chart,
    Filters,
)
from tillstream.operators.rollups import SESSION_STATE, required_columns
from tillstream.plans import activity, conversion, inputs, sales
from tillstream.plans import shared_sql as sql
from tillstream.schemas import FACTS
from tillstream.scratch import materialize, create_scratch_dir
from tillstream.sources.tables import stream_table
from tillstream.streaming.rollups import run_rollup_maintenance

CARD_FILTERS = Filters(
    inputs.FIRST_DAY,
    inputs.LAST_DAY,
    primary_categories=("electronics",),
    sub_categories=("handset",),
    brands=("quorendra",),
)
CHART_FILTERS = replace(
    CARD_FILTERS,
    event_types=("cart", "purchase"),
    brands=("quorendra", "ulmursko", "unknown"),
)

_CHOSEN_DAYS = f"BETWEEN '{inputs.FIRST_DAY}' AND '{inputs.LAST_DAY}'"
_CHOSEN_CTES = f"{sql.SESSIONS_CTES}, chosen AS (SELECT * FROM facts WHERE event_date {_CHOSEN_DAYS})"

ANALYTICS_REPORT_RUN_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS report_name, count(*) AS row_count, coalesce(sum({control_column}), 0)::DECIMAL(38,2) AS control_total"
    f" FROM ({query})"
    for name, query, control_column in [
        ("event_funnel", conversion.EVENT_FUNNEL_SQL, "views"),
        ("engagement", conversion.ENGAGEMENT_SQL, "unique_users"),
        ("ordered_funnel", conversion.ORDERED_FUNNEL_SQL, "then_purchase"),
        ("revenue_daily", sales.REVENUE_DAILY_SQL, "purchase_revenue"),
        ("revenue_by_hour", activity.REVENUE_BY_HOUR_SQL, "purchases"),
        ("revenue_by_weekday", activity.REVENUE_BY_WEEKDAY_SQL, "all_events"),
        (
            "top_brands",
            f"FROM ({sales.TOP_BRANDS_SQL}) WHERE ranking = 'all'",
            "brand_revenue",
        ),
        ("category_revenue_share", sales.CATEGORY_REVENUE_SHARE_SQL, "cat_revenue"),
        ("category_conversion", conversion.CATEGORY_CONVERSION_SQL, "views"),
        ("repeat_buyers", sales.REPEAT_BUYERS_SQL, "repeat_buyers"),
        ("top_buyers", sales.TOP_BUYERS_SQL, "spent"),
        (
            "cart_abandonment_daily",
            conversion.CART_ABANDONMENT_DAILY_SQL,
            "abandoned_sessions",
        ),
        (
            "cart_abandonment_users",
            conversion.CART_ABANDONMENT_USERS_SQL,
            "abandoned_users",
        ),
        ("bounce_rate", conversion.BOUNCE_RATE_SQL, "single_event_sessions"),
        ("hourly_velocity", activity.HOURLY_VELOCITY_SQL, "n_events"),
    ]
)


def analytics_report_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all 15 reports from one fact table snapshot and return one row per report with its control total."""
    return reports.write_reports(
        inputs.create_scratch_store(spark, sf_dir, attach=[FACTS]),
        create_scratch_dir(spark, "reports"),
    )


def _load_chart_data(
    spark: SparkSession, sf_dir: str, charts: tuple[Chart, ...], filters: Filters
) -> DataFrame:
    rollups = dashboard.required_rollups(charts)
    facts_df = inputs.facts(spark, sf_dir)
    # Every chart filters by date, so filter early unless building session state, which needs events from all dates.
    if SESSION_STATE not in rollups:
        facts_df = facts_df.filter(filters.condition("D"))
    store = inputs.create_rollup_store(
        materialize(facts_df.select(*required_columns(rollups))), rollups
    )
    return reports.load_charts(store, filters, charts)


DASHBOARD_REFRESH_SQL = f"""
WITH {_CHOSEN_CTES},
steps AS (SELECT * FROM chosen WHERE primary_category = 'electronics' AND event_type IN ('cart', 'purchase')),
points(chart, label, amount, ignored_filters) AS (
    SELECT 'events_over_time', event_date || '|' || event_type, count(*), 'SB' FROM steps GROUP BY 2
    UNION ALL SELECT 'event_mix', event_type, count(*), 'SB' FROM steps GROUP BY 2
    UNION ALL SELECT 'activity_by_hour', hour_of_day::VARCHAR, count(*), 'TPSB' FROM chosen GROUP BY 2
    UNION ALL SELECT 'revenue_over_time', event_date::VARCHAR, sum(price), 'TSB'
              FROM steps WHERE event_type = 'purchase' GROUP BY 2
    UNION ALL SELECT 'category_revenue', primary_category || '|' || sub_category, sum(price), 'TB'
              FROM steps WHERE event_type = 'purchase' AND sub_category = 'handset' GROUP BY 2
    UNION ALL SELECT 'top_brands', brand, sum(price), 'TPS'
              FROM chosen WHERE event_type = 'purchase' AND brand IN ('quorendra', 'ulmursko') GROUP BY 2
)
SELECT * REPLACE (amount::DECIMAL(38,2) AS amount) FROM points"""


def dashboard_refresh(
    spark: SparkSession, sf_dir: str, filters: Filters = CHART_FILTERS
) -> DataFrame:
    """Return overview page chart data from materialized rollups; each chart applies the filters its rollup supports."""
    return _load_chart_data(spark, sf_dir, OVERVIEW_CHARTS, filters)


_EVENTS_PER_DAY = sql.divide_sql("count(*)", "count(DISTINCT event_date)", 2)
DASHBOARD_BEHAVIOR_CHARTS_SQL = f"""
WITH {_CHOSEN_CTES},
points(chart, label, amount) AS (
    SELECT 'daily_events_by_weekday_and_hour', day_of_week || '|' || hour_of_day, {_EVENTS_PER_DAY}
    FROM chosen GROUP BY 2
    UNION ALL SELECT 'daily_events_by_weekday', day_of_week::VARCHAR, {_EVENTS_PER_DAY} FROM chosen GROUP BY 2
    UNION ALL SELECT 'cart_abandonment_pct', {sql.utc_date_sql("first_event")}::VARCHAR,
                     {sql.divide_sql("100 * count(*) FILTER (purchases = 0)", "count(*)", 2)}
              FROM sessions WHERE carts > 0 AND {sql.utc_date_sql("first_event")} {_CHOSEN_DAYS} GROUP BY 2
)
SELECT * REPLACE (amount::DECIMAL(38,2) AS amount), 'TPSB' AS ignored_filters FROM points"""


def dashboard_behavior_charts(
    spark: SparkSession, sf_dir: str, filters: Filters = CHART_FILTERS
) -> DataFrame:
    """Return behavior page chart data (heatmap, weekday activity, cart abandonment); only the date filter applies."""
    return _load_chart_data(spark, sf_dir, BEHAVIOR_CHARTS, filters)


_DRILLED = "FILTER (sub_category = 'handset' AND brand = 'quorendra')"
DASHBOARD_KPI_CARDS_SQL = f"""
WITH {_CHOSEN_CTES},
abandonment AS (SELECT {conversion.ABANDONMENT} FROM sessions WHERE {sql.utc_date_sql("first_event")} {_CHOSEN_DAYS})
SELECT count(*) AS events, {sql.REVENUE} AS revenue,
       {sql.USERS} {_DRILLED} AS users, {sql.SESSIONS} {_DRILLED} AS sessions,
       {conversion.STEPS}, {conversion.RATES}, (SELECT abandonment_rate FROM abandonment) AS abandonment_rate
FROM chosen WHERE primary_category = 'electronics'"""


def dashboard_kpi_cards(
    spark: SparkSession, sf_dir: str, filters: Filters = CARD_FILTERS
) -> DataFrame:
    """Return the 11 KPI cards as one row; each card applies only the filters in its scope."""
    return dashboard.kpi_cards(
        inputs.facts(spark, sf_dir),
        inputs.read_sessions_without_dedup(spark, sf_dir),
        filters,
    )


CARD_PERIODS = {"all": Filters(), "range": Filters(inputs.FIRST_DAY, inputs.LAST_DAY)}

# Includes exact user and session counts, which the streaming KPI cards only approximate.
EXACT_CARDS_SQL = f"""
WITH sessions AS ({sql.session_summary_sql("event_facts")}),
periods(period, abandonment_rate) AS (
    SELECT 'all', abandonment_rate FROM (SELECT {conversion.ABANDONMENT} FROM sessions)
    UNION ALL SELECT 'range', abandonment_rate
    FROM (SELECT {conversion.ABANDONMENT} FROM sessions WHERE {sql.utc_date_sql("first_event")} {_CHOSEN_DAYS})
),
choices(scope, choice) AS (SELECT 'all', '*' UNION SELECT 'category', primary_category FROM event_facts)
SELECT period, scope, choice AS primary_category, count(event_type) AS events, {sql.REVENUE} AS revenue,
       {sql.USERS} AS users, {sql.SESSIONS} AS sessions, {conversion.STEPS}, {conversion.RATES}, abandonment_rate
FROM periods CROSS JOIN choices LEFT JOIN event_facts
    ON (scope = 'all' OR event_facts.primary_category = choice) AND (period = 'all' OR event_date {_CHOSEN_DAYS})
GROUP BY period, scope, choice, abandonment_rate"""
STREAM_KPI_CARDS_SQL = f"SELECT * EXCLUDE (users, sessions) FROM ({EXACT_CARDS_SQL})"


def stream_kpi_cards(
    spark: SparkSession, sf_dir: str, periods: Mapping[str, Filters] = CARD_PERIODS
) -> DataFrame:
    """Update rollups and sketches from the fact stream and return KPI cards per period and primary category."""
    store = inputs.create_scratch_store(
        spark, sf_dir, empty=[rollup.table for rollup in dashboard.CARD_ROLLUPS]
    )
    run_rollup_maintenance(
        store, stream_table(spark, FACTS, inputs.path(sf_dir, FACTS)), spool=False
    )
    cards_by_period = map_in_parallel(
        spark,
        lambda period: reports.load_cards(store, periods[period], per_category=True),
        periods,
    )
    return union_by_name(
        df.selectExpr(f"{literal(period)} AS period", "*")
        for period, df in cards_by_period.items()
    )


def approx_unique_cards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct users and sessions in bounded memory for every event type and primary category selection."""
    return uniques.estimated_cards(inputs.facts(spark, sf_dir))
