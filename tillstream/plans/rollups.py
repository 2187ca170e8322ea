"""Rollup materialization and queries over the materialized tables."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import uniques, workload
from tillstream.operators.rollups import (
    BRAND_SALES,
    CATEGORY_SALES,
    DAILY_FUNNEL,
    DISTINCT_ROLLUPS,
    HOURLY_ACTIVITY,
    SESSION_STATE,
    Rollup,
    required_columns,
)
from tillstream.operators.uniques import DAILY_SKETCHES
from tillstream.plans import inputs
from tillstream.plans import shared_sql as sql
from tillstream.schemas import FACTS
from tillstream.scratch import materialize


def _materialize_rollup(spark: SparkSession, sf_dir: str, rollup: Rollup) -> DataFrame:
    return inputs.create_rollup_store(inputs.facts(spark, sf_dir), [rollup]).rollup(
        rollup
    )


def _materialize_distinct_rollups(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    """Materialize the daily uniques and buyers rollups. Duplicates do not affect them, so deduplication is skipped."""
    store = inputs.create_rollup_store(
        inputs.read(spark, sf_dir, FACTS), DISTINCT_ROLLUPS
    )
    return list(store.rollups(DISTINCT_ROLLUPS).values())


ROLLUP_DAILY_FUNNEL_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT event_date, event_type, primary_category, count(*) AS events, {sql.REVENUE} AS revenue FROM facts GROUP BY ALL"""


def rollup_daily_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return event counts and purchase revenue by day, event type and primary category."""
    return _materialize_rollup(spark, sf_dir, DAILY_FUNNEL)


ROLLUP_HOURLY_ACTIVITY_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT event_date, hour_of_day, day_of_week, event_type, count(*) AS events, {sql.REVENUE} AS revenue
FROM facts GROUP BY ALL"""


def rollup_hourly_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return event counts and purchase revenue by day, hour, weekday and event type."""
    return _materialize_rollup(spark, sf_dir, HOURLY_ACTIVITY)


ROLLUP_CATEGORY_SALES_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT event_date, primary_category, sub_category, count(*) AS purchases, {sql.REVENUE} AS revenue
FROM facts WHERE event_type = 'purchase' GROUP BY ALL"""


def rollup_category_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return purchase counts and revenue by day, primary category and subcategory."""
    return _materialize_rollup(spark, sf_dir, CATEGORY_SALES)


ROLLUP_BRAND_SALES_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT event_date, brand, count(*) AS purchases, {sql.REVENUE} AS revenue
FROM facts WHERE event_type = 'purchase' GROUP BY ALL"""


def rollup_brand_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return purchase counts and revenue by day and brand."""
    return _materialize_rollup(spark, sf_dir, BRAND_SALES)


ROLLUP_SESSION_STATE_SQL = f"WITH {sql.SESSIONS_CTES} SELECT * FROM sessions"


def rollup_session_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return one row per session, used for cart abandonment, bounce rate and session funnels."""
    return _materialize_rollup(spark, sf_dir, SESSION_STATE)


ROLLUP_DAILY_UNIQUES_SQL = f"""
SELECT event_date, {sql.USERS} AS users, {sql.SESSIONS} AS sessions, {sql.BUYERS} AS buyers
FROM event_facts GROUP BY ALL"""


def rollup_daily_uniques(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the two mergeable distinct-count rollups and return exact daily user, session and buyer counts."""
    return uniques.daily_counts(*_materialize_distinct_rollups(spark, sf_dir))


MERGE_PERIOD_UNIQUES_SQL = f"""
SELECT period_type,
       CASE period_type WHEN 'week' THEN date_trunc('week', event_date)::DATE::VARCHAR
                        WHEN 'month' THEN date_trunc('month', event_date)::DATE::VARCHAR ELSE 'all' END AS period_label,
       count(DISTINCT event_date) AS active_days,
       {sql.USERS} AS users, {sql.SESSIONS} AS sessions, {sql.BUYERS} AS buyers
FROM (SELECT *, unnest(['week', 'month', 'all']) AS period_type FROM event_facts) GROUP BY ALL
UNION ALL SELECT 'all', 'all', 0, 0, 0, 0 WHERE NOT EXISTS (FROM event_facts)"""


def merge_period_uniques(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge materialized daily rollups into exact weekly, monthly and overall user, session and buyer counts."""
    return uniques.period_counts(*_materialize_distinct_rollups(spark, sf_dir))


def approx_period_uniques(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct users, sessions and buyers per trailing 7-day window by merging materialized daily sketches."""
    store = inputs.create_scratch_store(spark, sf_dir)
    with store.change() as txn:
        txn.replace(
            DAILY_SKETCHES, uniques.daily_sketches(inputs.read(spark, sf_dir, FACTS))
        )
    return uniques.trailing_estimates(store.read(DAILY_SKETCHES))


RAW_ROLLUP_PARITY_SQL = f"""
WITH {sql.SESSIONS_CTES},
answers(question, item, figure) AS (
    SELECT 'funnel', unnest(['view', 'cart', 'purchase']), unnest([{sql.VIEWS}, {sql.CARTS}, {sql.PURCHASES}])
    FROM facts
    UNION ALL SELECT 'revenue_day', event_date::VARCHAR, sum(price) FROM facts WHERE event_type = 'purchase' GROUP BY 2
    UNION ALL (SELECT 'brands', brand, sum(price) FROM facts WHERE event_type = 'purchase'
               GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 10)
    UNION ALL SELECT 'users', unnest(['users', 'sessions']), unnest([{sql.USERS}, {sql.SESSIONS}]) FROM facts
    UNION ALL SELECT 'abandon', 'cart_sessions', count(*) FROM sessions WHERE carts > 0
    UNION ALL SELECT 'abandon', 'abandoned_sessions', count(*) FROM sessions WHERE carts > 0 AND purchases = 0
)
SELECT question, item, figure::DECIMAL(38,2) AS from_facts, figure::DECIMAL(38,2) AS from_rollups FROM answers"""


def raw_rollup_parity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run five standard queries against both the facts and the materialized rollups to verify parity."""
    rollups = workload.WORKLOAD_ROLLUPS
    facts_df = materialize(
        inputs.facts(spark, sf_dir).select(*required_columns(rollups))
    )
    return workload.compare_facts_to_rollups(
        facts_df, inputs.create_rollup_store(facts_df, rollups).rollups(rollups)
    )
