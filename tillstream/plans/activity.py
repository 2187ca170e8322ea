"""Traffic by day, weekday and hour."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import activity
from tillstream.plans import inputs
from tillstream.plans import shared_sql as sql

ACTIVITY_HOURLY_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT event_date, hour_of_day, day_of_week, {sql.VIEWS} AS views, {sql.CARTS} AS carts, {sql.PURCHASES} AS purchases,
       count(*) AS total_events, {sql.REVENUE} AS purchase_revenue
FROM facts GROUP BY ALL"""


def activity_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate views, carts, purchases, total events and revenue by date and hour."""
    return activity.hourly_steps(inputs.read_event_measures(spark, sf_dir))


REVENUE_BY_HOUR_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT hour_of_day, count(*) AS total_events, {sql.PURCHASES} AS purchases, {sql.REVENUE} AS hourly_revenue
FROM facts GROUP BY ALL"""


def revenue_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate events, purchases and revenue by hour of day across all dates."""
    return activity.by_hour_of_day(inputs.read_event_measures(spark, sf_dir))


REVENUE_BY_WEEKDAY_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT day_of_week, count(*) AS all_events, {sql.REVENUE} AS weekday_revenue, count(DISTINCT event_date) AS active_days,
       all_events / active_days AS avg_events_per_day
FROM facts GROUP BY day_of_week"""


def revenue_by_weekday(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate events and revenue by weekday, including average events per active day."""
    return activity.by_weekday(inputs.read_event_measures(spark, sf_dir))


ACTIVITY_HEATMAP_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT day_of_week, hour_of_day, count(*) AS events, count(DISTINCT event_date) AS active_days,
       events / active_days AS avg_events_per_day
FROM facts GROUP BY day_of_week, hour_of_day"""


def activity_heatmap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return average events per active day for each weekday and hour."""
    return activity.heatmap(inputs.read_event_measures(spark, sf_dir))


EVENTS_OVER_TIME_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT *, {sql.divide_sql("100 * type_events", "(SELECT count(*) FROM facts)", 2)} AS type_share_pct
FROM (SELECT event_date, event_type, count(*) AS events FROM facts GROUP BY ALL)
JOIN (SELECT event_type, count(*) AS type_events FROM facts GROUP BY ALL) USING (event_type)"""


def events_over_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily event counts by type, with each type's share of all events in the period."""
    return activity.daily_traffic(inputs.read_event_counts(spark, sf_dir))


HOURLY_VELOCITY_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT event_hour, n_events, {sql.divide_sql("list_sum(recent)", "len(recent)", 1)} AS rolling_3h
FROM (SELECT event_hour, count(*) AS n_events, list(count(*)) OVER (ORDER BY event_hour ROWS 2 PRECEDING) AS recent
      FROM facts GROUP BY event_hour)"""


def hourly_velocity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hourly event counts with a rolling average over the last three active hours."""
    return activity.velocity(inputs.facts(spark, sf_dir))


QUALITY_FLAG_RATES_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT *, {sql.divide_sql("flagged_events", "day_events")} AS flag_rate
FROM (SELECT event_date, flag, count(*) AS flagged_events
      FROM (SELECT event_date, unnest(list_distinct(dq_flags)) AS flag FROM facts) GROUP BY ALL)
JOIN (SELECT event_date, count(*) AS day_events FROM facts GROUP BY ALL) USING (event_date)"""


def quality_flag_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily rate of each soft data quality flag among valid events."""
    return activity.flag_rates(inputs.facts(spark, sf_dir))
