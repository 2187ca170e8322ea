"""Funnels, engagement and cart abandonment."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import funnels, kpis, uniques
from tillstream.plans import inputs
from tillstream.plans import shared_sql as sql
from tillstream.schemas import FACTS

STEPS = f"{sql.VIEWS} AS views, {sql.CARTS} AS carts, {sql.PURCHASES} AS purchases"
RATES = f"""{sql.divide_sql("carts", "views")} AS view_to_cart, {sql.divide_sql("purchases", "carts")} AS cart_to_purchase,
       {sql.divide_sql("purchases", "views")} AS view_to_purchase"""
ABANDONMENT = f"""count(*) FILTER (carts > 0) AS cart_sessions,
       count(*) FILTER (carts > 0 AND purchases = 0) AS abandoned_sessions,
       {sql.divide_sql("abandoned_sessions", "cart_sessions")} AS abandonment_rate"""

FUNNEL_DAILY_SQL = f"WITH {sql.FACTS_CTE} SELECT event_date, {STEPS}, {RATES} FROM facts GROUP BY event_date"


def funnel_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily view, cart and purchase counts with the three conversion rates."""
    return funnels.daily_conversion(inputs.read_event_counts(spark, sf_dir))


KPI_SUMMARY_SQL = f"""
WITH {sql.SESSIONS_CTES}, abandonment AS (SELECT {ABANDONMENT} FROM sessions)
SELECT count(*) AS total_events, {STEPS}, {sql.REVENUE} AS total_revenue,
       {sql.USERS} AS unique_users, {sql.SESSIONS} AS unique_sessions, {sql.BUYERS} AS buyers, {RATES},
       {sql.divide_sql("count(nullif(user_session, ''))", "unique_sessions", 2)} AS events_per_session,
       {sql.divide_sql("purchases", "unique_users")} AS purchases_per_user,
       {sql.divide_sql("purchases", "buyers", 2)} AS purchases_per_buyer,
       (SELECT cart_sessions FROM abandonment) AS cart_sessions,
       (SELECT abandoned_sessions FROM abandonment) AS abandoned_sessions,
       (SELECT abandonment_rate FROM abandonment) AS cart_abandonment_rate
FROM facts"""


def kpi_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row with the 17 summary KPIs for the full period."""
    return kpis.summary_from_facts(inputs.read(spark, sf_dir, FACTS))


EVENT_FUNNEL_SQL = f"WITH {sql.FACTS_CTE} SELECT {STEPS}, {RATES}, {sql.REVENUE} AS total_revenue FROM facts"


def event_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row with views, carts, purchases, conversion rates and revenue for the full period."""
    return kpis.funnel_figures(inputs.read_event_measures(spark, sf_dir))


ENGAGEMENT_SQL = f"""
SELECT unique_users, unique_sessions, buyers, events_per_session, purchases_per_user, purchases_per_buyer
FROM ({KPI_SUMMARY_SQL})"""


def engagement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row with user, session and buyer counts, events per session, and purchases per user and buyer."""
    return kpis.engagement_figures(kpi_summary(spark, sf_dir))


DISTINCT_AUDIENCE_SQL = f"SELECT {sql.USERS} AS unique_users, {sql.SESSIONS} AS unique_sessions FROM event_facts"


def distinct_audience(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row with exact distinct user and session counts."""
    return uniques.audience(inputs.read(spark, sf_dir, FACTS))


SESSION_FUNNEL_SQL = f"""
WITH {sql.SESSIONS_CTES}
SELECT count(*) AS sessions, count(*) FILTER (views > 0) AS sessions_with_view,
       count(*) FILTER (carts > 0) AS sessions_with_cart, count(*) FILTER (purchases > 0) AS sessions_with_purchase,
       {sql.divide_sql("sessions_with_cart", "sessions_with_view")} AS session_view_to_cart,
       {sql.divide_sql("sessions_with_purchase", "sessions_with_cart")} AS session_cart_to_purchase
FROM sessions"""


def session_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count sessions at each funnel step (view, cart, purchase), regardless of event order."""
    return funnels.session_steps(inputs.read_sessions_without_dedup(spark, sf_dir))


ORDERED_FUNNEL_SQL = """
WITH steps AS (
    SELECT DISTINCT user_session, event_type, epoch(event_time) AS t FROM event_facts WHERE user_session <> ''
)
SELECT count(DISTINCT v.user_session) AS reached_view,
       count(DISTINCT v.user_session) FILTER (c.t <= v.t + 86400) AS then_cart,
       count(DISTINCT v.user_session) FILTER (p.t <= v.t + 86400) AS then_purchase
FROM (FROM steps WHERE event_type = 'view') v
ASOF LEFT JOIN (FROM steps WHERE event_type = 'cart') c ON v.user_session = c.user_session AND v.t <= c.t
ASOF LEFT JOIN (FROM steps WHERE event_type = 'purchase') p ON c.user_session = p.user_session AND c.t <= p.t"""


def ordered_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count sessions that progress from view to cart to purchase, in order, within 24 hours of the view."""
    return funnels.ordered_steps(inputs.read(spark, sf_dir, FACTS))


CATEGORY_CONVERSION_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT row_number() OVER (ORDER BY view_to_purchase DESC, primary_category)::INT AS place, *
FROM (SELECT primary_category, {sql.VIEWS} AS views, {sql.PURCHASES} AS purchases,
             {sql.divide_sql("purchases", "views")} AS view_to_purchase
      FROM facts GROUP BY primary_category HAVING views >= 100)
QUALIFY place <= 15"""


def category_conversion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 15 primary categories by view-to-purchase rate, among those with at least 100 views."""
    return funnels.best_converting_categories(inputs.read_event_measures(spark, sf_dir))


BOUNCE_RATE_SQL = f"""
WITH {sql.SESSIONS_CTES}
SELECT count(*) AS sessions, count(*) FILTER (events = 1) AS single_event_sessions,
       {sql.divide_sql("single_event_sessions", "count(*)")} AS bounce_rate
FROM sessions"""


def bounce_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the share of sessions with exactly one event."""
    return funnels.bounces(
        funnels.sessions_for_bounces(inputs.read(spark, sf_dir, FACTS))
    )


CART_ABANDONMENT_TOTAL_SQL = (
    f"WITH {sql.SESSIONS_CTES} SELECT {ABANDONMENT} FROM sessions"
)


def cart_abandonment_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the share of sessions with a cart event that have no purchase, over the full period."""
    return funnels.abandonment(funnels.cart_sessions(inputs.read(spark, sf_dir, FACTS)))


CART_ABANDONMENT_DAILY_SQL = f"""
WITH {sql.SESSIONS_CTES} SELECT {sql.utc_date_sql("first_event")} AS event_date, {ABANDONMENT} FROM sessions GROUP BY 1"""


def cart_abandonment_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the share of sessions with a cart event that have no purchase, by session start date."""
    return funnels.daily_abandonment(inputs.read_sessions_without_dedup(spark, sf_dir))


CART_ABANDONMENT_USERS_SQL = f"""
SELECT count(*) AS cart_users, count(*) FILTER (NOT purchased) AS abandoned_users,
       {sql.divide_sql("abandoned_users", "cart_users")} AS user_level_rate
FROM (SELECT {sql.PURCHASES} > 0 AS purchased FROM event_facts GROUP BY user_id HAVING {sql.CARTS} > 0)"""


def cart_abandonment_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the share of users with a cart event who have no purchase in any session."""
    return funnels.user_abandonment(inputs.read(spark, sf_dir, FACTS))


ABANDONED_CART_RECOVERY_SQL = f"""
WITH {sql.SESSIONS_CTES}
SELECT {sql.utc_date_sql("first_event")} AS event_date, count(*) AS abandoned_sessions,
       count(p.event_time) AS recovered_sessions,
       {sql.divide_sql("recovered_sessions", "abandoned_sessions")} AS recovery_rate,
       avg(date_sub('second', last_event, p.event_time)) AS avg_wait_seconds
FROM (FROM sessions WHERE carts > 0 AND purchases = 0) s
ASOF LEFT JOIN (SELECT DISTINCT user_id, event_time FROM facts WHERE event_type = 'purchase') p
    ON s.user_id = p.user_id AND s.last_event <= p.event_time
GROUP BY 1"""


def abandoned_cart_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count daily abandoned sessions whose user later buys in another session, which session-level rates miss."""
    return funnels.cart_recovery(
        inputs.read_sessions_without_dedup(spark, sf_dir),
        inputs.read(spark, sf_dir, FACTS),
    )
