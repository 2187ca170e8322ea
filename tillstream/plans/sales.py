"""Sales queries covering revenue, brands, categories and buyers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import drilldown, revenue, uniques
from tillstream.plans import inputs
from tillstream.plans import shared_sql as sql
from tillstream.schemas import FACTS

SOLD_CTES = (
    f"{sql.FACTS_CTE}, sold AS (SELECT * FROM facts WHERE event_type = 'purchase')"
)

REVENUE_DAILY_SQL = f"""
WITH {SOLD_CTES}
SELECT event_date, count(*) AS purchases, sum(price) AS purchase_revenue,
       {sql.divide_sql("purchase_revenue", "purchases", 2)} AS avg_purchase_value
FROM sold GROUP BY event_date"""


def revenue_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return purchase count, revenue and average purchase value for each day with purchases."""
    return revenue.daily_revenue(inputs.read_sale_measures(spark, sf_dir))


PURCHASES_IN_DATE_RANGE_SQL = f"""
WITH {SOLD_CTES}
SELECT event_date, count(*) AS purchases, sum(price) AS revenue
FROM sold WHERE event_date BETWEEN '{inputs.FIRST_DAY}' AND '{inputs.LAST_DAY}' GROUP BY event_date"""


def purchases_in_date_range(
    spark: SparkSession,
    sf_dir: str,
    first_day: date = inputs.FIRST_DAY,
    last_day: date = inputs.LAST_DAY,
) -> DataFrame:
    """Return daily purchase counts and revenue for a date range, without a full scan of the fact table."""
    return drilldown.daily_purchases(inputs.facts(spark, sf_dir), first_day, last_day)


TOP_BRANDS_SQL = f"""
WITH {SOLD_CTES}, brands AS (SELECT brand, count(*) AS purchases, sum(price) AS brand_revenue FROM sold GROUP BY brand)
SELECT ranking, row_number() OVER (PARTITION BY ranking ORDER BY brand_revenue DESC, brand)::INT AS place,
       brand, purchases, brand_revenue
FROM (SELECT 'all' AS ranking, * FROM brands UNION ALL SELECT 'known', * FROM brands WHERE brand <> 'unknown')
QUALIFY place <= 10"""


def top_brands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 brands by revenue, ranked both with and without the unknown brand."""
    return revenue.brand_rankings(inputs.read_sale_measures(spark, sf_dir))


CATEGORY_REVENUE_SHARE_SQL = f"""
WITH {SOLD_CTES}
SELECT *, {sql.divide_sql("100 * cat_revenue", "(SELECT sum(price) FROM sold)", 2)} AS share_pct
FROM (SELECT primary_category, sum(price) AS cat_revenue FROM sold GROUP BY ALL)"""


def category_revenue_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each primary category's revenue and share of total revenue."""
    return revenue.category_shares(inputs.read_sale_measures(spark, sf_dir))


REPEAT_BUYERS_SQL = f"""
WITH {SOLD_CTES}
SELECT count(*) AS buyers, count(*) FILTER (purchases > 1) AS repeat_buyers,
       {sql.divide_sql("repeat_buyers", "buyers")} AS repeat_rate,
       {sql.divide_sql("sum(purchases)", "buyers", 2)} AS avg_purchases, max(purchases) AS max_purchases
FROM (SELECT count(*) AS purchases FROM sold GROUP BY user_id)"""


def repeat_buyers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the repeat buyer count and rate, plus average and maximum purchases per buyer."""
    return revenue.repeat_purchasing(revenue.buyer_totals(inputs.facts(spark, sf_dir)))


TOP_BUYERS_SQL = f"""
WITH {SOLD_CTES}
SELECT row_number() OVER (ORDER BY sum(price) DESC, user_id)::INT AS place, user_id, count(*) AS purchases,
       sum(price) AS spent, min(event_time) AS first_purchase, max(event_time) AS last_purchase
FROM sold GROUP BY user_id QUALIFY place <= 10"""


def top_buyers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 users by observed spend, with their first and last purchase times."""
    return revenue.best_buyers(revenue.buyer_totals(inputs.facts(spark, sf_dir)))


USER_JOURNEY_SQL = f"""
WITH {SOLD_CTES}
SELECT row_number() OVER (ORDER BY event_time, kafka_partition, kafka_offset, ingested_at)::INT AS step_no,
       user_id, event_time, event_type, product_id, price
FROM facts WHERE user_id = (SELECT min(user_id) FROM sold WHERE user_id > 0 AND event_date = '{inputs.FOCUS_DAY}')
QUALIFY step_no <= 100"""


def user_journey(
    spark: SparkSession, sf_dir: str, user_id: int | None = None
) -> DataFrame:
    """Return a user's first 100 events in time order; defaults to the buyer with the lowest ID on `FOCUS_DAY`."""
    if user_id is None:
        user_id = drilldown.min_buyer_id(
            inputs.read(spark, sf_dir, FACTS), inputs.FOCUS_DAY
        )
    return drilldown.journey(inputs.facts(spark, sf_dir), user_id)


USERS_BY_CATEGORY_BRAND_SQL = f"""
WITH {sql.FACTS_CTE} SELECT primary_category, brand, {sql.USERS} AS users FROM facts GROUP BY ALL"""


def users_by_category_brand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exact distinct user counts by primary category and brand."""
    return uniques.users_by(inputs.facts(spark, sf_dir), "primary_category", "brand")
