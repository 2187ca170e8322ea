"""Drill-down queries on the fact table. They filter on key columns, so the predicates are pushed down to the scan."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillstream.functions.sql import literal
from tillstream.operators.revenue import sales_by
from tillstream.operators.rollups import PURCHASE, sale_measures
from tillstream.schemas import POSITION


def filter_date_range(df: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return the rows with an ``event_date`` between ``first_day`` and ``last_day``, inclusive."""
    return df.filter(f"event_date BETWEEN {literal(first_day)} AND {literal(last_day)}")


def distinct_dates(df: DataFrame) -> list[date]:
    """Return the distinct event dates in ascending order."""
    return sorted(day for (day,) in df.select("event_date").distinct().collect())


def daily_purchases(facts: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return daily purchase counts and revenue for a date range."""
    return sales_by(
        sale_measures(filter_date_range(facts, first_day, last_day)), "event_date"
    )


def min_buyer_id(facts: DataFrame, day: date) -> int | None:
    """Return the smallest positive user ID with a purchase on ``day``, as a deterministic sample user."""
    return (
        filter_date_range(facts, day, day)
        .filter(f"{PURCHASE} AND user_id > 0")
        .agg(F.min("user_id"))
        .first()[0]
    )


def journey(facts: DataFrame, user_id: int | None, limit: int = 100) -> DataFrame:
    """Return a user's first ``limit`` events in time order, numbered from 1. Empty if ``user_id`` is None."""
    order_by = ("event_time", *POSITION, "ingested_at")
    first_events = (
        facts.filter(col("user_id") == lit(user_id)).orderBy(*order_by).limit(limit)
    )
    step_no = f"row_number() OVER (ORDER BY {', '.join(order_by)}) AS step_no"
    return first_events.selectExpr(
        step_no, "user_id", "event_time", "event_type", "product_id", "price"
    )
