"""Conversion and cart abandonment metrics at the event, session and user level.

Parameters named ``funnel`` take the daily funnel rollup or `rollups.event_measures` of deduplicated facts; those named
``sessions`` take the session rollup.
"""

from pyspark.sql import DataFrame

from tillstream.functions.clock import DAY, time_bucket, utc_date
from tillstream.functions.numbers import ratio, total
from tillstream.functions.sql import named_columns, is_in
from tillstream.operators.combine import rank_top_n, union_by_name
from tillstream.operators.rollups import IN_SESSION, PURCHASE, SESSION_STATE
from tillstream.operators.skew import Fold, with_preceding_aggregates
from tillstream.schemas import EVENT_TYPES, STORAGE_KEY

STEP_COUNTS = {
    f"{step}s": total(f"IF(event_type = '{step}', events, 0)") for step in EVENT_TYPES
}
STEP_RATES = {
    "view_to_cart": ratio("carts", "views"),
    "cart_to_purchase": ratio("purchases", "carts"),
    "view_to_purchase": ratio("purchases", "views"),
}
ABANDONED = "carts > 0 AND purchases = 0"
CART_COUNTS = {
    "cart_sessions": "count_if(carts > 0)",
    "abandoned_sessions": f"count_if({ABANDONED})",
}
ABANDONMENT_RATE = ratio("abandoned_sessions", "cart_sessions")


def step_totals(funnel: DataFrame) -> DataFrame:
    """Return total views, carts and purchases as a single row."""
    return funnel.agg(*named_columns(**STEP_COUNTS))


def daily_conversion(funnel: DataFrame) -> DataFrame:
    """Return daily funnel step counts and conversion rates. Rates are ratios of event counts and may exceed 1."""
    return (
        funnel.groupBy("event_date")
        .agg(*named_columns(**STEP_COUNTS))
        .select("*", *named_columns(**STEP_RATES))
    )


def best_converting_categories(
    funnel: DataFrame, min_views: int = 100, limit: int = 15
) -> DataFrame:
    """Return the top primary categories by view-to-purchase rate, among those with at least ``min_views`` views."""
    categories = (
        funnel.groupBy("primary_category")
        .agg(
            *named_columns(
                views=STEP_COUNTS["views"], purchases=STEP_COUNTS["purchases"]
            )
        )
        .filter(f"views >= {min_views:d}")
        .select("*", *named_columns(view_to_purchase=STEP_RATES["view_to_purchase"]))
    )
    return rank_top_n(categories, limit, by="view_to_purchase", ties="primary_category")


def session_steps(sessions: DataFrame) -> DataFrame:
    """Return session counts per funnel step and their ratios as a single row. Each step is counted independently."""
    session_counts = {
        f"sessions_with_{step}": f"count_if({step}s > 0)" for step in EVENT_TYPES
    }
    rates = named_columns(
        session_view_to_cart=ratio("sessions_with_cart", "sessions_with_view"),
        session_cart_to_purchase=ratio("sessions_with_purchase", "sessions_with_cart"),
    )
    return sessions.agg(*named_columns(sessions="count(*)", **session_counts)).select(
        "*", *rates
    )


def ordered_steps(facts: DataFrame, window_seconds: int = DAY) -> DataFrame:
    """Count the sessions that reach view, cart and purchase in that order within the window, as a single row.

    Events are bucketed by the window length, so a sequence ends in the same bucket as its view or in the next one.
    Carts and purchases, which are rare, are therefore replicated to the previous bucket, and each bucket of a session
    is evaluated independently. A bucket holds at most three rows per timestamp, regardless of session length or event
    volume. Duplicate events do not affect the result.
    """
    bucket = time_bucket("event_time", window_seconds)
    bucketed_events = (
        facts.filter(f"{IN_SESSION} AND {is_in('event_type', EVENT_TYPES)}")
        .selectExpr(
            "user_session",
            "unix_micros(event_time) AS moment",
            "CASE event_type WHEN 'view' THEN 1 WHEN 'cart' THEN 2 ELSE 3 END AS step",
            f"explode(IF(event_type = 'view', array({bucket}), array({bucket} - 1, {bucket}))) AS slice",
        )
        .distinct()
    )
    # Starting at the latest view minimizes elapsed time, so two running maxima find the shortest sequence ending at
    # each row.
    running_window = "OVER (PARTITION BY user_session, slice ORDER BY moment, step ROWS UNBOUNDED PRECEDING)"
    sequences = bucketed_events.selectExpr(
        "*", f"max(IF(step = 1, moment, NULL)) {running_window} AS last_view"
    ).selectExpr(
        "*", f"max(IF(step = 2, last_view, NULL)) {running_window} AS last_carted_view"
    )
    within_window = f"moment - IF(step = 3, last_carted_view, last_view) <= {window_seconds * 1_000_000:d}"
    funnel_depths = (
        sequences.filter(within_window)
        .groupBy("user_session")
        .agg(*named_columns(depth="max(step)"))
    )
    return funnel_depths.agg(
        *named_columns(
            reached_view="count(*)",
            then_cart="count_if(depth >= 2)",
            then_purchase="count_if(depth = 3)",
        )
    )


def bounces(sessions: DataFrame) -> DataFrame:
    """Return the bounce rate (the fraction of sessions with exactly one event) as a single row."""
    counts = sessions.agg(
        *named_columns(
            sessions="count(*)", single_event_sessions="count_if(events = 1)"
        )
    )
    return counts.select(
        "*", *named_columns(bounce_rate=ratio("single_event_sessions", "sessions"))
    )


def sessions_for_bounces(stored_facts: DataFrame) -> DataFrame:
    """Build a minimal session rollup for `bounces`: ``events`` is 1 for single-event sessions, otherwise at least 2.

    Rows are duplicates of one event if all their key columns match. Comparing min and max detects this with partial
    aggregation before the shuffle, so the facts do not need to be deduplicated.
    """
    group_cols = ("user_session", "event_type")
    keys_differ = " OR ".join(
        f"min({column}) != max({column})"
        for column in STORAGE_KEY
        if column not in group_cols
    )
    counts_by_type = (
        stored_facts.filter(IN_SESSION)
        .groupBy(*group_cols)
        .agg(*named_columns(events=f"IF({keys_differ}, 2, 1)"))
    )
    return counts_by_type.groupBy("user_session").agg(
        *named_columns(events="sum(events)")
    )


def with_abandoned(sessions: DataFrame) -> DataFrame:
    """Add an ``abandoned`` flag for sessions with a cart event and no purchase yet."""
    return sessions.select("*", *named_columns(abandoned=ABANDONED))


def cart_sessions(facts: DataFrame) -> DataFrame:
    """Build a minimal session rollup for overall `abandonment`, skipping views, which make up most of the facts."""
    return SESSION_STATE.build(facts.filter("event_type IN ('cart', 'purchase')"))


def with_session_date(sessions: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC date of the session's first event."""
    return sessions.select("*", *named_columns(event_date=utc_date("first_event")))


def abandonment(sessions: DataFrame, *by: str) -> DataFrame:
    """Return cart and abandoned session counts and the abandonment rate, overall or grouped by the ``by`` columns."""
    return (
        sessions.groupBy(*by)
        .agg(*named_columns(**CART_COUNTS))
        .select("*", *named_columns(abandonment_rate=ABANDONMENT_RATE))
    )


def daily_abandonment(sessions: DataFrame) -> DataFrame:
    return abandonment(with_session_date(sessions), "event_date")


def user_abandonment(facts: DataFrame) -> DataFrame:
    """Return the count and rate of users with a cart event but no purchase in any session, as a single row.

    Duplicate events do not affect the result.
    """
    users = (
        facts.filter("event_type IN ('cart', 'purchase')")
        .groupBy("user_id")
        .agg(
            *named_columns(
                carts="count_if(event_type = 'cart')", purchases=f"count_if({PURCHASE})"
            )
        )
    )
    counts = users.agg(
        *named_columns(
            cart_users="count_if(carts > 0)", abandoned_users=f"count_if({ABANDONED})"
        )
    )
    return counts.select(
        "*", *named_columns(user_level_rate=ratio("abandoned_users", "cart_users"))
    )


def cart_recovery(sessions: DataFrame, facts: DataFrame) -> DataFrame:
    """Return daily counts of abandoned sessions whose user later purchased, and the average time to purchase.

    Session ends and purchases are unioned into one timeline per user and scanned in reverse order in daily blocks.
    This avoids a many-to-many join for users with many of both.
    """
    session_ends = (
        with_session_date(sessions.filter(ABANDONED))
        .groupBy("user_id", "event_date", *named_columns(moment="last_event"))
        .agg(*named_columns(sessions="count(*)"))
    )
    purchases = (
        facts.filter(PURCHASE).selectExpr("user_id", "event_time AS moment").distinct()
    )
    timeline = with_preceding_aggregates(
        union_by_name([session_ends, purchases]),
        keys=["user_id"],
        block=f"-{time_bucket('moment', DAY)}",
        order=["moment DESC", "sessions NULLS FIRST"],
        next_purchase=Fold("min", "IF(sessions IS NULL, moment, NULL)"),
    )
    seconds_to_purchase = (
        "(unix_micros(next_purchase) - unix_micros(moment)) DIV 1000000"
    )
    daily_totals = (
        timeline.filter("sessions IS NOT NULL")
        .groupBy("event_date")
        .agg(
            *named_columns(
                abandoned_sessions="sum(sessions)",
                recovered_sessions="sum(IF(next_purchase IS NULL, 0, sessions))",
                waited=f"sum(CAST(sessions AS DOUBLE) * ({seconds_to_purchase}))",
            )
        )
    )
    return daily_totals.selectExpr(
        "* EXCEPT (waited)",
        f"{ratio('recovered_sessions', 'abandoned_sessions')} AS recovery_rate",
        "try_divide(waited, recovered_sessions) AS avg_wait_seconds",
    )
