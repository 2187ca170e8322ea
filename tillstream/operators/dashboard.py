"""Filtered KPI cards and chart data for the dashboard.

Each rollup has only some dimensions, so each chart has a *scope*: the filters it supports. Unsupported filters are
reported as ignored rather than dropped silently. Filters have single-letter codes: D(ates), T(ype),
P(rimary category), S(ub-category) and B(rand).
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillstream.functions.numbers import money_total, percent, ratio, total
from tillstream.functions.sql import literal, named_columns, is_in
from tillstream.operators import activity, funnels, revenue
from tillstream.operators.combine import combine_aggregates, union_by_name
from tillstream.operators.rollups import (
    BRAND_SALES,
    CARD_SKETCHES,
    CATEGORY_SALES,
    DAILY_FUNNEL,
    HOURLY_ACTIVITY,
    IN_SESSION,
    PURCHASE,
    SESSION_STATE,
    Rollup,
    RollupRows,
    sketch_estimate_sql,
    event_measures,
)
from tillstream.operators.scoring import UNKNOWN
from tillstream.schemas import CARDS, CHART_DATA


@dataclass(frozen=True)
class Filters:
    """The selected dashboard filters. An empty filter matches all rows."""

    first_day: date | None = None
    last_day: date | None = None
    event_types: tuple[str, ...] = ()
    primary_categories: tuple[str, ...] = ()
    sub_categories: tuple[str, ...] = ()
    brands: tuple[str, ...] = ()

    def condition(self, scope: str) -> str:
        """Return the SQL predicate for the active filters whose codes are in ``scope``."""
        return (
            " AND ".join(
                predicate for code, predicate in self._chosen().items() if code in scope
            )
            or "true"
        )

    def ignored(self, scope: str) -> str:
        """Return the codes of the active filters that are not in ``scope``."""
        return "".join(code for code in self._chosen() if code not in scope)

    def _chosen(self) -> dict[str, str]:
        bounds = {">=": self.first_day, "<=": self.last_day}
        date_predicate = " AND ".join(
            f"event_date {op} {literal(day)}" for op, day in bounds.items() if day
        )
        dimension_filters = {
            "T": ("event_type", self.event_types),
            "P": ("primary_category", self.primary_categories),
            "S": ("sub_category", self.sub_categories),
            "B": ("brand", self.brands),
        }
        predicates = {
            code: is_in(column, values)
            for code, (column, values) in dimension_filters.items()
            if values
        }
        return {"D": date_predicate, **predicates} if date_predicate else predicates


@dataclass(frozen=True)
class Chart:
    """A chart definition.

    ``points`` transforms the filtered rollup into data points, ``labels`` lists the columns that identify each point,
    and ``amount`` is the SQL expression to plot.
    """

    name: str
    rollup: Rollup
    scope: str
    points: Callable[[DataFrame], DataFrame]
    labels: tuple[str, ...]
    amount: str


def _sum_chart(
    name: str,
    rollup: Rollup,
    scope: str,
    measure: str,
    *labels: str,
    where: str = "true",
) -> Chart:
    def aggregate_points(df: DataFrame) -> DataFrame:
        return (
            df.filter(where)
            .groupBy(*labels)
            .agg(*named_columns(amount=f"sum({measure})"))
        )

    return Chart(name, rollup, scope, aggregate_points, labels, "amount")


def _top_known_brands(sales: DataFrame) -> DataFrame:
    return revenue.best_brands(sales.filter(f"brand != '{UNKNOWN}'"))


OVERVIEW_CHARTS = (
    _sum_chart(
        "events_over_time", DAILY_FUNNEL, "DTP", "events", "event_date", "event_type"
    ),
    _sum_chart("event_mix", DAILY_FUNNEL, "DTP", "events", "event_type"),
    _sum_chart("activity_by_hour", HOURLY_ACTIVITY, "D", "events", "hour_of_day"),
    _sum_chart(
        "revenue_over_time", DAILY_FUNNEL, "DP", "revenue", "event_date", where=PURCHASE
    ),
    _sum_chart(
        "category_revenue",
        CATEGORY_SALES,
        "DPS",
        "revenue",
        "primary_category",
        "sub_category",
    ),
    Chart(
        "top_brands", BRAND_SALES, "DB", _top_known_brands, ("brand",), "brand_revenue"
    ),
)
BEHAVIOR_CHARTS = (
    Chart(
        "daily_events_by_weekday_and_hour",
        HOURLY_ACTIVITY,
        "D",
        activity.heatmap,
        ("day_of_week", "hour_of_day"),
        ratio("events", "active_days", places=2),
    ),
    Chart(
        "daily_events_by_weekday",
        HOURLY_ACTIVITY,
        "D",
        activity.by_weekday,
        ("day_of_week",),
        ratio("all_events", "active_days", places=2),
    ),
    Chart(
        "cart_abandonment_pct",
        SESSION_STATE,
        "D",
        lambda sessions: funnels.abandonment(
            sessions.filter("carts > 0"), "event_date"
        ),
        ("event_date",),
        percent("abandoned_sessions", "cart_sessions"),
    ),
)
PAGES = {"overview": OVERVIEW_CHARTS, "behavior": BEHAVIOR_CHARTS}
CARD_ROLLUPS = (DAILY_FUNNEL, CARD_SKETCHES, SESSION_STATE)


def required_rollups(charts: Iterable[Chart]) -> tuple[Rollup, ...]:
    return tuple(dict.fromkeys(chart.rollup for chart in charts))


def chart_data(
    rollups: RollupRows, charts: Iterable[Chart], filters: Filters
) -> DataFrame:
    """Return one row per chart data point, with its label, amount and the filters the chart ignored."""

    def build_chart_rows(chart: Chart) -> DataFrame:
        rollup_df = rollups[chart.rollup]
        if chart.rollup is SESSION_STATE:
            rollup_df = funnels.with_session_date(rollup_df)
        points = chart.points(
            rollup_df.filter(filters.condition(chart.scope))
        ).selectExpr(
            f"'{chart.name}' AS chart",
            f"concat_ws('|', {', '.join(f'CAST({label} AS STRING)' for label in chart.labels)}) AS label",
            f"{chart.amount} AS amount",
            f"'{filters.ignored(chart.scope)}' AS ignored_filters",
        )
        return CHART_DATA.align(points)

    return union_by_name(map(build_chart_rows, charts))


def kpi_cards(facts: DataFrame, sessions: DataFrame, filters: Filters) -> DataFrame:
    """Compute exact values for the eleven KPI cards from the facts, as a single row.

    Event counts, revenue and conversion use the DTP filters; users and sessions use all filters. Abandonment uses only
    the date filter: sessions are selected by start date and evaluated on all their events.
    """
    drilldown_predicate = filters.condition("SB")
    counts = (
        event_measures(facts.filter(filters.condition("DTP")))
        .groupBy(
            "event_type",
            *named_columns(
                drilled_user=f"IF({drilldown_predicate}, user_id, NULL)",
                drilled_session=f"IF({drilldown_predicate} AND {IN_SESSION}, user_session, NULL)",
            ),
        )
        .agg(*named_columns(events="sum(events)", revenue="sum(revenue)"))
        .agg(
            *named_columns(
                events=total("events"),
                revenue=money_total("revenue"),
                users="count(DISTINCT drilled_user)",
                sessions="count(DISTINCT drilled_session)",
                **funnels.STEP_COUNTS,
            )
        )
    )
    abandonment = funnels.abandonment(
        funnels.with_session_date(sessions).filter(filters.condition("D"))
    )
    return combine_aggregates(
        counts.select("*", *named_columns(**funnels.STEP_RATES)),
        abandonment.select("abandonment_rate"),
    )


def cards_from_rollups(
    rollups: RollupRows, filters: Filters, per_category: bool = False
) -> DataFrame:
    """Compute `kpi_cards` from `CARD_ROLLUPS` alone, with user and session counts estimated to within 2%.

    The overall row has ``scope`` 'all' and category '*'. ``per_category`` adds a row with scope 'category' for every
    primary category in the unfiltered rollup. The sketches have no sub-category or brand dimension, so those filters
    are not supported.
    """
    if filters.ignored("DTP"):
        raise ValueError("cards by sub-category or brand need the facts")
    funnel, sketches, sessions = map(rollups.get, CARD_ROLLUPS)
    filtered = union_by_name([funnel, sketches]).filter(filters.condition("DTP"))
    # Placeholder rows with null measures keep each group in the result even when no rows match the filters.
    overall = union_by_name(
        [filtered, funnel.sparkSession.range(1, numPartitions=1)]
    ).drop("primary_category")
    scopes = [overall.selectExpr("*", "'all' AS scope", "'*' AS primary_category")]
    if per_category:
        scopes.append(
            union_by_name([filtered, funnel.select("primary_category")]).selectExpr(
                "*", "'category' AS scope"
            )
        )
    agg_exprs = named_columns(
        events=total("events"),
        revenue=money_total("revenue"),
        users=sketch_estimate_sql("users"),
        sessions=sketch_estimate_sql("sessions"),
        **funnels.STEP_COUNTS,
    )
    cards = (
        union_by_name(scopes)
        .groupBy("scope", "primary_category")
        .agg(*agg_exprs)
        .select("*", *named_columns(**funnels.STEP_RATES))
    )
    abandonment = funnels.abandonment(
        funnels.with_session_date(sessions).filter(filters.condition("D"))
    )
    return CARDS.align(
        cards.withColumn(
            "abandonment_rate", abandonment.select("abandonment_rate").scalar()
        )
    )
