"""Build the fifteen analyst reports and load the dashboard's charts and KPI cards."""

import hashlib
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillstream.concurrency import map_in_parallel
from tillstream.functions.numbers import money_total
from tillstream.functions.sql import literal, named_columns
from tillstream.jobs import catalog
from tillstream.operators import activity, dashboard, funnels, kpis, revenue
from tillstream.operators.combine import union_by_name
from tillstream.operators.dashboard import OVERVIEW_CHARTS, Chart, Filters
from tillstream.operators.rollups import (
    BRAND_SALES,
    CATEGORY_SALES,
    DAILY_FUNNEL,
    HOURLY_ACTIVITY,
    ROLLUPS,
    SESSION_STATE,
    build_all,
    required_columns,
)
from tillstream.schemas import CARDS, CHART_DATA, Table
from tillstream.scratch import materialize, write_and_read
from tillstream.sources.store import CHART_CACHE, Store
from tillstream.sources.tables import read_table, write_table

CHART_CACHE_SECONDS = 600


def write_reports(store: Store, output_dir: str) -> DataFrame:
    """Write the fifteen reports to a new directory, read them back, and return their row counts and control totals.

    Reports and their rollups are computed from one snapshot of the facts, so they are consistent even during a load.
    The facts, those rollups and the KPI views remain queryable by name.
    """
    spark = store.spark
    facts = store.snapshot(["event_hour", *required_columns(ROLLUPS)])
    rollups = build_all(facts)
    shared_rollups = (DAILY_FUNNEL, HOURLY_ACTIVITY, SESSION_STATE)
    rollups |= map_in_parallel(
        spark, lambda rollup: materialize(rollups[rollup]), shared_rollups
    )
    views = catalog.register(store.current_facts(), rollups)
    buyers = revenue.buyer_totals(facts)
    # Report name -> (DataFrame, column summed for the control total).
    reports = {
        "event_funnel": (kpis.funnel_figures(rollups[DAILY_FUNNEL]), "views"),
        "engagement": (
            kpis.engagement_figures(views[catalog.KPI_VIEW]),
            "unique_users",
        ),
        "ordered_funnel": (funnels.ordered_steps(facts), "then_purchase"),
        "revenue_daily": (views["v_revenue_daily"], "purchase_revenue"),
        "revenue_by_hour": (
            activity.by_hour_of_day(rollups[HOURLY_ACTIVITY]),
            "purchases",
        ),
        "revenue_by_weekday": (
            activity.by_weekday(rollups[HOURLY_ACTIVITY]),
            "all_events",
        ),
        "top_brands": (
            revenue.brand_rankings(rollups[BRAND_SALES]).filter("ranking = 'all'"),
            "brand_revenue",
        ),
        "category_revenue_share": (
            revenue.category_shares(rollups[CATEGORY_SALES]),
            "cat_revenue",
        ),
        "category_conversion": (
            funnels.best_converting_categories(rollups[DAILY_FUNNEL]),
            "views",
        ),
        "repeat_buyers": (revenue.repeat_purchasing(buyers), "repeat_buyers"),
        "top_buyers": (revenue.best_buyers(buyers), "spent"),
        "cart_abandonment_daily": (
            views["v_cart_abandonment_daily"],
            "abandoned_sessions",
        ),
        "cart_abandonment_users": (funnels.user_abandonment(facts), "abandoned_users"),
        "bounce_rate": (
            funnels.bounces(rollups[SESSION_STATE]),
            "single_event_sessions",
        ),
        "hourly_velocity": (activity.velocity(facts), "n_events"),
    }

    def write_report(name: str) -> DataFrame:
        report_df, control_col = reports[name]
        totals = named_columns(
            report_name=literal(name),
            row_count="count(*)",
            control_total=money_total(control_col),
        )
        return write_and_read(report_df, f"{output_dir}/{name}").agg(*totals)

    return union_by_name(map_in_parallel(spark, write_report, reports).values())


def load_charts(
    store: Store,
    filters: Filters,
    charts: Sequence[Chart] = OVERVIEW_CHARTS,
    max_age_seconds: float = CHART_CACHE_SECONDS,
) -> DataFrame:
    """Return chart data from the rollups. Results are cached in the store for ``max_age_seconds``, for all viewers."""

    def compute() -> DataFrame:
        return dashboard.chart_data(
            store.rollups(dashboard.required_rollups(charts)), charts, filters
        )

    return _get_or_compute_cached(
        store,
        CHART_DATA,
        (filters, [chart.name for chart in charts]),
        compute,
        max_age_seconds,
    )


def load_cards(
    store: Store,
    filters: Filters,
    per_category: bool = False,
    max_age_seconds: float = CHART_CACHE_SECONDS,
) -> DataFrame:
    """Return the KPI cards from `dashboard.cards_from_rollups`, cached in the store like the charts.

    Only sub-category and brand drill-downs query the facts, because the sketches lack those dimensions.
    """

    def compute() -> DataFrame:
        if per_category or not filters.ignored("DTP"):
            return dashboard.cards_from_rollups(
                store.rollups(dashboard.CARD_ROLLUPS), filters, per_category
            )
        exact_cards = dashboard.kpi_cards(
            store.current_facts(), store.rollup(SESSION_STATE), filters
        )
        return exact_cards.selectExpr("'all' AS scope", "'*' AS primary_category", "*")

    return _get_or_compute_cached(
        store, CARDS, (filters, per_category), compute, max_age_seconds
    )


def _get_or_compute_cached(
    store: Store,
    table: Table,
    cache_key: object,
    compute: Callable[[], DataFrame],
    max_age_seconds: float,
) -> DataFrame:
    cache_dir = f"{store.root}/{CHART_CACHE}/{hashlib.sha256(repr((table.name, cache_key)).encode()).hexdigest()}"
    computed_at = max(map(int, store.files.names(cache_dir)), default=0)
    if time.time_ns() - computed_at >= max_age_seconds * 1e9:
        computed_at = time.time_ns()
        with store.files.temporary_folder(cache_dir) as staging_dir:
            write_table(compute(), table, f"{staging_dir}/rows")
            store.files.move(f"{staging_dir}/rows", f"{cache_dir}/{computed_at}")
    return read_table(store.spark, table, f"{cache_dir}/{computed_at}")
