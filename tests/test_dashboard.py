import pytest

from tests.compare import create_duckdb_connection
from tests.rows import (
    DAY,
    START,
    fact,
    create_facts_df,
    collect_single_row,
    collect_sorted_tuples,
)
from tillstream.jobs import corrections, reports
from tillstream.operators import dashboard
from tillstream.operators.dashboard import OVERVIEW_CHARTS, Filters
from tillstream.operators.rollups import DAILY_FUNNEL, SESSION_STATE, build_all
from tillstream.plans import reporting
from tillstream.sources.rollup_writes import add_to_rollups

SAMPLE_FACTS = [
    fact(0),
    fact(1, "cart", brand="other"),
    fact(DAY, "purchase"),
    fact(2, "cart", user_session="s2"),
]


def test_chart_reports_unsupported_filters(spark):
    rollups = build_all(create_facts_df(spark, SAMPLE_FACTS))
    charts_df = dashboard.chart_data(
        rollups, OVERVIEW_CHARTS, Filters(event_types=("cart",), brands=("o'ther",))
    )
    assert collect_sorted_tuples(charts_df) == [
        ("activity_by_hour", "10", 4, "TB"),
        ("category_revenue", "garden|hose", 10, "TB"),
        ("event_mix", "cart", 2, "B"),
        ("events_over_time", "2019-10-15|cart", 2, "B"),
        ("revenue_over_time", "2019-10-16", 10, "TB"),
    ]


def test_cards_apply_only_in_scope_filters_and_evaluate_sessions_across_days(spark):
    facts_df = create_facts_df(spark, SAMPLE_FACTS)
    filters = Filters(last_day=START.date(), event_types=("cart",), brands=("other",))
    cards = collect_single_row(
        dashboard.kpi_cards(facts_df, SESSION_STATE.build(facts_df), filters)
    )
    assert [
        cards[name]
        for name in ("events", "sessions", "view_to_cart", "abandonment_rate")
    ] == [2, 1, None, 0.5]


def test_chart_data_is_cached_per_filter_set_until_expiry(spark, bare_store):
    store = bare_store.create([DAILY_FUNNEL.table])
    event_mix = [chart for chart in OVERVIEW_CHARTS if chart.name == "event_mix"]

    def get_view_count(filters: Filters = Filters(), **cache_options: float) -> int:
        return collect_single_row(
            reports.load_charts(store, filters, event_mix, **cache_options)
        )["amount"]

    corrections.import_facts(store, create_facts_df(spark, [fact(0)]))
    assert get_view_count() == 1
    corrections.import_facts(store, create_facts_df(spark, [fact(1)]))
    assert [
        get_view_count(),
        get_view_count(Filters(event_types=("view",))),
        get_view_count(max_age_seconds=0),
        get_view_count(),
    ] == [1, 2, 2, 2]


def test_cards_are_served_from_rollups_and_cache_hit_runs_no_spark_jobs(
    spark, bare_store
):
    facts_df = create_facts_df(spark, SAMPLE_FACTS)
    filters = Filters(last_day=START.date(), event_types=("cart", "view"))
    with bare_store.change() as txn:
        add_to_rollups(txn, dashboard.CARD_ROLLUPS, facts_df)
    exact_cards = collect_single_row(
        dashboard.kpi_cards(facts_df, SESSION_STATE.build(facts_df), filters)
    )
    assert collect_single_row(reports.load_cards(bare_store, filters)) == {
        "scope": "all",
        "primary_category": "*",
        **exact_cards,
    }

    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    last_job_id = max(get_job_ids())
    cached_df = reports.load_cards(bare_store, filters)
    assert max(get_job_ids()) == last_job_id
    assert collect_single_row(cached_df)["events"] == 3


def test_brand_filtered_cards_are_computed_from_facts(spark, store):
    corrections.import_facts(store, create_facts_df(spark, SAMPLE_FACTS))
    assert collect_sorted_tuples(
        reports.load_cards(store, Filters(brands=("other",))), "events", "sessions"
    ) == [(4, 1)]


def test_streamed_cards_estimate_users_and_sessions_within_two_percent(
    spark, large_shop_folder
):
    columns = ("period", "scope", "primary_category", "users", "sessions")
    exact_rows = (
        create_duckdb_connection(large_shop_folder)
        .sql(reporting.EXACT_CARDS_SQL)
        .select(*columns)
        .fetchall()
    )
    expected = [
        (*row[:3], *(pytest.approx(count, rel=0.02, abs=2) for count in row[3:]))
        for row in sorted(exact_rows)
    ]
    assert (
        collect_sorted_tuples(
            reporting.stream_kpi_cards(spark, large_shop_folder), *columns
        )
        == expected
    )
