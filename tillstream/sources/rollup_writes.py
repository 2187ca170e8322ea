"""Keep rollup tables in sync with the facts as part of a store transaction."""

from collections.abc import Collection, Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame

from tillstream.concurrency import map_in_parallel, run_in_parallel
from tillstream.functions.clock import utc_date
from tillstream.functions.sql import literal, named_columns, is_in
from tillstream.operators.combine import union_by_name
from tillstream.operators.drilldown import distinct_dates, filter_date_range
from tillstream.operators.rollups import (
    ADDITIVE_ROLLUPS,
    BRAND_SALES,
    CATEGORY_SALES,
    DAILY_BUYERS,
    DAILY_FUNNEL,
    DAILY_UNIQUES,
    HOURLY_ACTIVITY,
    IN_SESSION,
    PURCHASE,
    SESSION_STATE,
    Rollup,
    RollupRows,
    event_measures,
    required_columns,
    session_measures,
)
from tillstream.scratch import materialize
from tillstream.sources.changes import Transaction
from tillstream.sources.store import Store


def add_to_rollups(
    transaction: Transaction, rollups: Sequence[Rollup], new_facts_df: DataFrame
) -> None:
    """Append partial aggregates for newly inserted facts without reading existing data."""

    def append_rollup(rollup: Rollup) -> None:
        transaction.append(rollup.table, rollup.build_by_day(new_facts_df), merged=True)

    map_in_parallel(transaction.spark, append_rollup, rollups)


def replace_rollups(
    transaction: Transaction, rollups: Sequence[Rollup], facts_df: DataFrame
) -> None:
    """Overwrite the rollups with aggregates of the given facts."""

    def replace_rollup(rollup: Rollup) -> None:
        transaction.replace(rollup.table, rollup.build_by_day(facts_df), merged=True)

    map_in_parallel(transaction.spark, replace_rollup, rollups)


def refresh_days(
    transaction: Transaction,
    store: Store,
    rollups: Sequence[Rollup],
    dates: Collection[date],
    new_facts_df: DataFrame,
) -> None:
    """Recompute the given date partitions. ``new_facts_df`` is the full, updated set of facts for those dates."""

    def refresh_rollup(rollup: Rollup) -> None:
        refresh_dates = dates
        rollup_df = rollup.build_by_day(new_facts_df)
        if rollup is SESSION_STATE:
            refresh_dates, rollup_df = _expand_session_refresh(store, dates, rollup_df)
        transaction.replace_partitions(
            rollup.table, refresh_dates, rollup_df, merged=True
        )

    map_in_parallel(transaction.spark, refresh_rollup, rollups)


def materialize_rollups(facts_df: DataFrame) -> RollupRows:
    """Materialize the seven merged rollups as scratch tables, using two pre-aggregations to scan facts only twice."""
    dimensions = [
        column for column in required_columns(ADDITIVE_ROLLUPS) if column != "price"
    ]
    cube_df = (
        event_measures(facts_df)
        .groupBy(*dimensions)
        .agg(*named_columns(events="sum(events)", revenue="sum(revenue)"))
    )
    measures = named_columns(
        **{
            name: f"{agg_func}({name})"
            for name, agg_func in SESSION_STATE.measures.items()
        }
    )
    visits_df = (
        session_measures(facts_df)
        .groupBy("event_date", "user_session", *named_columns(visitor="user_id"))
        .agg(*measures)
    )
    cube_df, visits_df = run_in_parallel(
        facts_df.sparkSession,
        [lambda: materialize(cube_df), lambda: materialize(visits_df)],
    )
    partial_aggregates = {
        **dict.fromkeys((DAILY_FUNNEL, HOURLY_ACTIVITY), cube_df),
        **dict.fromkeys(
            (CATEGORY_SALES, BRAND_SALES),
            cube_df.filter(PURCHASE).withColumnRenamed("events", "purchases"),
        ),
        DAILY_UNIQUES: DAILY_UNIQUES.contributions(visits_df),
        DAILY_BUYERS: visits_df.filter("purchases > 0"),
        SESSION_STATE: visits_df.filter(IN_SESSION),
    }
    return map_in_parallel(
        facts_df.sparkSession,
        lambda rollup: materialize(rollup.merge(partial_aggregates[rollup])),
        partial_aggregates,
    )


def _expand_session_refresh(
    store: Store, dates: Collection[date], new_rollup_df: DataFrame
) -> tuple[Collection[date], DataFrame]:
    """Return the session rollup's date partitions to overwrite and their replacement rows.

    Usually these are just the given dates. However, once compaction has merged a multi-day session into one row, a
    single date cannot be subtracted from it. Such sessions are rebuilt as daily rows from the facts they span.
    """
    stored_df = store.read(SESSION_STATE.table)
    refresh_filter = is_in("event_date", dates)
    session_spans_df = stored_df.selectExpr(
        "user_session",
        "event_date",
        "last_event",
        f"{utc_date('last_event')} AS last_day",
    )
    start_time = datetime.combine(min(dates), time(), UTC)
    multi_day_df = session_spans_df.filter(
        f"event_date <= {literal(max(dates))} AND last_event >= {literal(start_time)}"
    ).filter(
        f"event_date < last_day AND exists(array({', '.join(map(literal, dates))}), day -> "
        "event_date <= day AND day <= last_day)"
    )
    start_date, end_date = multi_day_df.selectExpr(
        "min(event_date)", "max(last_day)"
    ).first()
    if start_date is None:
        return dates, new_rollup_df

    def filter_other_dates(df: DataFrame) -> DataFrame:
        return filter_date_range(df, start_date, end_date).filter(
            f"NOT {refresh_filter}"
        )

    # Both joins run on aggregated rows, so a very long session does not become a hot key.
    sessions_df = materialize(multi_day_df.select("user_session", "event_date"))
    session_ids_df = sessions_df.select("user_session")
    daily_sessions_df = SESSION_STATE.build_by_day(
        filter_other_dates(store.current_facts())
    )
    rebuilt_df = materialize(
        daily_sessions_df.join(session_ids_df, "user_session", "semi")
    )
    affected_dates = distinct_dates(union_by_name([rebuilt_df, sessions_df]))
    unaffected_df = (
        filter_other_dates(stored_df)
        .filter(is_in("event_date", affected_dates))
        .join(session_ids_df, "user_session", "anti")
    )
    return {*dates, *affected_dates}, union_by_name(
        [new_rollup_df, rebuilt_df, SESSION_STATE.merge_by_day(unaffected_df)]
    )
