"""Repair, correction and maintenance queries. Each runs on a copy of the tables it modifies."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.concurrency import map_in_parallel
from tillstream.jobs import corrections, maintenance, repair
from tillstream.operators import funnels
from tillstream.operators.reconcile import compare_stored_to_current
from tillstream.operators.rollups import DAILY_FUNNEL, ROLLUPS, Rollup
from tillstream.plans import inputs
from tillstream.plans import shared_sql as sql
from tillstream.schemas import CHECK_HISTORY, EXPORT_ROWS, FACTS, LOG, QUARANTINE
from tillstream.sources.rollup_writes import add_to_rollups
from tillstream.sources.store import LOADED_TABLES, ROLLUP_TABLES

REBUILD_ROLLUPS_SQL = f"""
WITH {sql.FACTS_CTE}, sold AS (SELECT * FROM facts WHERE event_type = 'purchase')
SELECT 'daily_funnel' AS rollup_name, count(DISTINCT (event_date, event_type, primary_category)) AS group_count,
       count(*) AS total, {sql.REVENUE} AS revenue FROM facts
UNION ALL SELECT 'hourly_activity', count(DISTINCT (event_date, hour_of_day, day_of_week, event_type)), count(*),
                 {sql.REVENUE} FROM facts
UNION ALL SELECT 'category_sales', count(DISTINCT (event_date, primary_category, sub_category)), count(*),
                 {sql.REVENUE} FROM sold
UNION ALL SELECT 'brand_sales', count(DISTINCT (event_date, brand)), count(*), {sql.REVENUE} FROM sold
UNION ALL SELECT 'daily_uniques', count(DISTINCT event_date), {sql.USERS}, NULL FROM facts
UNION ALL SELECT 'daily_buyers', count(DISTINCT event_date), {sql.USERS}, NULL FROM sold
UNION ALL SELECT 'session_state', {sql.SESSIONS}, count(*), {sql.REVENUE} FROM facts WHERE user_session <> ''"""


def rebuild_rollups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild and verify all seven rollups from the current facts. Return one summary row per rollup."""
    store = inputs.create_scratch_store(spark, sf_dir, attach=LOADED_TABLES)
    return repair.rebuild(
        store, inputs.read(spark, sf_dir, LOG), confirm=True
    ).rows_with_warning()


REPAIR_ROLLUP_DRIFT_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT event_date, rollup_events, fact_events, rollup_events - fact_events AS excess_events,
       rollup_revenue, fact_revenue, rollup_revenue - fact_revenue AS excess_revenue,
       excess_events <> 0 OR excess_revenue <> 0 AS repaired
FROM (SELECT event_date, count(*) AS rollup_events, {sql.REVENUE} AS rollup_revenue FROM event_facts GROUP BY 1)
JOIN (SELECT event_date, count(*) AS fact_events, {sql.REVENUE} AS fact_revenue FROM facts GROUP BY 1)
    USING (event_date)"""


def repair_rollup_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find and rebuild the days where duplicate inserts inflated the daily funnel. Return one row per day."""
    store = inputs.create_scratch_store(
        spark, sf_dir, attach=[FACTS], empty=[DAILY_FUNNEL.table]
    )
    with store.change() as txn:
        add_to_rollups(txn, [DAILY_FUNNEL], store.read(FACTS))
    return repair.repair_drift(store)


COMPACT_FACTS_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT event_date, rows_before, rows_after, rows_before - rows_after AS rows_removed, revenue_after
FROM (SELECT event_date, count(*) AS rows_before FROM event_facts GROUP BY 1)
JOIN (SELECT event_date, count(*) AS rows_after, {sql.REVENUE} AS revenue_after FROM facts GROUP BY 1)
    USING (event_date)"""


def compact_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the facts and compact each day into a few sorted files. Return daily row counts before and after."""
    return maintenance.compact_facts(
        inputs.create_scratch_store(spark, sf_dir, copy=[FACTS])
    )


COMPACT_ROLLUPS_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS rollup_name, count(*) AS rows_before, count(DISTINCT ({group_keys})) AS rows_after,"
    f" coalesce({total}, 0)::BIGINT AS total, {revenue}::DECIMAL(38,2) AS revenue FROM partial_{name}"
    for name, group_keys, total in [
        ("daily_funnel", "event_date, event_type, primary_category", "sum(events)"),
        (
            "hourly_activity",
            "event_date, hour_of_day, day_of_week, event_type",
            "sum(events)",
        ),
        (
            "category_sales",
            "event_date, primary_category, sub_category",
            "sum(purchases)",
        ),
        ("brand_sales", "event_date, brand", "sum(purchases)"),
        ("daily_uniques", "event_date, user_id, user_session", sql.USERS),
        ("daily_buyers", "event_date, user_id", sql.USERS),
        ("session_state", "user_session", "sum(events)"),
    ]
    for revenue in ["NULL" if total == sql.USERS else "coalesce(sum(revenue), 0)"]
)


def compact_rollups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact a copy of the ``partial_`` rollups. Return each one's totals and before/after row and file counts."""

    def copy_rollup(rollup: Rollup) -> None:
        df = spark.read.schema(rollup.table.ddl).parquet(
            f"{sf_dir}/partial_{rollup.table.name}.parquet"
        )
        txn.replace(
            rollup.table,
            (
                funnels.with_session_date(df.select(*rollup.columns))
                if rollup.spans_days
                else df
            ),
        )

    store = inputs.create_scratch_store(spark, sf_dir)
    with store.change() as txn:
        map_in_parallel(spark, copy_rollup, ROLLUPS)
    return maintenance.run_rollup_compaction(store).rows_with_warning()


RELOAD_DAY_SQL = f"""
WITH {sql.scoring_ctes("export_rows")},
stored AS (
    SELECT * FROM event_facts WHERE event_date <> '{inputs.FOCUS_DAY}'
    UNION ALL BY NAME SELECT * FROM ({sql.dedup_events_sql("row_no")}) WHERE event_date = '{inputs.FOCUS_DAY}'
)
SELECT * FROM (SELECT event_date, event_type, count(*) AS stored_rows FROM stored GROUP BY ALL)
JOIN (SELECT event_date, event_type, count(*) AS events, {sql.REVENUE} AS revenue
      FROM ({sql.latest_records_sql("stored")}) GROUP BY ALL) USING (event_date, event_type)"""


def reload_day(
    spark: SparkSession, sf_dir: str, day: date = inputs.FOCUS_DAY
) -> DataFrame:
    """Reload one day of facts from the export and refresh its rollups. Summarize all facts by day and event type."""
    store = inputs.create_scratch_store(spark, sf_dir, empty=[FACTS, *ROLLUP_TABLES])
    corrections.import_facts(store, inputs.read(spark, sf_dir, FACTS))
    corrections.reload_day(store, inputs.read(spark, sf_dir, EXPORT_ROWS), day)
    return compare_stored_to_current(store.read(FACTS), store.current_facts())


REPLAY_QUARANTINE_SQL = f"""
WITH latest AS (
    SELECT kafka_partition, kafka_offset, raw_value FROM event_quarantine
    QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY quarantined_at DESC) = 1
), {sql.scoring_ctes(sql.parse_payload_sql("latest"))}
SELECT {sql.EVENT_LIST} FROM scored"""


def replay_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revalidate quarantined payloads against the current rules and return the valid ones as fact rows."""
    return corrections.replay_quarantine(
        inputs.create_scratch_store(spark, sf_dir, copy=[QUARANTINE], empty=[FACTS])
    )


UPSERT_FACTS_SQL = f"""
WITH {sql.LOG_CTES}, {sql.FACTS_CTE}, incoming AS ({sql.dedup_events_sql("kafka_partition, kafka_offset")})
SELECT {sql.EVENT_LIST}, 'kept' AS merge_action FROM facts ANTI JOIN incoming USING ({sql.STORAGE_KEY_LIST})
UNION ALL SELECT {sql.EVENT_LIST}, 'updated' FROM incoming SEMI JOIN facts USING ({sql.STORAGE_KEY_LIST})
UNION ALL SELECT {sql.EVENT_LIST}, 'inserted' FROM incoming ANTI JOIN facts USING ({sql.STORAGE_KEY_LIST})"""


def upsert_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the log into the facts as a single batch. Return the merged table with each row's merge action."""
    store = inputs.create_scratch_store(spark, sf_dir, copy=[FACTS], empty=[QUARANTINE])
    return corrections.upsert(store, inputs.read_log_for_parsing(spark, sf_dir))


DAILY_MAINTENANCE_SQL = f"""
WITH sizes(table_name, rows_before, rows_expired) AS (
    SELECT 'event_facts', count(*), 0 FROM event_facts
    UNION ALL SELECT 'batch_ledger', count(*), 0 FROM batch_ledger
    UNION ALL SELECT 'event_quarantine', count(*),
                     count(*) FILTER (quarantined_at < TIMESTAMPTZ '{inputs.AS_OF}' - INTERVAL 720 HOURS)
              FROM event_quarantine
    UNION ALL SELECT 'dq_history', count(*),
                     count(*) FILTER (checked_at < TIMESTAMPTZ '{inputs.AS_OF}' - INTERVAL 4320 HOURS)
              FROM dq_history
)
SELECT *, rows_before - rows_expired AS rows_kept FROM sizes"""


def daily_maintenance(
    spark: SparkSession, sf_dir: str, as_of: datetime = inputs.AS_OF
) -> DataFrame:
    """Expire old quarantine and check history rows, then report each table's row count, bytes and file health."""
    store = inputs.create_scratch_store(
        spark, sf_dir, copy=[*LOADED_TABLES, CHECK_HISTORY]
    )
    return maintenance.run_maintenance(store, as_of).rows_with_warning()
