"""Streaming jobs and end-to-end loads."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import drills, file_loads, publish
from tillstream.jobs.resume import drain_backlog, resume_load
from tillstream.operators import funnels, uniques
from tillstream.operators.dedup import deduplicate_events
from tillstream.operators.rollups import (
    DAILY_FUNNEL,
    DISTINCT_ROLLUPS,
    ROLLUPS,
    SESSION_STATE,
    Rollup,
)
from tillstream.operators.scoring import parse_payloads, score_records, valid_events
from tillstream.plans import conversion, inputs, records
from tillstream.plans import shared_sql as sql
from tillstream.schemas import (
    EXPORT_ROWS,
    FACTS,
    FILE_LOG,
    INBOX_LINES,
    LOG,
    OUTBOX,
    POSITION,
    SOURCE_FIELDS,
)
from tillstream.scratch import create_scratch_dir
from tillstream.sources.csv_files import write_files
from tillstream.sources.store import (
    LOADED_TABLES,
    LOG_TABLES,
    ROLLUP_TABLES,
    STANDARD_TABLES,
    Store,
)
from tillstream.sources.tables import stream_table
from tillstream.streaming import windows
from tillstream.streaming.ingest import LOG_PARTITIONS, DropFolder, run_ingest
from tillstream.streaming.load import Load, run_load
from tillstream.streaming.rollups import ROLLUP_STREAM, run_rollup_maintenance
from tillstream.streaming.sinks import get_dry_run_totals

INGEST_CSV_INBOX_SQL = f"WITH {sql.CSV_CTES} SELECT user_session AS record_key, {sql.FIELD_LIST} FROM records"


def ingest_csv_inbox(
    spark: SparkSession, sf_dir: str, log_partitions: int = LOG_PARTITIONS
) -> DataFrame:
    """Stream CSV files from the landing zone into a session-keyed log and return the parsed records."""
    store = inputs.create_scratch_store(spark, sf_dir, empty=LOG_TABLES)
    landing_zone = DropFolder(create_scratch_dir(spark, "drop"))
    inputs.restore_csv_files(spark, sf_dir, landing_zone.inbox)
    run_ingest(store, landing_zone, log_partitions)
    return parse_payloads(store.read(FILE_LOG)).select(
        *POSITION, "record_key", *SOURCE_FIELDS
    )


STREAM_CLEAN_LOAD_SQL = records.DEDUP_LOG_EVENTS_SQL


def stream_clean_load(
    spark: SparkSession, sf_dir: str, gapless: bool = False
) -> DataFrame:
    """Run the main job: stream the log into the fact, quarantine and ledger tables, and return deduplicated facts.

    The load fails if a file is deleted before it is read. If ``gapless`` is set, meaning the table is a complete log
    rather than an extract, a missing offset also fails the load.
    """
    store = inputs.create_scratch_store(spark, sf_dir, empty=LOADED_TABLES)
    run_load(
        store,
        inputs.log_source(sf_dir),
        Load(reading=inputs.log_read_options(spark, sf_dir, gapless)),
    )
    return deduplicate_events(store.read(FACTS))


MOST_BACKLOG_RECORDS = 600_000

DRAIN_LOG_BACKLOG_SQL = f"""
WITH {sql.LOG_CTES},
cut AS (
    SELECT *, (row_number() OVER (ORDER BY kafka_partition, kafka_offset) - 1)
              // least((count(*) OVER () + 3) // 4, {MOST_BACKLOG_RECORDS}) AS batch_id
    FROM judged
)
SELECT kafka_partition, kafka_offset, batch_id, reject_reason,
       reject_reason IS NULL AND row_number() OVER (
           PARTITION BY batch_id, reject_reason, {sql.DEDUP_KEY_LIST} ORDER BY kafka_partition, kafka_offset
       ) = 1 AS stored
FROM cut"""


def drain_log_backlog(
    spark: SparkSession, sf_dir: str, gapless: bool = False
) -> DataFrame:
    """Load a quarter of the log per batch (at most 600,000 records) and return each record's batch ID and outcome."""
    quarter_size = math.ceil(inputs.read(spark, sf_dir, LOG).count() / 4)
    read_options = replace(
        inputs.log_read_options(spark, sf_dir, gapless),
        batch_size=min(max(quarter_size, 1), MOST_BACKLOG_RECORDS),
    )
    store = inputs.create_scratch_store(
        spark, sf_dir, empty=[*LOADED_TABLES, *ROLLUP_TABLES]
    )
    return drain_backlog(store, inputs.log_source(sf_dir), read_options)


RESUME_LOAD_FROM_LEDGER_SQL = f"""
WITH {sql.LOG_CTES}, {sql.RANGES_CTE},
both_sides AS (
    SELECT event_date, {sql.DEDUP_KEY_LIST}, true AS stored FROM event_facts
    UNION ALL SELECT event_date, {sql.DEDUP_KEY_LIST}, false FROM scored r WHERE NOT {sql.IS_PROCESSED}
)
SELECT event_date, event_type, count(DISTINCT ({sql.DEDUP_KEY_LIST})) FILTER (stored) AS events_before,
       count(*) FILTER (NOT stored) AS records_loaded, count(DISTINCT ({sql.DEDUP_KEY_LIST})) AS events_after
FROM both_sides GROUP BY event_date, event_type"""


def resume_load_from_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resume a load interrupted mid-batch on a copy of its store, and report the added records by date and type."""
    store = inputs.create_scratch_store(spark, sf_dir, attach=LOADED_TABLES)
    # Log retention may leave a gap between the ledger's last offset and the earliest available offset.
    return resume_load(
        store,
        inputs.log_source(sf_dir),
        inputs.log_read_options(spark, sf_dir, fail_on_data_loss=False),
    )


STREAM_DRY_RUN_SQL = f"""
WITH {sql.LOG_CTES}
SELECT coalesce(judged.reject_reason, 'valid') AS outcome, count(*) AS records,
       count(*) FILTER (len(dq_flags) > 0) AS flagged_records
FROM judged LEFT JOIN scored USING (kafka_partition, kafka_offset) GROUP BY 1"""


def stream_dry_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the log through all validation rules without loading it, and return record counts by outcome."""
    store = inputs.create_scratch_store(spark, sf_dir)
    run_load(
        store,
        inputs.log_source(sf_dir),
        Load(sink="report", reading=inputs.log_read_options(spark, sf_dir)),
    )
    return get_dry_run_totals(store)


STREAM_HOURLY_FUNNEL_SQL = f"""
WITH {sql.LOG_CTES}
SELECT timezone('UTC', date_trunc('hour', clock)) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
       event_type, count(*) AS events, sum(if(event_type = 'purchase', price, 0)) AS revenue
FROM judged WHERE reject_reason IS NULL GROUP BY ALL"""


def stream_hourly_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the log into hourly event-time windows and return event counts and revenue per window and type."""
    store = inputs.create_scratch_store(spark, sf_dir)
    # Read the entire backlog in the first micro-batch, where no record can be dropped as late.
    read_options = replace(
        inputs.log_read_options(spark, sf_dir), bytes_per_trigger=None
    )
    run_load(
        store, inputs.log_source(sf_dir), Load(mode="window", reading=read_options)
    )
    return windows.read_hourly_windows(store)


# Spark closes a window one batch after the watermark passes it, so the SQL can only give bounds for each count.
LATE_DROP_BOUNDS_SQL = f"""
WITH {sql.LOG_CTES},
arrivals AS (SELECT *, {sql.utc_date_sql("kafka_timestamp")} AS batch, epoch(event_hour) + 3600 AS ends FROM scored),
marks AS (
    SELECT batch, lag(mark, 1, '-inf') OVER days AS last_mark, lag(mark, 2, '-inf') OVER days AS mark_before
    FROM (SELECT batch, max(max(epoch(event_time))) OVER (ORDER BY batch) - 600 AS mark FROM arrivals GROUP BY batch)
    WINDOW days AS (ORDER BY batch)
)
SELECT event_hour AS window_start, event_type, count(*) FILTER (ends > last_mark) AS least_events,
       count(*) FILTER (ends > mark_before) AS most_events, count(*) AS sent_events
FROM arrivals JOIN marks USING (batch) GROUP BY ALL"""


def stream_late_drop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the log by arrival day and return the hourly funnel, dropping late records whose window has closed."""
    store = inputs.create_scratch_store(spark, sf_dir)
    arrivals_dir = create_scratch_dir(spark, "arrivals")
    windows.split_by_arrival_day(inputs.read(spark, sf_dir, LOG), arrivals_dir)
    windows.replay_days(store, arrivals_dir)
    return windows.read_hourly_windows(store)


def _stream_facts_to_rollups(
    spark: SparkSession, sf_dir: str, rollups: tuple[Rollup, ...]
) -> Store:
    store = inputs.create_scratch_store(
        spark, sf_dir, empty=[rollup.table for rollup in rollups]
    )
    run_rollup_maintenance(
        store, stream_table(spark, FACTS, inputs.path(sf_dir, FACTS)), spool=False
    )
    return store


STREAM_ROLLUPS_SQL = f"""
SELECT event_date, event_type, primary_category, count(*) AS events, {sql.REVENUE} AS revenue
FROM event_facts GROUP BY ALL"""


def stream_rollups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update all seven rollups from inserted facts, duplicates included, and return the daily funnel."""
    return _stream_facts_to_rollups(spark, sf_dir, ROLLUPS).rollup(DAILY_FUNNEL)


STREAM_SESSION_STATE_SQL = f"SELECT *, carts > 0 AND purchases = 0 AS abandoned FROM ({sql.session_summary_sql('event_facts')})"


def stream_session_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update session state as facts arrive, and return each session's totals and abandonment status."""
    return funnels.with_abandoned(
        _stream_facts_to_rollups(spark, sf_dir, (SESSION_STATE,)).rollup(SESSION_STATE)
    )


STREAM_DAILY_UNIQUES_SQL = f"""
WITH {sql.LOG_CTES}
SELECT event_date, {sql.USERS} AS users, {sql.SESSIONS} AS sessions, {sql.BUYERS} AS buyers FROM scored GROUP BY ALL"""


def stream_daily_uniques(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the log directly into the distinct-count rollups and return exact daily user, session and buyer counts."""
    store = inputs.create_scratch_store(
        spark, sf_dir, empty=[rollup.table for rollup in DISTINCT_ROLLUPS]
    )
    log_stream = inputs.log_source(sf_dir).stream(
        spark, inputs.log_read_options(spark, sf_dir), store.checkpoint(ROLLUP_STREAM)
    )
    run_rollup_maintenance(store, valid_events(score_records(log_stream)))
    return uniques.daily_counts(*store.rollups(DISTINCT_ROLLUPS).values())


_SCORED_FILES_CTES = f"{sql.CSV_CTES}, {sql.scoring_ctes('records')}"

LOAD_FILES_VERIFIED_SQL = f"""
WITH {_SCORED_FILES_CTES}
SELECT file_name, expected_rows, count(line_no) AS log_rows, count(line_no) AS ledger_rows,
       count(DISTINCT ({sql.DEDUP_KEY_LIST})) FILTER (line_no > 0 AND reject_reason IS NULL) AS valid_rows,
       count(reject_reason) AS quarantined_rows, log_rows - valid_rows - quarantined_rows AS duplicates_removed,
       if(accepted AND log_rows = expected_rows, 'ok', 'fail') AS status
FROM files LEFT JOIN judged USING (file_name) GROUP BY file_name, expected_rows, accepted"""


def load_files_verified(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each incoming CSV file as its own batch and return a row count reconciliation per file."""
    store = inputs.create_scratch_store(spark, sf_dir, empty=STANDARD_TABLES)
    return file_loads.load_files(
        store, inputs.restore_csv_files(spark, sf_dir)
    ).rows_with_warning()


CSV_TO_KPI_RUN_SQL = f"""
WITH {_SCORED_FILES_CTES}, facts AS ({sql.dedup_events_sql("file_name, line_no")}),
abandonment AS (SELECT {conversion.ABANDONMENT} FROM ({sql.session_summary_sql("facts")}))
SELECT (SELECT count(*) FROM judged) AS ledger_total, count(*) AS ledger_valid,
       (SELECT count(reject_reason) FROM judged) AS ledger_quarantined,
       (SELECT count(*) FROM scored) - count(*) AS ledger_duplicates,
       count(*) AS total_events, {conversion.STEPS}, {sql.REVENUE} AS total_revenue,
       {sql.USERS} AS unique_users, {sql.SESSIONS} AS unique_sessions, {conversion.RATES},
       (SELECT abandonment_rate FROM abandonment) AS cart_abandonment_rate, 0::BIGINT AS reconcile_failures
FROM facts"""


def csv_to_kpi_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full pipeline (CSV files to log, facts and rollups) on an empty store and return one row of KPIs."""
    return file_loads.run_from_files(
        inputs.create_scratch_store(spark, sf_dir),
        [inputs.restore_csv_files(spark, sf_dir)],
    )


REDELIVERY_RECOVERY_RUN_SQL = f"""
WITH {_SCORED_FILES_CTES}, facts AS ({sql.dedup_events_sql("file_name, line_no")}),
delivery AS (
    SELECT (SELECT count(*) FROM judged) AS records, (SELECT count(reject_reason) FROM judged) AS rejects,
           count(*) AS events, {sql.REVENUE} AS revenue, {sql.USERS} AS users, {sql.SESSIONS} AS sessions
    FROM facts
),
stages(stage, stored, counted) AS (VALUES ('loaded', 1, 1), ('redelivered', 2, 2), ('repaired', 2, 1))
SELECT stage, stored * records AS log_records, stored * rejects AS quarantined_rows, stored * events AS stored_facts,
       stored * records AS ledger_total, counted * events AS rollup_events,
       (counted * revenue)::DECIMAL(38,2) AS rollup_revenue, events AS current_events, users AS unique_users,
       ((counted - 1) * (2 * sign(events) + 3 * sign(revenue) + sign(sessions)))::BIGINT AS reconcile_failures
FROM stages, delivery"""


def redelivery_recovery_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate drift recovery: load the files, redeliver them and rebuild rollups. Return store metrics per stage."""

    def deliver_files(inbox: str) -> None:
        # On redelivery, the partially copied files are still in the inbox.
        lines = inputs.read(spark, sf_dir, INBOX_LINES)
        write_files(
            (
                lines.filter("file_name LIKE '%.csv'")
                if store.files.exists(inbox)
                else lines
            ),
            inbox,
        )

    store = inputs.create_scratch_store(spark, sf_dir, empty=STANDARD_TABLES)
    landing_zone = DropFolder(create_scratch_dir(spark, "drop"))
    return drills.run_redelivery_drill(store, landing_zone, deliver_files)


TOPIC = "shop_events_stream"

PUBLISH_EXPORT_TO_TOPIC_SQL = f"""
SELECT row_no, '{TOPIC}' AS topic, nullif(user_session, '') AS record_key FROM export_rows"""


def publish_export_to_topic(
    spark: SparkSession, sf_dir: str, topic: str = TOPIC
) -> DataFrame:
    """Publish each export row to an outbox as a session-keyed JSON message and return the published messages."""
    store = inputs.create_scratch_store(spark, sf_dir)
    publish.publish(
        store, inputs.read(spark, sf_dir, EXPORT_ROWS), topic, publish.Outbox()
    )
    return store.read(OUTBOX).selectExpr(
        "row_no", "topic", "string(key) AS record_key", "string(value) AS raw_value"
    )
