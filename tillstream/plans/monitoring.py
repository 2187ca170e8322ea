"""Load monitoring and performance queries: ledger audits, late arrivals, throughput and benchmarks."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import experiments
from tillstream.operators import ledger, telemetry
from tillstream.operators.workload import DrillDownParams
from tillstream.plans import inputs
from tillstream.plans import shared_sql as sql
from tillstream.schemas import (
    FACTS,
    JOB_LOG_LINES,
    LEDGER,
    LOG,
    MONITOR_SAMPLES,
    QUARANTINE,
    STREAM_PROGRESS,
)
from tillstream.scratch import create_scratch_dir
from tillstream.sources.log import split_into_batches
from tillstream.sources.store import LOADED_TABLES
from tillstream.streaming.load import Load, run_load

FOCUS = DrillDownParams(
    inputs.FOCUS_DAY,
    inputs.FIRST_DAY,
    inputs.LAST_DAY,
    primary_category="electronics",
    brand="quorendra",
)

BATCH_LEDGER_ROWS_SQL = f"""
WITH {sql.LOG_CTES},
cut AS (SELECT *, to_timestamp(floor(epoch(kafka_timestamp) / 10) * 10) AS batch_start FROM judged),
signatures AS (
    SELECT batch_start, string_agg(piece, ';' ORDER BY kafka_partition) AS signature
    FROM (SELECT batch_start, kafka_partition,
                 kafka_partition || ':' || min(kafka_offset) || '-' || max(kafka_offset) AS piece
          FROM cut GROUP BY batch_start, kafka_partition)
    GROUP BY batch_start
)
SELECT row_number() OVER (ORDER BY batch_start) - 1 AS batch_id, batch_start, signature, count(*) AS total_rows,
       count(DISTINCT ({sql.DEDUP_KEY_LIST})) FILTER (reject_reason IS NULL) AS valid_rows,
       count(reject_reason) AS quarantined_rows, total_rows - valid_rows - quarantined_rows AS duplicates_removed
FROM cut JOIN signatures USING (batch_start) GROUP BY batch_start, signature"""


def batch_ledger_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the offset signature and valid, quarantined and duplicate counts for each 10-second batch of the log."""
    return ledger.triggered_batches(inputs.read_log_for_parsing(spark, sf_dir))


LOG_BACKLOG_SQL = f"""
WITH {sql.RANGES_CTE}
SELECT kafka_partition, min(kafka_offset) AS start_offset, max(kafka_offset) + 1 AS end_offset,
       count(*) FILTER (done) AS done_records, count(*) FILTER (NOT done) AS pending_records,
       min(kafka_offset) FILTER (NOT done) AS resume_offset, min(kafka_timestamp) FILTER (NOT done) AS oldest_pending_at
FROM (SELECT *, {sql.IS_PROCESSED} AS done FROM event_log r) GROUP BY kafka_partition"""


def log_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each log partition's end offset, processed and pending counts, and resume offset based on the ledger."""
    return ledger.backlog(
        inputs.read(spark, sf_dir, LOG),
        ledger.filter_by_query(inputs.read(spark, sf_dir, LEDGER)),
    )


LEDGER_RANGE_AUDIT_SQL = f"""
WITH {sql.RANGES_CTE}, own AS (SELECT * FROM ranges WHERE query_name = 'shop_clean'),
stretches AS (
    SELECT kafka_partition, cut AS lo, lead(cut) OVER (PARTITION BY kafka_partition ORDER BY cut) - 1 AS hi
    FROM (SELECT DISTINCT kafka_partition, unnest([0, first_offset, last_offset + 1]) AS cut FROM own)
),
problems AS (
    SELECT s.kafka_partition, lo, hi, if(count(first_offset) = 0, 'gap', 'overlap') AS problem
    FROM stretches s
    LEFT JOIN own ON own.kafka_partition = s.kafka_partition AND lo BETWEEN first_offset AND last_offset
    WHERE hi IS NOT NULL GROUP BY 1, 2, 3 HAVING count(first_offset) <> 1
)
SELECT kafka_partition, min(lo) AS first_offset, max(hi) AS last_offset, problem, max(hi) - min(lo) + 1 AS offset_count
FROM (SELECT *, hi - sum(hi - lo + 1) OVER (PARTITION BY kafka_partition, problem ORDER BY lo) AS run FROM problems)
GROUP BY kafka_partition, problem, run"""


def ledger_range_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return offset ranges that were skipped or processed more than once; empty if the ledger is consistent."""
    return ledger.gaps_and_overlaps(
        ledger.filter_by_query(inputs.read(spark, sf_dir, LEDGER))
    )


def _stored_per_batch_sql(table: str) -> str:
    return f"""
    SELECT query_name, signature, count(DISTINCT r.id) AS stored
    FROM ranges JOIN (SELECT kafka_partition, kafka_offset, row_number() OVER () AS id FROM {table}) r
        ON r.kafka_partition = ranges.kafka_partition AND r.kafka_offset BETWEEN first_offset AND last_offset
    GROUP BY ALL"""


BATCH_WRITE_AUDIT_SQL = f"""
WITH {sql.RANGES_CTE}
SELECT query_name, signature, count(*) AS ledger_entries, sum(valid_rows)::BIGINT AS ledger_valid,
       coalesce(max(f.stored), 0) AS stored_facts, sum(quarantined_rows)::BIGINT AS ledger_quarantined,
       coalesce(max(q.stored), 0) AS stored_rejects,
       stored_facts = ledger_valid AND stored_rejects = ledger_quarantined AS balanced
FROM batch_ledger
LEFT JOIN ({_stored_per_batch_sql("event_facts")}) f USING (query_name, signature)
LEFT JOIN ({_stored_per_batch_sql("event_quarantine")}) q USING (query_name, signature)
GROUP BY query_name, signature"""


def batch_write_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each batch's ledger counts with the rows stored for its offsets, to debug a failed reconciliation."""
    return ledger.audit_writes(
        *(inputs.read(spark, sf_dir, table) for table in (LEDGER, FACTS, QUARANTINE))
    )


LATE_ARRIVAL_REPORT_SQL = f"""
WITH {sql.LOG_CTES}
SELECT kafka_partition, {sql.utc_date_sql("kafka_timestamp")} AS arrival_date, count(*) AS records,
       count(*) FILTER (late_by > 0) AS out_of_order, count(*) FILTER (late_by > 600) AS beyond_limit,
       max(late_by) AS max_lateness_seconds
FROM (SELECT *, date_sub('second', clock, max(clock) OVER so_far) AS late_by
      FROM scored WINDOW so_far AS (PARTITION BY kafka_partition ORDER BY kafka_offset))
GROUP BY ALL"""


def late_arrival_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return statistics on out-of-order events, used to evaluate the 10-minute lateness threshold."""
    return telemetry.lateness_stats(inputs.scored_log(spark, sf_dir))


RUN_THROUGHPUT_SQL = r"""
WITH progress AS (
    SELECT run_name, try_cast(found.b AS BIGINT) AS b, try_cast(found.r AS BIGINT) AS r,
           try_cast(found.p AS BIGINT) AS p, try_cast(found.m AS BIGINT) AS m
    FROM (SELECT run_name, regexp_extract(lower(line_text),
                '\[progress\]\s+\S+\s+batch=(\d{1,15})\s+rows=(\d{1,15})\s+in/s=\d{1,15}'
                '\s+processed/s=(\d{1,15})\s+trigger_ms=(\d{1,15})(?:\D|$)', ['b', 'r', 'p', 'm']) AS found
          FROM job_log_lines)
),
steady AS (
    SELECT run_name, any_value(n) AS batches,
           round_even(1000 * sum(r) FILTER (counts) / nullif(sum(m) FILTER (counts), 0), 0)::BIGINT AS busy,
           quantile_disc(p, 0.5) FILTER (counts) AS rate, quantile_disc(m, 0.5) FILTER (counts) AS batch_ms
    FROM (SELECT *, count(*) OVER (PARTITION BY run_name) AS n, n <= 4 OR b >= 2 AS counts FROM progress WHERE r > 0)
    GROUP BY run_name
),
errors AS (
    SELECT run_name,
           count(*) FILTER (regexp_matches(replace(lower(line_text), 'error=none', 'error none'),
                                           '(?s)exception|outofmemory|query terminated.*error=')) AS error_lines
    FROM job_log_lines GROUP BY run_name
)
SELECT run_name, coalesce(batches, 0) AS batches, coalesce(busy, 0) AS busy_rows_s,
       coalesce(rate, 0) AS median_processed_rows_s, coalesce(batch_ms, 0) AS median_batch_ms, error_lines
FROM errors LEFT JOIN steady USING (run_name)"""


def run_throughput(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each benchmark run's steady-state throughput and error count, parsed from its console output."""
    return telemetry.throughput(
        inputs.read_for_parsing(spark, sf_dir, JOB_LOG_LINES, ["run_name", "line_no"])
    )


MONITOR_RATES_SQL = """
SELECT monitor_id, sample_no, sampled_at, kafka_total - ledger_total AS lag_rows,
       if(micros > 0, round_even(1e6 * logged / micros, 0), NULL)::BIGINT AS kafka_rows_s,
       if(micros > 0, round_even(1e6 * loaded / micros, 0), NULL)::BIGINT AS ledger_rows_s
FROM (SELECT *, epoch_us(sampled_at) - epoch_us(lag(sampled_at) OVER watch) AS micros,
             kafka_total - lag(kafka_total) OVER watch AS logged, ledger_total - lag(ledger_total) OVER watch AS loaded
      FROM monitor_samples WINDOW watch AS (PARTITION BY monitor_id ORDER BY sample_no))"""


def monitor_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return consumer lag and the log and store ingestion rates (rows per second) for each monitor sample."""
    return telemetry.ingestion_rates(inputs.read(spark, sf_dir, MONITOR_SAMPLES))


def stream_progress_metrics(
    spark: SparkSession, sf_dir: str, batches: int = 2
) -> DataFrame:
    """Load the log in micro-batches and return the query's start, progress and termination events.

    Progress events include each batch's row count, rates and trigger duration.
    """
    store = inputs.create_scratch_store(spark, sf_dir, empty=LOADED_TABLES)
    log, files_per_batch = split_into_batches(
        inputs.read(spark, sf_dir, LOG),
        f"{create_scratch_dir(spark, 'log')}/log",
        batches,
    )
    read_options = replace(
        inputs.log_read_options(spark, sf_dir, fail_on_data_loss=False),
        files_per_trigger=files_per_batch,
    )
    run_load(store, log, Load(reading=read_options, record_progress=True))
    return store.read(STREAM_PROGRESS)


def scoring_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark parsing, validation and deduplication throughput by batch size and parallelism, excluding writes."""
    return experiments.scoring_throughput(
        inputs.read(spark, sf_dir, LOG), create_scratch_dir(spark, "trials")
    )


def layout_experiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare four fact table layouts by storage size and data scanned per drill-down query."""
    return experiments.compare_layouts(
        inputs.read(spark, sf_dir, FACTS), create_scratch_dir(spark, "layouts"), FOCUS
    )
