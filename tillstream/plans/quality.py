"""Data quality checks, reconciliation and check history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import audit
from tillstream.operators import checks, history, ledger, reconcile
from tillstream.operators.checks import Thresholds
from tillstream.operators.combine import combine_aggregates
from tillstream.operators.rollups import DAILY_FUNNEL
from tillstream.plans import inputs
from tillstream.plans import shared_sql as sql
from tillstream.schemas import CHECK_HISTORY, FACTS, LEDGER, LOG, QUARANTINE
from tillstream.sources.rollup_writes import materialize_rollups
from tillstream.sources.store import LOADED_TABLES

_VERDICT = ("check_name", "status", "observed")


def _reconciliation_metrics_sql(rows: str) -> str:
    additive_metrics = (
        f"count(*), count(*), {sql.REVENUE}, {sql.REVENUE}, {sql.REVENUE}"
    )
    distinct_counts = f"{sql.USERS}, {sql.SESSIONS}, {sql.BUYERS}"
    return f"unnest((SELECT [{additive_metrics}, {distinct_counts}, count(nullif(user_session, ''))] FROM {rows}))"


RECONCILE_ROLLUPS_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT check_name, kept::DOUBLE AS aggregate_value, truth::DOUBLE AS raw_value, kept = truth AS exact_match,
       abs(kept - truth) <= if(starts_with(check_name, 'revenue'), 100, 10)
           OR 200 * abs(kept - truth) < greatest(truth, 1) AS within_tolerance
FROM (SELECT unnest({list(reconcile.COMPARISONS)}) AS check_name,
             {_reconciliation_metrics_sql("event_facts")} AS kept, {_reconciliation_metrics_sql("facts")} AS truth)"""


def reconcile_rollups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile nine metrics between the insert-time rollups, which include duplicates, and the deduplicated facts."""
    stored_facts_df = inputs.read(spark, sf_dir, FACTS)
    return reconcile.reconcile(
        materialize_rollups(stored_facts_df),
        stored_facts_df,
        inputs.facts(spark, sf_dir),
    )


CHECK_QUALITY_RULES_SQL = """
WITH rules(check_name, observed) AS (
    SELECT 'events_not_empty', count(*) FROM event_facts
    UNION ALL SELECT 'null_user_session_ratio', count(*) FILTER (user_session = '') / greatest(count(*), 1)
              FROM event_facts
    UNION ALL SELECT 'quarantine_ratio', count(*) / greatest(count(*) + (SELECT count(*) FROM event_facts), 1)
              FROM event_quarantine
    UNION ALL SELECT 'invalid_event_type_in_clean_table', count(*) FROM event_facts
              WHERE event_type NOT IN ('view', 'cart', 'purchase')
    UNION ALL SELECT 'negative_price_in_clean_table', count(*) FROM event_facts WHERE price < 0
    UNION ALL SELECT 'dates_outside_range', count(*) FROM event_facts
              WHERE event_date NOT BETWEEN '2019-10-01' AND '2019-10-31'
    UNION ALL SELECT 'missing_ids_in_clean_table', count(*) FROM event_facts WHERE 0 IN (user_id, product_id)
)
SELECT check_name,
       CASE WHEN check_name = 'events_not_empty' THEN if(observed = 0, 'fail', 'ok')
            WHEN check_name LIKE '%_ratio' THEN if(observed > 0.01, 'warn', 'ok')
            ELSE if(observed > 0, 'fail', 'ok') END AS status,
       observed
FROM rules"""


def check_quality_rules(
    spark: SparkSession, sf_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Evaluate seven data quality rules against the fact and quarantine tables."""
    metrics_df = combine_aggregates(
        checks.fact_measures(inputs.read(spark, sf_dir, FACTS), thresholds),
        checks.row_count(inputs.read(spark, sf_dir, QUARANTINE), "quarantine_rows"),
    )
    return checks.evaluate(metrics_df, checks.rule_checks(thresholds)).select(*_VERDICT)


CHECK_REVENUE_DUPLICATES_SQL = f"""
WITH found(check_name, observed) AS (
    SELECT 'revenue_only_from_purchases', 0
    UNION ALL SELECT 'zero_price_purchases', {sql.PURCHASES} FROM event_facts WHERE price = 0
    UNION ALL SELECT 'duplicate_rows_pending_merge', count(*) - count(DISTINCT ({sql.STORAGE_KEY_LIST}))
              FROM event_facts
)
SELECT check_name, if(observed = 0, 'ok', 'warn') AS status, observed::DOUBLE AS observed FROM found"""


def check_revenue_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that revenue comes only from purchases; warn on zero-price purchases and duplicates pending compaction."""
    stored_facts_df = inputs.read(spark, sf_dir, FACTS)
    metrics_df = combine_aggregates(
        checks.fact_measures(stored_facts_df, Thresholds()),
        checks.key_measures(stored_facts_df),
        checks.funnel_measures(DAILY_FUNNEL.build(stored_facts_df)),
    )
    return checks.evaluate(metrics_df, checks.REVENUE_AND_REPEAT_CHECKS).select(
        *_VERDICT
    )


HEALTH_CHECK_SQL = """
WITH totals AS (
    SELECT (SELECT count(DISTINCT kafka_partition) FROM event_log) AS log_partitions,
           (SELECT coalesce(sum(last + 1), 0)::BIGINT
            FROM (SELECT max(kafka_offset) AS last FROM event_log GROUP BY kafka_partition)) AS log_total,
           coalesce(sum(total_rows), 0)::BIGINT AS ledger_total, coalesce(sum(valid_rows), 0)::BIGINT AS ledger_valid,
           coalesce(sum(quarantined_rows), 0)::BIGINT AS ledger_quarantined,
           coalesce(sum(duplicates_removed), 0)::BIGINT AS ledger_duplicates
    FROM batch_ledger
)
SELECT *, log_total - ledger_total AS lag_rows, if(lag_rows > 0, 'warn', 'ok') AS status,
       if(lag_rows > 0, 'fail', 'ok') AS strict_status
FROM totals"""


def health_check(
    spark: SparkSession, sf_dir: str, load_running: bool = False
) -> DataFrame:
    """Report the load's consumer lag, and warn about any required tables missing from the input directory."""
    store = inputs.create_scratch_store(
        spark, sf_dir, attach=LOADED_TABLES, empty=[CHECK_HISTORY]
    )
    return audit.check_health(
        store, inputs.read(spark, sf_dir, LOG), load_running=load_running
    ).rows_with_warning()


RECONCILE_LEDGER_SQL = f"""
WITH totals AS ({HEALTH_CHECK_SQL}),
differences(check_name, observed) AS (
    SELECT 'kafka_vs_ledger', lag_rows FROM totals
    UNION ALL SELECT 'ledger_internal_balance', ledger_valid + ledger_quarantined + ledger_duplicates - ledger_total
              FROM totals
    UNION ALL SELECT 'events_vs_ledger', (SELECT count(*) FROM event_facts) - ledger_valid FROM totals
    UNION ALL SELECT 'quarantine_vs_ledger', (SELECT count(*) FROM event_quarantine) - ledger_quarantined FROM totals
)
SELECT check_name, if(abs(observed) <= (check_name = 'events_vs_ledger')::INT, 'ok', 'fail') AS status,
       observed::DOUBLE AS observed
FROM differences"""


def reconcile_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run four row count checks to detect data loss or duplication across the log, ledger, facts and quarantine."""
    metrics_df = combine_aggregates(
        ledger.log_totals(inputs.read(spark, sf_dir, LOG)),
        ledger.ledger_totals(inputs.read(spark, sf_dir, LEDGER)),
        checks.row_count(inputs.read(spark, sf_dir, FACTS), "fact_rows"),
        checks.row_count(inputs.read(spark, sf_dir, QUARANTINE), "quarantine_rows"),
    )
    return checks.evaluate(metrics_df, checks.LEDGER_CHECKS).select(*_VERDICT)


DAILY_QUALITY_GATE_SQL = f"""
WITH results(category, check_name, status, observed) AS (
    SELECT 'reconciliation', 'agg_' || check_name, if(within_tolerance, 'ok', 'fail'), aggregate_value
    FROM ({RECONCILE_ROLLUPS_SQL})
    UNION ALL SELECT 'quality', * FROM ({CHECK_QUALITY_RULES_SQL})
    UNION ALL SELECT 'quality', * FROM ({CHECK_REVENUE_DUPLICATES_SQL})
    UNION ALL SELECT 'reconciliation', * FROM ({RECONCILE_LEDGER_SQL})
)
SELECT 'data_quality' AS dag_id, check_name, category, status, observed,
       bool_and(status <> 'fail') OVER () AS gate_passed
FROM results"""


def daily_quality_gate(
    spark: SparkSession, sf_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Run and record all 23 checks using the insert-time rollups, and emit a warning listing any failed checks."""
    store = inputs.create_scratch_store(spark, sf_dir, attach=LOADED_TABLES)
    log_df = inputs.read(spark, sf_dir, LOG)
    return audit.run_quality_gate(
        store, log_df, thresholds, rollups=materialize_rollups(store.read(FACTS))
    ).rows_with_warning()


QUARANTINE_LAST_DAY_SQL = f"""
SELECT reject_reason, count(*) AS quarantined_rows, count(DISTINCT (kafka_partition, kafka_offset)) AS records
FROM event_quarantine WHERE quarantined_at > TIMESTAMPTZ '{inputs.AS_OF}' - INTERVAL 24 HOURS GROUP BY ALL"""


def quarantine_last_day(
    spark: SparkSession, sf_dir: str, as_of: datetime = inputs.AS_OF
) -> DataFrame:
    """Count records quarantined in the last 24 hours by reject reason, to detect a bad source batch."""
    return history.recent_rejects(inputs.read(spark, sf_dir, QUARANTINE), as_of)


LATEST_CHECK_STATUS_SQL = """
SELECT DISTINCT ON (dag_id, check_name, category) dag_id, check_name, category, status AS latest_status,
       observed AS latest_observed, expected AS latest_expected, detail AS latest_detail, checked_at AS last_checked
FROM dq_history ORDER BY checked_at DESC, run_id DESC, status DESC, observed DESC, expected DESC, detail DESC"""


def latest_check_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest result of each check per scheduled job, for the health panel."""
    return history.latest_results(inputs.read(spark, sf_dir, CHECK_HISTORY))


CHECK_RUN_VERDICTS_SQL = """
SELECT dag_id, run_id, checked_at, count(DISTINCT check_name) AS checks,
       list_sort(list_distinct(list(if(status = 'fail', check_name, NULL)))) AS failed_checks,
       list_sort(list_distinct(list(if(status = 'warn', check_name, NULL)))) AS warned_checks,
       bool_and(status <> 'fail') AS passed, bool_and(status NOT IN ('fail', 'warn')) AS passed_strict
FROM (FROM dq_history QUALIFY checked_at = max(checked_at) OVER (PARTITION BY dag_id, run_id))
GROUP BY dag_id, run_id, checked_at"""


def check_run_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each recorded run passed the normal and strict gates, and which checks failed or warned."""
    return history.summarize_runs(inputs.read(spark, sf_dir, CHECK_HISTORY))
