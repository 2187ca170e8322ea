"""Queries over check result history and quarantined records."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tillstream.functions.sql import literal, named_columns
from tillstream.operators.checks import FAIL, WARN
from tillstream.operators.dedup import first_per_key


def latest_results(history: DataFrame) -> DataFrame:
    """Return the latest result for each job and check. All values come from the same source row."""
    order_by = [
        f"{column} DESC"
        for column in (
            "checked_at",
            "run_id",
            "status",
            "observed",
            "expected",
            "detail",
        )
    ]
    check_key = ("dag_id", "check_name", "category")
    return first_per_key(history, check_key, order_by).selectExpr(
        *check_key,
        *(
            f"{column} AS latest_{column}"
            for column in ("status", "observed", "expected", "detail")
        ),
        "checked_at AS last_checked",
    )


def summarize_runs(history: DataFrame) -> DataFrame:
    """Summarize each run's latest attempt: failed and warned checks, and pass status in normal and strict mode."""

    def collect_check_names(status: str) -> str:
        return f"sort_array(collect_set(check_name) FILTER (WHERE status = '{status}'))"

    # The collected sets stay small: a job has only a few dozen check names, however often they are recorded.
    attempts = history.groupBy("dag_id", "run_id", "checked_at").agg(
        *named_columns(
            checks="CAST(size(collect_set(check_name)) AS BIGINT)",
            failed_checks=collect_check_names(FAIL),
            warned_checks=collect_check_names(WARN),
        )
    )
    return first_per_key(
        attempts, ("run_id", "dag_id"), ["checked_at DESC"]
    ).selectExpr(
        "*",
        "size(failed_checks) = 0 AS passed",
        "size(failed_checks) + size(warned_checks) = 0 AS passed_strict",
    )


def recent_rejects(
    quarantine: DataFrame, as_of: datetime, lookback: timedelta = timedelta(days=1)
) -> DataFrame:
    """Count the rows and distinct Kafka records quarantined after ``as_of - lookback``, by reject reason."""
    return (
        quarantine.filter(f"quarantined_at > {literal(as_of - lookback)}")
        .groupBy("reject_reason")
        .agg(
            *named_columns(
                quarantined_rows="count(*)",
                records="count(DISTINCT kafka_partition, kafka_offset)",
            )
        )
    )
