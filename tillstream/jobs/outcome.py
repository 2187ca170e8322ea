"""Result handling for jobs that run checks: record the check results and return the output with its pass/fail status."""

import logging
import warnings
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame

from tillstream.concurrency import run_in_parallel
from tillstream.functions.sql import literal
from tillstream.operators.checks import FAIL
from tillstream.schemas import CHECK_HISTORY
from tillstream.sources.store import Store

logger = logging.getLogger(__name__)


class ChecksFailed(RuntimeWarning):
    """One or more checks failed. Raised to fail a scheduled run, or issued as a warning if the output is still needed."""

    def __init__(self, job: str, failed_checks: tuple[str, ...]):
        super().__init__(job, failed_checks)
        self.job = job
        self.failed_checks = failed_checks

    def __str__(self) -> str:
        return f"{self.job} failed the checks {', '.join(self.failed_checks)}"


@dataclass(frozen=True)
class Outcome:
    """A job's output ``rows``, all its check results, and the names of the checks that failed."""

    job: str
    rows: DataFrame
    checks: DataFrame
    failed_checks: tuple[str, ...]

    def raise_on_failure(self) -> None:
        if self.failed_checks:
            raise ChecksFailed(self.job, self.failed_checks)

    def rows_with_warning(self) -> DataFrame:
        """Return the output rows, issuing a `ChecksFailed` warning if any check failed."""
        if self.failed_checks:
            warnings.warn(ChecksFailed(self.job, self.failed_checks), stacklevel=2)
        return self.rows


def finalize_job(
    store: Store,
    job_name: str,
    output_df: DataFrame,
    checks_df: DataFrame,
    run_id: str | None = None,
) -> Outcome:
    """Record precomputed check results and return a `Outcome` that lists the failed checks."""
    failed_df = checks_df.filter(f"status = '{FAIL}'").select("check_name").distinct()
    failed_rows, _ = run_in_parallel(
        store.spark,
        [
            failed_df.collect,
            lambda: record_check_results(store, job_name, checks_df, run_id),
        ],
    )
    return Outcome(
        job_name, output_df, checks_df, tuple(sorted(name for (name,) in failed_rows))
    )


def record_check_results(
    store: Store, job_name: str, checks_df: DataFrame, run_id: str | None = None
) -> None:
    """Append check results to the history. Write errors are only logged so they do not mask the check outcome."""
    now = datetime.now(UTC)
    run_id = run_id or f"{now:%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    entries_df = checks_df.selectExpr(
        "*",
        f"{literal(now)} AS checked_at",
        f"{literal(job_name)} AS dag_id",
        f"{literal(run_id)} AS run_id",
    )
    try:
        store.append(CHECK_HISTORY, entries_df, lane=f"checks_{job_name}")
    except Exception:
        logger.warning(
            "the results of %s could not be recorded", job_name, exc_info=True
        )
