"""Data-quality and reconciliation checks.

Tables are first aggregated into a single row of measures. A `Check` is a set of SQL expressions over that row, so all
checks share the same table scans and a failing check does not prevent the others from being reported.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.numbers import money_total
from tillstream.functions.sql import literal, named_columns, is_in
from tillstream.operators.dedup import current_keys
from tillstream.operators.rollups import IN_SESSION, PURCHASE
from tillstream.schemas import EVENT_TYPES

OK, WARN, FAIL = "ok", "warn", "fail"
MAX_DETAIL_CHARACTERS = 500


@dataclass(frozen=True)
class Check:
    """A check defined by the SQL expressions ``observed``, ``fail_if``, ``warn_if`` and ``detail``.

    In ``fail_if`` and ``warn_if``, ``{}`` is a placeholder for ``observed``.
    """

    name: str
    category: str
    observed: str
    fail_if: str = "false"
    warn_if: str = "false"
    expected: str = "0"
    detail: str = "''"

    @property
    def status(self) -> str:
        fail_sql, warn_sql = (
            condition.replace("{}", f"({self.observed})")
            for condition in (self.fail_if, self.warn_if)
        )
        return f"CASE WHEN {fail_sql} THEN '{FAIL}' WHEN {warn_sql} THEN '{WARN}' ELSE '{OK}' END"


def evaluate(measures: DataFrame, checks: Iterable[Check]) -> DataFrame:
    """Evaluate the checks, returning one result row per check for each row of measures."""
    result_structs = ", ".join(
        f"""struct(
            {literal(check.name)} AS check_name,
            {literal(check.category)} AS category,
            {check.status} AS status,
            CAST({check.observed} AS DOUBLE) AS observed,
            {literal(check.expected)} AS expected,
            left({check.detail}, {MAX_DETAIL_CHARACTERS}) AS detail)"""
        for check in checks
    )
    return measures.selectExpr(f"inline(array({result_structs}))")


def strict(status: str) -> str:
    """Return a SQL expression that escalates a warning status to a failure."""
    return f"IF({status} = '{WARN}', '{FAIL}', {status})"


def apply_strict_status(results: DataFrame) -> DataFrame:
    return results.withColumn("status", F.expr(strict("status")))


def format_detail(template: str, *exprs: str) -> str:
    """Return SQL that fills each ``%s`` in the template with the value of the corresponding expression."""
    return f"format_string({literal(template)}, {', '.join(f'CAST({expr} AS STRING)' for expr in exprs)})"


@dataclass(frozen=True)
class Thresholds:
    """The expected date range and the maximum acceptable ratios of sessionless and quarantined records."""

    first_day: date = date(2019, 10, 1)
    last_day: date = date(2019, 10, 31)
    max_sessionless_ratio: float = 0.01
    max_quarantine_ratio: float = 0.01


def row_count(df: DataFrame, alias: str) -> DataFrame:
    return df.agg(*named_columns(**{alias: "count(*)"}))


def fact_measures(stored_facts: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Compute the row counts the checks need in a single scan of the stored facts, including duplicates."""
    in_range = f"event_date BETWEEN {literal(thresholds.first_day)} AND {literal(thresholds.last_day)}"
    return stored_facts.agg(
        *named_columns(
            fact_rows="count(*)",
            sessionless_rows=f"count_if(NOT {IN_SESSION})",
            mistyped_rows=f"count_if(NOT {is_in('event_type', EVENT_TYPES)})",
            negative_rows="count_if(price < 0)",
            misdated_rows=f"count_if(NOT {in_range})",
            anonymous_rows="count_if(0 IN (user_id, product_id))",
            purchase_rows=f"count_if({PURCHASE})",
            free_purchase_rows=f"count_if({PURCHASE} AND price = 0)",
        )
    )


def key_measures(stored_facts: DataFrame) -> DataFrame:
    """Count the deduplicated facts, reading only the storage key columns."""
    return row_count(current_keys(stored_facts), "current_events")


def funnel_measures(daily_funnel: DataFrame) -> DataFrame:
    return daily_funnel.filter(f"NOT {PURCHASE}").agg(
        *named_columns(stray_revenue=money_total("revenue"))
    )


def rule_checks(thresholds: Thresholds) -> list[Check]:
    """Build the seven data-quality checks over `fact_measures` and ``quarantine_rows``."""

    def build_ratio_check(
        name: str, numerator: str, denominator: str, max_ratio: float
    ) -> Check:
        return Check(
            name,
            "quality",
            f"coalesce(try_divide({numerator}, {denominator}), 0)",
            warn_if=f"{{}} > {float(max_ratio)}D",
            expected=f"at most {max_ratio}",
            detail=format_detail("%s of %s rows", numerator, denominator),
        )

    def build_zero_count_check(name: str, count_col: str, description: str) -> Check:
        return Check(
            name,
            "quality",
            count_col,
            fail_if="{} > 0",
            detail=format_detail(f"%s rows {description}", count_col),
        )

    date_range = f"{thresholds.first_day} to {thresholds.last_day}"
    return [
        Check(
            "events_not_empty",
            "quality",
            "fact_rows",
            fail_if="{} = 0",
            expected="at least 1",
        ),
        build_ratio_check(
            "null_user_session_ratio",
            "sessionless_rows",
            "fact_rows",
            thresholds.max_sessionless_ratio,
        ),
        build_ratio_check(
            "quarantine_ratio",
            "quarantine_rows",
            "fact_rows + quarantine_rows",
            thresholds.max_quarantine_ratio,
        ),
        build_zero_count_check(
            "invalid_event_type_in_clean_table",
            "mistyped_rows",
            "are no view, cart or purchase",
        ),
        build_zero_count_check(
            "negative_price_in_clean_table", "negative_rows", "have a price below 0"
        ),
        build_zero_count_check(
            "dates_outside_range", "misdated_rows", f"lie outside {date_range}"
        ),
        build_zero_count_check(
            "missing_ids_in_clean_table", "anonymous_rows", "have user or product 0"
        ),
    ]


# Evaluated against `fact_measures`, `key_measures` and `funnel_measures`.
REVENUE_AND_REPEAT_CHECKS = (
    Check(
        "revenue_only_from_purchases",
        "quality",
        "stray_revenue",
        fail_if="{} != 0",
        detail=format_detail(
            "the daily funnel books %s on other event types", "stray_revenue"
        ),
    ),
    Check(
        "zero_price_purchases",
        "quality",
        "free_purchase_rows",
        warn_if="{} > 0",
        detail=format_detail(
            "%s of %s purchases were free", "free_purchase_rows", "purchase_rows"
        ),
    ),
    Check(
        "duplicate_rows_pending_merge",
        "quality",
        "fact_rows - current_events",
        warn_if="{} > 0",
        detail=format_detail(
            "compaction would leave %s of %s rows", "current_events", "fact_rows"
        ),
    ),
)


def _balance_check(
    name: str, description: str, actual: str, expected: str, slack: int = 0
) -> Check:
    return Check(
        name,
        "reconciliation",
        f"({actual}) - ({expected})",
        fail_if=f"abs({{}}) > {slack}",
        detail=format_detail(f"%s {description}, the ledger says %s", actual, expected),
    )


LEDGER_OUTCOMES = "ledger_valid + ledger_quarantined + ledger_duplicates"

# Evaluated against `ledger.log_totals`, `ledger.ledger_totals`, ``fact_rows`` and ``quarantine_rows``.
LEDGER_CHECKS = (
    _balance_check(
        "kafka_vs_ledger", "records were logged", "log_total", "ledger_total"
    ),
    _balance_check(
        "ledger_internal_balance",
        "records have an outcome",
        LEDGER_OUTCOMES,
        "ledger_total",
    ),
    _balance_check(
        "events_vs_ledger", "facts are stored", "fact_rows", "ledger_valid", slack=1
    ),
    _balance_check(
        "quarantine_vs_ledger",
        "rejects are stored",
        "quarantine_rows",
        "ledger_quarantined",
    ),
)
