"""Ingestion metrics: event lateness, benchmark throughput, and ingestion rates from monitoring samples."""

from pyspark.sql import DataFrame

from tillstream.functions.clock import utc_date
from tillstream.functions.numbers import rate_per_second
from tillstream.functions.sql import named_columns
from tillstream.operators.ledger import OFFSET_BLOCK
from tillstream.operators.scoring import accepted
from tillstream.operators.skew import (
    Fold,
    magnitude_block,
    median_bounds,
    with_preceding_aggregates,
)
from tillstream.schemas import POSITION
from tillstream.scratch import materialize

ALLOWED_LATENESS_SECONDS = 600

# Patterns for a load's per-batch progress lines and errors, matched against lowercased console output.
_NUMBER = r"(\d{1,15})"
_PROGRESS_LINE = (
    rf"\[progress\]\s+\S+\s+batch={_NUMBER}\s+rows={_NUMBER}\s+in/s={_NUMBER}"
    rf"\s+processed/s={_NUMBER}\s+trigger_ms={_NUMBER}(?!\d)"
)
_PROGRESS_GROUPS = {"batch": 1, "batch_rows": 2, "processed_rate": 4, "batch_ms": 5}
_ERROR_WORDS = ("exception", "outofmemory")
_ENDING = "query terminated"
_ENDING_ERROR = "error=(?!none)"

# Runs with more batches than this exclude warm-up batches (those numbered below WARM_FROM_BATCH) from their metrics.
SHORT_RUN_BATCHES = 4
WARM_FROM_BATCH = 2


def lateness_stats(
    scored: DataFrame, limit_seconds: int = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Summarize valid events' lateness relative to the max preceding event time, per log partition and arrival day."""
    arrivals = materialize(
        accepted(scored).selectExpr(
            *POSITION,
            f"{utc_date('kafka_timestamp')} AS arrival_date",
            "unix_seconds(event_time) AS second",
        )
    )
    with_lateness = with_preceding_aggregates(
        arrivals,
        ["kafka_partition"],
        OFFSET_BLOCK,
        ["kafka_offset"],
        newest=Fold("max", "second"),
    ).selectExpr("*", "greatest(newest - second, 0) AS late_by")
    return with_lateness.groupBy("kafka_partition", "arrival_date").agg(
        *named_columns(
            records="count(*)",
            out_of_order="count_if(late_by > 0)",
            beyond_limit=f"count_if(late_by > {limit_seconds:d})",
            max_lateness_seconds="max(late_by)",
        )
    )


def throughput(console_lines: DataFrame) -> DataFrame:
    """Compute each run's steady-state throughput, lower median rate and batch time, and error count from its console log.

    Whether warm-up batches are included depends on the run's batch count. Each metric is computed with and without
    them and the right one is selected at the end, which avoids joining that count back to a long run's lines.
    """
    lines = materialize(_parse_console_lines(console_lines))
    batch_filters = {
        "all": "batch_rows > 0",
        "warm": f"batch_rows > 0 AND batch >= {WARM_FROM_BATCH}",
    }

    sum_exprs = {
        f"{subset}_sum_{column}": f"sum(CAST({column} AS DECIMAL(15,0))) FILTER (WHERE {condition})"
        for subset, condition in batch_filters.items()
        for column in ("batch_rows", "batch_ms")
    }
    run_totals = lines.groupBy("run_name").agg(
        *named_columns(
            batches=f"count_if({batch_filters['all']})",
            error_lines="count_if(is_error)",
            **sum_exprs,
        )
    )

    series = {
        f"{subset}_median_{column}": f"IF({condition}, {column}, NULL)"
        for subset, condition in batch_filters.items()
        for column in ("processed_rate", "batch_ms")
    }
    histogram = (
        lines.select("run_name", *named_columns(**series))
        .unpivot("run_name", list(series), "series", "value")
        .filter("value IS NOT NULL")
        .groupBy("run_name", "series", "value")
        .agg(*named_columns(occurrences="count(*)"))
    )
    medians = (
        median_bounds(histogram, ["run_name", "series"], magnitude_block("value"))
        .groupBy("run_name")
        .agg(
            *named_columns(
                **{
                    name: f"max(lower_middle) FILTER (WHERE series = '{name}')"
                    for name in series
                }
            )
        )
    )

    def steady_state_sql(metric: str) -> str:
        return f"IF(batches > {SHORT_RUN_BATCHES}, warm_{metric}, all_{metric})"

    metrics = named_columns(
        busy_rows_s=rate_per_second(
            steady_state_sql("sum_batch_rows"),
            steady_state_sql("sum_batch_ms"),
            ticks_per_second=1000,
        ),
        median_processed_rows_s=steady_state_sql("median_processed_rate"),
        median_batch_ms=steady_state_sql("median_batch_ms"),
    )
    return (
        run_totals.join(medians, "run_name", "left")
        .select("run_name", "batches", *metrics, "error_lines")
        .fillna(0)
    )


def _parse_console_lines(console_lines: DataFrame) -> DataFrame:
    """Extract each line's progress metrics (null for non-progress lines) and an ``is_error`` flag."""
    group_refs = " ".join(f"${group}" for group in _PROGRESS_GROUPS.values())
    progress_match = f"regexp_substr(text, r'{_PROGRESS_LINE}')"
    terminated_with_error = f"contains(text, '{_ENDING}') AND substr(text, instr(text, '{_ENDING}')) RLIKE '{_ENDING_ERROR}'"
    parsed_columns = named_columns(
        figures=f"split(regexp_replace({progress_match}, r'{_PROGRESS_LINE}', '{group_refs}'), ' ')",
        is_error=" OR ".join(
            [
                *(f"contains(text, '{word}')" for word in _ERROR_WORDS),
                terminated_with_error,
            ]
        ),
    )
    metric_exprs = {
        name: f"try_cast(get(figures, {index}) AS BIGINT)"
        for index, name in enumerate(_PROGRESS_GROUPS)
    }
    lines = console_lines.selectExpr("run_name", "lower(line_text) AS text").select(
        "run_name", *parsed_columns
    )
    return lines.select("run_name", *named_columns(**metric_exprs), "is_error")


def ingestion_rates(samples: DataFrame) -> DataFrame:
    """Return each monitoring sample's lag, and the Kafka and ledger rows per second since the previous sample."""
    with_previous = with_preceding_aggregates(
        samples,
        keys=["monitor_id"],
        block="shiftright(sample_no, 14)",
        order=["sample_no"],
        previous=Fold(
            "max", "struct(sample_no, sampled_at, kafka_total, ledger_total)"
        ),
    ).selectExpr(
        "*", "unix_micros(sampled_at) - unix_micros(previous.sampled_at) AS elapsed"
    )
    rates = {
        f"{counter}_rows_s": rate_per_second(
            f"{counter}_total - previous.{counter}_total", "elapsed", 1_000_000
        )
        for counter in ("kafka", "ledger")
    }
    return with_previous.select(
        "monitor_id",
        "sample_no",
        "sampled_at",
        *named_columns(lag_rows="kafka_total - ledger_total", **rates),
    )
