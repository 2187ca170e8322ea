"""Test load telemetry against hand-computed values. The console log lines are synthetic."""

from tests.rows import (
    DAY,
    START,
    timestamp_at,
    event,
    create_df,
    records,
    collect_sorted_tuples,
)
from tillstream.operators import telemetry
from tillstream.operators.ledger import BLOCK_OFFSETS
from tillstream.operators.scoring import score_records
from tillstream.schemas import JOB_LOG_LINES, LOG, MONITOR_SAMPLES


def progress(batch_id: int, rows: int = 100) -> str:
    return f"app | [progress] q batch={batch_id} rows={rows} in/s=1 processed/s={10 * batch_id} trigger_ms={100 + batch_id}"


def test_throughput_excludes_warmup_batches_only_for_long_runs(spark):
    lines_by_run = {
        "failed": [
            "QUERY TERMINATED error=disk",
            "query terminated error=none",
            "error=x query terminated",
        ],
        "long": [progress(batch_id) for batch_id in range(5)],
        "short": [
            *(progress(batch_id) for batch_id in range(4)),
            progress(4, rows=0),
            "java.lang.OutOfMemoryError",
        ],
    }
    lines_df = create_df(
        spark,
        JOB_LOG_LINES,
        (
            {"run_name": run, "line_text": line}
            for run in lines_by_run
            for line in lines_by_run[run]
        ),
    )
    assert collect_sorted_tuples(telemetry.throughput(lines_df)) == [
        ("failed", 0, 0, 0, 0, 1),
        ("long", 5, 971, 30, 103, 0),
        ("short", 4, 985, 10, 101, 1),
    ]


def test_lateness_is_measured_against_valid_records_across_days_and_blocks(spark):
    first_day = records([event(601), event(DAY, user_id="guest"), event(1)])
    next_day = records([event(0)], first_offset=3 * BLOCK_OFFSETS, second=DAY)
    assert collect_sorted_tuples(
        telemetry.lateness_stats(
            score_records(create_df(spark, LOG, first_day + next_day))
        )
    ) == [
        (0, START.date(), 2, 1, 0, 600),
        (0, timestamp_at(DAY).date(), 1, 1, 1, 601),
    ]


def test_ingestion_rates_round_half_even_and_are_null_without_elapsed_time(spark):
    readings = [(1, 0, 0, 0), (2, 2, 5, 3), (50_000, 4, 0, None), (50_001, 4, 9, 9)]
    samples = (
        {
            "monitor_id": 1,
            "sample_no": sample_no,
            "sampled_at": timestamp_at(second),
            "kafka_total": kafka_total,
            "ledger_total": ledger_total,
        }
        for sample_no, second, kafka_total, ledger_total in readings
    )
    rates_df = telemetry.ingestion_rates(create_df(spark, MONITOR_SAMPLES, samples))
    assert collect_sorted_tuples(
        rates_df, "sample_no", "kafka_rows_s", "ledger_rows_s"
    ) == [
        (1, None, None),
        (2, 2, 2),
        (50_000, -2, None),
        (50_001, None, None),
    ]
