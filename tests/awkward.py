"""A small source folder full of odd rows. All of it is made up, and much is corrupted on purpose."""

import json
import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.rows import (
    DAY,
    HEADER,
    create_arrow_table,
    timestamp_at,
    event,
    fact,
    ledger_entry,
)
from tillstream import schemas
from tillstream.operators.rollups import ROLLUPS
from tillstream.plans.inputs import AS_OF

TABLES = (
    schemas.LOG,
    schemas.INBOX_LINES,
    schemas.EXPORT_ROWS,
    schemas.FACTS,
    schemas.QUARANTINE,
    schemas.LEDGER,
    schemas.CHECK_HISTORY,
    schemas.JOB_LOG_LINES,
    schemas.MONITOR_SAMPLES,
)
PARTIAL_ROLLUPS = tuple(
    schemas.Table(
        f"partial_{rollup.table.name}",
        {name: rollup.table.columns[name] for name in rollup.columns},
    )
    for rollup in ROLLUPS
)

EDGE_CASE_FIELDS = {
    "event_time": [
        "2019-02-30 10:00:00",
        "2019-10-15T10:00:00Z",
        " 2019-10-15 10:00:01 UTC ",
        "2019-10-15 10:00:00.5 UTC",
        "2019-10-15 10:00:00\n",
        "2019-10-15 10:00:00 UTC UTC",
        "2019-10-15 25:00:00",
        "1969-12-31 23:59:59",
        "1500-03-01 00:00:00",
        "2019-1-5 1:00:00",
    ],
    "event_type": ["VIEW", " Cart ", "wish", "purchase\t"],
    "product_id": [
        "+011",
        "-1",
        "0",
        "12.0",
        "9223372036854775807",
        "9223372036854775808",
        "١٢",
    ],
    "category_id": ["023", "2e3", "n/a"],
    "category_code": ["Garden.Hose", "a..b", ".x", "y.", "électro.ménager", "one"],
    "brand": [" VERDO ", "ŽUVA", 'say "hi", twice', "unknown", "x "],
    "price": [
        *"0 -0 1.005 .5 5. 25e-1 -3 NaN Infinity -Infinity 1d".split(),
        " 7 ",
        "99999999.995",
    ],
    "user_id": [" 2 ", "002", "-1", "0", "guest"],
    "user_session": ["S1", " s1 ", "s,2", "会话"],
}
MALFORMED_JSON = ['{"event_time": "2019-10', '{"Brand": "x"}', '{"brand": "x"} y']
EDGE_CASE_PAYLOADS = [None, "", " ", "{}", "[]", "null", "plain", *MALFORMED_JSON]
EDGE_CASE_SIGNATURES = [
    "",
    "junk",
    "0:9-3",
    "0:1-2-3; 1:1-2",
    "1:5-9;1:7-12;x",
    "99999999999:1-2",
    "7:40000-5000000000000",
]
FILE_NAMES = [
    "b.csv",
    "a b+c%41.csv",
    "_hidden.csv",
    "../up.csv",
    "ü:[x]*.csv",
    "half.csv.tmp",
    "UPPER.CSV",
]


def write_tables(output_dir: Path, tables: dict[schemas.Table, list[dict]]) -> str:
    """Write each table as three Parquet files, so that results cannot depend on row order or a single input file."""
    for table in (*TABLES, *PARTIAL_ROLLUPS):
        (output_dir / f"{table.name}.parquet").mkdir()
        for part in range(3):
            rows = create_arrow_table(table.ddl, tables.get(table, [])[part::3])
            pq.write_table(
                rows, output_dir / f"{table.name}.parquet" / f"{part}.parquet"
            )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[schemas.Table, list[dict]]:
    rng = random.Random(seed)
    builders = (
        _generate_log_rows,
        _generate_inbox_rows,
        _generate_export_rows,
        _generate_fact_rows,
        _generate_quarantine_rows,
        _generate_ledger_rows,
        _generate_check_history_rows,
        _generate_console_rows,
        _generate_monitor_rows,
    )
    tables = {table: build(rng) for table, build in zip(TABLES, builders, strict=True)}
    return tables | dict.fromkeys(
        PARTIAL_ROLLUPS,
        [_generate_partial_rollup_row(rng, row) for row in tables[schemas.FACTS]] * 2,
    )


def _generate_partial_rollup_row(rng: random.Random, row: dict) -> dict:
    counts = {
        name: rng.choice([0, 1, 2**40])
        for name in ("events", "views", "carts", "purchases")
    }
    timestamps = {
        "first_event": row["event_time"],
        "last_event": row["event_time"] + timedelta(days=rng.choice([0, 3])),
    }
    return {
        **row,
        **counts,
        **timestamps,
        "revenue": Decimal(rng.choice(["0", "-0.01", "1e25"])),
    }


def _random_seconds(rng: random.Random) -> int:
    return rng.choice([-15, -1, 0, 0, 0, 1, 2, 8]) * DAY + rng.choice(
        [0, 0, 1, 2, 3_599, 3_600, 50_399, 50_400]
    )


def _generate_event(rng: random.Random) -> dict:
    fields = event(
        _random_seconds(rng),
        rng.choice(schemas.EVENT_TYPES),
        user_id=rng.choice("12"),
        user_session=rng.choice(["s1", "s2", None, " "]),
        price=f"{rng.randrange(1, 9000) / 100:.2f}",
    )
    for field in rng.sample(sorted(EDGE_CASE_FIELDS), rng.choice([0, 1, 1, 2])):
        fields[field] = rng.choice([*EDGE_CASE_FIELDS[field], None, "", " "])
    return fields


def _generate_payload(rng: random.Random) -> str | None:
    return (
        rng.choice(EDGE_CASE_PAYLOADS)
        if rng.random() < 0.1
        else json.dumps(_generate_event(rng))
    )


def _generate_offsets(rng: random.Random, count: int) -> list[int]:
    """Sample non-contiguous offsets around powers of two, where split boundaries are likely to fall."""
    return rng.sample(
        [*range(200), *range(16_284, 16_484), *range(65_500, 65_600)], count
    )


def _generate_log_rows(rng: random.Random) -> list[dict]:
    return [
        {
            "kafka_partition": partition,
            "kafka_offset": offset,
            "kafka_timestamp": timestamp_at(rng.choice([0, DAY]) + rng.random() * 40),
            "raw_value": _generate_payload(rng),
        }
        for partition in (0, 2, 10)
        for offset in _generate_offsets(rng, 250)
    ]


def _generate_inbox_rows(rng: random.Random) -> list[dict]:
    def format_csv_field(value: str | None) -> str:
        text = (value or "").replace("\n", "\r")
        return (
            '"{}"'.format(text.replace('"', '""'))
            if "," in text or rng.random() < 0.1
            else text
        )

    def generate_csv_line() -> str:
        fields = [format_csv_field(value) for value in _generate_event(rng).values()]
        edge_cases = [
            "",
            "\r",
            HEADER,
            ",".join(fields[:4]),
            ",".join(fields * 2),
            ",,,",
        ]
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.08
            else ",".join(fields) + rng.choice(["", "", "\r"])
        )

    files = {
        name: [
            rng.choice([HEADER, f"﻿{HEADER}\r"]),
            *(generate_csv_line() for _ in range(70)),
        ]
        for name in FILE_NAMES
    }
    files |= {"stock.csv": ["shelf,units", HEADER, "1,2"], "quiet.csv": [HEADER]}
    files |= {"foreign.csv": ["x"], "blank.csv": [""]}
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def _generate_export_rows(rng: random.Random) -> list[dict]:
    return [
        {"row_no": row_no, **_generate_event(rng)}
        for row_no in rng.sample(range(-40_000, 90_000), 600)
    ]


def _generate_fact_rows(rng: random.Random) -> list[dict]:
    rows = [
        fact(
            _random_seconds(rng) if rng.random() < 0.99 else -20_000 * DAY,
            rng.choice(["view", "view", "view", "cart", "cart", "purchase", "View"]),
            price=rng.choice(["0", "-2.50", "0.05", "10.00", "10.00", "99999999.99"]),
            user_id=user_id,
            user_session=rng.choice(
                [
                    "",
                    "s1",
                    "S1",
                    f"u{user_id}",
                    f"u{user_id}-{rng.randrange(4)}",
                    f"u{user_id + 1}-0",
                ]
            ),
            category_id=rng.choice([22, 22, 22, 0]),
            product_id=rng.choice([11, 11, 11, 0]),
            primary_category=rng.choice(
                ["electronics", "electronics", "unknown", "", "*", "é"]
            ),
            sub_category=rng.choice(["handset", "unknown"]),
            brand=rng.choice(["quorendra", "ulmursko", "unknown", *"abcdeEé😀ｚ", ""]),
            dq_flags=rng.choice(
                [
                    [],
                    [],
                    ["zero_price"],
                    ["missing_brand", None, "missing_brand", "zero_price"],
                ]
            ),
            kafka_partition=partition,
            kafka_offset=offset,
            ingested_at=timestamp_at(rng.randrange(3)),
        )
        for partition in (0, 1, 2)
        for offset in _generate_offsets(rng, 400)
        for user_id in [
            rng.choice(
                [
                    1,
                    1,
                    0,
                    -1,
                    rng.randrange(2, 90),
                    rng.randrange(2, 90),
                    rng.randrange(2, 90),
                ]
            )
        ]
    ]
    return rows + rng.sample(rows, 60)


def _generate_quarantine_rows(rng: random.Random) -> list[dict]:
    ages = [
        timedelta(days=days, microseconds=micros)
        for days in (-1, 1, 30, 70)
        for micros in (-1, 0, 1)
    ]
    rows = [
        {
            "quarantined_at": AS_OF - age,
            "reject_reason": rng.choice(
                ["invalid_price", "Invalid_price", "retired_rule"]
            ),
            "kafka_partition": 0,
            "kafka_offset": offset,
            "kafka_timestamp": timestamp_at(0),
            "raw_value": _generate_payload(rng),
        }
        for offset in _generate_offsets(rng, 50)
        for age in rng.sample(ages, rng.choice([1, 2]))
    ]
    return rows + rows[:5]


def _generate_ledger_rows(rng: random.Random) -> list[dict]:
    signatures = [
        ";".join(
            f"{rng.choice([0, 1, 2, 10])}:{start}-{start + rng.randrange(40)}"
            for start in _generate_offsets(rng, 3)
        )
        for _ in range(25)
    ]
    query_names = ["shop_clean"] * 5 + ["x"]
    return [
        ledger_entry(
            signature,
            rng.randrange(50),
            rng.randrange(3),
            1,
            query_name=rng.choice(query_names),
        )
        for signature in [
            *signatures,
            *signatures[:3],
            *EDGE_CASE_SIGNATURES,
            "2:150-16300",
        ]
    ]


def _generate_check_history_rows(rng: random.Random) -> list[dict]:
    return [
        {
            "checked_at": AS_OF
            - timedelta(days=rng.choice([1, 1, 180, 240]), seconds=rng.randrange(2)),
            "dag_id": rng.choice(["data_quality", "Data_quality"]),
            "run_id": f"run-{rng.randrange(12)}",
            "check_name": rng.choice(["a", "B", "é"]),
            "category": rng.choice(["quality", "health"]),
            "status": rng.choice(["ok", "ok", "warn", "fail", "FAIL"]),
            "observed": rng.choice([0.0, 1.5, float("nan"), float("inf")]),
            "expected": rng.choice(["0", ""]),
            "detail": rng.choice(["", "x"]),
        }
        for _ in range(400)
    ]


def _generate_console_rows(rng: random.Random) -> list[dict]:
    def generate_progress_line() -> str:
        return (
            f"job-1 | [Progress]\tq  batch={rng.randrange(4)} rows={rng.choice([0, 1, 5, 7_000])} in/s=1 "
            f"processed/s={rng.choice([0, 9, 10, 1000, 1001, 10**14])} trigger_ms={rng.choice([0, 400, 2_000])}"
        )

    def generate_log_line() -> str:
        termination_lines = [
            "query terminated error=None",
            "query terminated error=none error=x",
        ]
        return (
            generate_progress_line()
            if rng.random() < 0.7
            else rng.choice(["", "OUTOFMEMORY", *termination_lines, "[progress] q ba"])
        )

    return [
        {"run_name": f"run-{run}", "line_no": line_no, "line_text": generate_log_line()}
        for run in range(1, 20)
        for line_no in range(run)
    ]


def _generate_monitor_rows(rng: random.Random) -> list[dict]:
    return [
        {
            "monitor_id": monitor_id,
            "sample_no": sample_no,
            "sampled_at": timestamp_at(rng.choice([0, 0.5, 2, 4])),
            "kafka_total": rng.randrange(20),
            "ledger_total": rng.choice([None, rng.randrange(20), rng.randrange(20)]),
        }
        for monitor_id, count in enumerate([1, 2, 60])
        for sample_no in _generate_offsets(rng, count)
    ]
