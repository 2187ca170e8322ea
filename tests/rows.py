"""Builders for small test tables. All users, sessions, brands and prices in the tests are synthetic."""

import json
import os
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.schemas import FACTS, LOG, SOURCE_FIELDS, Table

START = datetime(2019, 10, 15, 10, tzinfo=UTC)
HOUR, DAY = 3_600, 86_400
HEADER = ",".join(SOURCE_FIELDS)


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def event(second: int = 0, event_type: str | None = "view", **fields: object) -> dict:
    """Build a valid raw event with all nine source fields as strings."""
    return {
        "event_time": f"{timestamp_at(second):%Y-%m-%d %H:%M:%S} UTC",
        "event_type": event_type,
        "product_id": "11",
        "category_id": "22",
        "category_code": "garden.hose",
        "brand": "verdo",
        "price": "10.00",
        "user_id": "1",
        "user_session": "s1",
        **fields,
    }


def csv_line(fields: dict) -> str:
    return ",".join(fields[name] or "" for name in SOURCE_FIELDS)


def write_csv(path: Path, events: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in [HEADER, *map(csv_line, events)]))


def records(
    payloads: Iterable[dict | str | None],
    first_offset: int = 0,
    partition: int = 0,
    second: int = 0,
) -> list[dict]:
    """Build Kafka records with consecutive offsets, serializing dicts as JSON and leaving other payloads unchanged."""
    return [
        {
            "kafka_partition": partition,
            "kafka_offset": offset,
            "kafka_timestamp": timestamp_at(second),
            "raw_value": json.dumps(payload) if isinstance(payload, dict) else payload,
        }
        for offset, payload in enumerate(payloads, first_offset)
    ]


def fact(
    second: float = 0, event_type: str = "view", price: str = "10.00", **columns: object
) -> dict:
    event_time = timestamp_at(second)
    return {
        "event_time": event_time,
        "event_date": event_time.date(),
        "event_hour": event_time.replace(minute=0, second=0),
        "hour_of_day": event_time.hour,
        "day_of_week": event_time.isoweekday(),
        "event_type": event_type,
        "product_id": 11,
        "category_id": 22,
        "category_code": "garden.hose",
        "primary_category": "garden",
        "sub_category": "hose",
        "category_depth": 2,
        "brand": "verdo",
        "price": Decimal(price),
        "user_id": 1,
        "user_session": "s1",
        "dq_flags": [],
        "kafka_partition": 0,
        "ingested_at": START,
        **columns,
    }


def assign_offsets(facts: Iterable[dict]) -> list[dict]:
    """Assign consecutive Kafka offsets to fact rows, preserving any existing offsets."""
    return [{"kafka_offset": offset, **row} for offset, row in enumerate(facts)]


def ledger_entry(
    signature: str,
    valid: int = 0,
    quarantined: int = 0,
    duplicates: int = 0,
    **columns: object,
) -> dict:
    return {
        "query_name": "shop_clean",
        "batch_id": 0,
        "signature": signature,
        "total_rows": valid + quarantined + duplicates,
        "valid_rows": valid,
        "quarantined_rows": quarantined,
        "duplicates_removed": duplicates,
        "processed_at": START,
        **columns,
    }


def create_arrow_table(ddl: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(ddl)))


def create_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema if isinstance(schema, str) else schema.ddl, rows)
    )


def create_facts_df(spark: SparkSession, facts: Iterable[dict]) -> DataFrame:
    return create_df(spark, FACTS, assign_offsets(facts))


def add_parquet_file(directory: Path, rows: Iterable[dict], table: Table = LOG) -> Path:
    """Write a Parquet file that a streaming source will read after the directory's existing files."""
    directory.mkdir(parents=True, exist_ok=True)
    file_index = (
        max((int(file.stem) for file in directory.glob("*.parquet")), default=0) + 1
    )
    path = directory / f"{file_index:04d}.parquet"
    pq.write_table(create_arrow_table(table.ddl, rows), directory / "_writing")
    os.utime(directory / "_writing", (timestamp_at(file_index).timestamp(),) * 2)
    return (directory / "_writing").rename(path)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting columns. Timestamps stay timezone-aware."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_single_row(df: DataFrame) -> dict:
    (row,) = df.toArrow().to_pylist()
    return row
