"""Explicit schemas for every table, and the keys they share. Schemas are never inferred."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillstream.functions.numbers import MONEY

# The nine source event fields in CSV column order, and the event types in funnel order.
SOURCE_FIELDS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)
EVENT_TYPES = ("view", "cart", "purchase")

# A record's position in the log.
POSITION = ("kafka_partition", "kafka_offset")
# Records that match on these columns are duplicates of the same event.
DEDUP_KEY = ("event_time", "event_type", "product_id", "user_id", "user_session")
# Stored facts that match on these columns are versions of the same row; the highest VERSION is current.
STORAGE_KEY = (
    "event_type",
    "event_date",
    "category_id",
    "product_id",
    "user_id",
    "event_time",
    "user_session",
)
VERSION = ("ingested_at", *POSITION)


def ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and its file layout in a store.

    ``split_by_day`` partitions by ``event_date``; ``split_by_month_of`` partitions by the month of the given timestamp
    column. ``small_days`` indicates that daily row counts do not grow with traffic. The ``looked_up_by`` columns get
    Bloom filters, so that point lookups skip files that do not contain the value.
    """

    name: str
    columns: dict[str, str]
    split_by_day: bool = False
    split_by_month_of: str | None = None
    sort_by: tuple[str, ...] = ()
    small_days: bool = False
    looked_up_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ddl(self.columns)

    @property
    def partition_column(self) -> str | None:
        if self.split_by_day:
            return "event_date"
        return "month" if self.split_by_month_of else None

    def align(self, df: DataFrame) -> DataFrame:
        """Select and cast this table's columns in schema order. Raise ValueError if any are missing."""
        input_columns = set(df.columns)
        missing = [name for name in self.columns if name not in input_columns]
        if missing:
            raise ValueError(
                f"rows for {self.name} lack the columns {', '.join(missing)}"
            )
        return df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            )
        )


SOURCE_COLUMNS = dict.fromkeys(SOURCE_FIELDS, "STRING")
_POSITION_COLUMNS = {"kafka_partition": "INT", "kafka_offset": "BIGINT"}

LOG = Table(
    "event_log",
    {
        **_POSITION_COLUMNS,
        "kafka_timestamp": "TIMESTAMP",
        "record_key": "STRING",
        "raw_value": "STRING",
    },
)
# The log as written by file ingestion, which adds each record's source file name and line number.
FILE_LOG = Table(
    LOG.name,
    {**LOG.columns, "file_name": "STRING", "line_no": "BIGINT"},
    sort_by=POSITION,
)

INGESTED_FILES = Table(
    "ingested_files",
    {
        "batch_name": "STRING",
        "name_on_disk": "STRING",
        "file_name": "STRING",
        "accepted": "BOOLEAN",
        "lines": "BIGINT",
        "signature": "STRING",
        "ingested_at": "TIMESTAMP",
    },
)

FACTS = Table(
    "event_facts",
    {
        "event_time": "TIMESTAMP",
        "event_date": "DATE",
        "event_hour": "TIMESTAMP",
        "hour_of_day": "INT",
        "day_of_week": "INT",
        "event_type": "STRING",
        "product_id": "BIGINT",
        "category_id": "BIGINT",
        "category_code": "STRING",
        "primary_category": "STRING",
        "sub_category": "STRING",
        "category_depth": "INT",
        "brand": "STRING",
        "price": "DECIMAL(10,2)",
        "user_id": "BIGINT",
        "user_session": "STRING",
        "dq_flags": "ARRAY<STRING>",
        **_POSITION_COLUMNS,
        "ingested_at": "TIMESTAMP",
    },
    split_by_day=True,
    sort_by=STORAGE_KEY,
    looked_up_by=("user_id",),
)
# The fact columns before the ingestion timestamp is added.
EVENT_COLUMNS = tuple(name for name in FACTS.columns if name != "ingested_at")

QUARANTINE = Table(
    "event_quarantine",
    {
        "quarantined_at": "TIMESTAMP",
        "reject_reason": "STRING",
        **_POSITION_COLUMNS,
        "kafka_timestamp": "TIMESTAMP",
        "raw_value": "STRING",
    },
    split_by_month_of="quarantined_at",
    sort_by=("reject_reason", "quarantined_at", *POSITION),
)

LEDGER = Table(
    "batch_ledger",
    {
        "query_name": "STRING",
        "batch_id": "BIGINT",
        "signature": "STRING",
        "total_rows": "BIGINT",
        "valid_rows": "BIGINT",
        "quarantined_rows": "BIGINT",
        "duplicates_removed": "BIGINT",
        "processed_at": "TIMESTAMP",
    },
)

CHECK_HISTORY = Table(
    "dq_history",
    {
        "checked_at": "TIMESTAMP",
        "dag_id": "STRING",
        "run_id": "STRING",
        "check_name": "STRING",
        "category": "STRING",
        "status": "STRING",
        "observed": "DOUBLE",
        "expected": "STRING",
        "detail": "STRING",
    },
    split_by_month_of="checked_at",
    sort_by=("checked_at",),
)

HOURLY_FUNNEL = Table(
    "hourly_funnel",
    {
        "window_start": "TIMESTAMP",
        "window_end": "TIMESTAMP",
        "event_type": "STRING",
        "events": "BIGINT",
        "revenue": "DOUBLE",
        "event_date": "DATE",
    },
    split_by_day=True,
    small_days=True,
)

# Record counts added so far by each batch of a resumed load, tagged with the batch's ingestion timestamp.
RESUME_COUNTS = Table(
    "resume_tallies",
    {
        "event_date": "DATE",
        "event_type": "STRING",
        "records": "BIGINT",
        "ingested_at": "TIMESTAMP",
    },
)

OUTBOX = Table(
    "outbox",
    {"row_no": "BIGINT", "topic": "STRING", "key": "BINARY", "value": "BINARY"},
)
SENT_BATCHES = Table(
    "sent_batches", {"topic": "STRING", "last_row_no": "BIGINT", "sent_at": "TIMESTAMP"}
)

DRY_RUN_REPORTS = Table(
    "dry_run_reports",
    {
        "batch_id": "BIGINT",
        "total": "BIGINT",
        "valid": "BIGINT",
        "quarantined": "BIGINT",
        "duplicates": "BIGINT",
        "balanced": "BOOLEAN",
        "outcomes": "ARRAY<STRUCT<outcome: STRING, records: BIGINT, flagged_records: BIGINT>>",
        "valid_examples": "ARRAY<STRING>",
        "reject_examples": "ARRAY<STRING>",
        "flagged_examples": "ARRAY<STRING>",
    },
)

STREAM_PROGRESS = Table(
    "stream_progress",
    {
        "query_name": "STRING",
        "run_id": "STRING",
        "event": "STRING",
        "occurred_at": "TIMESTAMP",
        "batch_id": "BIGINT",
        "input_rows": "BIGINT",
        "input_rows_s": "DOUBLE",
        "processed_rows_s": "DOUBLE",
        "trigger_ms": "BIGINT",
        "error": "STRING",
    },
)

CHART_DATA = Table(
    "chart_data",
    {
        "chart": "STRING",
        "label": "STRING",
        "amount": MONEY,
        "ignored_filters": "STRING",
    },
)
CARDS = Table(
    "cards",
    {
        "scope": "STRING",
        "primary_category": "STRING",
        "events": "BIGINT",
        "revenue": MONEY,
        **dict.fromkeys(("users", "sessions", "views", "carts", "purchases"), "BIGINT"),
        **dict.fromkeys(
            (
                "view_to_cart",
                "cart_to_purchase",
                "view_to_purchase",
                "abandonment_rate",
            ),
            "DOUBLE",
        ),
    },
)

MONITOR_SAMPLES = Table(
    "monitor_samples",
    {
        "monitor_id": "BIGINT",
        "sample_no": "BIGINT",
        "sampled_at": "TIMESTAMP",
        "kafka_total": "BIGINT",
        "ledger_total": "BIGINT",
    },
)

EXPORT_ROWS = Table("export_rows", {"row_no": "BIGINT", **SOURCE_COLUMNS})
INBOX_LINES = Table(
    "inbox_lines", {"file_name": "STRING", "line_no": "BIGINT", "line_text": "STRING"}
)
JOB_LOG_LINES = Table(
    "job_log_lines", {"run_name": "STRING", "line_no": "BIGINT", "line_text": "STRING"}
)
