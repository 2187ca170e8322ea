"""Queries for each stage from log records to facts: parsing, casting, validation and deduplication."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import scoring
from tillstream.operators.checks import row_count
from tillstream.operators.dedup import current_keys, deduplicate_events
from tillstream.plans import inputs
from tillstream.plans import shared_sql as sql
from tillstream.schemas import FACTS, POSITION, QUARANTINE, SOURCE_FIELDS

PARSE_LOG_RECORDS_SQL = f"""
SELECT kafka_partition, kafka_offset, coalesce({sql.FIELD_LIST}) IS NULL AS json_malformed, {sql.FIELD_LIST}
FROM {sql.parse_payload_sql("event_log")}"""


def parse_log_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each log record's payload into nine string fields and flag malformed payloads."""
    parsed_df = scoring.parse_payloads(inputs.read_log_for_parsing(spark, sf_dir))
    return parsed_df.select(*POSITION, "json_malformed", *SOURCE_FIELDS)


TYPE_LOG_RECORDS_SQL = f"WITH {sql.LOG_CTES} SELECT kafka_partition, kafka_offset, {sql.FIELD_LIST} FROM typed"


def type_log_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean and cast each log record's nine fields; unparsable values become null."""
    typed_df = scoring.cast_fields(
        scoring.parse_payloads(inputs.read_log_for_parsing(spark, sf_dir))
    )
    return typed_df.select(*POSITION, *SOURCE_FIELDS)


VALIDATE_LOG_RECORDS_SQL = f"WITH {sql.LOG_CTES} SELECT kafka_partition, kafka_offset, reject_reason FROM judged"


def validate_log_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first validation rule that each log record fails, or null if the record is valid."""
    return inputs.scored_log(spark, sf_dir).select(*POSITION, "reject_reason")


SCORE_VALID_EVENTS_SQL = f"WITH {sql.LOG_CTES} SELECT {sql.EVENT_LIST} FROM scored"


def score_valid_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the valid log records as fact rows, including duplicates."""
    return scoring.valid_events(inputs.scored_log(spark, sf_dir))


QUARANTINE_REJECTS_SQL = f"""
WITH {sql.LOG_CTES}
SELECT reject_reason, kafka_partition, kafka_offset, kafka_timestamp, raw_value
FROM judged WHERE reject_reason IS NOT NULL"""


def quarantine_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the rejected log records to a quarantine table, for audit and replay, and return it."""
    store = inputs.create_scratch_store(spark, sf_dir, empty=[QUARANTINE])
    with store.change() as txn:
        txn.append(
            QUARANTINE,
            scoring.rejected_records(
                inputs.scored_log(spark, sf_dir), datetime.now(UTC)
            ),
        )
    return store.read(QUARANTINE)


DEDUP_LOG_EVENTS_SQL = f"""
WITH {sql.LOG_CTES} SELECT {sql.EVENT_LIST} FROM ({sql.dedup_events_sql("kafka_partition, kafka_offset")})"""


def dedup_log_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the log's valid events as a single batch, keeping the first by partition and offset."""
    return deduplicate_events(score_valid_events(spark, sf_dir))


CURRENT_FACTS_SQL = sql.latest_records_sql("event_facts")


def current_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fact table deduplicated by storage key (last write wins), which all analytics build on."""
    return inputs.facts(spark, sf_dir)


CURRENT_FACT_COUNT_SQL = f"WITH {sql.FACTS_CTE} SELECT count(*) AS facts FROM facts"


def current_fact_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deduplicated fact count, which equals the number of distinct storage keys."""
    return row_count(current_keys(inputs.read(spark, sf_dir, FACTS)), "facts")
