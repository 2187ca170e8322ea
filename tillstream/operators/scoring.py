"""Turn raw payloads into validated events: parse, clean and cast, validate, then derive the fact columns.

Every step is a per-row projection. Scoring never drops a row or raises on a value, so bad input cannot fail a load.
Columns that a step does not use are passed through.
"""

import secrets
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, from_json, lit

from tillstream.functions.clock import HOUR, time_bucket_start, utc_date, utc_hour
from tillstream.functions.sql import literal, is_in
from tillstream.functions.text import (
    trim_to_null,
    is_finite,
    to_decimal,
    to_id,
    to_price,
    to_time,
)
from tillstream.schemas import (
    EVENT_TYPES,
    POSITION,
    QUARANTINE,
    SOURCE_COLUMNS,
    SOURCE_FIELDS,
    ddl,
)

UNKNOWN = "unknown"
LOWERCASE_FIELDS = ("event_type", "category_code", "brand")
# The smallest price that overflows the fact table's DECIMAL(10,2).
PRICE_LIMIT = 99_999_999.995

_FIELD_PARSERS = {
    "event_time": to_time,
    "product_id": to_id,
    "category_id": to_id,
    "price": to_price,
    "user_id": to_id,
}


def _is_missing(field: str) -> str:
    return f"{field}_text IS NULL"


def _is_unparseable(field: str) -> str:
    return f"({field}_text IS NOT NULL AND {field} IS NULL)"


# Reject reasons and their conditions, in evaluation order.
REJECT_RULES = {
    "malformed_json": "json_malformed",
    "invalid_timestamp": "event_time IS NULL",
    "invalid_event_type": f"({is_in('event_type', EVENT_TYPES)}) IS NOT TRUE",
    "missing_product_id": _is_missing("product_id"),
    "invalid_product_id": _is_unparseable("product_id"),
    "missing_user_id": _is_missing("user_id"),
    "invalid_user_id": _is_unparseable("user_id"),
    "invalid_category_id": _is_unparseable("category_id"),
    "invalid_price": f"{_is_unparseable('price')} OR NOT {is_finite('price')} OR price >= {PRICE_LIMIT}D",
    "negative_price": "price < 0",
    "missing_price_on_purchase": f"event_type = 'purchase' AND {_is_missing('price')}",
}

# Non-fatal data quality flags for valid events, in the order they appear in ``dq_flags``.
SOFT_FLAGS = {
    "missing_user_session": "user_session IS NULL",
    "missing_brand": "brand IS NULL",
    "missing_category_code": "category_code IS NULL",
    "missing_price": "price IS NULL",
    "zero_price": "price = 0",
}

# The envelope's field name is randomized so that a payload cannot close or reopen the envelope by JSON injection.
_SENTINEL_FIELD = f"seal_{secrets.token_hex(7)}"
_ENVELOPE_SCHEMA = f"{_SENTINEL_FIELD} ARRAY<STRUCT<{ddl(SOURCE_COLUMNS)}, {_SENTINEL_FIELD} BOOLEAN>>, broken STRING"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_payloads(records: DataFrame) -> DataFrame:
    """Parse ``raw_value`` into the nine source fields as strings, and add ``json_malformed``.

    Spark ignores anything after the first JSON value, so the payload is wrapped in an envelope with a two-element
    array: the payload, then a sentinel. Anything but a single object corrupts the envelope or shifts the sentinel.
    Extracting the fields with a generator also stops Catalyst from duplicating the parsing in every downstream filter.
    """
    envelope = concat(
        lit(f'{{"{_SENTINEL_FIELD}":['),
        "raw_value",
        lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    elements = f"envelope.{_SENTINEL_FIELD}"
    payload = f"CASE WHEN envelope.broken IS NULL AND get({elements}, 1).{_SENTINEL_FIELD} THEN slice({elements}, 1, 1) END"
    parsed = records.withColumn(
        "envelope", from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON)
    )
    return _flag_empty_as_malformed(
        parsed.selectExpr("* EXCEPT (envelope)", f"inline_outer({payload})").drop(
            _SENTINEL_FIELD
        )
    )


def _flag_empty_as_malformed(parsed: DataFrame) -> DataFrame:
    return parsed.selectExpr(
        "*", f"coalesce({', '.join(SOURCE_FIELDS)}) IS NULL AS json_malformed"
    )


def cast_fields(parsed: DataFrame) -> DataFrame:
    """Clean the nine source fields and cast them to their target types.

    Each cast field keeps its cleaned string in ``<field>_text``, to distinguish missing values from unparseable ones.
    """

    def clean_field(field: str) -> str:
        if field in _FIELD_PARSERS:
            return f"{trim_to_null(field)} AS {field}_text"
        return (
            f"lower({trim_to_null(field)}) AS {field}"
            if field in LOWERCASE_FIELDS
            else f"{trim_to_null(field)} AS {field}"
        )

    cleaned = parsed.selectExpr(
        f"* EXCEPT ({', '.join(SOURCE_FIELDS)})", *map(clean_field, SOURCE_FIELDS)
    )
    return cleaned.selectExpr(
        "*",
        *(
            f"{parser(f'{field}_text')} AS {field}"
            for field, parser in _FIELD_PARSERS.items()
        ),
    )


def with_reject_reason(typed: DataFrame) -> DataFrame:
    """Add ``reject_reason``: the first validation rule the record fails, or null if it is valid.

    The reason is emitted through a single-element generator, which blocks predicate pushdown. Splitting valid from
    rejected records therefore does not cast every field a second time.
    """
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in REJECT_RULES.items()
    )
    return typed.selectExpr(
        "*", f"explode(array(CASE {when_clauses} END)) AS reject_reason"
    )


def score_records(records: DataFrame) -> DataFrame:
    """Parse, cast and validate log records from a batch or streaming DataFrame."""
    return with_reject_reason(cast_fields(parse_payloads(records)))


def score_fields(parsed: DataFrame) -> DataFrame:
    """Like `score_records`, for rows that already have the nine source fields as string columns."""
    return with_reject_reason(cast_fields(_flag_empty_as_malformed(parsed)))


def select_required_columns(scored: DataFrame, *extra_columns: str) -> DataFrame:
    """Prune scored records to the columns needed by `valid_events` and `rejected_records` before spooling."""
    payload = "IF(reject_reason IS NULL, NULL, raw_value) AS raw_value"
    event_columns = (*SOURCE_FIELDS, "price_text")
    return scored.selectExpr(
        *POSITION,
        "kafka_timestamp",
        payload,
        "reject_reason",
        *event_columns,
        *extra_columns,
    )


def accepted(scored: DataFrame) -> DataFrame:
    """Return the valid records, leaving prices unrounded and missing values null."""
    return scored.filter("reject_reason IS NULL")


def valid_events(scored: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert valid records to fact rows with time and category features, soft flags and defaults for missing values.

    ``extra_columns`` are passed through unchanged.
    """
    flags = ", ".join(
        f"IF({condition}, array('{flag}'), array())"
        for flag, condition in SOFT_FLAGS.items()
    )
    return (
        accepted(scored)
        .selectExpr("*", r"split(category_code, r'\.') AS levels")
        .selectExpr(
            "event_time",
            f"{utc_date('event_time')} AS event_date",
            f"{time_bucket_start('event_time', HOUR)} AS event_hour",
            f"{utc_hour('event_time')} AS hour_of_day",
            f"weekday({utc_date('event_time')}) + 1 AS day_of_week",
            "event_type",
            "product_id",
            "coalesce(category_id, 0) AS category_id",
            "coalesce(category_code, '') AS category_code",
            f"coalesce(get(levels, 0), '{UNKNOWN}') AS primary_category",
            f"coalesce(get(levels, 1), '{UNKNOWN}') AS sub_category",
            "coalesce(array_size(levels), 0) AS category_depth",
            f"coalesce(brand, '{UNKNOWN}') AS brand",
            f"coalesce({to_decimal('price_text', 'price', 10, 2)}, 0.00) AS price",
            "user_id",
            "coalesce(user_session, '') AS user_session",
            f"concat({flags}) AS dq_flags",
            "kafka_partition",
            "kafka_offset",
            *extra_columns,
        )
    )


def with_write_time(events: DataFrame, written_at: datetime) -> DataFrame:
    """Add the write time as ``ingested_at``, the fact table's version column."""
    return events.selectExpr("*", f"{literal(written_at)} AS ingested_at")


def rejected_records(scored: DataFrame, written_at: datetime) -> DataFrame:
    """Return rejected records as quarantine rows with the reject reason, log position and raw payload."""
    rejected = scored.filter("reject_reason IS NOT NULL")
    return QUARANTINE.align(
        rejected.selectExpr("*", f"{literal(written_at)} AS quarantined_at")
    )
