"""SQL fragments shared by multiple queries."""

from tillstream.schemas import EVENT_COLUMNS, DEDUP_KEY, SOURCE_FIELDS, STORAGE_KEY

DEDUP_KEY_LIST = ", ".join(DEDUP_KEY)
STORAGE_KEY_LIST = ", ".join(STORAGE_KEY)
EVENT_LIST = ", ".join(EVENT_COLUMNS)
FIELD_LIST = ", ".join(SOURCE_FIELDS)

VIEWS = "count(*) FILTER (event_type = 'view')"
CARTS = "count(*) FILTER (event_type = 'cart')"
PURCHASES = "count(*) FILTER (event_type = 'purchase')"
REVENUE = "coalesce(sum(price) FILTER (event_type = 'purchase'), 0)::DECIMAL(38,2)"
USERS = "count(DISTINCT user_id)"
SESSIONS = "count(DISTINCT nullif(user_session, ''))"
BUYERS = "count(DISTINCT user_id) FILTER (event_type = 'purchase')"
NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def divide_sql(numerator: str, denominator: str, scale: int = 4) -> str:
    """Build SQL for exact division of counts or amounts, rounding half away from zero to ``scale`` decimal places."""
    n = f"(100 * ({numerator}))::HUGEINT"
    d = f"nullif((100 * ({denominator}))::HUGEINT, 0)"
    return f"sign({n}) * sign({d}) * ((2 * {10**scale} * abs({n}) + abs({d})) // (2 * abs({d}))) / {10**scale}"


def utc_date_sql(timestamp: str) -> str:
    return f"timezone('UTC', {timestamp})::DATE"


def latest_records_sql(relation: str) -> str:
    return f"""
    SELECT * FROM {relation} QUALIFY row_number() OVER (
        PARTITION BY {STORAGE_KEY_LIST} ORDER BY ingested_at DESC, kafka_partition DESC, kafka_offset DESC) = 1"""


FACTS_CTE = f"facts AS ({latest_records_sql('event_facts')})"


def session_summary_sql(relation: str) -> str:
    return f"""
    SELECT user_session, max(user_id) AS user_id, min(event_time) AS first_event, max(event_time) AS last_event,
           count(*) AS events, {VIEWS} AS views, {CARTS} AS carts, {PURCHASES} AS purchases, {REVENUE} AS revenue
    FROM {relation} WHERE user_session <> '' GROUP BY user_session"""


SESSIONS_CTES = f"{FACTS_CTE}, sessions AS ({session_summary_sql('facts')})"


def parse_payload_sql(relation: str) -> str:
    fields = ", ".join(
        f"json_extract_string(payload, '$.{field}') AS {field}"
        for field in SOURCE_FIELDS
    )
    payloads = f"SELECT *, CASE WHEN json_valid(raw_value) THEN raw_value END AS payload FROM {relation}"
    return f"(SELECT *, {fields} FROM ({payloads}))"


def parse_timestamp_sql(column: str, pattern: str) -> str:
    """Build SQL that parses the first 19 characters of a string matching ``pattern`` as a timezone-naive timestamp."""
    return f"""CASE WHEN regexp_full_match({column}, '{pattern}') AND {column} >= '0001'
               THEN try_strptime(replace(left({column}, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') END"""


def scoring_ctes(relation: str) -> str:
    """Build CTEs over the nine string fields: ``typed``, ``judged`` (adds reject_reason) and ``scored`` (fact rows)."""
    trimmed_fields = ", ".join(
        f"nullif(trim({field}, ' '), '') AS given_{field}" for field in SOURCE_FIELDS
    )
    id_casts = ", ".join(
        f"if(regexp_full_match(given_{field}, '[+-]?[0-9]+'), try_cast(given_{field} AS BIGINT), NULL) AS {field}"
        for field in ("product_id", "category_id", "user_id")
    )
    return f"""
typed AS (
    SELECT *, {parse_timestamp_sql("given_event_time", r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d( UTC)?")} AS clock,
           timezone('UTC', clock) AS event_time, {id_casts},
           lower(given_event_type) AS event_type, lower(given_category_code) AS category_code,
           lower(given_brand) AS brand, given_user_session AS user_session,
           CASE WHEN regexp_full_match(given_price, '{NUMBER_PATTERN}|NaN|-?Infinity')
                THEN try_cast(given_price AS DOUBLE) END AS price
    FROM (SELECT * EXCLUDE ({FIELD_LIST}), coalesce({FIELD_LIST}) IS NULL AS json_malformed, {trimmed_fields} FROM {relation})
),
judged AS (
    SELECT *, CASE
        WHEN json_malformed THEN 'malformed_json'
        WHEN event_time IS NULL THEN 'invalid_timestamp'
        WHEN coalesce(event_type, '') NOT IN ('view', 'cart', 'purchase') THEN 'invalid_event_type'
        WHEN product_id IS NULL THEN if(given_product_id IS NULL, 'missing_product_id', 'invalid_product_id')
        WHEN user_id IS NULL THEN if(given_user_id IS NULL, 'missing_user_id', 'invalid_user_id')
        WHEN category_id IS NULL AND given_category_id IS NOT NULL THEN 'invalid_category_id'
        WHEN given_price IS NULL THEN if(event_type = 'purchase', 'missing_price_on_purchase', NULL)
        WHEN NOT coalesce(isfinite(price) AND price < 99999999.995, false) THEN 'invalid_price'
        WHEN price < 0 THEN 'negative_price' END AS reject_reason
    FROM typed
),
scored AS (
    SELECT j.* EXCLUDE (category_id, category_code, brand, price, user_session),
           clock::DATE AS event_date, timezone('UTC', date_trunc('hour', clock)) AS event_hour,
           hour(clock)::INT AS hour_of_day, isodow(clock)::INT AS day_of_week,
           coalesce(j.category_id, 0) AS category_id, coalesce(j.category_code, '') AS category_code,
           coalesce(string_split(j.category_code, '.')[1], 'unknown') AS primary_category,
           coalesce(string_split(j.category_code, '.')[2], 'unknown') AS sub_category,
           coalesce(len(string_split(j.category_code, '.')), 0)::INT AS category_depth,
           coalesce(j.brand, 'unknown') AS brand, coalesce(j.user_session, '') AS user_session,
           if(j.price >= 0.001, try_cast(given_price AS DECIMAL(10,2)), 0)::DECIMAL(10,2) AS price,
           list_filter([if(j.user_session IS NULL, 'missing_user_session', ''),
                        if(j.brand IS NULL, 'missing_brand', ''),
                        if(j.category_code IS NULL, 'missing_category_code', ''),
                        if(j.price IS NULL, 'missing_price', ''), if(j.price = 0, 'zero_price', '')],
                       lambda flag: flag <> '') AS dq_flags
    FROM judged j WHERE reject_reason IS NULL
)"""


LOG_CTES = scoring_ctes(parse_payload_sql("event_log"))


def dedup_events_sql(order_by: str) -> str:
    return f"SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY {DEDUP_KEY_LIST} ORDER BY {order_by}) = 1"


_CSV_FIELDS = ", ".join(
    f"nullif(cells[{index}], '') AS {field}"
    for index, field in enumerate(SOURCE_FIELDS, 1)
)
CSV_CTES = rf"""
lines AS (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS line_no,
           rtrim(line_text, chr(13)) AS text
    FROM inbox_lines WHERE file_name LIKE '%.csv'
),
files AS (
    SELECT file_name, count(*) - 1 AS expected_rows,
           bool_or(line_no = 1 AND replace(ltrim(text, chr(65279)), '"', '') = '{",".join(SOURCE_FIELDS)}') AS accepted
    FROM lines GROUP BY file_name
),
records AS (
    SELECT file_name, line_no, {_CSV_FIELDS} FROM (
        SELECT *, list_transform(regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                                 lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)) AS cells
        FROM lines JOIN files USING (file_name) WHERE accepted AND line_no > 1 AND regexp_matches(text, '\S'))
)"""

RANGES_CTE = r"""
ranges AS (
    SELECT * FROM (
        SELECT query_name, signature, try_cast(numbers[1] AS INT) AS kafka_partition,
               try_cast(numbers[2] AS BIGINT) AS first_offset, try_cast(numbers[3] AS BIGINT) AS last_offset
        FROM (SELECT *, regexp_split_to_array(piece, '[:-]') AS numbers
              FROM (SELECT query_name, signature, unnest(string_split(signature, ';')) AS piece FROM batch_ledger)
              WHERE regexp_full_match(piece, '\d+:\d+-\d+')))
    WHERE kafka_partition IS NOT NULL AND first_offset <= last_offset
)"""

# True if a ledger range covers the row's Kafka partition and offset. The outer query must alias the row as r.
IS_PROCESSED = """EXISTS (
    SELECT 1 FROM ranges WHERE query_name = 'shop_clean' AND ranges.kafka_partition = r.kafka_partition
                           AND r.kafka_offset BETWEEN first_offset AND last_offset)"""
