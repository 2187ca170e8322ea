"""Data profiling queries for raw source data before ingestion."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import file_loads
from tillstream.operators import profiling, sampling
from tillstream.plans import inputs
from tillstream.plans import shared_sql as sql
from tillstream.schemas import EXPORT_ROWS, DEDUP_KEY
from tillstream.scratch import materialize, create_scratch_dir

_TIME = sql.parse_timestamp_sql(
    "trim(event_time, ' ')", r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?(Z| UTC)?"
)
_PRICE = f"CASE WHEN regexp_full_match(price, '{sql.NUMBER_PATTERN}|NaN|-?Infinity') THEN try_cast(price AS DOUBLE) END"
_CARDINALITY = """count(*) AS total_rows, count(DISTINCT coalesce(user_id, '')) AS unique_users,
       count(DISTINCT coalesce(user_session, '')) AS unique_sessions,
       count(DISTINCT coalesce(product_id, '')) AS unique_products"""
_TIME_RANGE = f"""timezone('UTC', min({_TIME})) AS first_event, timezone('UTC', max({_TIME})) AS last_event,
       count(DISTINCT ({_TIME})::DATE) AS distinct_days"""
_BAD_TIMES_AND_TYPES = f"""count(*) - count({_TIME}) AS bad_timestamp,
       count(*) FILTER (coalesce(event_type, '') NOT IN ('view', 'cart', 'purchase')) AS invalid_event_type"""
_RAW_IDENTITIES = "count(DISTINCT ({}))".format(
    ", ".join(f"coalesce({field}, '')" for field in DEDUP_KEY)
)

PROFILE_CARDINALITY_SQL = f"SELECT {_CARDINALITY} FROM export_rows"


def profile_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the export's row count and exact distinct counts of users, sessions and products."""
    return profiling.cardinality(inputs.read(spark, sf_dir, EXPORT_ROWS))


PROFILE_EVENT_MIX_SQL = f"""
SELECT coalesce(event_type, '') AS event_type, count(*) AS events,
       {sql.divide_sql("100 * count(*)", "(SELECT count(*) FROM export_rows)", 2)} AS share_pct
FROM export_rows GROUP BY 1"""


def profile_event_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and percentage of each event type in the export."""
    return profiling.event_mix(inputs.read(spark, sf_dir, EXPORT_ROWS))


PROFILE_TIME_RANGE_SQL = f"SELECT {_TIME_RANGE} FROM export_rows"


def profile_time_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the export's first and last event time and distinct day count, parsing timestamps leniently."""
    return profiling.time_range(inputs.read(spark, sf_dir, EXPORT_ROWS))


_BLANKS = ", ".join(
    f"count(*) - count(nullif({field}, '')) AS null_{field}"
    for field in (
        "product_id",
        "category_id",
        "category_code",
        "brand",
        "user_id",
        "user_session",
    )
)
PROFILE_QUALITY_COUNTERS_SQL = f"""
SELECT {_BAD_TIMES_AND_TYPES}, {_BLANKS}, count(*) - count({_PRICE}) AS unparsable_price,
       count(*) FILTER ({_PRICE} < 0) AS negative_price, count(*) FILTER ({_PRICE} = 0) AS zero_price
FROM export_rows"""


def profile_quality_counters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return 11 counters for invalid, missing and suspicious values in the export."""
    return profiling.quality_counters(inputs.read(spark, sf_dir, EXPORT_ROWS))


PROFILE_PRICE_STATS_SQL = f"""
WITH prices AS (
    SELECT coalesce(event_type, '') AS event_type, if(isfinite({_PRICE}), {_PRICE}, NULL) AS number,
           (try_cast(if(number IS NULL, NULL, price) AS DECIMAL(28,9)) * 1000000000)::HUGEINT AS nanos
    FROM export_rows
),
types AS (
    SELECT event_type, min(number) AS min_price, max(number) AS max_price, count(number) AS n, sum(nanos) AS total,
           list(nanos ORDER BY nanos NULLS LAST) AS ordered
    FROM prices GROUP BY event_type
)
SELECT event_type, min_price, {sql.divide_sql("total", "n * 1000000000", 2)} AS avg_price,
       {sql.divide_sql("ordered[(n + 1) // 2] + ordered[n // 2 + 1]", "2000000000::BIGINT", 2)} AS median_price,
       max_price,
       if(event_type = 'purchase' AND n > 0, {sql.divide_sql("total", "1000000000::BIGINT", 2)}, 0) AS purchase_revenue
FROM types"""


def profile_price_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the export's min, mean, exact median and max price per event type, plus purchase revenue."""
    return profiling.price_stats(inputs.read(spark, sf_dir, EXPORT_ROWS))


def approx_price_median(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the export's approximate median price per event type, computed in bounded memory."""
    return profiling.estimated_price_medians(inputs.read(spark, sf_dir, EXPORT_ROWS))


PROFILE_CATEGORY_DEPTH_SQL = """
SELECT coalesce(len(string_split(nullif(category_code, ''), '.')), 0)::INT AS levels, count(*) AS events
FROM export_rows GROUP BY 1"""


def profile_category_depth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the export's events by category hierarchy depth."""
    return profiling.category_depth(inputs.read(spark, sf_dir, EXPORT_ROWS))


PROFILE_DUPLICATES_SQL = f"""
SELECT count(*) AS rows_total, {_RAW_IDENTITIES} AS distinct_rows, rows_total - distinct_rows AS duplicate_rows
FROM export_rows"""


def profile_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count duplicate rows in the export, based on the deduplication key."""
    return profiling.duplicates(inputs.read(spark, sf_dir, EXPORT_ROWS))


PROFILE_SOURCE_FILES_SQL = f"""
WITH {sql.CSV_CTES}
SELECT file_name, {_CARDINALITY}, {_TIME_RANGE}, {_BAD_TIMES_AND_TYPES},
       count(*) - count({_PRICE}) AS unparsable_price, count(*) - {_RAW_IDENTITIES} AS duplicate_rows
FROM records GROUP BY file_name"""


def profile_source_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all seven profiles for each source CSV file and return summary metrics per file."""
    return file_loads.profile_files(
        spark,
        inputs.restore_csv_files(spark, sf_dir),
        create_scratch_dir(spark, "profiles"),
    )


BLOCK_SAMPLE_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS place, count(*) OVER () AS n FROM export_rows
)
SELECT (place // (n // 5))::INT AS block_no, row_no, {sql.FIELD_LIST}
FROM (FROM numbered WHERE n >= 5)
WHERE block_no < 5 AND place % (n // 5) < least(20000, ceil(n / 50))"""


def block_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample five evenly spaced blocks of contiguous export rows and write them to CSV for development."""
    sample_df = materialize(
        sampling.sample_contiguous_blocks(inputs.read(spark, sf_dir, EXPORT_ROWS))
    )
    file_loads.write_sample(sample_df, f"{create_scratch_dir(spark, 'sample')}/csv")
    return sample_df
