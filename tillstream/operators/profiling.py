"""Seven data profiles of the raw source rows, computed before any cleaning.

Values are profiled as received: case, whitespace and leading zeros are significant, and null is treated as an empty
string. Every profile accepts optional ``by`` columns, such as a file name, to profile each group separately.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import utc_date
from tillstream.functions.long_decimals import rounded_quotient, to_limbs
from tillstream.functions.numbers import percent, total
from tillstream.functions.sql import named_columns, is_in
from tillstream.functions.text import is_finite, to_price, to_time_leniently
from tillstream.operators.skew import (
    Fold,
    magnitude_block,
    median_bounds,
    with_key_totals,
)
from tillstream.schemas import EVENT_TYPES, DEDUP_KEY
from tillstream.scratch import materialize

_COUNTED_FIELDS = {
    "unique_users": "user_id",
    "unique_sessions": "user_session",
    "unique_products": "product_id",
}
_BLANKABLE_FIELDS = (
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "user_id",
    "user_session",
)


def _nulls_as_empty(*fields: str) -> list[str]:
    return [f"coalesce({field}, '') AS {field}" for field in fields]


def cardinality(rows: DataFrame, *by: str) -> DataFrame:
    """Count rows and exact distinct users, sessions and products. The empty string counts as a distinct value."""
    distinct_counts = {
        name: f"count(DISTINCT {field})" for name, field in _COUNTED_FIELDS.items()
    }
    raw = rows.selectExpr(*by, *_nulls_as_empty(*_COUNTED_FIELDS.values()))
    return raw.groupBy(*by).agg(
        *named_columns(total_rows="count(*)", **distinct_counts)
    )


def event_mix(rows: DataFrame, *by: str) -> DataFrame:
    """Return the row count and percentage for each raw event type value."""
    type_counts = (
        rows.selectExpr(*by, *_nulls_as_empty("event_type"))
        .groupBy(*by, "event_type")
        .agg(*named_columns(events="count(*)"))
    )
    if by:
        # A file with misaligned columns can have as many distinct event types as rows.
        type_counts = with_key_totals(
            type_counts,
            by,
            "pmod(hash(event_type), 256)",
            all_events=Fold("sum", "events"),
        )
    else:
        type_counts = type_counts.withColumn(
            "all_events", type_counts.agg(F.sum("events")).scalar()
        )
    return type_counts.select(
        *by,
        "event_type",
        "events",
        *named_columns(share_pct=percent("events", "all_events")),
    )


def time_range(rows: DataFrame, *by: str) -> DataFrame:
    """Return the earliest and latest parseable event times, including outliers, and the number of distinct days."""
    event_times = rows.selectExpr(*by, f"{to_time_leniently('event_time')} AS moment")
    return event_times.groupBy(*by).agg(
        *named_columns(
            first_event="min(moment)",
            last_event="max(moment)",
            distinct_days=f"count(DISTINCT {utc_date('moment')})",
        )
    )


def quality_counters(rows: DataFrame, *by: str) -> DataFrame:
    """Compute eleven independent counts of invalid, missing and suspicious values in a single pass."""
    conditions = {
        "bad_timestamp": f"{to_time_leniently('event_time')} IS NULL",
        "invalid_event_type": f"({is_in('event_type', EVENT_TYPES)}) IS NOT TRUE",
        **{
            f"null_{field}": f"coalesce({field}, '') = ''"
            for field in _BLANKABLE_FIELDS
        },
        "unparsable_price": "number IS NULL",
        "negative_price": "number < 0",
        "zero_price": "number = 0",
    }
    counters = {
        name: f"count_if({condition})" for name, condition in conditions.items()
    }
    return (
        rows.selectExpr("*", f"{to_price('price')} AS number")
        .groupBy(*by)
        .agg(*named_columns(**counters))
    )


def price_stats(rows: DataFrame, *by: str) -> DataFrame:
    """Return the min, mean, exact median and max of finite prices, and purchase revenue, per event type.

    All statistics come from a histogram of the raw price strings. Sums use decimal arithmetic regardless of a price's
    magnitude, so rounding to cents is free of floating-point error.
    """
    keys = [*by, "event_type"]
    price_counts = (
        rows.selectExpr(*by, *_nulls_as_empty("event_type", "price"))
        .groupBy(*keys, "price")
        .agg(*named_columns(seen="count(*)"))
    )
    histogram = materialize(
        _with_finite_price(price_counts).select(
            "*", *named_columns(limbs=to_limbs("price", "number"))
        )
    )
    limbs = histogram.selectExpr("*", "posexplode_outer(limbs) AS (place, limb)")
    limb_sums = limbs.groupBy(*keys, "place").agg(
        *named_columns(
            limb="sum(decimal(limb) * seen)",
            seen="sum(seen)",
            low="min(number)",
            high="max(number)",
        )
    )
    totals = limb_sums.groupBy(*keys).agg(
        *named_columns(
            priced_rows="sum(IF(place = 0, seen, 0))",
            min_price="min(low)",
            max_price="max(high)",
            sums="map_from_entries(collect_list(struct(place, limb)) FILTER (WHERE place IS NOT NULL))",
        )
    )
    prices = histogram.filter("number IS NOT NULL").selectExpr(
        *keys, "struct(number, limbs) AS value", "seen AS occurrences"
    )
    medians = median_bounds(prices, keys, magnitude_block("value.number"))
    median_sum_expr = " + ".join(
        f"coalesce(get({bound}_middle.limbs, place), 0)" for bound in ("lower", "upper")
    )
    return totals.join(medians, keys, "left").select(
        *keys,
        *named_columns(
            min_price="min_price",
            avg_price=rounded_quotient("sums[place]", "priced_rows"),
            median_price=rounded_quotient(median_sum_expr, "IF(priced_rows > 0, 2, 0)"),
            max_price="max_price",
            purchase_revenue=f"IF(event_type = 'purchase', {rounded_quotient('sums[place]', '1')}, 0)",
        ),
    )


def estimated_price_medians(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the median price per event type in bounded memory, with relative rank error at most ``1 / accuracy``."""
    return (
        _with_finite_price(rows.selectExpr(*_nulls_as_empty("event_type"), "price"))
        .groupBy("event_type")
        .agg(
            *named_columns(
                priced_rows="count(number)",
                approx_median=f"approx_percentile(number, 0.5, {accuracy:d})",
            )
        )
    )


def _with_finite_price(rows: DataFrame) -> DataFrame:
    parsed = rows.selectExpr("*", f"{to_price('price')} AS number")
    return parsed.selectExpr(
        "* EXCEPT (number)", f"IF({is_finite('number')}, number, NULL) AS number"
    )


def category_depth(rows: DataFrame, *by: str) -> DataFrame:
    """Count rows by the number of levels in the category code, including empty levels."""
    depth_expr = r"coalesce(array_size(split(nullif(category_code, ''), r'\.')), 0)"
    return rows.groupBy(*by, *named_columns(levels=depth_expr)).agg(
        *named_columns(events="count(*)")
    )


def duplicates(rows: DataFrame, *by: str) -> DataFrame:
    """Count duplicate rows by exact match on the raw string values of the deduplication key."""
    key_counts = (
        rows.selectExpr(*by, *_nulls_as_empty(*DEDUP_KEY))
        .groupBy(*by, *DEDUP_KEY)
        .agg(*named_columns(seen="count(*)"))
    )
    return key_counts.groupBy(*by).agg(
        *named_columns(
            rows_total=total("seen"),
            distinct_rows="count(*)",
            duplicate_rows=total("seen - 1"),
        )
    )


PROFILES = (
    cardinality,
    event_mix,
    time_range,
    quality_counters,
    price_stats,
    category_depth,
    duplicates,
)
