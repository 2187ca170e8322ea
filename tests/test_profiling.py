"""Profiles worked out by hand. The rows are made up, and many values are corrupted on purpose."""

from tests.rows import event, create_df, collect_single_row, collect_sorted_tuples
from tillstream.operators import profiling
from tillstream.schemas import EXPORT_ROWS


def test_raw_values_are_compared_verbatim_with_null_as_empty_string(spark):
    df = create_df(
        spark,
        EXPORT_ROWS,
        (event(user_id=user) for user in ("1", "01", " 1", "", None)),
    )
    assert collect_single_row(profiling.cardinality(df))["unique_users"] == 4
    assert collect_sorted_tuples(profiling.duplicates(df)) == [(5, 4, 1)]


def test_price_stats_use_decimal_rounding_and_skip_unparsable_or_non_finite_values(
    spark,
):
    prices = {
        "purchase": ["1.00", "1.01"],
        "view": ["-1.005", "-3", "2e1", " 7", "NaN"],
        "cart": ["Infinity", None],
    }
    df = create_df(
        spark,
        EXPORT_ROWS,
        (
            event(0, event_type, price=price)
            for event_type in prices
            for price in prices[event_type]
        ),
    )
    assert collect_sorted_tuples(profiling.price_stats(df)) == [
        ("cart", None, None, None, None, 0),
        ("purchase", 1, 1.01, 1.01, 1.01, 2.01),
        ("view", -3, 5.33, -1.01, 20, 0),
    ]


def test_price_stats_include_extreme_values_without_precision_loss(spark):
    prices = {
        "cart": ["1e308", "1e308"],
        "purchase": ["1e17", "-1e17", "1.005"],
        "view": ["1e300", f"-{'9' * 300}", "0.0005e1", "1e-999999999"],
    }
    df = create_df(
        spark,
        EXPORT_ROWS,
        (
            event(0, event_type, price=price)
            for event_type in prices
            for price in prices[event_type]
        ),
    )
    assert collect_sorted_tuples(profiling.price_stats(df)) == [
        ("cart", 1e308, 1e308, 1e308, 1e308, 0),
        ("purchase", -1e17, 0.34, 1.01, 1e17, 1.01),
        ("view", -1e300, 0.25, 0, 1e300, 0),
    ]


def test_nan_is_parsable_but_neither_negative_nor_zero(spark):
    df = create_df(
        spark,
        EXPORT_ROWS,
        (
            event(price=price)
            for price in ("NaN", "-Infinity", "-0.0", "0e5", " 1", None)
        ),
    )
    assert collect_sorted_tuples(
        profiling.quality_counters(df),
        "unparsable_price",
        "negative_price",
        "zero_price",
    ) == [(2, 1, 2)]


def test_event_type_distribution_is_computed_per_file(spark):
    file_events = [
        ("a.csv", "view"),
        ("a.csv", "view"),
        ("a.csv", None),
        ("b.csv", "View"),
    ]
    df = create_df(
        spark,
        "file STRING, event_type STRING",
        ({"file": file, "event_type": event_type} for file, event_type in file_events),
    )
    assert collect_sorted_tuples(profiling.event_mix(df, "file")) == [
        ("a.csv", "", 1, 33.33),
        ("a.csv", "view", 2, 66.67),
        ("b.csv", "View", 1, 100),
    ]
