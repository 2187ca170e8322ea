import math
from datetime import UTC, date, datetime
from fractions import Fraction

from hypothesis import example, given
from hypothesis import strategies as st

from tests.rows import create_df, collect_sorted_tuples
from tillstream.functions import clock, numbers, text
from tillstream.functions.sql import literal, is_in


def parse_values(spark, parser, raw_values) -> dict:
    df = create_df(spark, "given STRING", ({"given": value} for value in raw_values))
    return dict(collect_sorted_tuples(df, "given", f"{parser('given')} AS found"))


def test_to_id_accepts_only_ascii_integers_within_64_bits(spark):
    valid_cases = {
        "7": 7,
        "+007": 7,
        "-0": 0,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    invalid_cases = dict.fromkeys(
        ["9223372036854775808", "12.0", "1e3", "١٢", "7\n", " 7", "+", "", None]
    )
    assert (
        parse_values(spark, text.to_id, valid_cases | invalid_cases)
        == valid_cases | invalid_cases
    )


def test_to_price_accepts_only_plain_numbers_nan_and_infinity(spark):
    valid_cases = {
        "1.50": 1.5,
        ".5": 0.5,
        "5.": 5.0,
        "+25E-1": 2.5,
        "-Infinity": -math.inf,
        "1e999": math.inf,
    }
    invalid_cases = dict.fromkeys(
        ["1d", "1f", "0x10", "inf", "nan", "+Infinity", "1,5", ".", "e3", "1\t", None]
    )
    actual = parse_values(spark, text.to_price, [*valid_cases, *invalid_cases, "NaN"])
    assert math.isnan(actual.pop("NaN"))
    assert actual == valid_cases | invalid_cases


def test_timestamp_parsing_is_strict_for_loading_and_lenient_for_profiling(spark):
    timestamp = datetime(2020, 2, 29, 23, 59, 59, tzinfo=UTC)
    strict_values = ["2020-02-29 23:59:59", "2020-02-29 23:59:59 UTC"]
    lenient_values = ["2020-02-29T23:59:59Z", " 2020-02-29 23:59:59.999 UTC "]
    invalid_values = [
        "2019-02-29 00:00:00",
        "2020-02-29 24:00:00",
        "2020-02-29 23:59:60",
        "2020-02-29",
        "2020-2-9 1:00:00",
    ]
    raw_values = strict_values + lenient_values + invalid_values
    assert parse_values(spark, text.to_time, raw_values) == {
        value: timestamp if value in strict_values else None for value in raw_values
    }
    assert parse_values(spark, text.to_time_leniently, raw_values) == {
        value: None if value in invalid_values else timestamp for value in raw_values
    }


def test_datetime_functions_use_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
        datetime(2019, 10, 31, 23, 30, tzinfo=UTC),
    ]
    df = create_df(spark, "t TIMESTAMP", ({"t": ts} for ts in timestamps))
    actual = collect_sorted_tuples(
        df,
        clock.utc_date("t"),
        clock.utc_hour("t"),
        clock.utc_month("t"),
        clock.time_bucket_start("t", 3_600),
    )
    assert actual == [
        (ts.date(), 23, f"{ts:%Y-%m}", ts.replace(minute=0, second=0, microsecond=0))
        for ts in timestamps
    ]


AMOUNTS = st.integers(-50, 50) | st.integers(-(10**10), 10**10)


@given(st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=40, max_size=40))
@example(
    [
        (1, 32),
        (-1, 32),
        (29, 200_000),
        (1, 20_000),
        (1, 2_000),
        (3, 2_000),
        (-5, 2_000),
        (7, 0),
    ]
)
def test_ratio_and_rate_rounding_matches_exact_arithmetic(spark, pairs):
    df = create_df(spark, "a BIGINT, b BIGINT", ({"a": a, "b": b} for a, b in pairs))
    for a, b, ratio, rate in collect_sorted_tuples(
        df, "a", "b", numbers.ratio("a", "b"), numbers.rate_per_second("a", "b", 1_000)
    ):
        half_up_ratio = (
            b
            and math.copysign(
                math.floor(abs(Fraction(a, b)) * 10_000 + Fraction(1, 2)), a * b
            )
            / 10_000
        )
        assert ratio == (half_up_ratio if b else None)
        assert rate == (round(Fraction(1_000 * a, b)) if b > 0 else None)


def test_sql_literals_round_trip(spark):
    values = (
        "it's",
        "back\\slash\\'",
        "${spark.app.name}",
        "two\nlines",
        date(2019, 1, 2),
        datetime.now(UTC),
    )
    assert collect_sorted_tuples(spark.range(1), *map(literal, values)) == [values]


def test_is_in_returns_false_for_empty_list(spark):
    assert collect_sorted_tuples(
        spark.range(1), is_in("'a'", []), is_in("'a'", "ab")
    ) == [(False, True)]
