"""Compare the skew-handling operators with naive per-key reference implementations."""

import random
import statistics
from collections import Counter

import pytest

from tests.rows import create_df, collect_sorted_tuples
from tillstream.operators import sampling
from tillstream.operators.skew import (
    Fold,
    magnitude_block,
    median_bounds,
    salted_join,
    with_key_totals,
    with_preceding_aggregates,
)
from tillstream.session import overridden

RNG = random.Random(3)
ROWS = [
    {
        "key": RNG.choice("aaaaabc"),
        "place": position,
        "value": RNG.choice([None, *range(-9, 9)]),
    }
    for position in RNG.sample(range(-300, 300), 200)
]


@pytest.fixture
def rows(spark):
    return create_df(spark, "key STRING, place BIGINT, value BIGINT", ROWS)


@pytest.mark.parametrize("block", ["place", "floor(place / 37)", "CAST(0 AS BIGINT)"])
def test_preceding_aggregates_are_independent_of_block_size(rows, block):
    agg_specs = {
        function: Fold(function, "value") for function in ("sum", "min", "max")
    }
    actual = collect_sorted_tuples(
        with_preceding_aggregates(rows, ["key"], block, ["place"], **agg_specs),
        "key",
        "place",
        *agg_specs,
    )
    assert len(actual) == len(ROWS)
    for key, position, *aggregates in actual:
        preceding = [
            row["value"]
            for row in ROWS
            if row["key"] == key and row["place"] < position
        ]
        non_null = [value for value in preceding if value is not None]
        assert aggregates == [
            sum(non_null),
            min(non_null, default=None),
            max(non_null, default=None),
        ]


def test_rows_are_numbered_globally_without_partition_keys(rows):
    numbered_df = with_preceding_aggregates(
        rows, [], "floor(place / 50)", ["place"], number=Fold("sum", "1")
    )
    assert [
        number for _, number in collect_sorted_tuples(numbered_df, "place", "number")
    ] == list(range(len(ROWS)))


def test_key_totals_are_added_to_every_row(rows):
    key_counts = Counter(row["key"] for row in ROWS)
    actual = collect_sorted_tuples(
        with_key_totals(rows, ["key"], "pmod(place, 7)", size=Fold("sum", "1")),
        "key",
        "size",
    )
    assert actual == sorted((row["key"], key_counts[row["key"]]) for row in ROWS)


def test_median_bounds_are_exact(spark):
    values_by_key = {
        size: RNG.choices([-1e300, -2.5, 0, 1000, 1000.25, 1000.5, 7e15], k=size)
        for size in range(1, 30)
    }
    histogram = (
        {"key": key, "value": value, "occurrences": count}
        for key, group in values_by_key.items()
        for value, count in Counter(map(float, group)).items()
    )
    histogram_df = create_df(
        spark, "key INT, value DOUBLE, occurrences BIGINT", histogram
    )
    assert collect_sorted_tuples(
        median_bounds(histogram_df, ["key"], magnitude_block("value"))
    ) == [
        (key, statistics.median_low(group), statistics.median_high(group))
        for key, group in values_by_key.items()
    ]


@pytest.mark.parametrize(
    ("count", "cap", "size"), [(4, 9, 0), (5, 9, 1), (151, 9, 4), (1_000, 9, 9)]
)
def test_sample_blocks_are_contiguous_and_evenly_spaced(spark, count, cap, size):
    row_numbers = RNG.sample(range(-100_000, 100_000), count)
    df = create_df(
        spark, "row_no BIGINT", ({"row_no": number} for number in row_numbers)
    )
    assert collect_sorted_tuples(
        sampling.sample_contiguous_blocks(df, max_block_rows=cap)
    ) == [
        (block, number)
        for block in range(5)
        for number in sorted(row_numbers)[block * (count // 5) :][:size]
    ]


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark):
    visits_df = spark.range(12_000).selectExpr(
        "IF(id % 4 = 0, id % 100, 0) AS session", "id AS user"
    )
    sessions_df = spark.range(50).selectExpr("id AS session", "-id AS label")
    with overridden(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined_df = salted_join(visits_df, sessions_df, ["session"], "user", "left")
        rows = collect_sorted_tuples(joined_df, "*", "spark_partition_id()")
    assert [row[:-1] for row in rows] == collect_sorted_tuples(
        visits_df.join(sessions_df, "session", "left")
    )
    hot_key_counts = Counter(
        partition_id for session, *_, partition_id in rows if session == 0
    )
    assert max(hot_key_counts.values()) < hot_key_counts.total() / 3
