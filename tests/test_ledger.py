"""Tests for ledger offset-range queries, checked against brute-force per-offset counts."""

import random
from collections import Counter
from itertools import groupby

import pytest

from tests.rows import event, create_df, ledger_entry, records, collect_sorted_tuples
from tillstream.operators import ledger
from tillstream.operators.ledger import BLOCK_OFFSETS, OffsetRange
from tillstream.schemas import LEDGER, LOG, POSITION

RNG = random.Random(11)
# Offsets near the block boundaries within a partition.
OFFSETS = [
    block * BLOCK_OFFSETS + delta for block in (1, 2, 4) for delta in range(-40, 40)
]
BATCHES = [
    *(
        [
            OffsetRange(RNG.randrange(2), start, start + RNG.randrange(15))
            for start in RNG.sample(OFFSETS, 3)
        ]
        for _ in range(12)
    ),
    [OffsetRange(1, 2 * BLOCK_OFFSETS + 30, 4 * BLOCK_OFFSETS - 30)],
    [
        OffsetRange(0, BLOCK_OFFSETS - 5, BLOCK_OFFSETS),
        OffsetRange(0, BLOCK_OFFSETS - 2, BLOCK_OFFSETS + 5),
    ],
]
COVERAGE = Counter(
    (part, offset)
    for ranges in BATCHES
    for part, lo, hi in ranges
    for offset in range(lo, hi + 1)
)
POSITIONS = [(partition, offset) for partition in (0, 1, 2) for offset in OFFSETS]


@pytest.fixture
def entries(spark):
    return create_df(
        spark, LEDGER, (ledger_entry(ledger.signature(ranges)) for ranges in BATCHES)
    )


def create_log_df(spark, positions):
    return create_df(
        spark,
        LOG,
        (dict(zip(POSITION, position, strict=True)) for position in positions),
    )


def test_pending_returns_records_outside_covered_ranges(spark, entries):
    log_df = create_log_df(spark, POSITIONS)
    pending_df = ledger.pending(log_df, ledger.covered_ranges(entries, log_df))
    assert collect_sorted_tuples(pending_df, *POSITION) == [
        position for position in POSITIONS if position not in COVERAGE
    ]


def test_gaps_and_overlaps_are_maximal_contiguous_ranges(entries):
    expected = []
    for partition in (0, 1):
        offsets = range(
            max(offset for part, offset in COVERAGE if part == partition) + 1
        )
        for coverage, group in groupby(
            offsets,
            lambda offset, partition=partition: min(COVERAGE[partition, offset], 2),
        ):
            group = list(group)
            if coverage != 1:
                expected.append(
                    (
                        partition,
                        group[0],
                        group[-1],
                        "overlap" if coverage else "gap",
                        len(group),
                    )
                )
    assert collect_sorted_tuples(ledger.gaps_and_overlaps(entries)) == expected


def test_contiguous_ledger_has_no_gaps_or_overlaps(spark):
    signatures = ["0:0-4;1:0-0", "0:5-9223372036854775807;junk;1:9-3", ""]
    assert ledger.gaps_and_overlaps(
        create_df(spark, LEDGER, map(ledger_entry, signatures))
    ).isEmpty()


def test_audit_counts_stored_row_once_per_covering_batch(spark, entries):
    facts = RNG.choices(POSITIONS, k=900)
    rejects = RNG.choices(POSITIONS, k=90)

    def count_in_ranges(ranges, positions) -> int:
        return sum(
            any(
                part == range_part and lo <= offset <= hi
                for range_part, lo, hi in ranges
            )
            for part, offset in positions
        )

    audit_df = ledger.audit_writes(
        entries, create_log_df(spark, facts), create_log_df(spark, rejects)
    )
    assert collect_sorted_tuples(
        audit_df, "signature", "stored_facts", "stored_rejects"
    ) == sorted(
        (
            ledger.signature(ranges),
            count_in_ranges(ranges, facts),
            count_in_ranges(ranges, rejects),
        )
        for ranges in BATCHES
    )


def test_triggered_batches_account_for_every_record(spark):
    log_records = [
        *records(
            [event(), event(), "corrupted on purpose"],
            first_offset=7,
            partition=10,
            second=9,
        ),
        *records([event(1)], partition=2),
        *records([event()], first_offset=1, partition=2, second=10),
    ]
    batches_df = ledger.triggered_batches(create_df(spark, LOG, log_records)).drop(
        "batch_start"
    )
    assert collect_sorted_tuples(batches_df) == [
        (0, "2:0-0;10:7-9", 4, 2, 1, 1),
        (1, "2:1-1", 1, 1, 0, 0),
    ]
