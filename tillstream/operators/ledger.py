"""The batch ledger: per-batch row counts and Kafka offset coverage.

A batch signature lists inclusive offset ranges by Kafka partition, such as ``0:120-141;2:87-95``. Coverage is computed
with a sweep line over the range boundaries (+1 at the start, -1 just past the end), so the cost depends on the number
of ranges and records, not on how long the ranges are or how often they overlap.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillstream.functions.clock import DAY, time_bucket_start, time_bucket
from tillstream.functions.numbers import total
from tillstream.functions.sql import literal, named_columns
from tillstream.functions.text import matches
from tillstream.operators.combine import union_by_name
from tillstream.operators.scoring import score_records
from tillstream.operators.skew import Fold, with_preceding_aggregates
from tillstream.schemas import DEDUP_KEY, POSITION

LOAD_NAME = "shop_clean"
# Each Kafka partition is processed in blocks of this many offsets.
BLOCK_OFFSETS = 1 << 14
OFFSET_BLOCK = f"(kafka_offset & {-BLOCK_OFFSETS})"


class OffsetRange(NamedTuple):
    partition: int
    first: int
    last: int


def signature(ranges: Iterable[OffsetRange]) -> str:
    return ";".join(
        f"{partition}:{first}-{last}" for partition, first, last in sorted(ranges)
    )


def batch_signatures(records: DataFrame, batch_col: str) -> DataFrame:
    """Return each batch's record count and a ``signature`` spanning its min to max offset per partition."""
    return _build_signatures(records.selectExpr("*", "0 AS run"), [batch_col])


def exact_signatures(records: DataFrame, *batch_cols: str) -> DataFrame:
    """Like `batch_signatures`, but list each contiguous offset range separately so that gaps are excluded."""
    indexed = with_batch_positions(records.select(*batch_cols, *POSITION), *batch_cols)
    return _build_signatures(
        indexed.selectExpr("*", "kafka_offset - place AS run"), batch_cols
    )


def with_batch_positions(records: DataFrame, *batch_cols: str) -> DataFrame:
    """Add ``place``, each record's 0-based index within its batch and Kafka partition."""
    return with_preceding_aggregates(
        records,
        [*batch_cols, "kafka_partition"],
        OFFSET_BLOCK,
        ["kafka_offset"],
        place=Fold("sum", "1"),
    )


def batch_counts(scored: DataFrame, *batch_cols: str) -> DataFrame:
    """Count total, valid, quarantined and duplicate records per batch, or overall if no ``batch_cols`` are given."""
    event_counts = scored.groupBy(
        *batch_cols, *named_columns(is_valid="reject_reason IS NULL"), *DEDUP_KEY
    ).agg(*named_columns(sent="count(*)"))
    return event_counts.groupBy(*batch_cols).agg(
        *named_columns(
            total_rows=total("sent"),
            valid_rows="count_if(is_valid)",
            quarantined_rows=total("IF(is_valid, 0, sent)"),
            duplicates_removed=total("IF(is_valid, sent - 1, 0)"),
        )
    )


def triggered_batches(log: DataFrame, trigger_seconds: int = 10) -> DataFrame:
    """Simulate the ledger rows of a load that triggers a batch every ``trigger_seconds`` with no consumer lag."""
    records = log.selectExpr(
        "*", f"{time_bucket_start('kafka_timestamp', trigger_seconds)} AS batch_start"
    )
    numbered_batches = with_preceding_aggregates(
        batch_signatures(records, "batch_start"),
        keys=[],
        block=time_bucket("batch_start", DAY),
        order=["batch_start"],
        batch_id=Fold("sum", "1"),
    )
    batches = numbered_batches.join(
        batch_counts(score_records(records), "batch_start"), "batch_start"
    )
    return batches.selectExpr("batch_id", "* EXCEPT (batch_id, records)")


def ledger_totals(ledger: DataFrame) -> DataFrame:
    """Sum the four row counters over the whole ledger into a single row."""
    return ledger.agg(
        *named_columns(
            ledger_total=total("total_rows"),
            ledger_valid=total("valid_rows"),
            ledger_quarantined=total("quarantined_rows"),
            ledger_duplicates=total("duplicates_removed"),
        )
    )


def end_offsets(log: DataFrame) -> DataFrame:
    """Return each Kafka partition's ``end_offset``, the offset its next record will be assigned."""
    return log.groupBy("kafka_partition").agg(
        *named_columns(end_offset="max(kafka_offset) + 1")
    )


def filter_from_offsets(
    log: DataFrame, starting_offsets: Mapping[int, int]
) -> DataFrame:
    """Return the records at or after each partition's starting offset. Unlisted partitions are not filtered.

    The filter uses only simple comparisons, so it is pushed down to the scan, which skips earlier records.
    """
    predicates = [
        f"(kafka_partition != {partition:d} OR kafka_offset >= {offset:d})"
        for partition, offset in starting_offsets.items()
    ]
    return (
        log.filter(f"kafka_partition IS NULL OR {' AND '.join(predicates)}")
        if predicates
        else log
    )


def log_totals(log: DataFrame) -> DataFrame:
    """Return the partition count and total records ever logged, including those past retention, as a single row."""
    return end_offsets(log).agg(
        *named_columns(log_partitions="count(*)", log_total=total("end_offset"))
    )


def filter_by_query(ledger: DataFrame, query_name: str = LOAD_NAME) -> DataFrame:
    return ledger.filter(f"query_name = {literal(query_name)}")


def parse_signature_ranges(batches: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse the ``signature`` column into one row per offset range, ignoring malformed ranges."""
    range_strings = batches.selectExpr(
        *passthrough_cols, "explode(split(signature, ';')) AS piece"
    ).filter(matches("piece", r"\d+:\d+-\d+"))
    ranges = range_strings.selectExpr(
        *passthrough_cols, "split(piece, '[:-]') AS numbers"
    ).selectExpr(
        *passthrough_cols,
        "try_cast(get(numbers, 0) AS INT) AS kafka_partition",
        "try_cast(get(numbers, 1) AS BIGINT) AS first_offset",
        "try_cast(get(numbers, 2) AS BIGINT) AS last_offset",
    )
    return ranges.filter("kafka_partition IS NOT NULL AND first_offset <= last_offset")


def explode_offsets(batches: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode signatures into one row per partition and offset, splitting long ranges into blocks for parallelism."""
    block_starts = (
        f"explode(sequence(first_offset, last_offset, {BLOCK_OFFSETS})) AS start"
    )
    offsets = f"explode(sequence(start, start + least(last_offset - start, {BLOCK_OFFSETS - 1}))) AS kafka_offset"
    blocks = parse_signature_ranges(batches, *passthrough_cols).selectExpr(
        "*", block_starts
    )
    repartitioned = blocks.repartition(
        batches.sparkSession.sparkContext.defaultParallelism, "kafka_partition", "start"
    )
    return repartitioned.selectExpr("kafka_partition", offsets, *passthrough_cols)


def signature_end_offsets(batches: DataFrame) -> DataFrame:
    """Return each Kafka partition's ``end_offset``, one past the highest offset in the signatures."""
    end_offset_sql = "coalesce(try_add(max(last_offset), 1), max(last_offset))"
    return (
        parse_signature_ranges(batches)
        .groupBy("kafka_partition")
        .agg(*named_columns(end_offset=end_offset_sql))
    )


def coverage_deltas(ranges: DataFrame) -> DataFrame:
    """Return the offsets where the number of covering ranges changes, with the delta in ``step``.

    Boundaries of adjacent ranges cancel out, so a ledger with no gaps or overlaps reduces to two rows per partition.
    """
    return _sum_deltas(_range_boundaries(ranges)).filter("step != 0")


def covered_ranges(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """Return the ledger's coverage of the log's non-empty offset blocks, as disjoint ranges each within one block."""
    block_starts = log.selectExpr(
        "kafka_partition", f"{OFFSET_BLOCK} AS kafka_offset", "0 AS step"
    )
    boundaries = _sum_deltas(
        _range_boundaries(parse_signature_ranges(ledger)).unionByName(block_starts)
    )
    next_boundary = "lead(kafka_offset) OVER (PARTITION BY kafka_partition, done_block ORDER BY kafka_offset)"
    return (
        _with_coverage_depth(
            boundaries.filter(f"step != 0 OR kafka_offset = {OFFSET_BLOCK}")
        )
        .selectExpr("*", f"{OFFSET_BLOCK} AS done_block")
        .selectExpr(
            "*",
            f"coalesce({next_boundary} - 1, done_block + {BLOCK_OFFSETS - 1}) AS done_until",
        )
        .filter("depth_before + step > 0")
        .selectExpr(
            "kafka_partition AS done_partition",
            "done_block",
            "kafka_offset AS done_from",
            "done_until",
        )
    )


def with_done_flag(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add a ``done`` flag indicating whether the record's offset falls within one of the `covered_ranges`."""
    join_condition = (
        f"kafka_partition = done_partition AND {OFFSET_BLOCK} = done_block "
        "AND kafka_offset BETWEEN done_from AND done_until"
    )
    return records.join(ranges, expr(join_condition), "left").selectExpr(
        *records.columns, "done_from IS NOT NULL AS done"
    )


def pending(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the records outside the `covered_ranges`."""
    return with_done_flag(records, ranges).filter("NOT done").drop("done")


def backlog(log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each Kafka partition's offset range, processed and pending record counts, and resume offset."""
    records = with_done_flag(
        log.select(*POSITION, "kafka_timestamp"), covered_ranges(ledger, log)
    )
    return records.groupBy("kafka_partition").agg(
        *named_columns(
            start_offset="min(kafka_offset)",
            end_offset="max(kafka_offset) + 1",
            done_records="count_if(done)",
            pending_records="count_if(NOT done)",
            resume_offset="min(kafka_offset) FILTER (WHERE NOT done)",
            oldest_pending_at="min(kafka_timestamp) FILTER (WHERE NOT done)",
        )
    )


def gaps_and_overlaps(ledger: DataFrame) -> DataFrame:
    """Find the maximal offset ranges covered by no batch or by multiple batches, from 0 to the last loaded offset."""

    def classify_coverage(depth: str) -> str:
        return f"CASE {depth} WHEN 0 THEN 'gap' WHEN 1 THEN 'none' ELSE 'overlap' END"

    transitions = (
        _with_coverage_depth(coverage_deltas(parse_signature_ranges(ledger)))
        .filter(
            f"{classify_coverage('depth_before')} != {classify_coverage('depth_before + step')}"
        )
        .selectExpr(*POSITION, f"{classify_coverage('depth_before')} AS problem")
    )
    ranges = _sweep(
        transitions, ["kafka_offset"], previous_turn=Fold("max", "kafka_offset")
    ).selectExpr(
        "kafka_partition",
        "coalesce(previous_turn, 0) AS first_offset",
        "kafka_offset - 1 AS last_offset",
        "problem",
        "kafka_offset - coalesce(previous_turn, 0) AS offset_count",
    )
    return ranges.filter("problem != 'none' AND offset_count > 0")


def audit_writes(
    ledger: DataFrame, stored_facts: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Reconcile each batch's ledger counts with the rows actually stored for its offsets."""
    batches = (
        ledger.groupBy("query_name", "signature")
        .agg(
            *named_columns(
                ledger_entries="count(*)",
                ledger_valid="sum(valid_rows)",
                ledger_quarantined="sum(quarantined_rows)",
            )
        )
        .selectExpr("*", "unhex(md5(to_json(array(query_name, signature)))) AS batch")
    )
    stored_counts = _count_stored_in_ranges(
        _trim_overlaps(parse_signature_ranges(batches, "batch")),
        stored_facts,
        quarantine,
    )
    return (
        batches.join(stored_counts, "batch", "left")
        .fillna(0, ["stored_facts", "stored_rejects"])
        .selectExpr(
            "query_name",
            "signature",
            "ledger_entries",
            "ledger_valid",
            "stored_facts",
            "ledger_quarantined",
            "stored_rejects",
            "stored_facts = ledger_valid AND stored_rejects = ledger_quarantined AS balanced",
        )
    )


def _build_signatures(records: DataFrame, batch_cols: Sequence[str]) -> DataFrame:
    ranges = records.groupBy(*batch_cols, "kafka_partition", "run").agg(
        *named_columns(
            piece="concat(kafka_partition, ':', min(kafka_offset), '-', max(kafka_offset))",
            records="count(*)",
        )
    )
    # The collected list becomes a single ledger value, and its length is bounded by the batch size.
    sorted_ranges = (
        "sort_array(collect_list(struct(kafka_partition, run, piece))).piece"
    )
    return ranges.groupBy(*batch_cols).agg(
        *named_columns(
            signature=f"array_join({sorted_ranges}, ';')", records="sum(records)"
        )
    )


def _trim_overlaps(ranges: DataFrame) -> DataFrame:
    """Trim offset ranges so that they do not overlap within a batch."""
    prev_max_offset = (
        "max(last_offset) OVER (PARTITION BY batch, kafka_partition ORDER BY first_offset "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    trimmed = ranges.selectExpr(
        "batch",
        "kafka_partition",
        f"greatest(first_offset - 1, {prev_max_offset}) AS after_offset",
        "last_offset",
    )
    return trimmed.filter("after_offset < last_offset")


def _count_stored_in_ranges(
    ranges: DataFrame, stored_facts: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Count stored rows per batch using prefix sums: rows up to each range's end minus rows before its start."""
    counts_by_offset = (
        stored_facts.selectExpr(*POSITION, "true AS is_fact")
        .unionByName(quarantine.selectExpr(*POSITION, "false AS is_fact"))
        .groupBy(*POSITION)
        .agg(*named_columns(facts="count_if(is_fact)", rejects="count_if(NOT is_fact)"))
    )
    boundaries = ranges.selectExpr(
        "batch",
        "kafka_partition",
        "stack(2, after_offset, -1, last_offset, 1) AS (kafka_offset, side)",
    )
    cumulative_counts = _sweep(
        union_by_name([counts_by_offset, boundaries]),
        ["kafka_offset", "side NULLS FIRST"],
        facts_so_far=Fold("sum", "facts"),
        rejects_so_far=Fold("sum", "rejects"),
    )
    return (
        cumulative_counts.filter("side IS NOT NULL")
        .groupBy("batch")
        .agg(
            *named_columns(
                stored_facts="sum(side * facts_so_far)",
                stored_rejects="sum(side * rejects_so_far)",
            )
        )
    )


def _range_boundaries(ranges: DataFrame) -> DataFrame:
    boundaries_sql = (
        "stack(2, first_offset, 1, try_add(last_offset, 1), -1) AS (kafka_offset, step)"
    )
    return ranges.selectExpr("kafka_partition", boundaries_sql).filter(
        "kafka_offset IS NOT NULL"
    )


def _sum_deltas(boundaries: DataFrame) -> DataFrame:
    return boundaries.groupBy(*POSITION).agg(*named_columns(step="sum(step)"))


def _with_coverage_depth(boundaries: DataFrame) -> DataFrame:
    return _sweep(boundaries, ["kafka_offset"], depth_before=Fold("sum", "step"))


def _sweep(df: DataFrame, order_by: list[str], **aggregates: Fold) -> DataFrame:
    return with_preceding_aggregates(
        df, ["kafka_partition"], OFFSET_BLOCK, order_by, **aggregates
    )
