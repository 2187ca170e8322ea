"""Micro-batch sinks for scored records: a store sink, a dry-run report sink and a no-op sink."""

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import accumulate

from pyspark.sql import DataFrame, Row

from tillstream.concurrency import map_in_parallel, run_in_parallel
from tillstream.functions.sql import literal, named_columns
from tillstream.operators import ledger
from tillstream.operators.dedup import deduplicate_events
from tillstream.operators.ledger import LOAD_NAME, OffsetRange
from tillstream.operators.scoring import (
    SOFT_FLAGS,
    rejected_records,
    with_write_time,
    valid_events,
)
from tillstream.schemas import DRY_RUN_REPORTS, FACTS, LEDGER, POSITION, QUARANTINE
from tillstream.scratch import create_local_df, materialize, spooled
from tillstream.sources.changes import Transaction
from tillstream.sources.rollup_writes import add_to_rollups
from tillstream.sources.store import LOAD_LANE, Store
from tillstream.streaming.batches import get_batch_name

logger = logging.getLogger(__name__)

VALID_EXAMPLES = 5
REJECT_EXAMPLES = 5
FLAGGED_EXAMPLES = 3

BatchHook = Callable[[Transaction, DataFrame], None]


def stage_batch(
    store: Store,
    txn: Transaction,
    scored: DataFrame,
    order: Sequence[str] = POSITION,
    within: Sequence[str] = (),
) -> int:
    """Stage scored records in a transaction as fact, rollup and quarantine rows, and return the fact count.

    Deduplication keeps the first event by ``order``; ``within`` lists the columns that partition records into batches.
    """
    now = datetime.now(UTC)
    extra_columns = [
        column for column in dict.fromkeys([*order, *within]) if column not in POSITION
    ]

    def stage_facts() -> int:
        txn.append(
            FACTS,
            with_write_time(
                deduplicate_events(valid_events(scored, *extra_columns), order, within),
                now,
            ),
            merged=not within,
        )
        facts = txn.staged(FACTS)
        add_to_rollups(txn, store.kept_rollups(), facts)
        return facts.count()

    return run_in_parallel(
        store.spark,
        [stage_facts, lambda: txn.append(QUARANTINE, rejected_records(scored, now))],
    )[0]


class StoreSink:
    """Commits each batch in one transaction: facts, rollups and quarantine rows, followed by the ledger row.

    Records already covered by the ledger are not written again. The rest are split, in log position order, into
    batches of at most ``batch_size`` records, which get consecutive batch IDs in the ledger.

    ``on_skipped`` receives, per partition, a range of new offsets that may contain gaps. Each range starts at the
    ledger's end offset or at ``start_offsets``. ``on_batch`` receives a batch's transaction and materialized records,
    and can stage additional writes.
    """

    def __init__(
        self,
        store: Store,
        query_name: str = LOAD_NAME,
        order: Sequence[str] = POSITION,
        batch_size: int | None = None,
        start_offsets: Mapping[int, int] | None = None,
        on_skipped: Callable[[list[OffsetRange]], None] | None = None,
        on_batch: BatchHook | None = None,
    ):
        self._store = store
        self._query_name = query_name
        self._order = order
        self._batch_size = batch_size
        self._on_skipped = on_skipped
        self._on_batch = on_batch
        self._next_offsets = dict(start_offsets or {})
        self._next_batch_id: int | None = None

    def __call__(self, records: DataFrame, trigger_id: int = 0) -> None:
        self._store.lane(LOAD_LANE).finish_pending()
        with spooled(records) as scored:
            spans, _ = run_in_parallel(
                self._store.spark,
                [lambda: _get_offset_spans(scored), self._find_ledger_end],
            )
            # Records at or past the ledger's end offset are new, so a normal load skips the ledger lookup.
            if any(
                span.first < self._next_offsets.get(span.kafka_partition, span.first)
                for span in spans
            ):
                scored = ledger.pending(
                    scored,
                    materialize(ledger.covered_ranges(self._own_ledger(), scored)),
                )
                spans = _get_offset_spans(scored)
            if not spans:
                logger.info("trigger %d holds nothing new", trigger_id)
                return
            if self._on_skipped and (
                incomplete_ranges := _find_incomplete_ranges(self._next_offsets, spans)
            ):
                self._on_skipped(incomplete_ranges)
            with _iter_batches(scored, spans, self._batch_size) as batches:
                for batch_df, batch_spans in batches:
                    self._commit(batch_df, batch_spans)

    def _commit(self, scored: DataFrame, spans: list[Row]) -> None:
        with self._store.lane(LOAD_LANE).change() as txn:
            fact_count = stage_batch(self._store, txn, scored, self._order)
            if self._on_batch:
                self._on_batch(txn, scored)
            txn.append(LEDGER, self._ledger_row(scored, spans, fact_count))
        logger.info("batch %d added %d facts", self._next_batch_id, fact_count)
        self._advance({span.kafka_partition: span.last + 1 for span in spans})
        self._next_batch_id += 1

    def _ledger_row(
        self, scored: DataFrame, spans: list[Row], fact_count: int
    ) -> DataFrame:
        total_count = sum(span.records for span in spans)
        rejected_count = sum(span.rejected for span in spans)
        ledger_columns = named_columns(
            query_name=literal(self._query_name),
            batch_id=str(self._next_batch_id),
            total_rows=str(total_count),
            valid_rows=str(fact_count),
            quarantined_rows=str(rejected_count),
            duplicates_removed=str(total_count - rejected_count - fact_count),
            processed_at=literal(datetime.now(UTC)),
        )
        return _compute_signature(scored, spans).select("signature", *ledger_columns)

    def _own_ledger(self) -> DataFrame:
        return ledger.filter_by_query(self._store.read(LEDGER), self._query_name)

    def _find_ledger_end(self) -> None:
        if self._next_batch_id is None:
            entries = self._own_ledger()
            self._advance(dict(ledger.signature_end_offsets(entries).collect()))
            (self._next_batch_id,) = entries.selectExpr(
                "coalesce(max(batch_id) + 1, 0)"
            ).first()

    def _advance(self, end_offsets: Mapping[int, int]) -> None:
        for partition, end_offset in end_offsets.items():
            self._next_offsets[partition] = max(
                end_offset, self._next_offsets.get(partition, end_offset)
            )


def _get_offset_spans(scored: DataFrame) -> list[Row]:
    """Return the offset range, record count and rejected count of each Kafka partition, sorted by partition."""
    aggregates = named_columns(
        first="min(kafka_offset)",
        last="max(kafka_offset)",
        records="count(*)",
        rejected="count(reject_reason)",
    )
    return sorted(scored.groupBy("kafka_partition").agg(*aggregates).collect())


def _is_contiguous(span: Row) -> bool:
    return span.records == span.last - span.first + 1


def _compute_signature(scored: DataFrame, spans: list[Row]) -> DataFrame:
    """Return a single row with the exact ``signature``, built directly from the spans if they are all contiguous."""
    if not all(map(_is_contiguous, spans)):
        return ledger.exact_signatures(scored)
    signature = ledger.signature(
        OffsetRange(span.kafka_partition, span.first, span.last) for span in spans
    )
    return create_local_df(
        scored.sparkSession, [{"signature": signature}], "signature STRING"
    )


def _find_incomplete_ranges(
    next_offsets: Mapping[int, int], spans: list[Row]
) -> list[OffsetRange]:
    """Return the range from the next expected offset to the last received, for each partition that may have gaps."""
    ranges = []
    for span in spans:
        expected_offset = next_offsets.get(span.kafka_partition, span.first)
        if expected_offset <= span.last and not (
            span.first <= expected_offset and _is_contiguous(span)
        ):
            ranges.append(OffsetRange(span.kafka_partition, expected_offset, span.last))
    return ranges


@contextmanager
def _iter_batches(
    scored: DataFrame, spans: list[Row], size: int | None
) -> Iterator[Iterable[tuple[DataFrame, list[Row]]]]:
    """Split the records into batches of ``size``, each paired with its offset spans. The last batch may be smaller."""
    *preceding_counts, total_count = accumulate(
        (span.records for span in spans), initial=0
    )
    if size is None or total_count <= size:
        yield [(scored, spans)]
        return
    map_entries = ", ".join(
        f"{span.kafka_partition}, {count}L"
        for span, count in zip(spans, preceding_counts, strict=True)
    )
    batch_index_expr = (
        f"(map({map_entries})[kafka_partition] + place) DIV {size:d} AS cut"
    )
    with spooled(
        ledger.with_batch_positions(scored).selectExpr("*", batch_index_expr), "cut"
    ) as partitioned:
        batches = (
            partitioned.filter(f"cut = {batch_index}")
            for batch_index in range(math.ceil(total_count / size))
        )
        yield ((batch_df, _get_offset_spans(batch_df)) for batch_df in batches)


class ReportSink:
    """Dry-run sink that loads no data and writes one report per batch with counts, outcomes and sample records."""

    def __init__(self, store: Store):
        self._store = store.create([DRY_RUN_REPORTS])

    def __call__(self, scored: DataFrame, batch_id: int) -> None:
        lane = self._store.lane(DRY_RUN_REPORTS.name)
        batch_name = get_batch_name(scored, batch_id)
        if lane.has_applied(batch_name):
            return
        report = {"batch_id": batch_id, **build_batch_report(scored)}
        logger.log(
            logging.INFO if report["balanced"] else logging.ERROR, "dry run: %s", report
        )
        with lane.change(batch_name) as txn:
            txn.append(
                DRY_RUN_REPORTS,
                create_local_df(self._store.spark, [report], DRY_RUN_REPORTS.ddl),
            )


def build_batch_report(batch_df: DataFrame) -> dict:
    """Return batch counts, outcomes by descending count, and JSON samples of valid, rejected and flagged records."""
    is_flagged = f"reject_reason IS NULL AND ({' OR '.join(SOFT_FLAGS.values())})"
    with spooled(batch_df) as scored:
        rejected = scored.filter("reject_reason IS NOT NULL").select(
            *POSITION, "reject_reason", "raw_value"
        )
        flagged = valid_events(scored.filter(is_flagged)).select(
            *POSITION, "event_type", "user_id", "dq_flags"
        )
        sections = {
            "counts": ledger.batch_counts(scored),
            "outcomes": scored.groupBy(
                *named_columns(outcome="coalesce(reject_reason, 'valid')")
            ).agg(
                *named_columns(
                    records="count(*)", flagged_records=f"count_if({is_flagged})"
                )
            ),
            "valid_examples": _sample_as_json(valid_events(scored), VALID_EXAMPLES),
            "reject_examples": _sample_as_json(rejected, REJECT_EXAMPLES),
            "flagged_examples": _sample_as_json(flagged, FLAGGED_EXAMPLES),
        }
        results = map_in_parallel(
            batch_df.sparkSession, lambda section: sections[section].collect(), sections
        )
    (counts,), outcomes = results.pop("counts"), results.pop("outcomes")
    valid_count = sum(row.records for row in outcomes if row.outcome == "valid")
    quarantined_count = sum(row.records for row in outcomes if row.outcome != "valid")
    return {
        "total": counts.total_rows,
        "valid": valid_count,
        "quarantined": quarantined_count,
        "duplicates": counts.duplicates_removed,
        "balanced": counts.total_rows == valid_count + quarantined_count,
        "outcomes": [
            row.asDict()
            for row in sorted(outcomes, key=lambda row: (-row.records, row.outcome))
        ],
        **{
            section: [row.example for row in examples]
            for section, examples in results.items()
        },
    }


def _sample_as_json(df: DataFrame, max_rows: int) -> DataFrame:
    return df.limit(max_rows).selectExpr("to_json(struct(*)) AS example")


def get_dry_run_totals(store: Store) -> DataFrame:
    """Return total and flagged record counts per outcome across all batches processed by `ReportSink`."""
    outcomes = store.read(DRY_RUN_REPORTS).selectExpr("inline(outcomes)")
    return outcomes.groupBy("outcome").agg(
        *named_columns(records="sum(records)", flagged_records="sum(flagged_records)")
    )


def discard(scored: DataFrame, batch_id: int) -> None:
    """Validate and deduplicate a batch without writing it, to benchmark processing separately from storage."""
    deduplicate_events(valid_events(scored)).write.format("noop").mode("append").save()
