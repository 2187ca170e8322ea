"""Streaming aggregation for the hourly funnel: event counts and purchase revenue per event-time hour."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import DAY, utc_date
from tillstream.functions.sql import named_columns, is_in
from tillstream.operators.combine import union_by_name
from tillstream.operators.dedup import first_per_key
from tillstream.operators.drilldown import distinct_dates
from tillstream.operators.scoring import accepted, score_records
from tillstream.operators.telemetry import ALLOWED_LATENESS_SECONDS
from tillstream.schemas import HOURLY_FUNNEL
from tillstream.scratch import pin
from tillstream.session import overridden
from tillstream.sources.files import FileSystem
from tillstream.sources.log import FileLog, Reading
from tillstream.sources.store import Store
from tillstream.streaming.batches import AVAILABLE_NOW, run_name, start_stream, stopping

# Spark's watermark starts at 1970 and would silently drop older events, so event times are shifted to a year-0 epoch.
_EPOCH_OFFSET = 719_528 * DAY
# Tasks pre-aggregate, so the state store holds three rows per open window regardless of input volume.
_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "2"}


def aggregate_hourly_windows(
    scored: DataFrame, lateness_seconds: int = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Aggregate valid records by hour and event type. A window closes ``lateness_seconds`` after its end."""

    def shift_timestamp(timestamp: str, seconds: int) -> str:
        return f"timestamp_seconds(unix_seconds({timestamp}) + {seconds})"

    return (
        accepted(scored)
        .selectExpr(
            f"{shift_timestamp('event_time', _EPOCH_OFFSET)} AS clock",
            "event_type",
            "price",
        )
        .withWatermark("clock", f"{lateness_seconds} seconds")
        .groupBy(window("clock", "1 hour"), "event_type")
        .agg(
            *named_columns(
                events="count(*)", revenue="sum(IF(event_type = 'purchase', price, 0))"
            )
        )
        .selectExpr(
            f"{shift_timestamp('window.start', -_EPOCH_OFFSET)} AS window_start",
            f"{shift_timestamp('window.end', -_EPOCH_OFFSET)} AS window_end",
            "event_type",
            "events",
            "revenue",
        )
    )


class WindowSink:
    """Upserts the windows updated by each batch, rewriting only the affected date partitions."""

    def __init__(self, store: Store):
        self._store = store
        self.batches = 0
        store.lane(HOURLY_FUNNEL.name).finish_pending()
        store.create([HOURLY_FUNNEL])

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        # Only three rows per hour, regardless of input volume.
        updates = pin(
            updates.select(
                "*", *named_columns(event_date=utc_date("window_start"), is_new="true")
            )
        )
        if affected_dates := distinct_dates(updates):
            with self._store.lane(HOURLY_FUNNEL.name).change() as txn:
                existing = self._store.read(HOURLY_FUNNEL).filter(
                    is_in("event_date", affected_dates)
                )
                merged = first_per_key(
                    union_by_name([updates, existing]),
                    ["window_start", "event_type"],
                    ["is_new DESC"],
                )
                txn.replace_partitions(HOURLY_FUNNEL, affected_dates, merged)
        self.batches += 1


def read_hourly_windows(store: Store) -> DataFrame:
    return store.read(HOURLY_FUNNEL).drop("event_date")


def start_window_stream(
    scored: DataFrame,
    sink: WindowSink,
    query_name: str,
    checkpoint: str,
    trigger_seconds: float | None = AVAILABLE_NOW,
) -> StreamingQuery:
    with overridden(scored.sparkSession, _STATE_SETTINGS):
        return start_stream(
            aggregate_hourly_windows(scored),
            sink,
            query_name,
            checkpoint,
            trigger_seconds,
            "update",
        )


def split_by_arrival_day(log_records: DataFrame, replay_dir: str) -> None:
    """Write log records partitioned by UTC arrival date, as input for `replay_days`.

    Each date is sharded into at least one file per core, because its file count determines parsing parallelism.
    """
    shard_expr = f"pmod(hash(kafka_offset), {log_records.sparkSession.sparkContext.defaultParallelism})"
    sharded = log_records.select(
        "*", *named_columns(arrival_date=utc_date("kafka_timestamp"), shard=shard_expr)
    )
    rebalanced = sharded.hint("rebalance", "arrival_date", "shard").drop("shard")
    rebalanced.write.partitionBy("arrival_date").parquet(f"{replay_dir}/waiting")


def replay_days(store: Store, replay_dir: str, days: int | None = None) -> None:
    """Replay one arrival date per batch into the hourly funnel to show what the watermark would have dropped.

    Each date's files are delivered together by renaming its partition directory. ``days`` limits the number of dates
    replayed; a later call resumes from there with the same state and watermark.
    """
    spark = store.spark
    fs = FileSystem(store.spark, replay_dir)
    fs.make_folder(f"{replay_dir}/delivered")
    checkpoint = store.checkpoint("window_replay")
    sink = WindowSink(store)
    scored = score_records(
        FileLog(f"{replay_dir}/delivered").stream(spark, Reading(), checkpoint)
    )
    # Evict closed windows in the next day's batch rather than in an intermediate no-data batch.
    with overridden(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}):
        query = start_window_stream(
            scored, sink, run_name("window_replay"), checkpoint, trigger_seconds=0
        )
    with stopping(query):
        query.processAllAvailable()
        for partition_dir in fs.names(f"{replay_dir}/waiting")[:days]:
            batches_before = sink.batches
            fs.move(
                f"{replay_dir}/waiting/{partition_dir}",
                f"{replay_dir}/delivered/{partition_dir}",
            )
            while sink.batches == batches_before:
                query.processAllAvailable()
        query.processAllAvailable()
