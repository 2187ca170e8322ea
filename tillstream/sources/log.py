"""Keyed log sources backed by a Kafka topic or a Parquet directory. Both return the `schemas.LOG` schema."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.ledger import (
    OffsetRange,
    end_offsets,
    filter_from_offsets,
    signature,
)
from tillstream.schemas import LOG, POSITION
from tillstream.sources.files import FileSystem
from tillstream.sources.tables import MAX_BYTES_PER_TRIGGER, read_table, stream_table

StartingOffsets = Literal["earliest", "latest"] | Mapping[int, int]

DEFAULT_BATCH_SIZE = 20_000


class DataLossError(RuntimeError):
    """Raised when records were removed from the log before being read."""


@dataclass(frozen=True)
class Reading:
    """Options for reading a log as a stream.

    ``start`` applies only to a new checkpoint; a mapping gives the starting offset per partition. ``batch_size`` is
    the maximum number of records stored per batch, regardless of file size. File sources are rate-limited by
    ``files_per_trigger``, falling back to ``bytes_per_trigger``, and are unlimited if neither is set.
    ``min_partitions`` raises parsing parallelism above the log's partition count.
    """

    start: StartingOffsets = "earliest"
    batch_size: int = DEFAULT_BATCH_SIZE
    min_partitions: int | None = None
    fail_on_data_loss: bool = True
    files_per_trigger: int | None = None
    bytes_per_trigger: int | None = MAX_BYTES_PER_TRIGGER


@dataclass(frozen=True)
class FileLog:
    """A log backed by a single Parquet file or an append-only directory of Parquet files."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, LOG, self.path)

    def stream(
        self, spark: SparkSession, reading: Reading, checkpoint: str
    ) -> DataFrame:
        records_df = stream_table(
            spark, LOG, self.path, reading.files_per_trigger, reading.bytes_per_trigger
        )
        records_df = filter_from_offsets(
            records_df, self.start_offsets(spark, reading, checkpoint)
        )
        return (
            records_df.repartition(reading.min_partitions, *POSITION)
            if reading.min_partitions
            else records_df
        )

    def start_offsets(
        self, spark: SparkSession, reading: Reading, checkpoint: str
    ) -> dict[int, int]:
        """Return the stream's initial offsets, persisted in the checkpoint so a restart skips no further records."""
        fs = FileSystem(spark, checkpoint)
        offsets_path = f"{checkpoint}/start_offsets.json"
        if fs.exists(offsets_path):
            return {
                int(partition): offset
                for partition, offset in json.loads(fs.read_text(offsets_path)).items()
            }
        if reading.start == "earliest" or fs.exists(f"{checkpoint}/offsets"):
            return {}
        offsets = dict(
            end_offsets(self.read(spark)).collect()
            if reading.start == "latest"
            else reading.start
        )
        fs.write_text(offsets_path, json.dumps(offsets))
        return offsets

    def require_retained(
        self, spark: SparkSession, unread_ranges: Sequence[OffsetRange]
    ) -> None:
        """Raise `DataLossError` if any record in the offset ranges (one per partition) is missing from the log."""
        range_cases = " ".join(
            f"WHEN {partition} THEN kafka_offset BETWEEN {first} AND {last}"
            for partition, first, last in unread_ranges
        )
        bounds_filter = f"kafka_offset BETWEEN {min(r.first for r in unread_ranges)} AND {max(r.last for r in unread_ranges)}"
        retained_count = (
            self.read(spark)
            .filter(f"{bounds_filter} AND CASE kafka_partition {range_cases} END")
            .count()
        )
        if (
            missing_count := sum(last - first + 1 for _, first, last in unread_ranges)
            - retained_count
        ):
            raise DataLossError(
                f"{missing_count} unread records within {signature(unread_ranges)} are gone from {self.path}"
            )


@dataclass(frozen=True)
class KafkaLog:
    """A log backed by a Kafka topic. Requires Spark's ``spark-sql-kafka`` package."""

    servers: str
    topic: str

    def read(self, spark: SparkSession) -> DataFrame:
        return self.as_log(
            spark.read.format("kafka").options(**self.options(Reading())).load()
        )

    def stream(
        self, spark: SparkSession, reading: Reading, checkpoint: str
    ) -> DataFrame:
        return self.as_log(
            spark.readStream.format("kafka").options(**self.options(reading)).load()
        )

    def start_offsets(
        self, spark: SparkSession, reading: Reading, checkpoint: str
    ) -> dict[int, int]:
        """Return an empty mapping, since the Kafka source tracks its own starting offsets."""
        return {}

    def require_retained(
        self, spark: SparkSession, unread_ranges: Sequence[OffsetRange]
    ) -> None:
        """Do nothing, since the Kafka source already fails when unread records have expired."""

    def options(self, reading: Reading) -> dict[str, str]:
        starting_offsets = (
            reading.start
            if isinstance(reading.start, str)
            else json.dumps({self.topic: dict(reading.start)})
        )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": json.dumps(reading.fail_on_data_loss),
            "maxOffsetsPerTrigger": reading.batch_size,
            "minPartitions": reading.min_partitions,
        }
        return {
            name: str(value) for name, value in options.items() if value is not None
        }

    @staticmethod
    def as_log(messages_df: DataFrame) -> DataFrame:
        kafka_columns = ("partition", "offset", "timestamp", "key", "value")
        return LOG.align(
            messages_df.withColumnsRenamed(
                dict(zip(kafka_columns, LOG.columns, strict=True))
            )
        )


Log = FileLog | KafkaLog


def split_into_batches(
    log_df: DataFrame, output_dir: str, num_batches: int
) -> tuple[FileLog, int]:
    """Copy records to a new directory for streaming in ``num_batches`` batches; return the log and files per batch.

    The files are roughly equal in size, and each holds a contiguous range of log positions.
    """
    num_tasks = max(
        log_df.rdd.getNumPartitions(),
        log_df.sparkSession.sparkContext.defaultParallelism,
    )
    files_per_batch = math.ceil(num_tasks / num_batches)
    log_df.repartitionByRange(num_batches * files_per_batch, *POSITION).write.parquet(
        output_dir
    )
    return FileLog(output_dir), files_per_batch
