"""Replay a source export as JSON messages keyed by session, to a Kafka topic or an outbox table.

Rows are sent sequentially in batches of consecutive row numbers. Within a batch, a single task sends all messages for
a key in order, so the batch size also limits the skew that a very long session can cause.
"""

import math
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tillstream.functions.sql import literal, named_columns
from tillstream.operators.skew import Fold, with_preceding_aggregates
from tillstream.schemas import OUTBOX, SENT_BATCHES, SOURCE_FIELDS
from tillstream.scratch import spooled
from tillstream.sources.changes import Transaction
from tillstream.sources.store import Store

BATCH_MESSAGES = 5_000_000


@dataclass(frozen=True)
class Broker:
    """At-least-once Kafka sink: an interrupted batch is resent. Requires Spark's ``spark-sql-kafka`` package."""

    servers: str

    @property
    def options(self) -> dict[str, str]:
        """Kafka producer options. Idempotence preserves per-key ordering across retries."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.enable.idempotence": "true",
            "kafka.acks": "all",
        }

    def send(self, txn: Transaction, messages: DataFrame) -> None:
        messages.select("topic", "key", "value").write.format("kafka").options(
            **self.options
        ).save()


@dataclass(frozen=True)
class Outbox:
    """Exactly-once sink for the store's outbox table: messages and progress are committed in one transaction."""

    def send(self, txn: Transaction, messages: DataFrame) -> None:
        txn.append(OUTBOX, messages)


def to_kafka_messages(export: DataFrame, topic: str) -> DataFrame:
    """Convert each row to ``row_no``, ``topic``, and UTF-8 encoded ``key`` and ``value``. Empty fields become null."""
    struct_fields = ", ".join(
        f"nullif({field}, '') AS {field}" for field in SOURCE_FIELDS
    )
    value = (
        f"binary(to_json(struct({struct_fields}), map('ignoreNullFields', 'false')))"
    )
    return export.select(
        "row_no",
        *named_columns(
            topic=literal(topic), key="binary(nullif(user_session, ''))", value=value
        ),
    )


def publish(
    store: Store,
    export: DataFrame,
    topic: str,
    sink: Broker | Outbox,
    batch_size: int = BATCH_MESSAGES,
) -> None:
    """Publish the rows after the store's high-water mark for this topic. Use one store per export."""
    lane = store.lane(OUTBOX.name)
    with store.job_lease.hold():
        lane.finish_pending()
        sent = (
            store.create([OUTBOX, SENT_BATCHES])
            .read(SENT_BATCHES)
            .filter(f"topic = {literal(topic)}")
        )
        (last_sent,) = sent.selectExpr("max(last_row_no)").first()
        unsent = export if last_sent is None else export.filter(f"row_no > {last_sent}")
        # Row numbers may be sparse, so count rows within range partitions, which sampling keeps evenly sized.
        partitioned = to_kafka_messages(unsent.repartitionByRange("row_no"), topic)
        with spooled(
            partitioned.selectExpr("*", "spark_partition_id() AS part")
        ) as messages:
            numbered = with_preceding_aggregates(
                messages, [], "part", ["row_no"], place=Fold("sum", "1")
            )
            with spooled(
                numbered.selectExpr("*", f"place DIV {batch_size:d} AS batch"), "batch"
            ) as batches:
                for batch_id in range(math.ceil(batches.count() / batch_size)):
                    with lane.change() as txn:
                        _send_batch(txn, batches.filter(f"batch = {batch_id}"), sink)


def _send_batch(txn: Transaction, batch: DataFrame, sink: Broker | Outbox) -> None:
    partitioned = batch.selectExpr(
        "*", "IF(key IS NULL, row_no, xxhash64(key)) AS sender"
    ).repartition("sender")
    sink.send(txn, partitioned.sortWithinPartitions("row_no"))
    progress = named_columns(
        last_row_no="max(row_no)", sent_at=literal(datetime.now(UTC))
    )
    txn.append(SENT_BATCHES, batch.groupBy("topic").agg(*progress))
