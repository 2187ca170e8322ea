"""Tests for publishing exports. Rows are synthetic, and some are intentionally invalid."""

import itertools
import json
from collections import defaultdict
from types import SimpleNamespace

import pytest

from tests.rows import event, create_df, collect_sorted_tuples
from tests.stores import stopped_before_moving
from tillstream.jobs import publish
from tillstream.schemas import EXPORT_ROWS, OUTBOX

SESSIONS = ["kiosk", None, "kiosk", "", " ", "会话"]
EVENTS = {
    i**5: event(user_session=SESSIONS[i % 6], brand=' "É"\n', price="")
    for i in range(-5, 9)
}


@pytest.fixture
def export(spark):
    return create_df(
        spark,
        EXPORT_ROWS,
        ({"row_no": row_no, **EVENTS[row_no]} for row_no in reversed(EVENTS)),
    )


@pytest.mark.parametrize("step", ["/pending/", "/store/sent_batches/"])
def test_rows_reach_outbox_exactly_once_and_unchanged_across_restart(
    bare_store, export, step
):
    commit_counter = itertools.count()
    with stopped_before_moving(
        lambda target: step in target and next(commit_counter) == 1
    ):
        publish.publish(bare_store, export, "shop", publish.Outbox(), batch_size=5)
    for _ in range(2):
        publish.publish(bare_store, export, "shop", publish.Outbox(), batch_size=6)
    sent_messages = [
        (row_no, topic, key, json.loads(value))
        for row_no, topic, key, value in collect_sorted_tuples(bare_store.read(OUTBOX))
    ]
    assert sent_messages == [
        (
            row_no,
            "shop",
            (row["user_session"] or "").encode() or None,
            {name: row[name] or None for name in row},
        )
        for row_no, row in EVENTS.items()
    ]


def test_messages_with_same_key_are_sent_in_row_order_by_one_task_per_batch(
    bare_store, export
):
    row_numbers_by_key = defaultdict(list)
    batch_sizes = []

    def send(_, messages_df) -> None:
        rows = messages_df.selectExpr(
            "string(key)", "row_no", "spark_partition_id() AS task"
        ).collect()
        batch_sizes.append(len(rows))
        assert len({row.task for row in rows if row.key == "kiosk"}) == 1
        for row in rows:
            row_numbers_by_key[row.key].append(row.row_no)

    publish.publish(
        bare_store, export, "shop", SimpleNamespace(send=send), batch_size=8
    )
    assert batch_sizes == [8, 6]
    assert all(
        row_numbers == sorted(row_numbers)
        for key, row_numbers in row_numbers_by_key.items()
        if key
    )


def test_kafka_sink_enables_idempotence_to_preserve_order():
    options = publish.Broker("broker.invalid:9092").options
    assert (
        options["kafka.bootstrap.servers"],
        options["kafka.enable.idempotence"],
    ) == ("broker.invalid:9092", "true")
