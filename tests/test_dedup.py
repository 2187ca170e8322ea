from tests.rows import timestamp_at, fact, create_facts_df, collect_sorted_tuples
from tillstream.operators.dedup import current_keys, deduplicate_events, latest_versions
from tillstream.schemas import POSITION, STORAGE_KEY


def test_dedup_keeps_lowest_partition_and_offset_within_batch(spark):
    events = [
        fact(kafka_partition=1, kafka_offset=0),
        fact(kafka_partition=0, kafka_offset=9, category_id=5, price="1.00"),
        fact(kafka_partition=0, kafka_offset=10),
        fact(kafka_partition=0, kafka_offset=11, user_session="S1"),
        fact(kafka_partition=2, kafka_offset=1, user_session=""),
        fact(kafka_partition=2, kafka_offset=2, user_session=""),
    ]
    assert collect_sorted_tuples(
        deduplicate_events(create_facts_df(spark, events)), *POSITION
    ) == [(0, 9), (0, 11), (2, 1)]


def test_dedup_keeps_duplicates_across_batches(spark):
    events_df = create_facts_df(
        spark, [fact(), fact(), fact(ingested_at=timestamp_at(1))]
    )
    assert collect_sorted_tuples(
        deduplicate_events(events_df, within=["ingested_at"]), "kafka_offset"
    ) == [(0,), (2,)]


def test_latest_versions_keeps_last_write_per_storage_key_including_category(spark):
    latest_fact = fact(
        brand="winner", ingested_at=timestamp_at(5), kafka_partition=1, kafka_offset=2
    )
    stored_df = create_facts_df(
        spark,
        [
            fact(brand="earlier", ingested_at=timestamp_at(4), kafka_partition=9),
            fact(brand="lower partition", ingested_at=timestamp_at(5), kafka_offset=99),
            fact(
                brand="lower offset",
                ingested_at=timestamp_at(5),
                kafka_partition=1,
                kafka_offset=1,
            ),
            latest_fact,
            latest_fact,
            fact(brand="other category", category_id=0),
        ],
    )
    latest_df = latest_versions(stored_df)
    assert collect_sorted_tuples(latest_df, "brand") == [
        ("other category",),
        ("winner",),
    ]
    assert collect_sorted_tuples(latest_versions(latest_df)) == collect_sorted_tuples(
        latest_df
    )
    assert collect_sorted_tuples(current_keys(stored_df)) == collect_sorted_tuples(
        latest_df, *STORAGE_KEY
    )
