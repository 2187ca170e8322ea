import os
from pathlib import Path

import pyarrow as pa

from tillstream.llm.chunks import map_chunks
from tillstream.llm.grouping import workspace


def test_worker_releases_memory_after_task(spark):
    def get_rss_bytes(pid: int) -> int:
        return int(Path(f"/proc/{pid}/statm").read_text().split()[1]) * os.sysconf(
            "SC_PAGE_SIZE"
        )

    def allocate_memory(_: pa.Array) -> tuple[list[int], list[int]]:
        arrays = [pa.repeat(1, 1 << 17) for _ in range(200)]
        return [os.getpid()], [
            get_rss_bytes(os.getpid()) - sum(array.nbytes for array in arrays) // 2
        ]

    ((pid, rss_threshold),) = map_chunks(
        spark.range(1, numPartitions=1), allocate_memory, "pid INT, halfway BIGINT"
    ).collect()
    assert get_rss_bytes(pid) < rss_threshold


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(300, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    with workspace(spark):
        assert (
            max(
                size
                for (size,) in texts_df.mapInArrow(
                    get_batch_sizes, "size BIGINT"
                ).collect()
            )
            < 5 << 20
        )
