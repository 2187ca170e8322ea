"""Helpers for measuring a Spark job's shuffle size on disk."""

from collections import Counter
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

from pyspark.sql import SparkSession

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def measure_shuffle_sizes[T](
    spark: SparkSession, action: Callable[[], T]
) -> tuple[T, list[int]]:
    """Run the action and return its result and the size in bytes of each of its shuffles, largest first."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]
    file_sizes: dict[str, int] = {}

    def poll_shuffle_sizes() -> Counter:
        for local_dir in local_dirs:
            for file in local_dir.glob("*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    file_sizes[file.name] = file.stat().st_size
        shuffle_sizes = Counter()
        for name, size in file_sizes.items():
            shuffle_sizes[name.split("_")[1]] += size
        return shuffle_sizes

    existing_shuffles = poll_shuffle_sizes()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        # Poll while the action runs, since shuffle files may be cleaned up long before it finishes.
        while wait([future], 0.03).not_done:
            poll_shuffle_sizes()
    return future.result(), [
        size
        for shuffle_id, size in poll_shuffle_sizes().most_common()
        if shuffle_id not in existing_shuffles
    ]
