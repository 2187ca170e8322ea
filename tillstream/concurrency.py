"""Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8


def run_in_parallel[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run actions concurrently and return results in input order. Errors are raised only after all actions finish."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_in_parallel[K, T](
    spark: SparkSession, action: Callable[[K], T], items: Iterable[K]
) -> dict[K, T]:
    """Apply the action to each item using `run_in_parallel` and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(
            items,
            run_in_parallel(spark, (partial(action, item) for item in items)),
            strict=True,
        )
    )
