"""Key-based deduplication.

Spark applies a ``row_number() = 1`` filter both before and after the shuffle, so each map task emits a single row per
key, however many duplicates it reads.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillstream.schemas import DEDUP_KEY, POSITION, STORAGE_KEY, VERSION

# The storage key reordered for sorting. Spark compares a prefix of the first column before anything else, so the
# highest-cardinality column goes first.
TIME_FIRST_KEY = tuple(dict.fromkeys(["event_time", *STORAGE_KEY]))
# The storage key reordered to match the fact table's partitioning and file sort order.
DAY_FIRST_KEY = tuple(dict.fromkeys(["event_date", *STORAGE_KEY]))


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key according to ``order_by`` (SQL sort expressions). Null keys are treated as equal."""
    row_number = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(order_by)})"
    return (
        df.selectExpr("*", f"{row_number} AS copy_no")
        .filter("copy_no = 1")
        .drop("copy_no")
    )


def deduplicate_events(
    events: DataFrame, order_by: Sequence[str] = POSITION, within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate events on `DEDUP_KEY`, keeping the first by ``order_by`` (log position by default).

    ``within`` lists the columns that identify a batch; duplicates across batches are kept.
    """
    return first_per_key(events, (*DEDUP_KEY, *within), order_by)


def current_keys(stored_facts: DataFrame) -> DataFrame:
    """Return the distinct storage keys. All versions of a fact share a key, so no sort is needed."""
    return stored_facts.select(*STORAGE_KEY).distinct()


def latest_versions(
    stored_facts: DataFrame, key: Sequence[str] = TIME_FIRST_KEY
) -> DataFrame:
    """Return the most recently written row per storage key. ``key`` lists the storage key columns in sort order.

    Filters on key columns (date, event type, user, session) are pushed down through this step to the scan.
    """
    return first_per_key(stored_facts, key, [f"{column} DESC" for column in VERSION])
