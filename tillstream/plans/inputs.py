"""Helpers for reading source tables and creating the scratch stores that jobs run against."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.concurrency import map_in_parallel
from tillstream.operators.dedup import current_keys, latest_versions
from tillstream.operators.rollups import (
    SESSION_STATE,
    Rollup,
    event_measures,
    sale_measures,
)
from tillstream.operators.scoring import score_records
from tillstream.schemas import FACTS, INBOX_LINES, LOG, POSITION, Table
from tillstream.scratch import create_scratch_dir
from tillstream.sources.csv_files import write_files
from tillstream.sources.log import FileLog, Reading
from tillstream.sources.rollup_writes import replace_rollups
from tillstream.sources.store import Store
from tillstream.sources.tables import get_target_parallelism, read_table

# Default dates for the predefined queries, and the timestamp of the nightly maintenance run.
FOCUS_DAY = date(2019, 10, 15)
FIRST_DAY = date(2019, 10, 10)
LAST_DAY = date(2019, 10, 20)
AS_OF = datetime(2019, 11, 1, 3, tzinfo=UTC)
RECORDS_PER_CORE = 250_000


def path(sf_dir: str, table: Table) -> str:
    return f"{sf_dir}/{table.name}.parquet"


def read(spark: SparkSession, sf_dir: str, table: Table) -> DataFrame:
    return read_table(spark, table, path(sf_dir, table))


def read_for_parsing(
    spark: SparkSession, sf_dir: str, table: Table, key_columns: Sequence[str]
) -> DataFrame:
    """Read a raw text table. Parsing is CPU-intensive, so repartition by key if it is too small to use all cores."""
    df = read(spark, sf_dir, table)
    num_partitions = get_target_parallelism(df)
    return df.repartition(num_partitions, *key_columns) if num_partitions else df


def read_log_for_parsing(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_for_parsing(spark, sf_dir, LOG, POSITION)


def scored_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return score_records(read_log_for_parsing(spark, sf_dir))


def log_source(sf_dir: str) -> FileLog:
    return FileLog(path(sf_dir, LOG))


def log_read_options(
    spark: SparkSession, sf_dir: str, fail_on_data_loss: bool = True
) -> Reading:
    """Return streaming read options for processing the log table in large batches, parsed on all cores."""
    batch_size = RECORDS_PER_CORE * spark.sparkContext.defaultParallelism
    min_partitions = get_target_parallelism(read(spark, sf_dir, LOG))
    return Reading(
        batch_size=batch_size,
        min_partitions=min_partitions,
        fail_on_data_loss=fail_on_data_loss,
    )


def facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the facts, deduplicated to the latest version of each event."""
    return latest_versions(read(spark, sf_dir, FACTS))


def read_event_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the deduplicated facts with the measure columns of an event rollup."""
    return event_measures(facts(spark, sf_dir))


def read_event_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like `read_event_measures`, but skip the latest-version lookup. For reports using only keys and no revenue."""
    return current_keys(read(spark, sf_dir, FACTS)).selectExpr("*", "1L AS events")


def read_sale_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the deduplicated purchases with the measure columns of a sales rollup."""
    return sale_measures(facts(spark, sf_dir))


def read_sessions_without_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build sessions without deduplicating. Timestamps, user and the presence of each event type remain accurate."""
    return SESSION_STATE.build(read(spark, sf_dir, FACTS))


def create_scratch_store(
    spark: SparkSession,
    sf_dir: str,
    attach: Sequence[Table] = (),
    copy: Sequence[Table] = (),
    empty: Sequence[Table] = (),
) -> Store:
    """Create a store that reads ``attach`` tables in place, copies ``copy`` tables and initializes ``empty`` ones."""
    store = Store(
        spark,
        create_scratch_dir(spark, "store"),
        {table: path(sf_dir, table) for table in attach},
    )
    if copy:
        with store.change() as change:
            map_in_parallel(
                spark,
                lambda table: change.replace(table, read(spark, sf_dir, table)),
                copy,
            )
    return store.create(empty)


def create_rollup_store(facts_df: DataFrame, rollups: Sequence[Rollup]) -> Store:
    """Create a scratch store with the given rollups built from ``facts_df``."""
    store = Store(
        facts_df.sparkSession, create_scratch_dir(facts_df.sparkSession, "store")
    )
    with store.change() as change:
        replace_rollups(change, rollups, facts_df)
    return store


def restore_csv_files(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> str:
    """Restore the files stored in ``inbox_lines`` to ``output_dir``, which defaults to a new scratch directory."""
    output_dir = output_dir or create_scratch_dir(spark, "files")
    write_files(read(spark, sf_dir, INBOX_LINES), output_dir)
    return output_dir
