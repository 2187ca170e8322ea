"""Read and write Parquet tables using their declared schema and layout."""

import re

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.clock import utc_month
from tillstream.schemas import Table
from tillstream.sources.files import FileSystem

# Maximum write tasks for tables whose date partitions do not grow with traffic. Each partition is written by one task.
SMALL_DAY_WRITERS = 32
# Default input limit per trigger, which bounds scratch space and the amount reprocessed after a failure.
MAX_BYTES_PER_TRIGGER = 64 << 30
# Read exactly one file per task, so range-partitioned data is read back with the same ranges.
FILE_PER_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


def read_table(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read a table with its declared schema, plus the ``month`` partition column if it is partitioned by month."""
    return spark.read.schema(
        f"{table.ddl}, month STRING" if table.split_by_month_of else table.ddl
    ).parquet(path)


def stream_table(
    spark: SparkSession,
    table: Table,
    path: str,
    max_files: int | None = None,
    max_bytes: int | None = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Read a single Parquet file or an append-only directory as a stream."""
    options = {
        "recursiveFileLookup": "true",
        **file_stream_options(max_files, max_bytes),
    }
    if FileSystem(spark, path).is_file(path):
        # The file source requires a directory or glob, so build a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(table.ddl).options(**options).parquet(path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark reads a path such as ``sales [1].csv`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def file_stream_options(
    max_files: int | None, max_bytes: int | None = None
) -> dict[str, str]:
    """Return options that stop Spark's file source from skipping missing, corrupt or old files.

    Each trigger reads at most ``max_files`` files or, if that is unset, roughly ``max_bytes`` bytes.
    """
    options = {
        "ignoreMissingFiles": "false",
        "ignoreCorruptFiles": "false",
        "maxFileAge": "36500d",
    }
    if max_files:
        options["maxFilesPerTrigger"] = str(max_files)
    elif max_bytes:
        options["maxBytesPerTrigger"] = str(max_bytes)
    return options


def write_table(
    df: DataFrame,
    table: Table,
    path: str,
    file_prefix: str = "part",
    is_range_partitioned: bool = False,
) -> None:
    """Write compressed Parquet to a new directory using the table's schema, partitioning and sort order.

    Rows are range-partitioned by the partition column and sort keys. A high-volume date is therefore spread over tasks
    in proportion to its size, and its files hold disjoint key ranges, which enables data skipping. Set
    ``is_range_partitioned`` to avoid the shuffle when the input is already partitioned this way.
    """
    df = table.align(df)
    partition_column = table.partition_column
    if table.split_by_month_of:
        df = df.selectExpr(
            "*", f"{utc_month(table.split_by_month_of)} AS {partition_column}"
        )
    if table.small_days:
        df = df.repartition(
            min(SMALL_DAY_WRITERS, df.sparkSession.sparkContext.defaultParallelism),
            partition_column,
        )
    elif partition_column and not is_range_partitioned:
        df = df.repartitionByRange(*dict.fromkeys([partition_column, *table.sort_by]))
    partition_by = [partition_column] if partition_column else []
    if table.sort_by:
        df = df.sortWithinPartitions(*dict.fromkeys([*partition_by, *table.sort_by]))
    options = {
        "compression": "zstd",
        "mapreduce.output.basename": file_prefix,
        "parquet.bloom.filter.adaptive.enabled": "true",
        **{
            f"parquet.bloom.filter.enabled#{column}": "true"
            for column in table.looked_up_by
        },
    }
    df.write.partitionBy(partition_by).options(**options).parquet(path)


def get_target_parallelism(df: DataFrame) -> int | None:
    """Return the default parallelism if ``df`` has too few partitions to use every core, otherwise None."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return num_cores if df.rdd.getNumPartitions() < num_cores else None
