"""Keeping intermediate results: large ones as tables below ``spark.checkpoint.dir``, a few rows in memory."""

import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.sources.files import FileSystem

# For large scratch tables, where the disk savings outweigh the compression time.
COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a directory that all executors can access. It is deleted when the JVM exits."""
    shared_dir = _get_shared_dir(spark)
    return FileSystem(spark, shared_dir).folder_until_exit(shared_dir, label)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so that it is computed only once.

    This truncates lineage in a way that survives executor loss, enables column pruning downstream, and
    gives the planner accurate size statistics.
    """
    return write_and_read(rows, f"{create_scratch_dir(rows.sparkSession, 'step')}/rows")


@contextmanager
def spooled(rows: DataFrame, *split_by: str, **options: str) -> Iterator[DataFrame]:
    """Like `materialize`, for data needed only within the ``with`` block, such as a micro-batch.

    Unlike caching, this holds no executor memory. Filters on the ``split_by`` columns benefit from partition pruning.
    """
    shared_dir = _get_shared_dir(rows.sparkSession)
    with FileSystem(rows.sparkSession, shared_dir).temporary_folder(
        shared_dir
    ) as temp_dir:
        yield write_and_read(rows, f"{temp_dir}/rows", *split_by, **options)


def write_and_read(
    rows: DataFrame, path: str, *split_by: str, **options: str
) -> DataFrame:
    """Write a DataFrame as is to a new directory with the given Parquet options, and read it back."""
    rows.write.options(**options).parquet(path, partitionBy=list(split_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def pin(df: DataFrame) -> DataFrame:
    """Eagerly collect a DataFrame into driver memory. Use only for results known to be small, such as check results."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    ).coalesce(1)


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstream-"))
    return sc.getCheckpointDir()
