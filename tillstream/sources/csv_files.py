"""Read source CSV files as lines or records, and write lines back to files.

Files are read as text and parsed line by line, because Spark's CSV source cannot reject an individual file with an
invalid header, and drops any line that repeats the header. Large files are still read by multiple tasks.

Spark cannot list files whose names start with ``_`` or ``.``, and Hadoop cannot address names containing ``:`` or
``/``. Names are therefore percent-encoded on disk by `write_files` and decoded when reported.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_csv

from tillstream.concurrency import map_in_parallel
from tillstream.functions.sql import named_columns
from tillstream.functions.text import matches
from tillstream.schemas import SOURCE_COLUMNS, SOURCE_FIELDS, ddl
from tillstream.scratch import materialize, spooled
from tillstream.session import overridden
from tillstream.sources.files import FileSystem
from tillstream.sources.tables import escape_glob, file_stream_options

# With Spark's default open cost of 4 MB per file, a large file among many small ones would be read by a single task.
SPLIT_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}
# Separates a streamed file's name from its tag prefix, which distinguishes deliveries with the same name.
TAG_SEPARATOR = "~"

_TEXT_OPTIONS = {"pathGlobFilter": "*.csv", "lineSep": "\n"}
# Quotes are escaped by doubling. Extra fields are dropped only after parsing, so they count toward maxColumns.
_CSV_OPTIONS = {"escape": '"', "maxColumns": "1000000"}
_HEADER = ",".join(f'(?:{field}|"{field}")' for field in SOURCE_FIELDS) + r"\r*"


class ParsedFiles(NamedTuple):
    """``files`` is the output of `describe_files`; ``records`` has file_name, line_no and the nine string fields."""

    files: DataFrame
    records: DataFrame


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the lines of the ``*.csv`` files at the given paths. Each path may be a file or a directory."""
    return _with_file_metadata(
        spark.read.options(**_TEXT_OPTIONS).text([escape_glob(path) for path in paths])
    )


def stream_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream lines from ``*.csv`` files as they arrive. A file's name is the part after the first `TAG_SEPARATOR`."""
    reader = spark.readStream.options(
        **_TEXT_OPTIONS, **file_stream_options(files_per_batch)
    )
    untagged_name = f"substring(uri_name, instr(uri_name, '{TAG_SEPARATOR}') + 1)"
    return _with_file_metadata(reader.text(input_dir)).withColumn(
        "given_name", F.expr(untagged_name)
    )


def describe_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with file_name, name_on_disk, the line count and ``accepted`` (the header is valid)."""
    return _files(_summarize_splits(_annotate_lines(lines)))


@contextmanager
def parsed(lines: DataFrame) -> Iterator[ParsedFiles]:
    """Parse each non-blank data line of the accepted files into a record. Valid only within the ``with`` block.

    Empty and missing fields become null, extra fields are dropped, and values are not trimmed. A task reads a file
    split in order, so a line's number is its position in the split plus the line count of the preceding splits. Lines
    are read and parsed once, and only one row per split is shuffled to number them.
    """
    fields = from_csv(
        F.expr(r"trim(TRAILING '\r' FROM line_text)"), ddl(SOURCE_COLUMNS), _CSV_OPTIONS
    )
    parsed_lines = (
        _annotate_lines(lines)
        .withColumn("fields", fields)
        .selectExpr(
            "* EXCEPT (line_text, fields)",
            r"line_text RLIKE r'\S' AS has_text",
            "fields.*",
        )
    )
    with ExitStack() as stack:
        with overridden(lines.sparkSession, SPLIT_SETTINGS):
            parsed_lines = stack.enter_context(spooled(parsed_lines))
        # Materialize the splits so that the planner knows their size and broadcasts them only when they are few.
        splits = stack.enter_context(spooled(_summarize_splits(parsed_lines)))
        records = (
            parsed_lines.join(splits, ["uri_name", "split"])
            .selectExpr("*", "lines_before + read_no - first_read_no + 1 AS line_no")
            .filter("accepted AND has_text AND line_no > 1")
        )
        yield ParsedFiles(
            _files(splits), records.select("file_name", "line_no", *SOURCE_FIELDS)
        )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, with its row order as ``row_no``. Raise ValueError unless the path is a single accepted file."""
    with parsed(read_lines(spark, [path])) as (files, records):
        if [file.accepted for file in files.take(2)] != [True]:
            raise ValueError(
                f"{path} is not a single .csv file that starts with the header of the source fields"
            )
        return materialize(records.selectExpr("line_no - 1 AS row_no", *SOURCE_FIELDS))


def write_files(lines: DataFrame, output_dir: str) -> None:
    """Write rows of file_name, line_no and line_text as files, publishing each atomically with a rename.

    Multiple tasks write a large file as ordered parts, which the file system concatenates. Where concatenation is
    unsupported, as on object stores, each file is written by a single task.
    """
    spark = lines.sparkSession
    fs = FileSystem(spark, output_dir)
    encoded_name = "replace(replace(url_encode(file_name), '+', '%20'), '*', '%2A')"
    safe_name = (
        rf"regexp_replace(regexp_replace({encoded_name}, '^_', '%5F'), r'^\.', '%2E')"
    )
    if fs.can_join_files(output_dir):
        partitioned = lines.repartitionByRange("file_name", "line_no")
    else:
        partitioned = lines.repartition("file_name")
    ordered = partitioned.selectExpr(
        f"{safe_name} AS name", "line_no", "line_text"
    ).sortWithinPartitions("name", "line_no")

    def publish_file(parts_dir: str) -> None:
        part_names = sorted(
            fs.names(parts_dir),
            key=lambda part: (int(re.findall(r"\d+", part)[0]), part),
        )
        staged_path = f"{parts_dir}/{part_names[0]}"
        if len(part_names) > 1:
            staged_path = f"{parts_dir}/whole"
            fs.join_files([f"{parts_dir}/{name}" for name in part_names], staged_path)
        fs.move(staged_path, f"{output_dir}/{unquote(parts_dir.rsplit('=', 1)[1])}")

    with fs.temporary_folder(output_dir) as staging:
        ordered.drop("line_no").write.partitionBy("name").text(f"{staging}/parts")
        map_in_parallel(
            spark,
            publish_file,
            [f"{staging}/parts/{name}" for name in fs.names(f"{staging}/parts")],
        )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    name = "_metadata.file_name"
    return df.select(
        *named_columns(
            uri_name=name,
            given_name=name,
            split="_metadata.file_block_start",
            line_text="value",
        )
    )


def _annotate_lines(lines: DataFrame) -> DataFrame:
    is_header = f"split = 0 AND {matches('line_text', _HEADER)}"
    return lines.select(
        "*",
        *named_columns(read_no="monotonically_increasing_id()", is_header=is_header),
    )


def _summarize_splits(annotated_lines: DataFrame) -> DataFrame:
    cumulative_window = "OVER (PARTITION BY uri_name ORDER BY split)"
    return (
        annotated_lines.groupBy("uri_name", "given_name", "split")
        .agg(
            *named_columns(
                lines="count(*)",
                first_read_no="min(read_no)",
                header_read_no="min(IF(is_header, read_no, NULL))",
            )
        )
        .select(
            "*",
            *named_columns(
                name_on_disk=_url_decode_sql("uri_name"),
                file_name=_url_decode_sql(_url_decode_sql("given_name")),
                accepted=f"max(header_read_no <=> first_read_no) {cumulative_window}",
                lines_before=f"sum(lines) {cumulative_window} - lines",
            ),
        )
    )


def _files(splits: DataFrame) -> DataFrame:
    return splits.groupBy("file_name", "name_on_disk", "accepted").agg(
        *named_columns(lines="sum(lines)")
    )


def _url_decode_sql(expr: str) -> str:
    return f"coalesce(try_url_decode(replace({expr}, '+', '%2B')), {expr})"
