"""Block sampling for development datasets. Contiguous blocks keep most sampled sessions intact."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillstream.functions.sql import named_columns
from tillstream.operators.skew import block_ranks
from tillstream.scratch import materialize

# Number of rows per chunk in the index used to locate the sample blocks.
_CHUNK_ROWS = 1 << 16


def sample_contiguous_blocks(
    rows: DataFrame,
    num_blocks: int = 5,
    max_block_rows: int = 20_000,
    size_divisor: int = 50,
) -> DataFrame:
    """Sample evenly spaced blocks of consecutive rows in ``row_no`` order, labeling each with its ``block_no``.

    Each block holds ``1 / size_divisor`` of all rows, capped at ``max_block_rows``. ``row_no`` must be unique but may
    have gaps. Only the row numbers are sorted globally: per-chunk counts locate each block, and only those ranges are
    read in full.
    """
    sorted_row_numbers = (
        rows.select("row_no")
        .repartitionByRange("row_no")
        .sortWithinPartitions("row_no")
    )
    chunk_bounds = materialize(
        sorted_row_numbers.selectExpr(
            "row_no", f"monotonically_increasing_id() DIV {_CHUNK_ROWS} AS block"
        )
        .groupBy("block")
        .agg(
            *named_columns(
                size="count(*)", first_row="min(row_no)", last_row="max(row_no)"
            )
        )
    )
    chunks = block_ranks(chunk_bounds, keys=[], weight="size").join(
        chunk_bounds.drop("size"), "block"
    )
    stride = f"(key_rows DIV {num_blocks:d})"
    sample_blocks = (
        chunks.selectExpr("*", f"explode(sequence(0, {num_blocks - 1:d})) AS block_no")
        .selectExpr(
            "*",
            f"block_no * {stride} AS start",
            f"least({max_block_rows:d}, {stride}, (key_rows + {size_divisor - 1:d}) DIV {size_divisor:d}) AS size",
        )
        .filter(
            "size > 0 AND rows_before < start + size AND start < rows_before + block_rows"
        )
        .groupBy("block_no", "size")
        .agg(
            *named_columns(
                low="min(first_row)",
                high="max(last_row)",
                skip="max(start - rows_before)",
            )
        )
        .collect()
    )
    if not sample_blocks:
        return rows.selectExpr("0 AS block_no", "*").limit(0)
    range_conditions = {
        block: f"row_no BETWEEN {block.low} AND {block.high}" for block in sample_blocks
    }
    block_structs = ", ".join(
        f"IF({condition}, named_struct('block_no', {block.block_no}, 'skip', {block.skip}, 'size', {block.size}), NULL)"
        for block, condition in range_conditions.items()
    )
    return (
        rows.filter(" OR ".join(range_conditions.values()))
        .selectExpr("*", f"inline(array_compact(array({block_structs})))")
        .withColumn(
            "place", expr("row_number() OVER (PARTITION BY block_no ORDER BY row_no)")
        )
        .filter("place > skip AND place <= skip + size")
        .select("block_no", *rows.columns)
    )
