"""Window aggregates and joins that stay parallel under data skew.

A standard window sends all rows of a key to one task, and a hot key, such as a long-running kiosk session or a log
partition, can be a third of a table. These operators split each key into *blocks* (time slices or offset ranges).
Rows are processed within their block, and only one pre-aggregated summary row per block is combined across blocks.

Each operator reads its input twice, once for the rows and once for the summaries. Materialize expensive inputs first.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from tillstream.functions.sql import named_columns
from tillstream.operators.combine import union_by_name

# A join salts at most this many of its most frequent keys. Keys beyond the limit each hold under 1/N of the rows.
MAX_SALTED_KEYS = 20_000
ROWS_PER_SALT = 200

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class Fold(NamedTuple):
    """An aggregate function that can merge its own partial results, paired with its input SQL expression."""

    function: Literal["sum", "max", "min"]
    of: str

    def __str__(self) -> str:
        return f"{self.function}({self.of})"

    def over(self, partial_results: str, window: str) -> str:
        return f"{self.function}({partial_results}) OVER ({window})"


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    block: str,
    order: Sequence[str],
    **aggregates: Fold,
) -> DataFrame:
    """Add running aggregates over all preceding rows with the same key, excluding the current row.

    ``block`` is a SQL expression that must be non-decreasing in ``order``. With no preceding rows, sum is 0 and min and
    max are null. To get the previous row, take the max of a struct that starts with the order columns.
    """
    with_block = rows.selectExpr("*", f"{block} AS _block")
    block_window = f"{_partition_by(keys)} ORDER BY _block {_PRECEDING_ROWS_FRAME}"
    seed_exprs = {
        name: agg.over(name, block_window) for name, agg in aggregates.items()
    }
    # Seed each block with one row aggregating all earlier blocks. A key's first block, often its only one, needs none.
    seed_rows = (
        _block_summaries(with_block, keys, aggregates)
        .select(*keys, "_block", *named_columns(_is_head="true", **seed_exprs))
        .filter(" OR ".join(f"{name} IS NOT NULL" for name in aggregates))
    )
    data_rows = with_block.select(
        "*",
        *named_columns(
            _is_head="false", **{name: agg.of for name, agg in aggregates.items()}
        ),
    )
    row_window = f"{_partition_by([*keys, '_block'])} ORDER BY _is_head DESC, {', '.join(order)} {_PRECEDING_ROWS_FRAME}"
    running_exprs = {
        name: agg.over(name, row_window) for name, agg in aggregates.items()
    }
    return (
        union_by_name([data_rows, seed_rows])
        .select(*rows.columns, "_is_head", *named_columns(**running_exprs))
        .filter("NOT _is_head")
        .drop("_is_head")
        .fillna(0, [name for name, agg in aggregates.items() if agg.function == "sum"])
    )


def with_key_totals(
    rows: DataFrame, keys: Sequence[str], block: str, **aggregates: Fold
) -> DataFrame:
    """Add per-key aggregates to each row. ``block`` is any SQL expression that subdivides a key's rows."""
    with_block = rows.selectExpr("*", f"{block} AS _block")
    total_exprs = {
        name: agg.over(name, _partition_by(keys)) for name, agg in aggregates.items()
    }
    key_totals = _block_summaries(with_block, keys, aggregates).select(
        *keys, "_block", *named_columns(**total_exprs)
    )
    return with_block.join(key_totals, [*keys, "_block"]).select(
        *rows.columns, *aggregates
    )


def salt_skewed_keys(rows: DataFrame, keys: Sequence[str], salt_by: str) -> DataFrame:
    """Add ``_salt``, which distributes a hot key's rows by a hash of the SQL expression ``salt_by``. Other keys get 0."""
    return _with_salt(
        rows, rows, keys, f"int(pmod(xxhash64({salt_by}), coalesce(_salts, 1)))"
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join skewed rows to a lookup table with few rows per key. Supports inner and left joins.

    The rows are salted with `salt_skewed_keys`, and each lookup row is replicated once per salt value of its key.
    """
    replicated = _with_salt(
        lookup, rows, keys, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    return (
        salt_skewed_keys(rows, keys, salt_by)
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )


def block_ranks(
    with_block: DataFrame, keys: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Return the size (``block_rows``), offset (``rows_before``) and key total (``key_rows``) per key and ``block``."""
    block_sizes = with_block.groupBy(*keys, "block").agg(
        *named_columns(block_rows=f"sum({weight})")
    )
    return block_sizes.selectExpr(
        "*",
        f"sum(block_rows) OVER ({_partition_by(keys)} ORDER BY block) - block_rows AS rows_before",
        f"sum(block_rows) OVER ({_partition_by(keys)}) AS key_rows",
    )


def median_bounds(histogram: DataFrame, keys: Sequence[str], block: str) -> DataFrame:
    """Return the exact lower and upper medians per key as ``lower_middle`` and ``upper_middle``.

    ``histogram`` has ``value`` and ``occurrences`` columns, and ``block`` must be non-decreasing in ``value``. Block
    sizes locate the median, so only the one or two blocks that contain it are sorted.
    """
    lower_rank = "(key_rows + 1) DIV 2"
    upper_rank = "key_rows DIV 2 + 1"
    with_block = histogram.selectExpr("*", f"{block} AS block")
    median_blocks = block_ranks(with_block, keys, "occurrences").filter(
        f"rows_before < {upper_rank} AND rows_before + block_rows >= {lower_rank}"
    )
    rank_window = f"{_partition_by([*keys, 'block'])} ORDER BY value"
    return (
        with_block.join(median_blocks, [*keys, "block"])
        .selectExpr("*", f"rows_before + sum(occurrences) OVER ({rank_window}) AS rank")
        .groupBy(*keys)
        .agg(
            *named_columns(
                lower_middle=f"min(value) FILTER (WHERE rank >= {lower_rank})",
                upper_middle=f"min(value) FILTER (WHERE rank >= {upper_rank})",
            )
        )
    )


def magnitude_block(value_expr: str) -> str:
    """Return SQL that assigns a number of any magnitude to a logarithmic block about 0.1% wide."""
    return f"floor(sign({value_expr}) * log1p(abs({value_expr})) * 1000)"


def _with_salt(
    target: DataFrame, rows: DataFrame, keys: Sequence[str], salt_expr: str
) -> DataFrame:
    """Add ``salt_expr`` as ``_salt``; it can use ``_salts``, a hot key's salt count. The limit caps broadcast size."""
    hot_keys = (
        rows.groupBy(*keys)
        .agg(
            *named_columns(
                _salts=f"int(least(ceil(count(*) / {ROWS_PER_SALT}), {MAX_SALTED_KEYS}))"
            )
        )
        .filter("_salts > 1")
        .orderBy(desc("_salts"), *keys)
        .limit(MAX_SALTED_KEYS)
    )
    return (
        target.join(broadcast(hot_keys), list(keys), "left")
        .selectExpr("*", f"{salt_expr} AS _salt")
        .drop("_salts")
    )


def _block_summaries(
    with_block: DataFrame, keys: Sequence[str], aggregates: dict[str, Fold]
) -> DataFrame:
    return with_block.groupBy(*keys, "_block").agg(
        *named_columns(**{name: str(agg) for name, agg in aggregates.items()})
    )


def _partition_by(keys: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)}" if keys else ""
