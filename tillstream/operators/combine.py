"""Helpers for combining and ranking DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillstream.functions.sql import named_columns


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine the columns of several single-row aggregates into one row, in one job and without a join."""
    combined = union_by_name(aggregates)
    return combined.agg(
        *named_columns(**{column: f"max({column})" for column in combined.columns})
    )


def rank_top_n(df: DataFrame, limit: int, by: str, ties: str) -> DataFrame:
    """Return the top ``limit`` rows by ``by``, with a 1-based rank in ``place``. Ties break on ``ties`` ascending.

    Each task keeps only its local top rows, and the ranking window processes at most ``limit`` rows.
    """
    top_rows = df.orderBy(desc(by), ties).limit(limit)
    return top_rows.selectExpr(
        f"row_number() OVER (ORDER BY {by} DESC, {ties}) AS place", "*"
    )
