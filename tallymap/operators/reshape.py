"""Pivoting from long to wide format, merging rows and adding totals."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, min_by, struct, when

from tallymap.functions.numbers import total, try_total


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    keep_null_keys: bool = False,
) -> DataFrame:
    """Sum ``values`` per key, treating nulls as 0. Drop rows with any null key unless ``keep_null_keys`` is set."""
    input_df = df if keep_null_keys else _drop_null_keys(df, keys)
    return input_df.groupBy(*keys).agg(
        *[total(value_col).alias(value_col) for value_col in values]
    )


def pivot_measures(
    df: DataFrame, keys: Sequence[str], value_col: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Pivot to one row per non-null key, with a column per measure summing ``value_col`` where its predicate is true.

    Unlike ``pivot``, measures may test different columns and overlap, and all are computed in a single shuffle.
    """
    aggregations = [
        total(when(predicate, col(value_col))).alias(name)
        for name, predicate in measures.items()
    ]
    return _drop_null_keys(df, keys).groupBy(*keys).agg(*aggregations)


def merge_rows_by_key(
    df: DataFrame, keys: Sequence[str], sum_cols: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Merge the rows of each non-null key, summing ``sum_cols`` and taking all other columns from the first row.

    The other columns all come from the same row, including its nulls. A sum that overflows is null.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *sum_cols)]
    grouped = _drop_null_keys(df, keys).groupBy(*keys)
    first_row = min_by(struct(*other_cols), order_by).alias("_first")
    return grouped.agg(
        first_row, *[try_total(name).alias(name) for name in sum_cols]
    ).select(*keys, "_first.*", *sum_cols)


def append_total(detail: DataFrame, totals: DataFrame) -> DataFrame:
    """Union detail and total rows, flagging the totals with ``is_total``."""
    return union_by_name(
        detail.withColumn("is_total", lit(False)),
        totals.withColumn("is_total", lit(True)),
    )


def _drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Unlike dropna, these predicates are pushed down to the file scan.
    return reduce(lambda acc, key: acc.filter(col(key).isNotNull()), keys, df)
