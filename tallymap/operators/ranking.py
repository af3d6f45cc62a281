"""Ranks and order statistics within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile, row_number, spark_partition_id

from tallymap.functions.numbers import zero_if_null
from tallymap.staging import stage


def top_k(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``rank_col``.

    For ``k`` up to 1,000, Spark keeps only ``k`` rows per group in each task before the shuffle.
    """
    return df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    ).filter(col(rank_col) <= k)


def rank_within(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    rank_col: str,
    weight: Column | None = None,
) -> DataFrame:
    """Add ``rank_col``: 1 plus the total weight (by default the count) of the preceding rows in the group.

    ``order_by`` must be unique within a group. To rank with ties, pass one row per distinct value with
    its count as ``weight``.

    Range partitioning distributes a large group across tasks, and only the per-partition weights are combined.
    Range boundaries are sampled, so the data is staged to give both passes and any retry the same partitions.
    """
    partitioned_df = stage(
        df.repartitionByRange(*by, *order_by).withColumns(
            {
                "_range": spark_partition_id(),
                "_weight": lit(1) if weight is None else weight,
            }
        )
    )
    offsets = (
        partitioned_df.groupBy(*by, "_range")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *by, "_range", _preceding_weight_sum(by, [col("_range")]).alias("_offset")
        )
    )
    return (
        partitioned_df.withColumn(
            rank_col, _preceding_weight_sum([*by, "_range"], order_by)
        )
        .join(offsets, [*by, "_range"])
        .select(*df.columns, (col(rank_col) + col("_offset") + 1).alias(rank_col))
    )


def _preceding_weight_sum(by: Sequence[str], order_by: Sequence[Column]) -> Column:
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zero_if_null(F.sum("_weight").over(preceding_window))


def with_positions(
    histogram: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Add each histogram value's position range within its sorted group, and the group size.

    A histogram has a ``count`` per group and value. It suits low-cardinality values, such as rounded
    percentages, because its groups stay small regardless of the source row count. The new columns are
    ``first_position`` and ``last_position`` (both 1-based) and ``group_size``.
    """
    group_window = Window.partitionBy(*by)
    cumulative_count = F.sum("count").over(
        group_window.orderBy(value_col).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    )
    return histogram.withColumns(
        {
            "last_position": cumulative_count,
            "group_size": F.sum("count").over(group_window),
        }
    ).withColumn("first_position", col("last_position") - col("count") + 1)


def contains_position(position: Column) -> Column:
    """Check whether ``position`` is within the position range of a row from :func:`with_positions`."""
    return position.between(col("first_position"), col("last_position"))


def with_median(
    histogram: DataFrame, by: Sequence[str], value_col: str, median_col: str
) -> DataFrame:
    """Add the group's exact median to each histogram row, averaging the two middle values for even counts."""
    return histogram.withColumn(
        median_col,
        percentile(value_col, 0.5, col("count")).over(Window.partitionBy(*by)),
    )
