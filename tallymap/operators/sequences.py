"""Operations on ordered rows within a group: first values, latest records and row-to-row deltas."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    floor,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
)

from tallymap.operators.reshape import union_by_name

POSITIONS_PER_BLOCK = 65_536
MAX_BROADCAST_ROWS = 200_000


def get_latest_records(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per group (nulls sort first). Aggregating avoids shuffling a whole group to one task."""
    other_cols = [name for name in df.columns if name not in by]
    return (
        df.groupBy(*by)
        .agg(max_by(struct(*other_cols), struct(*order_by)).alias("_last"))
        .select(*by, "_last.*")
    )


def summarize_latest(
    summarize: Callable[..., DataFrame],
    inputs: Sequence[DataFrame],
    by: Sequence[str],
    order_col: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return ``summarize(*inputs)``, restricted to each group's maximum ``order_col`` in the last input.

    The summary must keep ``by`` and ``order_col`` as keys. With at most ``max_broadcast_rows`` groups, the latest
    keys are broadcast to filter the inputs as they are scanned. Otherwise they are joined to the summary, so
    that raw rows are never shuffled by group.
    """
    join_keys = [*by, order_col]
    latest_keys_df = inputs[-1].groupBy(*by).agg(F.max(order_col).alias(order_col))
    collected_keys = latest_keys_df.limit(max_broadcast_rows + 1).toArrow()
    if collected_keys.num_rows > max_broadcast_rows:
        return summarize(*inputs).join(latest_keys_df, join_keys, "left_semi")
    broadcast_keys_df = broadcast(
        latest_keys_df.sparkSession.createDataFrame(
            collected_keys, latest_keys_df.schema
        )
    )
    return summarize(
        *[df.join(broadcast_keys_df, join_keys, "left_semi") for df in inputs]
    )


def first_value(
    df: DataFrame, by: Sequence[str], value_col: str, position_col: str
) -> DataFrame:
    """Return each group's first value by ``position_col``, even if null. ``variants`` counts distinct non-null values."""
    first_positions = df.groupBy(*by, value_col).agg(
        F.min(position_col).alias(position_col)
    )
    return first_positions.groupBy(*by).agg(
        min_by(value_col, position_col).alias(value_col),
        count(value_col).alias("variants"),
    )


def with_deltas(
    df: DataFrame,
    by: Sequence[str],
    position_col: str,
    delta_cols: Mapping[str, str],
    positions_per_block: int = POSITIONS_PER_BLOCK,
) -> DataFrame:
    """Add each row's deltas from the previous row in its group, and an ``is_latest`` flag.

    ``position_col`` must hold integers that are unique within the group. ``delta_cols`` maps output columns to
    source columns. A delta is null for the first row of a group and when either value is null.

    A long series is partitioned into blocks of positions. Only each block's last row is copied to the next block,
    so the series never has to fit in one task.
    """
    source_cols = list(delta_cols.values())
    blocked_df = df.withColumns(
        {"_block": floor(col(position_col) / positions_per_block), "_own": lit(True)}
    )
    block_ends = get_latest_records(
        blocked_df.select(*by, "_block", position_col, *source_cols),
        [*by, "_block"],
        [position_col],
    )
    block_ends = block_ends.withColumn(
        "_next", lead("_block").over(Window.partitionBy(*by).orderBy("_block"))
    )
    # Copy each boundary row to the next block for lag(), and to its own block so the original is not marked latest.
    boundary_rows = block_ends.filter(col("_next").isNotNull()).withColumn(
        "_block", explode(array("_block", "_next"))
    )
    block_window = Window.partitionBy(*by, "_block").orderBy(
        position_col, col("_own").asc_nulls_last()
    )
    return (
        union_by_name(blocked_df, boundary_rows.drop("_next"))
        .withColumns(
            {
                name: col(source_col) - lag(source_col).over(block_window)
                for name, source_col in delta_cols.items()
            }
        )
        .withColumn("is_latest", lead(position_col).over(block_window).isNull())
        .filter("_own")
        .drop("_block", "_own")
    )
