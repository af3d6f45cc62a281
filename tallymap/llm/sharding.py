"""Size-balanced sharding with sampled splitters, using only DataFrame operations.

Records are sampled in proportion to their size, and quantiles of the sampled keys partition the key space into many
small ranges. Exact range sizes are then computed, and oversized ranges are resampled and split. Each shard consists of
consecutive ranges. Only the sample and one row per range are collected, and no task sorts more than a range at a time.
"""

import json
from bisect import bisect_right
from dataclasses import dataclass
from itertools import count, groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    struct,
    when,
    xxhash64,
)

from tallymap.llm.frames import MIN_LONG, column, uniform_hash
from tallymap.staging import stage

RANGES_PER_SHARD = 128
SAMPLES_PER_RANGE = 8
# Split a range again if its size, excluding its largest record, exceeds this multiple of the target size.
OVERFLOW_FACTOR = 2

# Records sort by group, then id, then a tiebreaker that distinguishes duplicate rows.
_KEY_TYPE = "struct<group: bigint, id: bigint, copy: bigint>"
_Key = tuple[int, int, int]
# The tiebreaker depends on input order, so samples include it only after this many attempts have added no splitter.
_STALLS_BEFORE_COPIES = 3


@dataclass(frozen=True)
class _Range:
    bytes: int = 0
    records: int = 0
    largest: int = 0


def text_size(text_col: str = "text") -> Column:
    """Return the UTF-8 byte length of a text plus one for the newline. A null text has size 1."""
    return coalesce(octet_length(column(text_col)), lit(0)).cast("bigint") + 1


def assign_shards(
    records: DataFrame,
    num_shards: int,
    size: Column,
    group: Column,
    id_col: str = "doc_id",
    ranges_per_shard: int = RANGES_PER_SHARD,
) -> DataFrame:
    """Add ``shard``, from 0 to ``num_shards`` - 1, and ``slot``, a contiguous index within the shard, to every row.

    Rows are range-partitioned by the bigint key ``group``, then by id. A shard's total ``size`` deviates from an equal
    share by less than two ranges plus the largest record. A group stays in one shard unless it is about as large as a
    range; then it may be split, so even a group containing most of the rows causes no skew.

    Null groups and ids sort first, and a size that is null or below 1 counts as 1. Duplicate rows each get a slot.
    With fewer records than shards, some shards are empty. The result is independent of input order and partitioning,
    unless a row has enough duplicates to overflow a range.
    """
    if num_shards < 1 or ranges_per_shard < 1:
        raise ValueError("There must be at least one shard, and one range per shard.")
    key_cols = [
        coalesce(col.cast("bigint"), lit(MIN_LONG)) for col in (group, column(id_col))
    ]
    keyed_df = stage(
        records.select(
            struct("*").alias("record"),
            struct(*key_cols, monotonically_increasing_id())
            .cast(_KEY_TYPE)
            .alias("key"),
            greatest(size.cast("bigint"), lit(1)).alias("size"),
        )
    )
    splitters, ranges = _choose_splitters(keyed_df, num_shards * ranges_per_shard)
    shard_ids, slot_offsets = _assign_ranges_to_shards(ranges, num_shards)
    position = row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    shard = _array_literal(shard_ids, "int")[F.col("range")]
    slot = _array_literal(slot_offsets, "bigint")[F.col("range")] + position
    record_cols = [
        F.col("record")[name].alias(name)
        for name in records.columns
        if name.lower() not in ("shard", "slot")
    ]
    return _with_range(keyed_df, splitters).select(
        *record_cols, shard.alias("shard"), slot.alias("slot")
    )


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write documents as Parquet partitioned by shard, each file sorted by ``slot``. Identical texts are adjacent."""
    sharded_df = assign_shards(
        docs, num_shards, text_size(text_col), xxhash64(column(text_col)), id_col
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _choose_splitters(
    keyed_df: DataFrame, target_ranges: int
) -> tuple[list[_Key], list[_Range]]:
    """Split the full key space until no range is oversized, and return each range's lower bound and statistics."""
    splitters, stalls = [(MIN_LONG,) * 3], 0
    for attempt in count():
        ranged_df = _with_range(keyed_df, splitters)
        stats_rows = (
            ranged_df.groupBy("range")
            .agg(F.sum("size"), F.count("*"), F.max("size"))
            .collect()
        )
        stats_by_range = {range_id: _Range(*stats) for range_id, *stats in stats_rows}
        ranges = [
            stats_by_range.get(range_id, _Range()) for range_id in range(len(splitters))
        ]
        target_bytes = sum(stats.bytes for stats in ranges) / target_ranges
        is_oversized = [
            stats.bytes - stats.largest > OVERFLOW_FACTOR * target_bytes
            for stats in ranges
        ]
        if not any(is_oversized):
            return splitters, ranges
        key = (
            F.col("key").withField("copy", lit(MIN_LONG))
            if stalls < _STALLS_BEFORE_COPIES
            else F.col("key")
        )
        oversized_df = ranged_df.filter(
            _array_literal(is_oversized, "boolean")[F.col("range")]
        ).select(key.alias("key"), "size")
        sample = _sample_keys(oversized_df, target_bytes, attempt)
        previous_count = len(splitters)
        by_range = groupby(
            sample, lambda entry: splitters[bisect_right(splitters, entry[0]) - 1]
        )
        splitters = sorted(
            {
                *splitters,
                *(
                    splitter
                    for lower, entries in by_range
                    for splitter in _quantiles(entries, lower, target_bytes)
                ),
            }
        )
        stalls += len(splitters) == previous_count


def _sample_keys(
    keyed_df: DataFrame, target_bytes: float, attempt: int
) -> list[tuple[_Key, float]]:
    """Sample keys with probability proportional to size, and return sorted (key, weight in bytes) pairs."""
    stride = target_bytes / SAMPLES_PER_RANGE
    sampled_rows = (
        keyed_df.filter(uniform_hash("key", lit(attempt)) * stride < F.col("size"))
        .distinct()
        .collect()
    )
    return sorted((tuple(key), max(size, stride)) for key, size in sampled_rows)


def _quantiles(sample, lower_bound: _Key, target_bytes: float) -> list[_Key]:
    """Place a splitter every ``target_bytes``: at a group's start, or inside it if its start is already a splitter."""
    splitters, range_bytes = [lower_bound], 0.0
    for key, weight in sample:
        if range_bytes and range_bytes + weight > target_bytes:
            group_start = (key[0], MIN_LONG, MIN_LONG)
            splitters.append(group_start if group_start > splitters[-1] else key)
            range_bytes = 0.0
        range_bytes += weight
    return splitters


def _assign_ranges_to_shards(
    ranges: list[_Range], num_shards: int
) -> tuple[list[int], list[int]]:
    """Assign each range to the shard containing its midpoint byte, and return the shard ids and starting slots."""
    total_bytes = max(sum(stats.bytes for stats in ranges), 1)
    byte_offset = 0
    shard_counts = [0] * num_shards
    shard_ids, slot_offsets = [], []
    for stats in ranges:
        shard = min(
            (2 * byte_offset + stats.bytes) * num_shards // (2 * total_bytes),
            num_shards - 1,
        )
        shard_ids.append(shard)
        slot_offsets.append(shard_counts[shard])
        shard_counts[shard] += stats.records
        byte_offset += stats.bytes
    return shard_ids, slot_offsets


def _with_range(keyed_df: DataFrame, splitters: list[_Key]) -> DataFrame:
    """Add ``range``, the index of the last splitter less than or equal to ``key``, using binary search."""
    lower_bounds = _array_literal(
        [dict(zip(("group", "id", "copy"), splitter)) for splitter in splitters],
        _KEY_TYPE,
    )
    strides = _array_literal(
        [2**power for power in reversed(range(len(splitters).bit_length()))], "int"
    )

    def search_step(index: Column, stride: Column) -> Column:
        return when(
            get(lower_bounds, index + stride) <= F.col("key"), index + stride
        ).otherwise(index)

    return keyed_df.withColumn("range", aggregate(strides, lit(0), search_step))


def _array_literal(values: list, element_type: str) -> Column:
    """Build a large constant array from a single JSON literal to avoid one Spark expression per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
