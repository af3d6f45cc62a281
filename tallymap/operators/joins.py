"""Join helpers: outer joins, a salted join for skewed keys, and key filters that avoid shuffling large rows.

Only the key filters force a broadcast, and its size is bounded. Otherwise Spark decides from size statistics.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from tallymap.functions.text import first_matching_label
from tallymap.operators.sequences import MAX_BROADCAST_ROWS
from tallymap.session import get_parallelism
from tallymap.staging import stage

ROWS_PER_SALT_BUCKET = 256
# Maximum number of 64-bit words in the Bloom filter, and the number of bits each key sets within one word.
FILTER_CELLS, BITS_PER_KEY = 2**21, 3


def align_on_keys(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join DataFrames that each have one row per key."""
    return reduce(lambda left, right: left.join(right, list(keys), "full"), dfs)


def reconcile(
    left: DataFrame, right: DataFrame, keys: Sequence[str], side_names: tuple[str, str]
) -> DataFrame:
    """Full outer join and add ``match_status``: ``both``, or ``<side>_only`` using ``side_names``."""
    joined = align_on_keys(
        [left.withColumn("_left", lit(True)), right.withColumn("_right", lit(True))],
        keys,
    )
    unmatched_rules = {
        f"{side_names[0]}_only": col("_right").isNull(),
        f"{side_names[1]}_only": col("_left").isNull(),
    }
    return joined.withColumn(
        "match_status", first_matching_label(unmatched_rules, "both")
    ).drop("_left", "_right")


def enrich(
    df: DataFrame, dimension: DataFrame, keys: Sequence[str], found: str | None = None
) -> DataFrame:
    """Left join a dimension table with one row per key. Unmatched rows are kept; null keys never match.

    ``found`` names an optional boolean column that indicates whether the row had a match.
    """
    if found is None:
        return df.join(dimension, list(keys), "left")
    return df.join(dimension.withColumn(found, lit(True)), list(keys), "left").fillna(
        {found: False}
    )


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key is in ``other``. Its keys are deduplicated, as Spark cannot split a hot key on that side."""
    return df.join(other.select(*keys).distinct(), list(keys), "left_semi")


def filter_by_keys(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return the rows of ``df`` whose key is in the staged table ``lookup``, avoiding a shuffle of the other rows.

    Small key sets are broadcast. Larger ones use a Bloom filter first, which passes only a few false positives.
    """
    keys, lookup_keys = list(keys), lookup.select(*keys)
    if lookup_keys.count() <= max_broadcast_rows:
        return df.join(broadcast(lookup_keys), keys, "left_semi")
    candidates, _ = split_by_bloom_filter(df, keys, lookup_keys)
    return candidates.join(lookup_keys, keys, "left_semi")


def split_by_bloom_filter(
    df: DataFrame, keys: Sequence[Column | str], lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches for ``lookup_keys`` and definite non-matches.

    The columns of ``lookup_keys`` must match ``keys`` in order and type; null is treated as an ordinary key. The Bloom
    filter has a bounded size. It starts to saturate at around ten million keys, raising the false positive rate.
    """
    word_index, bitmask = _bloom_filter_position(xxhash64(*lookup_keys.columns))
    bloom_filter = broadcast(
        lookup_keys.groupBy(word_index.alias("_cell")).agg(
            bit_or(bitmask).alias("_bits")
        )
    )
    word_index, bitmask = _bloom_filter_position(xxhash64(*keys))
    might_contain = (word_index == bloom_filter["_cell"]) & (
        bitmask.bitwiseAND(bloom_filter["_bits"]) == bitmask
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def _bloom_filter_position(key_hash: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bitmask for a hash, each derived from different bits of the hash."""
    positions = [
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    ]
    masks = [
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    ]
    word_index = pmod(shiftright(key_hash, 6 * BITS_PER_KEY), lit(FILTER_CELLS))
    return word_index, reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def with_totals(
    detail: DataFrame,
    totals: DataFrame,
    keys: Sequence[str],
    aliases: Mapping[str, str],
) -> DataFrame:
    """Join group totals onto each detail row. ``aliases`` maps the selected totals columns to their output names."""
    return detail.join(
        totals.select(*keys, *[col(old).alias(new) for old, new in aliases.items()]),
        list(keys),
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Inner join with salting, for keys that are skewed on both sides, where small inputs can give a large output.

    A hot key's distinct right rows are hashed into salt buckets and its left rows are replicated to every bucket,
    which spreads the work across the cluster. Other keys use a single bucket and are not replicated.
    """
    keys = list(keys)
    bucket_counts = right.groupBy(*keys).agg(
        ceil(count("*") / rows_per_slice).alias("_slices")
    )
    # Staging lets Spark broadcast the hot keys if there are few, or split the skewed joins against them otherwise.
    hot_keys = stage(bucket_counts.filter("_slices > 1"))
    num_buckets = coalesce("_slices", lit(1))
    salted_right = enrich(right, hot_keys, keys).withColumn(
        "_slice", pmod(xxhash64(*right.columns), num_buckets)
    )
    salted_left = enrich(left, hot_keys, keys).withColumn(
        "_slice", explode(sequence(lit(0), num_buckets - 1))
    )
    num_partitions = get_parallelism(left.sparkSession)
    salted_keys = [*keys, "_slice"]
    salted_right, salted_left = (
        df.drop("_slices").repartition(num_partitions, *salted_keys)
        for df in (salted_right, salted_left)
    )
    return salted_left.join(salted_right, salted_keys).drop("_slice")
