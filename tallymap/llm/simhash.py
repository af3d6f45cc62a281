"""Near-duplicate detection using SimHash (Charikar, 2002) and Golay-code fuzzy hashing.

A fingerprint is split into a ring of segments, with more segments than the maximum Hamming distance. For any matching
pair, some segment is then identical and followed by 23 bits with at most two differences, which share a fuzzy Golay
index. Each segment combined with each index of the following bits therefore forms a blocking key, and only
fingerprints that share a key are compared. Fingerprints are deduplicated first.

Up to distance two, keys have at least 33 bits. Distance three costs far more on a large corpus: keys have 28 bits, so
most become hot keys from about a billion fingerprints on, and each fingerprint with a hot key probes 2,081 values
instead of 65.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    explode,
    lit,
    min_by,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallymap.llm import golay
from tallymap.llm.frames import (
    annotate,
    broadcast_if_small,
    column,
    row_key,
    sanitize_text,
    unique_column_name,
    drop_rows_by_key,
)
from tallymap.llm.words import NON_WHITESPACE, Words, lengths_to_offsets
from tallymap.operators.graph import with_components
from tallymap.session import get_parallelism
from tallymap.staging import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
# Buckets with up to this many fingerprints are compared pairwise. Larger ones are linked by probing Hamming neighbors.
COMPARISONS_PER_KEY = 16

# Bit offsets of the segment boundaries for each supported Hamming distance.
_SEGMENT_BOUNDS = dict.fromkeys((0, 1, 2), (0, 22, 43, 64)) | {3: (0, 16, 32, 48, 64)}


def with_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text_col: str = "text"
) -> DataFrame:
    """Add ``fingerprint``, a bigint with the bits that are set in over half of the text's shingle hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased, joined by spaces and hashed with XXH64.
    A shorter text forms a single shingle, and a text without words has fingerprint 0.
    """
    return annotate(
        docs,
        sanitize_text(text_col),
        lambda texts: _compute_fingerprints(texts, shingle_words),
        "fingerprint bigint",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the group) for each input row.

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``. Null, empty and blank
    texts all have fingerprint 0 and so share a group. Rows are grouped by text only, even if they share an id.
    ``component_id`` is null only if every id in the group is null.
    """
    grouped_df = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    )
    return grouped_df.select(
        col("row_key.id").alias("doc_id"),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per near-duplicate group: the one with the smallest id, nulls last.

    Ties are broken by the smaller text hash, then by a hash of the whole row if both id and text are equal.
    """
    grouped_df = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    )
    key_counts = grouped_df.groupBy(
        "row_key", (col("row_key") == col("first")).alias("stays")
    ).count()
    duplicate_keys = stage(key_counts.filter(~col("stays") | (col("count") > 1)))
    unique_df = drop_rows_by_key(docs, duplicate_keys, id_col, text_col)
    tied_keys = duplicate_keys.filter("stays")
    if tied_keys.isEmpty():
        return unique_df
    key_col = unique_column_name(docs, "row_key")
    row = struct(*map(column, docs.columns))
    lookup_df = broadcast_if_small(tied_keys.select(col("row_key").alias(key_col)))
    tied_df = docs.join(lookup_df, row_key(id_col, text_col) == col(key_col))
    return unique_df.union(
        tied_df.groupBy(key_col)
        .agg(min_by(row, xxhash64(to_json(row))).alias("row"))
        .select("row.*")
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = COMPARISONS_PER_KEY,
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    The edges give the same connected components as all matching pairs would, but their count is linear in the number
    of fingerprints, however densely clustered. ``max_bucket_size`` affects the query plan, not the groups.
    """
    if max_distance not in _SEGMENT_BOUNDS:
        raise ValueError(
            f"Fingerprints can be linked at 0 to {max(_SEGMENT_BOUNDS)} differing bits."
        )
    partitioned_df = fingerprints.select("fingerprint").repartition(
        get_parallelism(fingerprints.sparkSession), "fingerprint"
    )
    keyed_df = partitioned_df.mapInArrow(
        lambda batches: _fuzzy_keys(batches, max_distance),
        "key bigint, fingerprint bigint",
    )
    shared_keys = stage(keyed_df.groupBy("key").count().filter("count > 1"))
    candidates = stage(keyed_df.join(broadcast_if_small(shared_keys), "key"))

    small_buckets = candidates.filter(col("count") <= max_bucket_size)
    left, right = (
        small_buckets.select("key", col("fingerprint").alias(side)) for side in "ab"
    )
    is_match = (col("a") < col("b")) & (
        bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance
    )
    hot_key_fingerprints = (
        candidates.filter(col("count") > max_bucket_size)
        .select("fingerprint")
        .distinct()
    )
    pairwise_edges = left.join(right, "key").filter(is_match).select("a", "b")
    return pairwise_edges.union(
        _build_edges_via_neighbors(hot_key_fingerprints, max_distance)
    ).distinct()


def _build_edges_via_neighbors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Group nearby fingerprints by a Hamming neighbor halfway between them, and link one hub to the rest.

    Group size is bounded by the size of the Hamming ball: 65 at radius one, 2,081 at radius two.
    """
    distances = range((max_distance + 1) // 2 + 1)
    flip_masks = np.array(
        [
            sum(1 << bit for bit in bits)
            for distance in distances
            for bits in combinations(range(64), distance)
        ],
        "u8",
    )
    probes = fingerprints.select(
        "fingerprint", explode(lit(flip_masks.view(np.int64))).alias("flip")
    )
    hub = F.min(when(bit_count("flip") <= max_distance // 2, col("fingerprint")))
    by_neighbor = probes.groupBy(col("fingerprint").bitwiseXOR(col("flip")))
    stars = by_neighbor.agg(
        hub.alias("a"), collect_list("fingerprint").alias("visitors")
    ).filter(size("visitors") > 1)
    return stars.select("a", explode("visitors").alias("b")).filter(
        col("a") != col("b")
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``row_key``, ``fingerprint`` and ``first``, the key of its group's canonical row."""
    canonical_key = min_by("row_key", struct(col("row_key.id").isNull(), "row_key"))
    texts = docs.select(
        row_key(id_col, text_col).alias("row_key"), column(text_col).alias("text")
    )
    fingerprinted_df = stage(with_fingerprints(texts, shingle_words).drop("text"))
    distinct_df = stage(
        fingerprinted_df.groupBy("fingerprint").agg(canonical_key.alias("row_key"))
    )
    nodes = distinct_df.withColumnRenamed("fingerprint", "node")
    nodes = stage(
        with_components(nodes, build_fingerprint_edges(distinct_df, max_distance))
    )
    # Stage both sides of these joins so that Spark can split the skewed partition of a very large group.
    component_keys = stage(nodes.groupBy("component").agg(canonical_key.alias("first")))
    groups = stage(
        nodes.join(component_keys, "component").select(
            col("node").alias("fingerprint"), "first"
        )
    )
    return fingerprinted_df.join(groups, "fingerprint")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> dict[str, np.ndarray]:
    words = Words(pc.ascii_lower(texts), NON_WHITESPACE)
    all_words = pa.LargeListArray.from_arrays([0, len(words)], words.strings)
    joined = (
        pc.binary_join(all_words, pa.scalar(" ", pa.large_string()))[0]
        .as_buffer()
        .to_pybytes()
    )
    offsets = lengths_to_offsets(words.ends - words.starts + 1)

    is_shingle_start = words.followed_by(shingle_words - 1)
    is_shingle_start[words.bounds[:-1][words.counts > 0]] = True
    starts = np.flatnonzero(is_shingle_start)
    stops = np.minimum(starts + shingle_words, words.bounds[words.text_no[starts] + 1])
    digest = xxhash.xxh64_intdigest
    spans = zip(offsets[starts].tolist(), (offsets[stops] - 1).tolist())
    hashes = np.array([digest(joined[start:end], SEED) for start, end in spans], "<u8")

    bounds = np.searchsorted(starts, words.bounds)
    majority_bits = np.zeros((len(texts), 64), bool)
    for text_idx in np.flatnonzero(words.counts):
        text_hashes = hashes[bounds[text_idx] : bounds[text_idx + 1]]
        bits = np.unpackbits(text_hashes.view(np.uint8)).reshape(-1, 64)
        majority_bits[text_idx] = (
            bits.sum(axis=0, dtype=np.uint32) > len(text_hashes) // 2
        )
    return {"fingerprint": np.packbits(majority_bits).view("<i8")}


def _extract_circular_bits(
    fingerprints: np.ndarray, start_bit: int, width: int
) -> np.ndarray:
    """Extract ``width`` bits starting at ``start_bit``, wrapping around from bit 63 to bit 0."""
    unsigned = fingerprints.view(np.uint64)
    rotated = unsigned >> np.uint64(start_bit % 64) | unsigned << np.uint64(
        -start_bit % 64
    )
    return rotated.view(np.int64) & (1 << width) - 1


def _fuzzy_keys(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    segments = list(pairwise(_SEGMENT_BOUNDS[max_distance]))
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for segment_idx, (start, stop) in enumerate(segments):
            segment_bits = _extract_circular_bits(fingerprints, start, stop - start)
            indices = golay.fuzzy_indices(
                _extract_circular_bits(fingerprints, stop, golay.WORD_BITS)
            )
            keys = (
                segment_bits[:, None] * len(segments) + segment_idx
            ) << golay.INDEX_BITS | indices
            is_distinct = np.diff(indices, prepend=-1) != 0
            yield pa.record_batch(
                {
                    "key": keys[is_distinct],
                    "fingerprint": np.repeat(fingerprints, is_distinct.sum(axis=1)),
                }
            )
